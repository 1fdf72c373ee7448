"""Key and NOT NULL checks that gate every publish.

Parquet tables have no constraints, so a table is validated as a staged copy
before it replaces anything: one aggregation over the staged rows that reads
only the key and the required columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from memberpulse.operators.query import sql

# How many example violations an error message quotes.
SAMPLE_VIOLATIONS = 20


class ValidationError(RuntimeError):
    """A staged table broke its key or NOT NULL rules; nothing was published."""

    def __init__(self, table: str, violations: list):
        self.table = table
        self.violations = violations
        lines = "\n".join(f"  {v}" for v in violations)
        super().__init__(f"{table}: key or NOT NULL violations, nothing published:\n{lines}")


def key_violations(df: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Rows describing every rule the table breaks.

    Columns: ``rule`` (``duplicate_key``, ``null_key`` or ``null_<column>``),
    ``key`` and ``rows`` (how many rows break it). An empty result means the
    table is valid. One aggregation over the key and required columns.
    """
    required = [c for c in required if c != key]
    null_counts = "".join(
        f", sum(CAST(`{c}` IS NULL AS BIGINT)) AS `null_{c}`" for c in required
    )

    def rule(condition: str, name: str, key_expr: str, rows: str) -> str:
        return (
            f"CASE WHEN {condition} THEN named_struct('rule', '{name}', 'key', {key_expr}, "
            f"'rows', CAST({rows} AS BIGINT)) END"
        )

    rules = [
        rule("k IS NOT NULL AND n > 1", "duplicate_key", "CAST(k AS STRING)", "n"),
        rule("k IS NULL", "null_key", "CAST(NULL AS STRING)", "n"),
        *[rule(f"`null_{c}` > 0", f"null_{c}", "CAST(k AS STRING)", f"`null_{c}`") for c in required],
    ]
    return sql(
        df.sparkSession,
        f"""
        SELECT v.rule, v.key, v.rows FROM (
          SELECT explode(filter(array({', '.join(rules)}), x -> x IS NOT NULL)) AS v
          FROM (SELECT `{key}` AS k, count(1) AS n{null_counts} FROM {{table}} GROUP BY `{key}`)
        )
        """,
        table=df,
    )


def require_valid(df: DataFrame, table: str, key: str, required: Sequence[str] = ()) -> None:
    """Raise :class:`ValidationError` when ``df`` breaks its key or NOT NULL rules."""
    sample = key_violations(df, key, required).limit(SAMPLE_VIOLATIONS).collect()
    if sample:
        raise ValidationError(table, [row.asDict() for row in sample])
