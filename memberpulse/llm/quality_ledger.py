"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores what was measured and
one bit per failed rule; policies are bit masks over it, so changing a policy, or
asking what a rule contributes, never reads the texts again.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A NULL text measures as an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``fails`` is a SQL condition over the measures."""

    name: str
    fails: str


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails none of the policy's rules."""

    name: str
    version: int
    rules: tuple[str, ...]


#: A rule's place is its bit in stored ledgers: append new rules, never reorder.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("short_words", "word_chars < 3 * n_words"),
    Rule("long_words", "word_chars > 12 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
)

BASE = Policy("base", 1, ("few_words", "repeated_windows"))
STANDARD = Policy("standard", 1, tuple(rule.name for rule in RULES))

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SPACE = r" \t\n\u000B\u000C\r"

#: Steps from a text to its measures; each may use the columns of those before it.
_STEPS = (
    {"text": "coalesce(text, '')"},
    {
        "words": rf"filter(split(text, '[{_SPACE}]+'), w -> w != '')",
        "lines": rf"filter(split(text, '\n'), l -> trim(BOTH '{_SPACE}' FROM l) != '')",
        "n_symbols": "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS BIGINT)",
    },
    {
        "n_words": "CAST(size(words) AS BIGINT)",
        "word_chars": "CAST(length(array_join(words, '')) AS BIGINT)",
        "n_lines": "CAST(size(lines) AS BIGINT)",
        "n_dup_lines": "CAST(size(lines) - size(array_distinct(lines)) AS BIGINT)",
        # Windows of three words by their hash and first position.
        "windows": "IF(size(words) < 3, array(), slice(transform(words, (w, i) -> "
        "xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, size(words) - 2))",
    },
    # Sorted by hash, equal windows are neighbours. Texts without any skip the sort.
    {
        "windows": "IF(size(array_distinct(windows)) = size(windows), NULL, "
        "sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i))))",
    },
    {
        "repeated": "sort_array(filter(transform(windows, (w, k) -> IF(w.h <=> get(windows, k - 1).h "
        "OR w.h <=> get(windows, k + 1).h, w.i, NULL)), i -> i IS NOT NULL))",
    },
    # Each repeated window adds the words up to the next one, three at most.
    {
        "n_repeat_words": "coalesce(aggregate(transform(repeated, (p, k) -> "
        "CAST(least(3, coalesce(get(repeated, k + 1), p + 3) - p) AS BIGINT)), 0L, (a, b) -> a + b), 0L)",
    },
)


def _bits(rules: tuple[str, ...]) -> int:
    places = {rule.name: place for place, rule in enumerate(RULES)}
    return sum(1 << places[name] for name in rules)


def build_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per document: ``document`` (the input row), the measures and ``failed_bits``.

    Input columns stay inside the ``document`` struct, so none can clash with a measure.
    Repeated rows each keep their own ledger row; an empty table gives an empty ledger.
    """
    found = documents.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    held = ["document"]
    for step in _STEPS:
        kept = [c for c in found.columns if c not in step]
        found = found.selectExpr(*kept, *(f"{value} AS {name}" for name, value in step.items()))
    # A generated row keeps later filters from being moved below the steps, which would
    # evaluate them once more for every measure that a filter uses.
    measured = found.selectExpr(*held, f"inline(array(struct({', '.join(MEASURES)})))")
    failed = " | ".join(f"IF({rule.fails}, {1 << place}L, 0L)" for place, rule in enumerate(RULES))
    return measured.selectExpr("*", f"{failed} AS failed_bits")


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_bits").bitwiseAND(F.lit(_bits(policy.rules))) == 0


def apply_policy(documents: DataFrame, policy: Policy = STANDARD, text: str = "text") -> DataFrame:
    """The documents that the policy keeps, with their own columns."""
    return build_ledger(documents, text).where(passes(policy)).select("document.*")


def ablation(ledger: DataFrame, policies: tuple[Policy, ...] = (BASE, STANDARD)) -> DataFrame:
    """What each rule of each policy does: rows it rejects, and rows that only it rejects.

    The ledger is first counted by ``failed_bits``, which leaves at most one row per
    combination of rules; everything else is arithmetic on those masks.
    """
    spark = ledger.sparkSession
    rules = spark.createDataFrame(
        [(p.name, p.version, _bits(p.rules), name, _bits((name,))) for p in policies for name in p.rules],
        "policy string, version int, mask bigint, rule string, bit bigint",
    )
    return spark.sql(
        """
        SELECT policy, version, rule,
               sum(n) AS documents,
               sum(IF(failed_bits & mask != 0, n, 0)) AS rejected,
               sum(IF(failed_bits & bit != 0, n, 0)) AS rejected_by_rule,
               sum(IF(failed_bits & mask = bit, n, 0)) AS rejected_only_by_rule
        FROM {rules} JOIN {counts} ON bit_count(mask) > 0
        GROUP BY policy, version, rule
        """,
        rules=F.broadcast(rules),
        counts=ledger.groupBy("failed_bits").agg(F.count("*").alias("n")),
    )
