"""Top-1 per key and running totals.

Top-1 per key (``DISTINCT ON`` / ``ROW_NUMBER() = 1``) is written as an
aggregation: each group keeps the minimum of a struct whose leading fields
encode the sort order, followed by the row to keep. Being an aggregate, it is
combined map-side before the shuffle, so a hot key (one booking id repeated a
million times) reaches its reducer as one partial row per map task rather
than as the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence


def descending(expr: str) -> str:
    """Sort key for a descending order of a number (negate dates and times first)."""
    return f"-({expr})"


def first_row(order: Sequence[str], row: Sequence[tuple[str, str]] = ()) -> str:
    """``min(...)`` of a struct sorting by ``order`` ascending, NULLs last, carrying ``row``.

    ``order`` holds ascending sort expressions (use :func:`descending` for
    the others); ``row`` holds ``(name, expression)`` pairs. Read the kept
    values back as ``<alias>.row.<name>``, those of ``order`` as ``<alias>.v0``,
    ``<alias>.v1`` and so on.
    """
    keys = []
    for i, expr in enumerate(order):
        # (is_null, value): false sorts before true, so NULLs go last.
        keys.append(f"'n{i}', ({expr}) IS NULL, 'v{i}', {expr}")
    if row:
        keys.append(f"'row', named_struct({', '.join(f"'{name}', {expr}" for name, expr in row)})")
    return f"min(named_struct({', '.join(keys)}))"


def running_total(value: str, order: str) -> str:
    """Cumulative sum in ``order`` with the SQL default RANGE frame (ties share a total).

    The window has no partition, so this is only for small, already
    aggregated inputs (the terms of one year).
    """
    return (
        f"CAST(sum({value}) OVER (ORDER BY {order} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)"
    )
