"""Text, email, name and time cleaning, as Spark SQL expressions.

Each function takes SQL expression text and returns SQL expression text, so
jobs build a whole query in one piece. Everything is a built-in function and
compiles into whole-stage codegen; none of it is a Python UDF.
"""

from __future__ import annotations

# How the booking export writes the date/time separator on some rows.
QUOTED_T = '"T"'


def empty_to_null(text: str) -> str:
    """``''`` becomes NULL; nothing is trimmed, so ``' '`` survives."""
    return f"nullif({text}, '')"


def normalize_email(text: str) -> str:
    """Trim spaces (not tabs) from both ends and lower-case; NULL stays NULL."""
    return f"lower(trim({text}))"


def member_email(text: str) -> str:
    """A member's stored email: ``''`` becomes NULL first, then it is normalised.

    The order matters: a spaces-only address becomes ``''`` rather than NULL.
    """
    return normalize_email(empty_to_null(text))


def full_name(first: str, last: str) -> str:
    """``trim(first + ' ' + last)`` with NULL parts read as ``''``; never NULL."""
    return f"trim(concat(coalesce({first}, ''), ' ', coalesce({last}, '')))"


def lenient_int(text: str) -> str:
    """Integer value of text; NULL for NULL, ``''`` or anything not an integer (``2026.0``)."""
    return f"try_cast({text} AS INT)"


def iso_text_timestamp(text: str) -> str:
    """Local timestamp from export ISO text, reading ``"T"`` as ``T``; NULL if unreadable."""
    return f"try_cast(replace({text}, '{QUOTED_T}', 'T') AS TIMESTAMP_NTZ)"


def duration_minutes(start: str, end: str) -> str:
    """Whole minutes from ``start`` to ``end``, rounded half away from zero.

    Exact decimal arithmetic on the microsecond difference: a plain cast or
    ``timestampdiff(MINUTE)`` would truncate 29.5 minutes to 29. Negative
    lengths are kept; a NULL end point gives NULL.
    """
    micros = f"CAST(timestampdiff(MICROSECOND, {start}, {end}) AS DECIMAL(20,0))"
    return f"CAST(round({micros} / 60000000BD, 0) AS INT)"


def month_start(ts: str) -> str:
    """Midnight of the first day of the month, as a zoneless timestamp."""
    return f"CAST(trunc(CAST({ts} AS DATE), 'MM') AS TIMESTAMP_NTZ)"


def week_start(ts: str) -> str:
    """The Monday on or before the date of ``ts``."""
    day = f"CAST({ts} AS DATE)"
    return f"date_sub({day}, (dayofweek({day}) + 5) % 7)"


def hours_between(earlier: str, later: str) -> str:
    """``later - earlier`` in hours, as a fraction."""
    return f"(CAST(timestampdiff(MICROSECOND, {earlier}, {later}) AS DOUBLE) / 3600000000D)"


def plus_days(ts: str, days: int) -> str:
    """``ts + days`` as a zoneless timestamp (a date is read as its midnight)."""
    return f"(CAST({ts} AS TIMESTAMP_NTZ) + INTERVAL '{int(days)}' DAY)"
