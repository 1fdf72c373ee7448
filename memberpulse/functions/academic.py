"""Academic-year and programme-term arithmetic, as Spark SQL expressions.

An academic year runs from 1 September to 31 August. Its start year Y is the
calendar year for September to December and the year before otherwise; its
label is ``"Y-(Y+1)"`` and its terms are ``"Y Fall"``, ``"Y+1 Spring"`` and
``"Y+1 Summer"``.

Parameters that fix a run (``as_of``) are Python values turned into SQL
literals, so Catalyst folds them and pushes the resulting bounds into Parquet
scans. Per-row logic is returned as SQL expression text over a column
expression, which the jobs splice into their queries: built-in functions
only, all inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# First month of the academic year (September).
AY_START_MONTH = 9

# Seasons in the order they are tested, with their ordinal offsets.
SEASONS = (("Spring", 1), ("Summer", 2), ("Fall", 3))


def parse_as_of(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """Return ``as_of`` as a naive local datetime (wall-clock, no zone)."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).strip().replace("T", " "))


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ts_lit(value: str | dt.datetime | dt.date) -> str:
    """A zoneless timestamp literal (never shifted by the session time zone)."""
    return f"TIMESTAMP_NTZ '{parse_as_of(value).strftime('%Y-%m-%d %H:%M:%S.%f')}'"


def date_lit(value: str | dt.datetime | dt.date) -> str:
    return f"DATE '{parse_as_of(value).strftime('%Y-%m-%d')}'"


@dataclass(frozen=True)
class AcademicYear:
    """The academic year that contains a given moment."""

    start_year: int

    @classmethod
    def containing(cls, moment: str | dt.datetime | dt.date) -> "AcademicYear":
        m = parse_as_of(moment)
        return cls(m.year if m.month >= AY_START_MONTH else m.year - 1)

    @property
    def label(self) -> str:
        return f"{self.start_year}-{self.start_year + 1}"

    @property
    def terms(self) -> tuple[str, str, str]:
        y = self.start_year
        return (f"{y} Fall", f"{y + 1} Spring", f"{y + 1} Summer")

    @property
    def start(self) -> dt.datetime:
        return dt.datetime(self.start_year, AY_START_MONTH, 1)

    @property
    def end(self) -> dt.datetime:
        """First instant of the next academic year (exclusive bound)."""
        return dt.datetime(self.start_year + 1, AY_START_MONTH, 1)

    def terms_sql(self) -> str:
        """The three terms as a SQL list, for ``IN``."""
        return "(" + ", ".join(sql_string(t) for t in self.terms) + ")"


def academic_year_start(ts: str) -> str:
    """Start year of the academic year holding ``ts`` (NULL stays NULL)."""
    return f"(CASE WHEN month({ts}) >= {AY_START_MONTH} THEN year({ts}) ELSE year({ts}) - 1 END)"


def academic_year_label(ts: str) -> str:
    """``"Y-(Y+1)"`` for the academic year holding ``ts``; NULL for a NULL time."""
    y = academic_year_start(ts)
    return f"concat(CAST({y} AS STRING), '-', CAST({y} + 1 AS STRING))"


def in_academic_year(ts: str, year: AcademicYear) -> str:
    """Half-open range ``[Y-09-01, (Y+1)-09-01)``; a NULL time is never inside."""
    return f"({ts} >= {ts_lit(year.start)} AND {ts} < {ts_lit(year.end)})"


def term_year_text(lab_term: str) -> str:
    """The text of a term before its first space (the whole text if none)."""
    return f"substring_index({lab_term}, ' ', 1)"


def _season_test(lab_term: str, name: str) -> str:
    return f"lower({lab_term}) LIKE '%{name.lower()}%'"


def term_season(lab_term: str) -> str:
    """Season named anywhere in the term, case ignored, tested Spring, Summer, Fall."""
    branches = " ".join(f"WHEN {_season_test(lab_term, n)} THEN '{n}'" for n, _ in SEASONS)
    return f"(CASE {branches} END)"


def term_ordinal(lab_term: str, strict: bool = False) -> str:
    """year * 10 + (Spring 1, Summer 2, Fall 3) as BIGINT; NULL for an unreadable term.

    The first season found wins even when its year is unreadable, so such a
    term is unreadable rather than re-tested against later seasons. With
    ``strict`` an unreadable year raises (ANSI cast) instead of giving NULL.
    """
    cast = "CAST" if strict else "try_cast"
    year = f"CAST({cast}({term_year_text(lab_term)} AS INT) AS BIGINT)"
    branches = " ".join(f"WHEN {_season_test(lab_term, n)} THEN {year} * 10 + {k}" for n, k in SEASONS)
    return f"(CASE {branches} END)"


def ordinal_year(ordinal: str) -> str:
    return f"CAST(floor({ordinal} / 10) AS BIGINT)"


def ordinal_index(ordinal: str) -> str:
    """year * 3 + (Spring 0, Summer 1, Fall 2): consecutive terms differ by one."""
    return f"({ordinal_year(ordinal)} * 3 + {ordinal} % 10 - 1)"


def ordinal_label(ordinal: str) -> str:
    """Canonical ``"<year> <Season>"`` of a term ordinal."""
    season = " ".join(f"WHEN {k} THEN '{n}'" for n, k in SEASONS)
    return f"concat(CAST({ordinal_year(ordinal)} AS STRING), ' ', CASE {ordinal} % 10 {season} END)"


def ordinal_season(ordinal: str) -> str:
    season = " ".join(f"WHEN {k} THEN '{n}'" for n, k in SEASONS)
    return f"(CASE {ordinal} % 10 {season} END)"


def ordinal_academic_year(ordinal: str) -> str:
    """Academic-year label of a term ordinal: Fall opens a year, Spring and Summer close it."""
    start = f"(CASE WHEN {ordinal} % 10 = 3 THEN {ordinal_year(ordinal)} ELSE {ordinal_year(ordinal)} - 1 END)"
    return f"concat(CAST({start} AS STRING), '-', CAST({start} + 1 AS STRING))"
