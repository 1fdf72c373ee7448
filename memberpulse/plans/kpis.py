"""The membership, activity and activation KPIs.

All KPIs count members of the population (``school_1`` starting with the
home university's prefix, case ignored). Membership KPIs read only the
dimension. Activity KPIs first combine the facts of each member, per month,
day or whatever they count, and only then look who is in the population: a
member with very many facts has few rows left by then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberpulse.functions.academic import (
    AcademicYear,
    academic_year_label,
    date_lit,
    parse_as_of,
    ts_lit,
)
from memberpulse.functions.cleaning import month_start, plus_days, week_start
from memberpulse.operators.query import sql
from memberpulse.operators.ranking import running_total
from memberpulse.plans.members import current_member_filter, in_population

# Days after joining within which an activity counts as activation.
ACTIVATION_DAYS = 30

# Length of the trailing activity window, in days.
TRAILING_DAYS = 30

# First instant counted by the monthly and weekly active-member series.
DEFAULT_ACTIVITY_START = "2025-09-01 00:00:00"

# Default first day of the daily trailing series.
DEFAULT_SERIES_START = "2025-09-01"


def rate(numerator: str, denominator: str) -> str:
    """Exact ratio of counts rounded half up to 3 decimals."""
    return (
        f"CAST(round(CAST({numerator} AS DECIMAL(20,0)) / CAST({denominator} AS DECIMAL(20,0)), 3) "
        "AS DECIMAL(4,3))"
    )


def _members_sql(year: AcademicYear) -> str:
    return f"SELECT * FROM {{dim}} WHERE {current_member_filter(year)}"


def total_members(dim: DataFrame, as_of) -> DataFrame:
    """Current members of the academic year of ``as_of``; one row, 0 when none."""
    year = AcademicYear.containing(as_of)
    return sql(
        dim.sparkSession,
        f"SELECT CAST(count(1) AS BIGINT) AS total_ay_members FROM ({_members_sql(year)})",
        dim=dim,
    )


def _by_term_sql(year: AcademicYear) -> str:
    return f"""
        SELECT last_term, CAST(count(1) AS BIGINT) AS members
        FROM ({_members_sql(year)}) GROUP BY last_term
    """


def members_by_term(dim: DataFrame, as_of) -> DataFrame:
    year = AcademicYear.containing(as_of)
    return sql(dim.sparkSession, f"{_by_term_sql(year)} ORDER BY last_term", dim=dim)


def new_members(dim: DataFrame, as_of) -> DataFrame:
    """Current members whose first term is also one of the year's terms."""
    year = AcademicYear.containing(as_of)
    return sql(
        dim.sparkSession,
        f"""
        SELECT CAST(count(1) AS BIGINT) AS new_members_this_ay
        FROM ({_members_sql(year)}) WHERE first_term IN {year.terms_sql()}
        """,
        dim=dim,
    )


def cumulative_members(dim: DataFrame, as_of) -> DataFrame:
    """Members by latest term with a running total in term order (as text)."""
    year = AcademicYear.containing(as_of)
    return sql(
        dim.sparkSession,
        f"""
        SELECT last_term, members, {running_total('members', 'last_term')} AS cumulative_members
        FROM ({_by_term_sql(year)}) ORDER BY last_term
        """,
        dim=dim,
    )


def population_activity_sql(columns: str, where: str = "true", value: str = "") -> str:
    """Distinct (student_id, ``columns``) of the facts (``{facts}``) matching ``where``, population members only.

    ``value`` adds aggregates over the facts of each. The population is never broadcast: the
    size of the members' files says little of how many members they hold.
    """
    columns = f"student_id, {columns}" if columns else "student_id"
    return f"""
        SELECT /*+ MERGE(p) */ f.* FROM (
          SELECT {columns} {value} FROM {{facts}} WHERE student_id IS NOT NULL AND ({where}) GROUP BY ALL
        ) f LEFT SEMI JOIN (SELECT contact_id FROM {{dim}} WHERE {in_population('school_1')}) p
          ON f.student_id = p.contact_id
    """


def _window(start, end) -> str:
    return f"event_at BETWEEN {ts_lit(start)} AND {ts_lit(end)}"


def monthly_active_members(facts: DataFrame, dim: DataFrame, as_of, start=DEFAULT_ACTIVITY_START) -> DataFrame:
    """Distinct population members with a fact per calendar month, ``start <= event_at <= as_of``."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT month, count(*) AS active_members
        FROM ({population_activity_sql(f"{month_start('event_at')} AS month", _window(start, as_of))})
        GROUP BY month ORDER BY month
        """,
        facts=facts,
        dim=dim,
    )


def approx_monthly_active_members(
    facts: DataFrame, dim: DataFrame, as_of, start=DEFAULT_ACTIVITY_START, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of monthly active members (relative standard error ``rsd``)."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT month, CAST(approx_count_distinct(student_id, {float(rsd)}) AS DOUBLE) AS approx_active_members
        FROM ({population_activity_sql(f"{month_start('event_at')} AS month", _window(start, as_of))})
        GROUP BY month ORDER BY month
        """,
        facts=facts,
        dim=dim,
    )


def monthly_active_members_by_source(
    facts: DataFrame, dim: DataFrame, as_of, start=DEFAULT_ACTIVITY_START
) -> DataFrame:
    """Monthly active population members per source; a member can count for several sources."""
    columns = f"{month_start('event_at')} AS month, source_system"
    return sql(
        dim.sparkSession,
        f"""
        SELECT month, source_system, count(*) AS active_members
        FROM ({population_activity_sql(columns, _window(start, as_of))})
        GROUP BY month, source_system
        """,
        facts=facts,
        dim=dim,
    )


def weekly_active_members(facts: DataFrame, dim: DataFrame, as_of, start=DEFAULT_ACTIVITY_START) -> DataFrame:
    """Distinct population members per Monday-to-Sunday week, ``start <= event_at <= as_of``."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT week_start, count(*) AS active_members
        FROM ({population_activity_sql(f"{week_start('event_at')} AS week_start", _window(start, as_of))})
        GROUP BY week_start
        """,
        facts=facts,
        dim=dim,
    )


def trailing_active_members(facts: DataFrame, dim: DataFrame, as_of, days: int = TRAILING_DAYS) -> DataFrame:
    """Distinct population members with a fact in ``[as_of - days, as_of]``; one row."""
    moment = parse_as_of(as_of)
    return sql(
        dim.sparkSession,
        f"""
        SELECT count(*) AS active_30d_members
        FROM ({population_activity_sql("", _window(moment - dt.timedelta(days=days), moment))})
        """,
        facts=facts,
        dim=dim,
    )


def _active_around_sql(days: int, shift: int, condition: str = "event_at IS NOT NULL") -> str:
    """SQL for (day, active_members) of every day that some member's activity reaches.

    An active day reaches ``days`` days, the first of them ``shift`` days later. A member's
    days that touch or overlap are one stretch, which counts where it begins and ends only.
    So rows don't grow with ``days``, and adding up changes day by day gives the members of
    each. The sums run over one row per day, whatever the number of members.
    """
    return f"""
        SELECT explode(sequence(day, date_sub(next_day, 1))) AS day, active_members FROM (
          SELECT day, sum(change) OVER (ORDER BY day) AS active_members, lead(day) OVER (ORDER BY day) AS next_day
          FROM (
            SELECT day, sum(change) AS change FROM (
              SELECT inline(array(
                struct(IF(coalesce(date_add(before, {days}) >= day, false), NULL, day) AS day, 1L AS change),
                struct(IF(coalesce(after <= date_add(day, {days}), false), NULL, date_add(day, {days})) AS day, -1L AS change)
              )) FROM (
                SELECT date_add(day, {shift}) AS day,
                       date_add(lag(day) OVER own, {shift}) AS before, date_add(lead(day) OVER own, {shift}) AS after
                FROM ({population_activity_sql("CAST(event_at AS DATE) AS day", condition)})
                WINDOW own AS (PARTITION BY student_id ORDER BY day)
              )
            ) WHERE day IS NOT NULL GROUP BY day
          )
        ) WHERE active_members > 0
    """


def daily_trailing_active_members(
    spark: SparkSession,
    facts: DataFrame,
    dim: DataFrame,
    as_of,
    start_date=DEFAULT_SERIES_START,
    days: int = TRAILING_DAYS,
) -> DataFrame:
    """For each day d from ``start_date`` to the date of ``as_of``: members active in the ``days`` days ending with d.

    Days without activity come from a generated calendar.
    """
    first = parse_as_of(start_date)
    last = parse_as_of(as_of)
    reached = _window(
        dt.datetime(first.year, first.month, first.day) - dt.timedelta(days=int(days) - 1),
        dt.datetime(last.year, last.month, last.day, 23, 59, 59, 999999),
    )
    return sql(
        spark,
        f"""
        SELECT c.activity_day, CAST(coalesce(n.active_members, 0) AS BIGINT) AS active_members
        FROM (SELECT explode(sequence({date_lit(first)}, {date_lit(last)})) AS activity_day) c
        LEFT JOIN ({_active_around_sql(int(days), 0, reached)}) n ON c.activity_day = n.day
        """,
        facts=facts,
        dim=dim,
    )


def _activation_sql(as_of, days: int, current_only: bool) -> str:
    moment = parse_as_of(as_of)
    year = AcademicYear.containing(moment)
    who = current_member_filter(year) if current_only else in_population("school_1")
    matured = date_lit(moment.date() - dt.timedelta(days=days))
    return f"""
        WITH members AS (
          SELECT contact_id, join_date FROM {{dim}}
          WHERE {who} AND join_date IS NOT NULL AND join_date <= {matured}
        ),
        active_days AS (
          -- A window begins and ends at midnight, both included, so that moment stands apart.
          SELECT student_id, CAST(event_at AS DATE) AS day,
                 event_at = CAST(CAST(event_at AS DATE) AS TIMESTAMP_NTZ) AS at_midnight,
                 count(event_key) AS events, min(event_at) AS first_event_at, max(event_at) AS last_event_at
          FROM {{facts}} WHERE student_id IS NOT NULL AND event_at IS NOT NULL GROUP BY 1, 2, 3
        ),
        per_member AS (
          SELECT /*+ MERGE(m) */ f.student_id, sum(f.events) AS window_events,
                 min(f.first_event_at) AS first_event_at, max(f.last_event_at) AS last_event_at
          FROM active_days f JOIN members m ON f.student_id = m.contact_id
          WHERE f.first_event_at >= CAST(m.join_date AS TIMESTAMP_NTZ)
            AND f.last_event_at <= {plus_days('m.join_date', days)}
          GROUP BY f.student_id
        )
        SELECT m.contact_id, m.join_date, {month_start('m.join_date')} AS cohort_month,
               CAST(coalesce(p.window_events, 0) AS BIGINT) AS window_events,
               p.first_event_at, p.last_event_at,
               coalesce(p.window_events, 0) > 0 AS activated
        FROM members m LEFT JOIN per_member p ON m.contact_id = p.student_id
    """


def member_activation(
    dim: DataFrame, facts: DataFrame, as_of, days: int = ACTIVATION_DAYS, current_only: bool = True
) -> DataFrame:
    """Whether each matured member was active within ``days`` days of joining.

    Matured means ``join_date <= date(as_of) - days``; the window is
    ``[join_date 00:00, join_date + days 00:00]``, both ends included.
    ``current_only`` restricts to current members of the year of ``as_of``.
    """
    return sql(
        dim.sparkSession,
        f"""
        SELECT contact_id, join_date, cohort_month, window_events, first_event_at, activated
        FROM ({_activation_sql(as_of, days, current_only)})
        """,
        dim=dim,
        facts=facts,
    )


def activation_by_cohort(
    dim: DataFrame, facts: DataFrame, as_of, days: int = ACTIVATION_DAYS, current_only: bool = True
) -> DataFrame:
    """Activation by join month: members, activated members, first and last qualifying fact, rate."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT cohort_month, CAST(count(1) AS BIGINT) AS new_members,
               CAST(sum(CAST(activated AS BIGINT)) AS BIGINT) AS activated,
               min(first_event_at) AS min_event_at, max(last_event_at) AS max_event_at,
               {rate('sum(CAST(activated AS BIGINT))', 'count(1)')} AS activation_rate
        FROM ({_activation_sql(as_of, days, current_only)})
        GROUP BY cohort_month ORDER BY cohort_month
        """,
        dim=dim,
        facts=facts,
    )


def yearly_active_members(facts: DataFrame, dim: DataFrame, as_of) -> DataFrame:
    """Facts, matched facts and active population members per academic year of the event."""
    return sql(
        dim.sparkSession,
        f"""
        WITH population AS (SELECT contact_id FROM {{dim}} WHERE {in_population('school_1')})
        SELECT {academic_year_label('f.event_at')} AS academic_year,
               CAST(count(1) AS BIGINT) AS facts,
               CAST(count(f.student_id) AS BIGINT) AS matched_facts,
               CAST(count(DISTINCT p.contact_id) AS BIGINT) AS active_members
        FROM {{facts}} f LEFT JOIN population p ON f.student_id = p.contact_id
        WHERE f.event_at IS NOT NULL AND f.event_at <= {ts_lit(as_of)}
        GROUP BY 1
        """,
        facts=facts,
        dim=dim,
    )


def most_active_members(facts: DataFrame, dim: DataFrame, as_of, top: int = 20) -> DataFrame:
    """The ``top`` population members with most facts since the academic year began.

    The ordering is a top-k: each task keeps its best ``top`` rows before a
    single merge, so no task sorts the whole input.
    """
    year = AcademicYear.containing(as_of)
    return sql(
        dim.sparkSession,
        f"""
        WITH leaders AS (
          SELECT student_id, facts
          FROM ({population_activity_sql("", _window(year.start, as_of), ", count(*) AS facts")})
          ORDER BY facts DESC, student_id ASC
          LIMIT {int(top)}
        )
        SELECT /*+ BROADCAST(l) */ CAST(row_number() OVER (ORDER BY l.facts DESC, l.student_id ASC) AS INT) AS place,
               l.student_id AS contact_id, d.full_name, l.facts
        FROM leaders l JOIN {{dim}} d ON l.student_id = d.contact_id
        """,
        facts=facts,
        dim=dim,
    )


def sliding_active_members(facts: DataFrame, dim: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """For every day d, population members with a fact in ``[d 00:00, d + days 00:00)``.

    Only windows holding at least one such fact appear.
    """
    return sql(
        dim.sparkSession,
        f"SELECT day AS window_start, active_members FROM ({_active_around_sql(int(days), 1 - int(days))})",
        facts=facts,
        dim=dim,
    )
