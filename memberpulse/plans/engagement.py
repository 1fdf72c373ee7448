"""Activity over time: by venture team, by cohort since joining, and over any span of months.

Facts are first combined per member and day or month, before they meet anything else. A
member with very many facts then has a bounded number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.functions.academic import academic_year_label, term_ordinal, ts_lit
from memberpulse.functions.cleaning import month_start
from memberpulse.operators.query import sql
from memberpulse.plans.activity import EXPERT
from memberpulse.plans.members import in_population

# Size of an activity sketch, as a power of two; 14 keeps the standard error under 1 %.
SKETCH_SIZE = 14

# Name of the sum of all sources in span counts.
ALL_SOURCES = "all"


def venture_engagement(member_terms: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Facts, expert bookings and active members per team account and academic year.

    A fact counts for the team its member was in on that day: of the member's rows with a
    readable term and a team date not after it, the one with the latest date, then the latest
    term, then the smallest account. Facts before a member's first team have a NULL account.
    """
    return sql(
        facts.sparkSession,
        f"""
        WITH days AS (
          SELECT student_id, CAST(event_at AS DATE) AS day, count(*) AS facts,
                 count_if(source_system = '{EXPERT[0]}') AS expert_facts, max(event_at) AS last_event_at
          FROM {{facts}} WHERE student_id IS NOT NULL AND event_at <= {ts_lit(as_of)}
          GROUP BY student_id, CAST(event_at AS DATE)
        ),
        teams AS (
          SELECT contact_id, team_member_created AS day,
                 min(struct(-ordinal AS later, account_id IS NULL AS unknown, account_id)) AS team
          FROM (SELECT *, {term_ordinal('lab_term')} AS ordinal FROM {{member_terms}})
          WHERE contact_id IS NOT NULL AND ordinal IS NOT NULL AND team_member_created IS NOT NULL
          GROUP BY contact_id, team_member_created
        ),
        credited AS (
          SELECT *, last_value(team, true) OVER (PARTITION BY student_id ORDER BY day, facts NULLS FIRST) AS current
          FROM (
            SELECT student_id, day, NULL AS team, facts, expert_facts, last_event_at FROM days
            UNION ALL SELECT contact_id, day, team, NULL, NULL, NULL FROM teams
          )
        )
        SELECT account_id, academic_year, sum(facts) AS facts, sum(expert_facts) AS expert_facts,
               count(*) AS active_members, max(last_event_at) AS last_event_at
        FROM (
          SELECT current.account_id AS account_id, {academic_year_label('day')} AS academic_year, student_id,
                 sum(facts) AS facts, sum(expert_facts) AS expert_facts, max(last_event_at) AS last_event_at
          FROM credited WHERE facts IS NOT NULL GROUP BY 1, 2, 3
        ) GROUP BY account_id, academic_year
        """,
        member_terms=member_terms,
        facts=facts,
    )


def activity_retention_by_cohort(dim: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Share of each join month's population members with activity in every month since.

    Only months that are over at ``as_of`` count, and only activity since the member joined.
    """
    return sql(
        dim.sparkSession,
        f"""
        WITH cohorts AS (
          SELECT contact_id, join_date, {month_start('join_date')} AS cohort_month
          FROM {{dim}} WHERE {in_population('school_1')} AND join_date IS NOT NULL
        ),
        active AS (
          SELECT cohort_month, month, count(*) AS active_members
          FROM cohorts JOIN (
            SELECT student_id, {month_start('event_at')} AS month, max(event_at) AS latest
            FROM {{facts}} WHERE student_id IS NOT NULL GROUP BY 1, 2
          ) ON contact_id = student_id AND latest >= join_date
          GROUP BY cohort_month, month
        ),
        months AS (
          SELECT cohort_month, members, posexplode(sequence(cohort_month, last_month, INTERVAL 1 MONTH))
            AS (months_after, month)
          FROM (
            SELECT cohort_month, count(*) AS members,
                   {month_start(ts_lit(as_of))} - INTERVAL 1 MONTH AS last_month
            FROM cohorts GROUP BY cohort_month
          ) WHERE cohort_month <= last_month
        )
        SELECT cohort_month, months_after, members, coalesce(active_members, 0L) AS active_members,
               CAST(coalesce(active_members, 0L) / members AS DOUBLE) AS retention_rate
        FROM months LEFT JOIN active USING (cohort_month, month)
        """,
        dim=dim,
        facts=facts,
    )


def activity_sketches(dim: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """(month, source_system, members): a mergeable sketch of the population members active in each."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT month, source_system, hll_sketch_agg(student_id, {SKETCH_SIZE}) AS members
        FROM (
          SELECT DISTINCT {month_start('event_at')} AS month, source_system, student_id
          FROM {{facts}} WHERE event_at <= {ts_lit(as_of)}
        ) LEFT SEMI JOIN (SELECT contact_id FROM {{dim}} WHERE {in_population('school_1')}) ON student_id = contact_id
        GROUP BY month, source_system
        """,
        dim=dim,
        facts=facts,
    )


def active_members_any_span(sketches: DataFrame) -> DataFrame:
    """Approximate active members from every month to every later one, per source and overall.

    Answered from stored :func:`activity_sketches` alone, by one merge for each span.
    """
    return sql(
        sketches.sparkSession,
        f"""
        WITH sources AS (
          SELECT month, source_system, members FROM {{s}}
          UNION ALL SELECT month, '{ALL_SOURCES}', hll_union_agg(members) FROM {{s}} GROUP BY month
        ),
        months AS (SELECT month, explode(known) AS source_system FROM (
          SELECT DISTINCT month FROM {{s}}
        ) CROSS JOIN (SELECT collect_set(source_system) AS known FROM sources)),
        filled AS (SELECT * FROM months LEFT JOIN sources USING (month, source_system)),
        spans AS (
          SELECT f.month AS first_month, l.month AS last_month, source_system, l.members
          FROM months f JOIN filled l USING (source_system) WHERE f.month <= l.month
        )
        SELECT first_month, last_month, source_system,
               CAST(coalesce(hll_sketch_estimate(merged), 0L) AS DOUBLE) AS approx_active_members
        FROM (
          SELECT first_month, last_month, source_system,
                 hll_union_agg(members) OVER (PARTITION BY source_system, first_month ORDER BY last_month) AS merged
          FROM spans
        )
        """,
        s=sketches,
    )
