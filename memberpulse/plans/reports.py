"""Monitoring and analysis reports over the fact table, the feeds and the dimension.

All are grouped aggregations (combined map-side before their shuffle) or
equi-joins; none pairs rows within a group or funnels a group through one
task beyond the rows it outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.functions.academic import academic_year_label
from memberpulse.functions.cleaning import hours_between, month_start, normalize_email
from memberpulse.operators.identity import offers_sql
from memberpulse.operators.query import sql
from memberpulse.operators.similar_names import closest_names, name_key
from memberpulse.plans import activity
from memberpulse.sources.tables import stage
from memberpulse.sources.workspace import fresh_dir, shared_root

# Target accuracy of percentile_approx: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000

# Relative standard error asked of HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01

# Smallest share of all feed emails that makes an email a heavy hitter.
HEAVY_HITTER_SHARE = 0.01

# Label-propagation rounds between checkpoints that cut the lineage.
CHECKPOINT_EVERY = 4


def match_rate_by_source_month(facts: DataFrame) -> DataFrame:
    """Facts, matched facts and their share per (source, month of the event)."""
    return sql(
        facts.sparkSession,
        f"""
        SELECT source_system, month, CAST(n AS BIGINT) AS facts, CAST(matched AS BIGINT) AS matched,
               CAST(matched / n AS DOUBLE) AS match_rate
        FROM (
          SELECT source_system, {month_start('event_at')} AS month, count(1) AS n, count(student_id) AS matched
          FROM {{facts}} GROUP BY 1, 2
        )
        """,
        facts=facts,
    )


def member_activity_summary(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """One activity profile per member, members without facts included."""
    by_source = ", ".join(
        f"sum(CAST(source_system = '{system}' AS BIGINT)) AS {name}"
        for system, name in (
            (activity.SCHEDULER[0], "scheduler_facts"),
            (activity.EXPERT[0], "expert_facts"),
            (activity.REGISTRATION[0], "registration_facts"),
        )
    )
    counts = ", ".join(
        f"CAST(coalesce(p.{c}, 0) AS BIGINT) AS {c}"
        for c in ("facts", "scheduler_facts", "expert_facts", "registration_facts")
    )
    return sql(
        dim.sparkSession,
        f"""
        WITH per_member AS (
          SELECT student_id, count(1) AS facts, {by_source},
                 min(event_at) AS first_event_at, max(event_at) AS last_event_at,
                 count(DISTINCT {month_start('event_at')}) AS active_months
          FROM {{facts}} WHERE student_id IS NOT NULL GROUP BY student_id
        )
        SELECT d.contact_id, {counts}, p.first_event_at, p.last_event_at,
               CAST(coalesce(p.active_months, 0) AS BIGINT) AS active_months
        FROM {{dim}} d LEFT JOIN per_member p ON d.contact_id = p.student_id
        """,
        dim=dim,
        facts=facts,
    )


def member_first_touch(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Each member's earliest fact (ties: smallest event_key) and days from joining to it."""
    return sql(
        dim.sparkSession,
        """
        WITH firsts AS (
          SELECT student_id,
                 min(named_struct('event_at', event_at, 'event_key', event_key,
                                  'source_system', source_system)) AS first
          FROM {facts} WHERE student_id IS NOT NULL AND event_at IS NOT NULL
          GROUP BY student_id
        )
        SELECT d.contact_id, f.first.event_key AS event_key, f.first.source_system AS source_system,
               f.first.event_at AS event_at,
               CAST(datediff(CAST(f.first.event_at AS DATE), d.join_date) AS INT) AS days_after_join
        FROM firsts f JOIN {dim} d ON f.student_id = d.contact_id
        """,
        dim=dim,
        facts=facts,
    )


def event_registration_counts(calendar: DataFrame, attendees: DataFrame, registration_facts: DataFrame) -> DataFrame:
    """Per calendar event: earliest start, registrations, distinct attendees and matched members.

    A registration fact belongs to the event whose id and attendee id make up its source
    key; either id may itself hold the separator.
    """
    counts = ", ".join(
        f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in ("registrations", "attendees", "matched_members")
    )
    return sql(
        calendar.sparkSession,
        f"""
        WITH events AS (SELECT id AS event_id, min(starts_at) AS starts_at FROM {{calendar}} GROUP BY id),
        regs AS (
          SELECT event_id, count(1) AS registrations, count(DISTINCT attendee_id) AS attendees
          FROM {{attendees}} GROUP BY event_id
        ),
        matched AS (
          SELECT event_id, count(DISTINCT student_id) AS matched_members
          FROM {{facts}} JOIN (
            SELECT DISTINCT event_id, concat(event_id, ':', attendee_id) AS source_record_id FROM {{attendees}}
          ) USING (source_record_id)
          WHERE student_id IS NOT NULL GROUP BY event_id
        )
        SELECT e.event_id, e.starts_at, {counts}
        FROM events e LEFT JOIN regs r ON e.event_id = r.event_id
                      LEFT JOIN matched m ON e.event_id = m.event_id
        """,
        calendar=calendar,
        attendees=attendees,
        facts=registration_facts,
    )


def orphan_registrations(attendees: DataFrame, calendar: DataFrame) -> DataFrame:
    """Registrations whose event is missing from the calendar, per event id."""
    return sql(
        attendees.sparkSession,
        """
        SELECT a.event_id, CAST(count(1) AS BIGINT) AS registrations,
               CAST(count(DISTINCT a.attendee_id) AS BIGINT) AS attendees,
               min(a.created_at) AS first_created_at, max(a.created_at) AS last_created_at
        FROM {attendees} a LEFT ANTI JOIN {calendar} c ON a.event_id = c.id
        GROUP BY a.event_id
        """,
        attendees=attendees,
        calendar=calendar,
    )


def unmatched_feed_emails(facts: DataFrame) -> DataFrame:
    """Unmatched facts per (source, normalised email), NULL emails grouped together."""
    return sql(
        facts.sparkSession,
        """
        SELECT source_system, booker_email_norm, CAST(count(1) AS BIGINT) AS facts,
               min(event_at) AS first_event_at, max(event_at) AS last_event_at
        FROM {facts} WHERE student_id IS NULL
        GROUP BY source_system, booker_email_norm
        """,
        facts=facts,
    )


def bookings_after_start(facts: DataFrame) -> DataFrame:
    """Facts recorded after their meeting or event began, per (source, month of the event)."""
    return sql(
        facts.sparkSession,
        f"""
        SELECT source_system, {month_start('event_at')} AS month, CAST(count(1) AS BIGINT) AS late_facts,
               max({hours_between('event_at', 'booked_at')}) AS max_delay_hours,
               CAST(count(student_id) AS BIGINT) AS matched_late_facts
        FROM {{facts}} WHERE booked_at > event_at
        GROUP BY 1, 2
        """,
        facts=facts,
    )


def _lead_times_sql() -> str:
    return f"""
        SELECT source_system, event_at, {hours_between('booked_at', 'event_at')} AS lead_hours
        FROM {{facts}} WHERE booked_at <= event_at
    """


def booking_lead_time_by_source(facts: DataFrame) -> DataFrame:
    """Mean and longest booking lead time per (source, academic year of the event)."""
    return sql(
        facts.sparkSession,
        f"""
        SELECT source_system, {academic_year_label('event_at')} AS academic_year,
               CAST(count(1) AS BIGINT) AS facts, avg(lead_hours) AS mean_lead_hours,
               max(lead_hours) AS max_lead_hours
        FROM ({_lead_times_sql()}) GROUP BY 1, 2
        """,
        facts=facts,
    )


def booking_lead_time_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile lead times per source (values that occur)."""
    return sql(
        facts.sparkSession,
        f"""
        SELECT source_system, CAST(n AS BIGINT) AS facts,
               q[0] AS p50_hours, q[1] AS p90_hours, q[2] AS p99_hours
        FROM (
          SELECT source_system, count(1) AS n,
                 percentile_approx(lead_hours, array(0.5, 0.9, 0.99), {int(accuracy)}) AS q
          FROM ({_lead_times_sql()}) GROUP BY source_system
        )
        """,
        facts=facts,
    )


def feed_emails(bookings: DataFrame, expert_raw: DataFrame, attendees: DataFrame) -> DataFrame:
    """Every normalised, non-NULL email of the three raw feeds, tagged with its source."""
    return sql(
        bookings.sparkSession,
        f"""
        SELECT * FROM (
          SELECT '{activity.SCHEDULER[0]}' AS source_system, {normalize_email('booker_email')} AS email FROM {{bookings}}
          UNION ALL
          SELECT '{activity.EXPERT[0]}', {normalize_email('student_email')} FROM {{expert_raw}}
          UNION ALL
          SELECT '{activity.REGISTRATION[0]}', {normalize_email('email')} FROM {{attendees}}
        ) WHERE email IS NOT NULL
        """,
        bookings=bookings,
        expert_raw=expert_raw,
        attendees=attendees,
    )


def approx_distinct_feed_emails(emails: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct emails per feed."""
    return sql(
        emails.sparkSession,
        f"""
        SELECT source_system, CAST(approx_count_distinct(email, {float(rsd)}) AS DOUBLE) AS approx_emails
        FROM {{emails}} GROUP BY source_system
        """,
        emails=emails,
    )


def approx_top_feed_emails(emails: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Emails holding at least ``share`` of all feed email values, with their counts.

    Counting is an aggregate combined map-side, so even an email holding a
    third of all rows reaches its reducer as one partial count per map task;
    the total is an uncorrelated scalar subquery, not a join.
    """
    return sql(
        emails.sparkSession,
        f"""
        SELECT email, CAST(n AS DOUBLE) AS approx_count FROM (
          SELECT email, count(1) AS n FROM {{emails}} GROUP BY email
        ) WHERE n >= {float(share)} * (SELECT count(1) FROM {{emails}})
        """,
        emails=emails,
    )


def duplicate_member_clusters(dim: DataFrame) -> DataFrame:
    """Members linked, directly or through others, by a shared non-blank email.

    Connected components by label propagation on the member-email graph:
    every member starts labelled with its own ``contact_id``; each round an
    email takes the smallest label of its holders and a member the smallest
    label of its emails. Rounds repeat until no label changes, about the
    diameter of the largest cluster. Each round is two grouped aggregates;
    the lineage is cut with a checkpoint to the shared checkpoint folder
    every few rounds.
    """
    spark = dim.sparkSession
    shared_root(spark)
    edges = sql(
        spark,
        f"""
        WITH e AS (SELECT DISTINCT contact_id, email FROM ({offers_sql()}) WHERE email <> '')
        SELECT contact_id, email FROM e
        WHERE email IN (SELECT email FROM e GROUP BY email HAVING count(1) >= 2)
        """,
        dim=dim,
    ).checkpoint()
    labels = sql(spark, "SELECT DISTINCT contact_id, contact_id AS label FROM {edges}", edges=edges)
    rounds = 0
    while True:
        new_labels = sql(
            spark,
            """
            WITH email_label AS (
              SELECT e.email, min(l.label) AS label FROM {edges} e JOIN {labels} l ON e.contact_id = l.contact_id
              GROUP BY e.email
            )
            SELECT e.contact_id, min(m.label) AS label
            FROM {edges} e JOIN email_label m ON e.email = m.email
            GROUP BY e.contact_id
            """,
            edges=edges,
            labels=labels,
        )
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            new_labels = new_labels.checkpoint()
        changed = sql(
            spark,
            """
            SELECT 1 FROM {new} n JOIN {old} o ON n.contact_id = o.contact_id
            WHERE n.label <> o.label LIMIT 1
            """,
            new=new_labels,
            old=labels,
        ).count()
        labels = new_labels
        if changed == 0:
            break
    return sql(
        spark,
        """
        WITH sizes AS (SELECT label, count(1) AS n FROM {labels} GROUP BY label)
        SELECT l.contact_id, l.label AS cluster_id, CAST(s.n AS BIGINT) AS cluster_size
        FROM {labels} l JOIN sizes s ON l.label = s.label
        """,
        labels=labels,
    )


def stale_member_links(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Facts whose member link differs between two builds (NULL compared as a value)."""
    return sql(
        old_facts.sparkSession,
        """
        SELECT coalesce(o.event_key, n.event_key) AS event_key,
               o.student_id AS old_student_id, n.student_id AS new_student_id
        FROM {old} o FULL OUTER JOIN {new} n ON o.event_key = n.event_key
        WHERE NOT (o.student_id <=> n.student_id)
        """,
        old=old_facts,
        new=new_facts,
    )


def name_based_member_matching(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Unmatched facts linked to the one member whose name is closest to the booker's.

    Names are compared ignoring case, extra spaces and word order, and may differ by a typing
    error or two. A name held by several members, or as close to another one, links nobody.
    ``similarity`` is the share of the longer name's letters that need no edit. Distinct names
    are compared first; the facts then join on the booker's name.
    """
    spark = dim.sparkSession
    unmatched = sql(
        spark,
        f"""
        SELECT event_key, source_system, booker_name, booker_email_norm, event_at, {name_key('booker_name')} AS name
        FROM {{facts}} WHERE student_id IS NULL
        """,
        facts=facts,
    )
    # Read twice below: stored, the facts are built once.
    unmatched = spark.read.parquet(stage(unmatched, fresh_dir(spark, "names"), "unmatched"))
    members = sql(
        spark,
        f"""
        SELECT name, min(contact_id) AS contact_id, count(DISTINCT contact_id) AS holders
        FROM (SELECT contact_id, {name_key('full_name')} AS name FROM {{dim}}) WHERE name IS NOT NULL GROUP BY name
        """,
        dim=dim,
    )
    links = """
        SELECT c.name, m.contact_id, 1 - edits / greatest(char_length(c.name), char_length(closest)) AS similarity
        FROM {closest} c JOIN {members} m ON c.closest = m.name WHERE ties = 1 AND holders = 1
    """
    return sql(
        spark,
        f"""
        SELECT u.event_key, u.source_system, u.booker_name, u.booker_email_norm, u.event_at,
               l.contact_id AS matched_contact_id, CAST(l.similarity AS DOUBLE) AS similarity
        FROM {{unmatched}} u JOIN ({links}) l ON u.name = l.name
        """,
        unmatched=unmatched,
        members=members,
        closest=closest_names(unmatched, members),
    )
