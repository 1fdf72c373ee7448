"""The unified member activity fact table.

Three feeds -- scheduler bookings, expert bookings and event registrations --
are conformed to one candidate schema, unioned, matched to members once and
reduced to one fact per source key:

    conform (narrow) -> UNION ALL -> email equi-join (shuffle on email) ->
    best row per source key (aggregate, combined map-side; shuffle on the key)

Deduplication happens after matching, so among the repeats of one source key
the best-matched row wins. A key's fact is the minimum under (match rank,
student_id, event_at, booked_at, booker_email_norm, booker_name), NULLs last.
Those columns and the key give every output column, so the choice never depends
on input order or partitioning, and nothing else is moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from memberpulse.functions.cleaning import normalize_email
from memberpulse.operators.identity import NO_MATCH_RANK, owners_sql
from memberpulse.operators.query import sql
from memberpulse.operators.ranking import first_row
from memberpulse.schemas import MEMBER_EVENTS

FACT_COLUMNS = tuple(f.name for f in MEMBER_EVENTS.fields)

# Feed tags: source_system, event_type.
SCHEDULER = ("oncehub", "booking")
EXPERT = ("airtable", "expert_booking")
REGISTRATION = ("eventbrite", "event_registration")

# What counting members' activity takes of the facts.
ACTIVITY_COLUMNS = ("event_key", "source_system", "student_id", "event_at")

# Order that picks a source key's fact among its candidates.
CANDIDATE_ORDER = ("match_rank", "student_id", "event_at", "booked_at", "booker_email_norm", "booker_name")


def _conformed_sql(source: tuple[str, str], table: str, key_a: str, key_b: str,
                   name: str, email: str, booked: str, at: str, joins: str = "") -> str:
    return f"""
        SELECT '{source[0]}' AS source_system, {key_a} AS key_a, CAST({key_b} AS STRING) AS key_b,
               {name} AS booker_name,
               {normalize_email(email)} AS booker_email_norm,
               {booked} AS booked_at, {at} AS event_at
        FROM {table} {joins}
    """


def scheduler_candidates_sql() -> str:
    """Scheduler bookings as fact candidates, keyed by booking ``id``."""
    return _conformed_sql(SCHEDULER, "{bookings}", "id", "NULL", "booker", "booker_email",
                          "created_at", "starting_at")


def expert_candidates_sql() -> str:
    """Stored expert bookings (all academic years) as fact candidates, keyed by ``unique_id``."""
    return _conformed_sql(EXPERT, "{expert_bookings}", "unique_id", "NULL", "booker", "booker_email",
                          "created_at", "starting_at")


def registration_candidates_sql() -> str:
    """Registrations paired with every calendar listing of their event.

    An inner equi-join on the event id: registrations of unknown events drop
    out. The calendar has one row per event, a few per rescheduled event.
    """
    return _conformed_sql(
        REGISTRATION, "{attendees} a", "a.event_id", "a.attendee_id", "concat(a.first, ' ', a.last)", "a.email",
        "a.created_at", "c.starts_at", joins="JOIN {calendar} c ON a.event_id = c.id",
    )


def best_matched_sql(
    candidates: str, owners: str, columns: Sequence[str] = FACT_COLUMNS, unmatched_only: bool = False
) -> str:
    """SQL for one fact per source key: the best of its ``candidates`` once matched to ``owners``.

    Only the fact ``columns`` named are built. Candidates are then compared up to the last of
    these: what follows in the order can't change them, so it isn't moved either.

    ``unmatched_only`` keeps the facts without a member. One matched candidate rules a key out,
    so matched candidates are then moved without their names, emails and times.

    Owners are never broadcast: the size of the members' files says little of how many emails
    they hold. Spark splits the shuffled join where many candidates carry one email.
    """
    record_id = f"IF(source_system = '{REGISTRATION[0]}', concat(key_a, ':', key_b), key_a)"
    event_type = " ".join(f"WHEN '{system}' THEN '{kind}'" for system, kind in (SCHEDULER, EXPERT, REGISTRATION))
    keys = {
        "event_key": f"concat(source_system, '_', {record_id})",
        "source_system": "source_system",
        "source_record_id": record_id,
        "event_type": f"CASE source_system {event_type} END",
    }
    order = CANDIDATE_ORDER[: max([i for i, c in enumerate(CANDIDATE_ORDER) if c in columns], default=0) + 1]
    picks = {c: f"best.v{i}" for i, c in enumerate(order)} | keys
    cols = ", ".join(f"{picks[c]} AS {c}" for c in columns)
    carried = ", ".join(
        f"IF(o.owner_id IS NULL, c.{c}, NULL) AS {c}" if unmatched_only else f"c.{c}" for c in CANDIDATE_ORDER[2:]
    )
    kept = f"WHERE best.v0 = {NO_MATCH_RANK}" if unmatched_only else ""
    return f"""
        SELECT {cols} FROM (
          SELECT source_system, key_a, key_b, {first_row(order)} AS best
          FROM (
            SELECT /*+ MERGE(o) */ c.source_system, c.key_a, c.key_b, {carried},
                   o.owner_id AS student_id, coalesce(o.owner_rank, {NO_MATCH_RANK}) AS match_rank
            FROM ({candidates}) c LEFT JOIN ({owners}) o ON c.booker_email_norm = o.email
          ) GROUP BY source_system, key_a, key_b
        ) {kept}
    """


def _facts_sql(
    candidates: str, match_blank: bool = True, columns: Sequence[str] = FACT_COLUMNS, unmatched_only: bool = False
) -> str:
    return best_matched_sql(candidates, owners_sql(match_blank=match_blank), columns, unmatched_only)


def scheduler_events(bookings: DataFrame, dim: DataFrame) -> DataFrame:
    """One matched fact per scheduler booking id."""
    return sql(dim.sparkSession, _facts_sql(scheduler_candidates_sql()), bookings=bookings, dim=dim)


def expert_events(expert_bookings: DataFrame, dim: DataFrame) -> DataFrame:
    """One matched fact per expert booking ``unique_id``, over every stored academic year."""
    return sql(dim.sparkSession, _facts_sql(expert_candidates_sql()), expert_bookings=expert_bookings, dim=dim)


def registration_events(attendees: DataFrame, calendar: DataFrame, dim: DataFrame) -> DataFrame:
    """One matched fact per (event, attendee) of a calendar event, timed by the event's start."""
    return sql(
        dim.sparkSession, _facts_sql(registration_candidates_sql()),
        attendees=attendees, calendar=calendar, dim=dim,
    )


def build_member_events(
    bookings: DataFrame,
    expert_bookings: DataFrame,
    attendees: DataFrame,
    calendar: DataFrame,
    dim: DataFrame,
    match_blank: bool = True,
    columns: Sequence[str] = FACT_COLUMNS,
    unmatched_only: bool = False,
) -> DataFrame:
    """The unified fact table: all feeds, UNION ALL, one email join and one key reduction.

    Name the ``columns`` a job needs to move no others, and ask for ``unmatched_only`` where
    it reads only facts without a member.
    """
    candidates = "\nUNION ALL\n".join(
        [scheduler_candidates_sql(), expert_candidates_sql(), registration_candidates_sql()]
    )
    return sql(
        dim.sparkSession,
        _facts_sql(candidates, match_blank, columns, unmatched_only),
        bookings=bookings,
        expert_bookings=expert_bookings,
        attendees=attendees,
        calendar=calendar,
        dim=dim,
    )


def feed_key_violations(bookings: DataFrame, expert_raw: DataFrame, attendees: DataFrame) -> DataFrame:
    """Source keys that repeat or are missing in the raw feeds.

    One row per (source_system, key) held by more than one row, and one row
    per source for all its NULL keys. ``versions`` counts distinct whole rows
    among them (NULLs equal), so a pure repeat shows as one version.
    """

    def per_key(table: str, system: str, key: str, columns) -> str:
        whole = ", ".join(f"`{c}`" for c in columns)
        return f"""
            SELECT '{system}' AS source_system, {key} AS source_record_id,
                   count(1) AS row_count, count(DISTINCT struct({whole})) AS versions
            FROM {table} GROUP BY {key}
        """

    parts = [
        per_key("{bookings}", SCHEDULER[0], "id", bookings.columns),
        per_key("{expert_raw}", EXPERT[0], "unique_id", expert_raw.columns),
        per_key("{attendees}", REGISTRATION[0], "concat(event_id, ':', attendee_id)", attendees.columns),
    ]
    union = "\nUNION ALL\n".join(parts)
    return sql(
        bookings.sparkSession,
        f"""
        SELECT source_system, source_record_id, CAST(row_count AS BIGINT) AS row_count,
               CAST(versions AS BIGINT) AS versions
        FROM ({union})
        WHERE source_record_id IS NULL OR row_count > 1
        """,
        bookings=bookings,
        expert_raw=expert_raw,
        attendees=attendees,
    )
