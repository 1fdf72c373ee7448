"""Experts a member might book next, judged by whom members with the same experts also booked."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.functions.academic import AcademicYear, sql_string
from memberpulse.functions.cleaning import normalize_email
from memberpulse.operators.identity import owners_sql
from memberpulse.operators.query import sql

SUGGESTIONS = 5


def expert_recommendations(bookings: DataFrame, dim: DataFrame, as_of, top: int = SUGGESTIONS) -> DataFrame:
    """(contact_id, place, expert, score): up to ``top`` experts for each member who has booked any.

    Two experts are as similar as the share of their members that booked both. An expert's score
    is the highest similarity to one the member booked. Only experts whom the member never booked
    and who had bookings in the academic year of ``as_of`` are suggested; ties go by name.

    Repeated bookings are dropped before the first join, so what is paired is a member's list of
    distinct experts, which the number of experts bounds. Of each expert's similar ones, a member
    who booked n needs only the first n + ``top``: at least ``top`` of them are new to the member.
    """
    year = AcademicYear.containing(as_of).label
    return sql(
        dim.sparkSession,
        f"""
        WITH emails AS (
          SELECT {normalize_email('booker_email')} AS email, expert,
                 max(academic_year <=> {sql_string(year)}) AS is_current
          FROM {{bookings}} WHERE expert IS NOT NULL GROUP BY 1, 2
        ),
        booked AS (
          SELECT owner_id AS contact_id, expert, max(is_current) AS is_current
          FROM emails JOIN ({owners_sql(match_blank=False)}) USING (email) GROUP BY owner_id, expert
        ),
        experts AS (SELECT expert, count(*) AS members, max(is_current) AS is_current FROM booked GROUP BY expert),
        together AS (
          SELECT a.expert, b.expert AS other, count(*) AS members
          FROM booked a JOIN booked b ON a.contact_id = b.contact_id AND a.expert != b.expert
          GROUP BY a.expert, b.expert
        ),
        similar AS (
          SELECT *, row_number() OVER (PARTITION BY expert ORDER BY similarity DESC, other) AS nearness FROM (
            SELECT t.expert, t.other, t.members / (e.members + o.members - t.members) AS similarity
            FROM together t JOIN experts e ON t.expert = e.expert JOIN experts o ON t.other = o.expert
            WHERE o.is_current
          )
        ),
        scored AS (
          SELECT contact_id, other AS expert, max(similarity) AS score
          FROM (SELECT *, count(*) OVER (PARTITION BY contact_id) AS n FROM booked) b
          JOIN similar s ON b.expert = s.expert AND s.nearness <= b.n + {int(top)}
          GROUP BY contact_id, other
        )
        SELECT * FROM (
          SELECT contact_id, row_number() OVER (PARTITION BY contact_id ORDER BY score DESC, expert) AS place,
                 expert, CAST(score AS DOUBLE) AS score
          FROM scored LEFT ANTI JOIN booked USING (contact_id, expert)
        ) WHERE place <= {int(top)}
        """,
        bookings=bookings,
        dim=dim,
    )
