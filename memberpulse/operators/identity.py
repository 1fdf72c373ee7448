"""Resolving feed email addresses to members.

A feed row belongs to the member holding its normalised email in any of four
fields, preferring the field order preferred, SMA registration, permanent,
secondary, then the smallest ``contact_id``. Written literally that is an
any-of join without an equi-key, which Spark can only run as a nested loop
over feed rows x members. Here it becomes an equi-join instead:

1. explode each member's four emails into ``(email, rank, contact_id)``;
2. keep one owner per email, the smallest ``(rank, contact_id)`` -- an
   aggregate, combined map-side, so a shared inbox held by many members
   costs one partial row per map task;
3. left-join the feed on the email. The owner table is unique per email, so
   no feed row multiplies. AQE turns the join into a broadcast at run time
   when the owner table proves small, and splits hot feed keys (blank or
   shared addresses) when it is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.operators.query import sql

# Member email fields in priority order: (dimension column, match rank, field name).
EMAIL_FIELDS = (
    ("preferred_email_norm", 1, "preferred"),
    ("sma_registration_email_norm", 2, "sma_registration"),
    ("permanent_email_norm", 3, "permanent"),
    ("secondary_email_norm", 4, "secondary"),
)

# Rank given to a feed row that matched no member.
NO_MATCH_RANK = 99


def offers_sql(dim: str = "{dim}") -> str:
    """SQL for one row per (member, field) holding a non-NULL email: contact_id, email, rank, field."""
    structs = ", ".join(
        f"named_struct('email', {col}, 'rank', {rank}, 'field', '{name}')"
        for col, rank, name in EMAIL_FIELDS
    )
    return f"""
        SELECT contact_id, o.email, o.rank, o.field
        FROM (SELECT contact_id, explode(array({structs})) AS o FROM {dim})
        WHERE o.email IS NOT NULL
    """


def owners_sql(dim: str = "{dim}", match_blank: bool = True) -> str:
    """SQL for ``email -> (owner_id, owner_rank)``, unique per email."""
    blank = "" if match_blank else "WHERE email <> ''"
    return f"""
        SELECT email, best.contact_id AS owner_id, best.rank AS owner_rank
        FROM (
          SELECT email, min(named_struct('rank', rank, 'contact_id', contact_id)) AS best
          FROM ({offers_sql(dim)}) {blank}
          GROUP BY email
        )
    """


def email_offers(dim: DataFrame) -> DataFrame:
    return sql(dim.sparkSession, offers_sql(), dim=dim)


def email_owners(dim: DataFrame, match_blank: bool = True) -> DataFrame:
    """Owner of every member email. ``match_blank=False`` never lets ``''`` match."""
    return sql(dim.sparkSession, owners_sql(match_blank=match_blank), dim=dim)


def email_owner_lookup(dim: DataFrame) -> DataFrame:
    """Owner, owner rank and number of distinct holders of every member email."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT email, best.contact_id AS owner_id, CAST(best.rank AS INT) AS owner_rank,
               CAST(holders AS BIGINT) AS holders
        FROM (
          SELECT email, min(named_struct('rank', rank, 'contact_id', contact_id)) AS best,
                 count(DISTINCT contact_id) AS holders
          FROM ({offers_sql()})
          GROUP BY email
        )
        """,
        dim=dim,
    )


def shared_member_emails(dim: DataFrame) -> DataFrame:
    """Emails held by two or more distinct members, with who holds them and in which fields.

    The holder list is the output itself, so its size is that of the answer;
    sets are built map-side first.
    """
    return sql(
        dim.sparkSession,
        f"""
        SELECT email, CAST(size(contact_ids) AS BIGINT) AS holders, contact_ids, fields
        FROM (
          SELECT email, array_sort(collect_set(contact_id)) AS contact_ids,
                 array_sort(collect_set(field)) AS fields
          FROM ({offers_sql()})
          GROUP BY email
        )
        WHERE size(contact_ids) >= 2
        """,
        dim=dim,
    )
