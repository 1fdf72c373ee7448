"""The member dimension and the membership analyses built on it.

``build_member_dim`` collapses the CRM's one-row-per-member-per-term export
into one row per member with a single ``GROUP BY contact_id``: the earliest
and the latest term are each the minimum of an order-encoding struct, so the
whole collapse is one shuffle on ``contact_id`` with map-side combining and
no self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.functions.academic import (
    AcademicYear,
    ordinal_academic_year,
    ordinal_index,
    ordinal_label,
    ordinal_season,
    ordinal_year,
    sql_string,
    term_ordinal,
    term_season,
    term_year_text,
)
from memberpulse.functions.cleaning import empty_to_null, full_name, member_email
from memberpulse.operators.identity import EMAIL_FIELDS, offers_sql
from memberpulse.operators.query import sql
from memberpulse.operators.ranking import descending, first_row

# Prefix (case ignored, trailing space included) of the home university's schools.
POPULATION_PREFIX = "Aldermere "

# Columns taken from the earliest term, in dimension order.
FIRST_TERM_COLUMNS = ("first_team", "first_term", "first_term_venture_stage", "join_date")

# Columns taken from the latest term, in dimension order (full_name is derived).
LAST_TERM_COLUMNS = (
    "first_name",
    "last_name",
    "last_team",
    "preferred_email_norm",
    "sma_registration_email_norm",
    "permanent_email_norm",
    "secondary_email_norm",
    "gender",
    "race_ethnicity",
    "school_1",
    "school_2",
    "last_term",
    "last_term_venture_stage",
)

DIM_COLUMNS = (
    "contact_id", "first_name", "last_name", "full_name", "first_team", "last_team",
    "preferred_email_norm", "sma_registration_email_norm", "permanent_email_norm",
    "secondary_email_norm", "gender", "race_ethnicity", "school_1", "school_2",
    "first_term", "last_term", "first_term_venture_stage", "last_term_venture_stage",
    "join_date",
)


def in_population(school: str, prefix: str = POPULATION_PREFIX) -> str:
    """Case-insensitive prefix test; NULL, and the bare name without the space, are out."""
    return f"coalesce(startswith(lower({school}), {sql_string(prefix.lower())}), false)"


def current_member_filter(year: AcademicYear, prefix: str = POPULATION_PREFIX) -> str:
    """Population members whose latest term is exactly (case and spaces included) one of the year's."""
    return f"{in_population('school_1', prefix)} AND last_term IN {year.terms_sql()}"


def normalized_terms_sql(strict: bool = False) -> str:
    """Readable term rows of known members, cleaned, with their term ordinal."""
    emails = ",\n".join(
        f"{member_email(col[: -len('_norm')])} AS {col}" for col, _, _ in EMAIL_FIELDS
    )
    return f"""
        SELECT * FROM (
          SELECT contact_id,
                 {term_ordinal('lab_term', strict)} AS ordinal,
                 lab_term, team, team_member_created AS join_date,
                 {empty_to_null('term_venture_stage')} AS term_venture_stage,
                 {empty_to_null('first_name')} AS first_name,
                 {empty_to_null('last_name')} AS last_name,
                 {emails},
                 {empty_to_null('gender')} AS gender,
                 {empty_to_null('race_ethnicity')} AS race_ethnicity,
                 {empty_to_null('home_school_affiliation_1')} AS school_1,
                 {empty_to_null('home_school_affiliation_2')} AS school_2
          FROM {{member_terms}}
          WHERE contact_id IS NOT NULL
        ) WHERE ordinal IS NOT NULL
    """


# Where each carried column comes from in a normalised term row.
_SOURCE = {
    "first_team": "team", "first_term": "lab_term", "first_term_venture_stage": "term_venture_stage",
    "join_date": "join_date", "last_team": "team", "last_term": "lab_term",
    "last_term_venture_stage": "term_venture_stage",
}


def build_member_dim(member_terms: DataFrame, strict: bool = False) -> DataFrame:
    """One row per member: first-term facts from the earliest term, the rest from the latest.

    Earliest: ordinal, then ``team_member_created``, ascending. Latest: both
    descending. Remaining ties are broken by the carried columns ascending in
    dimension order; NULLs sort last everywhere. The latest row is taken as a
    whole, so its NULLs are never filled from older terms. With ``strict`` a
    term whose year is unreadable fails the job instead of being skipped.
    """
    first_cols = [(c, _SOURCE.get(c, c)) for c in FIRST_TERM_COLUMNS]
    last_cols = [(c, _SOURCE.get(c, c)) for c in LAST_TERM_COLUMNS]
    earliest = first_row(["ordinal", "unix_date(join_date)", *[e for _, e in first_cols]], first_cols)
    latest = first_row(
        [descending("ordinal"), descending("unix_date(join_date)"), *[e for _, e in last_cols]], last_cols
    )
    picks = {c: f"f.row.{c}" for c in FIRST_TERM_COLUMNS} | {c: f"l.row.{c}" for c in LAST_TERM_COLUMNS}
    picks["contact_id"] = "contact_id"
    picks["full_name"] = full_name("l.row.first_name", "l.row.last_name")
    select = ", ".join(f"{picks[c]} AS {c}" for c in DIM_COLUMNS)
    return sql(
        member_terms.sparkSession,
        f"""
        SELECT {select}
        FROM (
          SELECT contact_id, {earliest} AS f, {latest} AS l
          FROM ({normalized_terms_sql(strict)})
          GROUP BY contact_id
        )
        """,
        member_terms=member_terms,
    )


def member_dim_history(member_terms: DataFrame) -> DataFrame:
    """Every state the member dimension went through, one row per member and term.

    A row holds what ``build_member_dim`` gives from the terms up to ``valid_from``, and was
    current until ``valid_until``, the member's next term (NULL for the latest). Both are term
    ordinals. Terms are picked within (member, term), so repeats of one member are combined
    before the shuffle; the first term's facts then run along the member's few terms.
    """
    first_cols = [(c, _SOURCE.get(c, c)) for c in FIRST_TERM_COLUMNS]
    last_cols = [(c, _SOURCE.get(c, c)) for c in LAST_TERM_COLUMNS]
    earliest = first_row(["unix_date(join_date)", *[e for _, e in first_cols]], first_cols)
    latest = first_row([descending("unix_date(join_date)"), *[e for _, e in last_cols]], last_cols)
    picks = {c: f"f.row.{c}" for c in FIRST_TERM_COLUMNS} | {c: f"l.row.{c}" for c in LAST_TERM_COLUMNS}
    picks["full_name"] = full_name("l.row.first_name", "l.row.last_name")
    select = ", ".join(f"{picks[c]} AS {c}" for c in DIM_COLUMNS if c != "contact_id")
    return sql(
        member_terms.sparkSession,
        f"""
        SELECT contact_id, valid_from, valid_until, {select}
        FROM (
          SELECT contact_id, l, CAST(ordinal AS BIGINT) AS valid_from,
                 CAST(lead(ordinal) OVER terms AS BIGINT) AS valid_until, first_value(f) OVER terms AS f
          FROM (
            SELECT contact_id, ordinal, {earliest} AS f, {latest} AS l
            FROM ({normalized_terms_sql()})
            GROUP BY contact_id, ordinal
          )
          WINDOW terms AS (PARTITION BY contact_id ORDER BY ordinal)
        )
        """,
        member_terms=member_terms,
    )


def rejected_member_terms(member_terms: DataFrame) -> DataFrame:
    """Every input row the dimension build skips, with why, repeats kept."""
    return sql(
        member_terms.sparkSession,
        f"""
        SELECT * FROM (
          SELECT contact_id, lab_term, team_member_created,
                 CASE WHEN contact_id IS NULL THEN 'no_contact'
                      WHEN {term_season('lab_term')} IS NULL THEN 'no_season'
                      WHEN try_cast({term_year_text('lab_term')} AS INT) IS NULL THEN 'bad_year'
                 END AS reason
          FROM {{member_terms}}
        ) WHERE reason IS NOT NULL
        """,
        member_terms=member_terms,
    )


def _enrolments_sql() -> str:
    return f"""
        SELECT contact_id, ordinal FROM (
          SELECT contact_id, {term_ordinal('lab_term')} AS ordinal
          FROM {{member_terms}} WHERE contact_id IS NOT NULL
        ) WHERE ordinal IS NOT NULL
    """


def term_enrollment_counts(member_terms: DataFrame) -> DataFrame:
    """Distinct members per readable term, spelling variants of a term merged.

    ``term_ordinal`` is NULL for a mistyped year too large for it; ``term_year`` still tells.
    """
    return sql(
        member_terms.sparkSession,
        f"""
        SELECT CAST({ordinal_year('ordinal')} AS INT) AS term_year, {ordinal_season('ordinal')} AS season,
               try_cast(ordinal AS INT) AS term_ordinal, CAST(count(DISTINCT contact_id) AS BIGINT) AS members
        FROM ({_enrolments_sql()})
        GROUP BY ordinal
        """,
        member_terms=member_terms,
    )


def member_term_path(member_terms: DataFrame) -> DataFrame:
    """Each member's distinct terms in calendar order and the terms skipped between.

    A member's path holds at most three terms per calendar year, so the
    per-member list is bounded by the calendar, not by the data volume.
    """
    return sql(
        member_terms.sparkSession,
        f"""
        SELECT contact_id,
               transform(array_sort(collect_list(named_struct('idx', idx, 'label', label))), p -> p.label) AS terms,
               CAST(count(1) AS INT) AS term_count,
               try_cast(max(idx) - min(idx) + 1 - count(1) AS INT) AS skipped_terms
        FROM (
          SELECT DISTINCT contact_id, {ordinal_index('ordinal')} AS idx, {ordinal_label('ordinal')} AS label
          FROM ({_enrolments_sql()})
        )
        GROUP BY contact_id
        """,
        member_terms=member_terms,
    )


def returning_members_by_first_term(dim: DataFrame) -> DataFrame:
    """Per entry term: members, members enrolled again in a later term, and the share."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT try_cast(first_ord AS INT) AS first_term_ordinal, CAST(count(1) AS BIGINT) AS members,
               CAST(sum(CAST(last_ord > first_ord AS BIGINT)) AS BIGINT) AS returning,
               CAST(sum(CAST(last_ord > first_ord AS BIGINT)) / count(1) AS DOUBLE) AS return_rate
        FROM (SELECT {term_ordinal('first_term')} AS first_ord, {term_ordinal('last_term')} AS last_ord FROM {{dim}})
        GROUP BY first_ord
        """,
        dim=dim,
    )


def venture_stage_transitions(dim: DataFrame) -> DataFrame:
    """Members per (first-term stage, latest-term stage); NULL is a stage of its own."""
    return sql(
        dim.sparkSession,
        """
        SELECT first_term_venture_stage AS from_stage, last_term_venture_stage AS to_stage,
               CAST(count(1) AS BIGINT) AS members
        FROM {dim} GROUP BY first_term_venture_stage, last_term_venture_stage
        """,
        dim=dim,
    )


def members_by_school(dim: DataFrame, year: AcademicYear) -> DataFrame:
    """Current members per ``school_1`` exactly as stored."""
    return sql(
        dim.sparkSession,
        f"""
        SELECT school_1, CAST(count(1) AS BIGINT) AS members
        FROM {{dim}} WHERE {current_member_filter(year)} GROUP BY school_1
        """,
        dim=dim,
    )


def members_by_academic_year(member_terms: DataFrame, dim: DataFrame) -> DataFrame:
    """Population members enrolled in each academic year, and how many were new that year."""
    return sql(
        dim.sparkSession,
        f"""
        WITH population AS (
          SELECT contact_id, {ordinal_academic_year(term_ordinal('first_term'))} AS first_year
          FROM {{dim}} WHERE {in_population('school_1')}
        ),
        enrolled AS (
          SELECT DISTINCT contact_id, {ordinal_academic_year('ordinal')} AS academic_year
          FROM ({_enrolments_sql()})
        )
        SELECT e.academic_year, CAST(count(1) AS BIGINT) AS members,
               CAST(sum(CAST(p.first_year = e.academic_year AS BIGINT)) AS BIGINT) AS new_members
        FROM enrolled e JOIN population p ON e.contact_id = p.contact_id
        GROUP BY e.academic_year
        """,
        member_terms=member_terms,
        dim=dim,
    )


def superseded_member_emails(member_terms: DataFrame, dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Emails a member used in some readable term but no longer carries.

    ``held_now`` says whether any member still offers the address;
    ``feed_facts`` counts facts whose normalised booker email equals it. Emails are never
    broadcast: the size of the members' files says little of how many there are.
    """
    email_cols = ", ".join(col for col, _, _ in EMAIL_FIELDS)
    return sql(
        dim.sparkSession,
        f"""
        WITH past AS (
          SELECT DISTINCT contact_id, email FROM (
            SELECT contact_id, explode(array({email_cols})) AS email FROM ({normalized_terms_sql()})
          ) WHERE email IS NOT NULL AND email <> ''
        ),
        current AS (SELECT contact_id, email FROM ({offers_sql()})),
        held AS (SELECT DISTINCT email FROM current),
        used AS (
          SELECT booker_email_norm AS email, count(1) AS n FROM {{facts}}
          WHERE booker_email_norm IS NOT NULL GROUP BY booker_email_norm
        )
        SELECT /*+ MERGE(c, h, u) */ p.contact_id, p.email, h.email IS NOT NULL AS held_now,
               CAST(coalesce(u.n, 0) AS BIGINT) AS feed_facts
        FROM past p
        LEFT ANTI JOIN current c ON p.contact_id = c.contact_id AND p.email = c.email
        LEFT JOIN held h ON p.email = h.email
        LEFT JOIN used u ON p.email = u.email
        """,
        member_terms=member_terms,
        dim=dim,
        facts=facts,
    )


def member_dim_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Inserts, deletes and updates that turn dimension ``old`` into ``new``.

    ``changed_columns`` lists the differing columns (NULL equal to NULL),
    sorted, and is empty for inserts and deletes.
    """
    value_cols = [c for c in DIM_COLUMNS if c != "contact_id"]
    diffs = ", ".join(f"CASE WHEN NOT (o.{c} <=> n.{c}) THEN '{c}' END" for c in value_cols)
    return sql(
        old.sparkSession,
        f"""
        SELECT contact_id, change_kind,
               CASE WHEN change_kind = 'update' THEN changed
                    ELSE CAST(array() AS ARRAY<STRING>) END AS changed_columns
        FROM (
          SELECT coalesce(o_id, n_id) AS contact_id,
                 CASE WHEN o_id IS NULL THEN 'insert'
                      WHEN n_id IS NULL THEN 'delete'
                      WHEN size(changed) > 0 THEN 'update' END AS change_kind,
                 changed
          FROM (
            SELECT o.contact_id AS o_id, n.contact_id AS n_id,
                   array_sort(filter(array({diffs}), x -> x IS NOT NULL)) AS changed
            FROM {{old}} o FULL OUTER JOIN {{new}} n ON o.contact_id = n.contact_id
          )
        )
        WHERE change_kind IS NOT NULL
        """,
        old=old,
        new=new,
    )


def apply_dim_changes(published: DataFrame, new: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change set into a published dimension.

    Rows named by a delete or update leave; inserted and updated rows come
    from ``new``; every other published row is kept as it was.
    """
    cols = ", ".join(DIM_COLUMNS)
    return sql(
        published.sparkSession,
        f"""
        SELECT {cols} FROM {{published}} p
        WHERE NOT EXISTS (SELECT 1 FROM {{changes}} c WHERE c.contact_id = p.contact_id)
        UNION ALL
        SELECT {cols} FROM {{new}} n
        WHERE EXISTS (SELECT 1 FROM {{changes}} c WHERE c.contact_id = n.contact_id AND c.change_kind <> 'delete')
        """,
        published=published,
        new=new,
        changes=changes,
    )
