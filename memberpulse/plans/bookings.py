"""The expert booking table: cleaning the export and replacing academic-year slices.

The published table is partitioned by ``academic_year``. A monthly run
reloads only the academic year of ``as_of``: the export is filtered to that
year's half-open range (literal bounds, so Parquet row groups outside it are
skipped), cleaned with built-in expressions -- no shuffle at all -- and then
replaces exactly that partition. Every other year, and rows whose year is
NULL, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberpulse.functions.academic import (
    AcademicYear,
    academic_year_label,
    in_academic_year,
    sql_string,
)
from memberpulse.functions.cleaning import (
    duration_minutes,
    iso_text_timestamp,
    lenient_int,
    month_start,
    normalize_email,
)
from memberpulse.operators.query import sql
from memberpulse.schemas import EXPERT_BOOKINGS

BOOKING_COLUMNS = tuple(f.name for f in EXPERT_BOOKINGS.fields)

# Output column -> export column, for the columns carried over unchanged.
CARRIED_COLUMNS = (
    ("unique_id", "unique_id"),
    ("booker", "student_name"),
    ("booker_email", "student_email"),
    ("booker_home_affiliation", "student_status"),
    ("booker_school", "primary_school_college"),
    ("startup", "venture_name"),
    ("startup_description", "short_venture_description"),
    ("question", "agenda"),
    ("expert", "full_name_from_expert_from_slot"),
    ("expert_vertical", "primary_vertical_from_expert_from_slot"),
    ("expert_school", "university_affiliation_from_expert_2_from_slot"),
    ("expert_type", "expert_type_from_expert_from_slot"),
    ("created_at", "created"),
    ("starting_at", "start_local_from_slot"),
    ("location", "location_from_slot"),
)


def _cleaned_sql(where: str) -> str:
    derived = {
        "booker_grad_year": lenient_int("graduation_year"),
        "duration": duration_minutes(
            iso_text_timestamp("start_iso_no_tz_from_slot"), iso_text_timestamp("end_iso_no_tz_from_slot")
        ),
        "academic_year": academic_year_label("start_local_from_slot"),
    }
    carried = dict(CARRIED_COLUMNS)
    cols = []
    for f in EXPERT_BOOKINGS.fields:
        expr = derived.get(f.name) or carried[f.name]
        cols.append(f"CAST({expr} AS {f.dataType.simpleString()}) AS {f.name}")
    return f"SELECT {', '.join(cols)} FROM {{raw}} WHERE {where}"


def clean_expert_bookings(raw: DataFrame, as_of) -> DataFrame:
    """Export rows starting in the academic year of ``as_of``, renamed and parsed.

    Repeated rows stay repeated. An unreadable graduation year or slot time
    becomes NULL; :func:`unreadable_booking_fields` reports those rows.
    """
    year = AcademicYear.containing(as_of)
    return sql(raw.sparkSession, _cleaned_sql(in_academic_year("start_local_from_slot", year)), raw=raw)


def clean_all_expert_bookings(raw: DataFrame) -> DataFrame:
    """Every export row with a start, each labelled with its own academic year."""
    return sql(raw.sparkSession, _cleaned_sql("start_local_from_slot IS NOT NULL"), raw=raw)


# Text fields of the export that are parsed, with what they are parsed to.
PARSED_FIELDS = (
    ("graduation_year", lenient_int("graduation_year")),
    ("start_iso_no_tz_from_slot", iso_text_timestamp("start_iso_no_tz_from_slot")),
    ("end_iso_no_tz_from_slot", iso_text_timestamp("end_iso_no_tz_from_slot")),
)


def unreadable_row(as_of) -> str:
    """SQL condition: a row of the academic year of ``as_of`` with text that is present but unreadable."""
    unreadable = " OR ".join(f"({c} <> '' AND {parsed} IS NULL)" for c, parsed in PARSED_FIELDS)
    return f"{in_academic_year('start_local_from_slot', AcademicYear.containing(as_of))} AND ({unreadable})"


def unreadable_booking_fields(raw: DataFrame, as_of) -> DataFrame:
    """Rows of the year's export whose graduation year or slot times could not be read.

    One row per problem: ``id``, ``unique_id``, ``field`` and the raw
    ``value``. Missing values (NULL or ``''``) are not problems; text that
    is present but unreadable is.
    """
    year = AcademicYear.containing(as_of)
    problems = ", ".join(
        f"CASE WHEN {c} <> '' AND {parsed} IS NULL THEN named_struct('field', '{c}', 'value', {c}) END"
        for c, parsed in PARSED_FIELDS
    )
    return sql(
        raw.sparkSession,
        f"""
        SELECT id, unique_id, p.field, p.value FROM (
          SELECT id, unique_id, explode(filter(array({problems}), x -> x IS NOT NULL)) AS p
          FROM {{raw}} WHERE {in_academic_year('start_local_from_slot', year)}
        )
        """,
        raw=raw,
    )


def refreshed_expert_bookings(stored: DataFrame, raw: DataFrame, as_of) -> DataFrame:
    """The booking table after replacing the academic year of ``as_of``.

    Stored rows of other years, NULL-year rows included, are kept unchanged;
    the year's stored rows are dropped even when the export has none.
    """
    year = AcademicYear.containing(as_of)
    cols = ", ".join(BOOKING_COLUMNS)
    return sql(
        raw.sparkSession,
        f"""
        SELECT {cols} FROM {{stored}} WHERE NOT (academic_year <=> {sql_string(year.label)})
        UNION ALL
        {_cleaned_sql(in_academic_year('start_local_from_slot', year))}
        """,
        stored=stored,
        raw=raw,
    )


def raw_bookings_by_academic_year(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Per academic year (NULL included): export rows and bookings next to stored ones."""
    counts = ("export_rows", "export_bookings", "stored_rows", "stored_bookings")
    return sql(
        raw.sparkSession,
        f"""
        WITH export AS (
          SELECT {academic_year_label('start_local_from_slot')} AS academic_year,
                 count(1) AS export_rows, count(DISTINCT unique_id) AS export_bookings
          FROM {{raw}} GROUP BY 1
        ),
        kept AS (
          SELECT academic_year, count(1) AS stored_rows, count(DISTINCT unique_id) AS stored_bookings
          FROM {{stored}} GROUP BY academic_year
        )
        SELECT coalesce(e.academic_year, k.academic_year) AS academic_year,
               {', '.join(f'CAST(coalesce({c}, 0) AS BIGINT) AS {c}' for c in counts)}
        FROM export e FULL OUTER JOIN kept k ON e.academic_year <=> k.academic_year
        """,
        raw=raw,
        stored=stored,
    )


def _booker() -> str:
    email = normalize_email("booker_email")
    return f"CASE WHEN {email} <> '' THEN {email} END"


def expert_hours_by_year(bookings: DataFrame) -> DataFrame:
    """Rows, bookings, distinct bookers and booked minutes per (expert, academic year)."""
    return sql(
        bookings.sparkSession,
        f"""
        SELECT expert, academic_year, CAST(count(1) AS BIGINT) AS row_count,
               CAST(count(DISTINCT unique_id) AS BIGINT) AS bookings,
               CAST(count(DISTINCT {_booker()}) AS BIGINT) AS bookers,
               CAST(coalesce(sum(duration), 0) AS BIGINT) AS booked_minutes
        FROM {{bookings}} GROUP BY expert, academic_year
        """,
        bookings=bookings,
    )


def top_experts_per_year(bookings: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` experts of each academic year by distinct bookers, then by name.

    Catalyst plans the rank filter as a group limit on both sides of the
    shuffle, so each year sends at most ``top`` rows per map task.
    """
    return sql(
        bookings.sparkSession,
        f"""
        SELECT academic_year, CAST(place AS INT) AS place, expert, CAST(bookers AS BIGINT) AS bookers
        FROM (
          SELECT academic_year, expert, bookers,
                 row_number() OVER (PARTITION BY academic_year ORDER BY bookers DESC, expert ASC) AS place
          FROM (
            SELECT academic_year, expert, count(DISTINCT {_booker()}) AS bookers
            FROM {{bookings}} WHERE expert IS NOT NULL AND academic_year IS NOT NULL
            GROUP BY academic_year, expert
          )
        ) WHERE place <= {int(top)}
        """,
        bookings=bookings,
    )


def expert_bookings_by_vertical_month(bookings: DataFrame) -> DataFrame:
    """Distinct bookings and booked minutes per (expert vertical, month of the slot)."""
    return sql(
        bookings.sparkSession,
        f"""
        SELECT expert_vertical, {month_start('starting_at')} AS month,
               CAST(count(DISTINCT unique_id) AS BIGINT) AS bookings,
               CAST(coalesce(sum(duration), 0) AS BIGINT) AS minutes
        FROM {{bookings}} WHERE starting_at IS NOT NULL
        GROUP BY expert_vertical, {month_start('starting_at')}
        """,
        bookings=bookings,
    )
