"""Declared schemas of the warehouse's input and output tables.

Every job reads its inputs cast to these types, so a source whose physical
types drift (an id stored as a number, a timestamp with a zone) is cast to the
declared type on entry instead of leaking into joins and keys.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "BOOLEAN": BooleanType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def columns(spec: str) -> StructType:
    """A nullable schema from ``"name TYPE, name TYPE"`` (importable without a session)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# One row per member per programme term, as exported from the CRM.
MEMBER_TERMS = columns(
    "contact_id STRING, lab_term STRING, team_member_created DATE, term_venture_stage STRING, "
    "first_name STRING, last_name STRING, preferred_email STRING, sma_registration_email STRING, "
    "permanent_email STRING, secondary_email STRING, team STRING, account_id STRING, "
    "team_vp_cohort STRING, team_lead BOOLEAN, primary_industry STRING, secondary_industry STRING, "
    "home_school_affiliation_1 STRING, home_school_affiliation_2 STRING, home_affiliation STRING, "
    "non_home_affiliation STRING, home_affiliation_from_sso STRING, gender STRING, "
    "race_ethnicity STRING"
)

# One row per booking of an expert office-hours slot, as exported by the booking tool.
EXPERT_BOOKINGS_RAW = columns(
    "id BIGINT, slot STRING, university_affiliation_from_expert_2_from_slot STRING, "
    "expert_type_from_expert_from_slot STRING, url STRING, unique_id STRING, "
    "full_name_from_expert_from_slot STRING, primary_vertical_from_expert_from_slot STRING, "
    "location_from_slot STRING, specific_location_from_slot STRING, "
    "start_local_from_slot TIMESTAMP_NTZ, end_local_from_slot TIMESTAMP_NTZ, created TIMESTAMP_NTZ, "
    "start_iso_no_tz_from_slot STRING, end_iso_no_tz_from_slot STRING, expert_from_slot STRING, "
    "expert_email_from_slots STRING, student_name STRING, student_email STRING, agenda STRING, "
    "primary_school_college STRING, which_university_or_organization_are_you_a_part_of STRING, "
    "student_status STRING, graduation_year STRING, venture_name STRING, "
    "short_venture_description STRING, num INT, email_address_from_expert_from_slot_2 STRING, "
    "pitch_deck_or_other_materials STRING, start_iso_no_tz_from_slot_copy STRING, "
    "no_show_tracking STRING, created_2 TIMESTAMP_NTZ, feedback STRING, send_reminder_24h STRING, "
    "reminder_sent STRING"
)

# The cleaned expert booking table, one slice per academic year.
EXPERT_BOOKINGS = columns(
    "unique_id STRING, booker STRING, booker_email STRING, booker_home_affiliation STRING, "
    "booker_school STRING, booker_grad_year INT, startup STRING, startup_description STRING, "
    "question STRING, expert STRING, expert_vertical STRING, expert_school STRING, "
    "expert_type STRING, created_at TIMESTAMP_NTZ, starting_at TIMESTAMP_NTZ, duration INT, "
    "location STRING, academic_year STRING"
)

# Bookings in the general scheduling tool.
SCHEDULER_BOOKINGS = columns(
    "id STRING, booker STRING, booker_email STRING, created_at TIMESTAMP_NTZ, "
    "starting_at TIMESTAMP_NTZ"
)

# Registrations for programme events.
EVENT_ATTENDEES = columns(
    "event_id STRING, attendee_id STRING, first STRING, last STRING, email STRING, "
    "created_at TIMESTAMP_NTZ"
)

# The programme's event calendar.
CALENDAR_EVENTS = columns("id STRING, name STRING, starts_at TIMESTAMP_NTZ")

# One row per member; key contact_id.
MEMBER_DIM = columns(
    "contact_id STRING, first_name STRING, last_name STRING, full_name STRING, "
    "first_team STRING, last_team STRING, preferred_email_norm STRING, "
    "sma_registration_email_norm STRING, permanent_email_norm STRING, "
    "secondary_email_norm STRING, gender STRING, race_ethnicity STRING, school_1 STRING, "
    "school_2 STRING, first_term STRING, last_term STRING, first_term_venture_stage STRING, "
    "last_term_venture_stage STRING, join_date DATE"
)

# One row per activity fact; key event_key; student_id is NULL when no member matched.
MEMBER_EVENTS = columns(
    "event_key STRING, source_system STRING, source_record_id STRING, event_type STRING, "
    "booker_name STRING, booker_email_norm STRING, booked_at TIMESTAMP_NTZ, "
    "event_at TIMESTAMP_NTZ, student_id STRING"
)

# One row per changed member between two dimension builds.
MEMBER_DIM_CHANGES = StructType(
    [
        StructField("contact_id", StringType(), True),
        StructField("change_kind", StringType(), True),
        StructField("changed_columns", ArrayType(StringType(), True), True),
    ]
)

INPUT_SCHEMAS = {
    "member_terms": MEMBER_TERMS,
    "expert_bookings_raw": EXPERT_BOOKINGS_RAW,
    "expert_bookings": EXPERT_BOOKINGS,
    "scheduler_bookings": SCHEDULER_BOOKINGS,
    "event_attendees": EVENT_ATTENDEES,
    "calendar_events": CALENDAR_EVENTS,
}


def select_list(schema: StructType) -> str:
    """SQL select list casting each declared column to its declared type, in declared order."""
    return ", ".join(
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields
    )
