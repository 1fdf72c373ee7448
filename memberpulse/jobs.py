"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads ``<source_dir>/<table>.parquet`` for the tables it needs and
returns a lazy DataFrame. Jobs that publish write to a fresh folder under the
session's shared checkpoint folder and return what they published, read
back. Runs are pinned to ``AS_OF`` so results are reproducible; library
functions take ``as_of`` as a parameter for any other moment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from memberpulse.functions.academic import AcademicYear
from memberpulse.operators.identity import email_owner_lookup as _email_owner_lookup
from memberpulse.operators.identity import shared_member_emails as _shared_member_emails
from memberpulse.plans import activity, bookings, engagement, kpis, likelihood, members, pipeline, recommendations, reports
from memberpulse.sources.tables import publish_table, read_input, read_table
from memberpulse.sources.workspace import fresh_dir

# The moment the monthly run is evaluated at (local wall-clock time).
AS_OF = "2026-06-30 12:00:00"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_input(spark, source_dir, name)


def member_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member dimension built from ``member_terms`` (lazy, not published)."""
    return members.build_member_dim(_table(spark, source_dir, "member_terms"))


def refreshed_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored booking table with the current academic year rebuilt from the export (lazy)."""
    return bookings.refreshed_expert_bookings(
        _table(spark, source_dir, "expert_bookings"), _table(spark, source_dir, "expert_bookings_raw"), AS_OF
    )


def member_events(
    spark: SparkSession,
    source_dir: str,
    dim: DataFrame | None = None,
    columns: Sequence[str] = activity.FACT_COLUMNS,
    unmatched_only: bool = False,
) -> DataFrame:
    """The unified fact table built from the inputs at ``AS_OF`` (lazy, not published)."""
    return activity.build_member_events(
        _table(spark, source_dir, "scheduler_bookings"),
        refreshed_bookings(spark, source_dir),
        _table(spark, source_dir, "event_attendees"),
        _table(spark, source_dir, "calendar_events"),
        dim if dim is not None else member_dim(spark, source_dir),
        columns=columns,
        unmatched_only=unmatched_only,
    )


def _new_warehouse(spark: SparkSession, source_dir: str) -> pipeline.Warehouse:
    warehouse = pipeline.Warehouse(fresh_dir(spark, "warehouse"))
    pipeline.init_warehouse(spark, source_dir, warehouse)
    return warehouse


# --- dimension and membership -------------------------------------------------


def build_member_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the member dimension (validated, whole-table overwrite) and return it."""
    warehouse = pipeline.Warehouse(fresh_dir(spark, "warehouse"))
    pipeline.refresh_member_dim(spark, source_dir, warehouse)
    return pipeline.published_member_dim(spark, warehouse)


def member_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish every past state of each member's record, with the terms it was current, and return it."""
    warehouse = pipeline.Warehouse(fresh_dir(spark, "warehouse"))
    pipeline.publish_member_dim_history(spark, source_dir, warehouse)
    return read_table(spark, warehouse.member_dim_history)


def rejected_member_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """CRM rows the dimension skips (no contact, no season, unreadable year), so the export can be fixed."""
    return members.rejected_member_terms(_table(spark, source_dir, "member_terms"))


def term_enrollment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct members per programme term, spelling variants of a term merged."""
    return members.term_enrollment_counts(_table(spark, source_dir, "member_terms"))


def member_term_path(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's terms in calendar order and how many terms they skipped in between."""
    return members.member_term_path(_table(spark, source_dir, "member_terms"))


def returning_members_by_first_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per entry term: members, and how many enrolled again in a later term."""
    return members.returning_members_by_first_term(member_dim(spark, source_dir))


def venture_stage_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per (first-term venture stage, latest-term venture stage)."""
    return members.venture_stage_transitions(member_dim(spark, source_dir))


def members_by_school(spark: SparkSession, source_dir: str) -> DataFrame:
    """This academic year's members per school, as stored."""
    return members.members_by_school(member_dim(spark, source_dir), AcademicYear.containing(AS_OF))


def members_by_academic_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population members enrolled in each academic year, and how many were new."""
    return members.members_by_academic_year(_table(spark, source_dir, "member_terms"), member_dim(spark, source_dir))


def email_owner_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which member each member email resolves to, by field priority, and how many hold it."""
    return _email_owner_lookup(member_dim(spark, source_dir))


def shared_member_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails held by two or more members, which make matching ambiguous."""
    return _shared_member_emails(member_dim(spark, source_dir))


def duplicate_member_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members linked through shared emails, grouped into connected clusters."""
    return reports.duplicate_member_clusters(member_dim(spark, source_dir))


def superseded_member_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails members used in earlier terms but no longer carry, and feed activity still using them."""
    dim = member_dim(spark, source_dir)
    return members.superseded_member_emails(
        _table(spark, source_dir, "member_terms"), dim, member_events(spark, source_dir, dim, ["booker_email_norm"])
    )


# --- membership KPIs ----------------------------------------------------------


def total_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members of the academic year (KPI)."""
    return kpis.total_members(member_dim(spark, source_dir), AS_OF)


def members_by_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members by latest term (KPI, composition of the total)."""
    return kpis.members_by_term(member_dim(spark, source_dir), AS_OF)


def new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members whose first term is also in this academic year (KPI)."""
    return kpis.new_members(member_dim(spark, source_dir), AS_OF)


def cumulative_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current members by latest term with a running total (KPI)."""
    return kpis.cumulative_members(member_dim(spark, source_dir), AS_OF)


# --- bookings -----------------------------------------------------------------


def clean_expert_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """This academic year's rows of the booking export, renamed and parsed."""
    return bookings.clean_expert_bookings(_table(spark, source_dir, "expert_bookings_raw"), AS_OF)


def unreadable_booking_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """This year's export rows whose graduation year or slot times could not be read."""
    return bookings.unreadable_booking_fields(_table(spark, source_dir, "expert_bookings_raw"), AS_OF)


def expert_bookings_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the current academic year's slice of a published booking table; return the table."""
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.refresh_expert_bookings(spark, source_dir, warehouse, AS_OF)
    return pipeline.published_expert_bookings(spark, warehouse)


def backfill_expert_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every academic year the export holds in a published booking table; return the table."""
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.backfill_expert_bookings(spark, source_dir, warehouse)
    return pipeline.published_expert_bookings(spark, warehouse)


def raw_bookings_by_academic_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export rows and bookings next to stored ones, per academic year, before a refresh."""
    return bookings.raw_bookings_by_academic_year(
        _table(spark, source_dir, "expert_bookings_raw"), _table(spark, source_dir, "expert_bookings")
    )


def expert_hours_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings, distinct bookers and booked minutes per expert and academic year."""
    return bookings.expert_hours_by_year(refreshed_bookings(spark, source_dir))


def top_experts_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten experts with most distinct bookers in each academic year."""
    return bookings.top_experts_per_year(refreshed_bookings(spark, source_dir))


def expert_bookings_by_vertical_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct bookings and booked minutes per expert vertical and month."""
    return bookings.expert_bookings_by_vertical_month(refreshed_bookings(spark, source_dir))


# --- facts --------------------------------------------------------------------


def scheduler_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One matched fact per scheduler booking id."""
    return activity.scheduler_events(_table(spark, source_dir, "scheduler_bookings"), member_dim(spark, source_dir))


def expert_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One matched fact per expert booking, over every stored academic year."""
    return activity.expert_events(refreshed_bookings(spark, source_dir), member_dim(spark, source_dir))


def registration_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One matched fact per (event, attendee) of a calendar event."""
    return activity.registration_events(
        _table(spark, source_dir, "event_attendees"),
        _table(spark, source_dir, "calendar_events"),
        member_dim(spark, source_dir),
    )


def build_member_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish bookings, dimension and the validated fact table; return the published facts."""
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.monthly_refresh(spark, source_dir, warehouse, AS_OF, steps=("bookings", "dimension", "facts"))
    return pipeline.published_member_events(spark, warehouse)


def monthly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every step of the monthly refresh into a new warehouse; return the published facts."""
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.monthly_refresh(spark, source_dir, warehouse, AS_OF)
    return pipeline.published_member_events(spark, warehouse)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven KPIs of the monthly dashboard as one long table.

    Runs the full refresh into a new warehouse, which computes every KPI from
    the tables it published, so all seven see the same dimension and facts
    and the fact table is built once.
    """
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.monthly_refresh(spark, source_dir, warehouse, AS_OF)
    return read_table(spark, warehouse.kpi_report)


def refresh_run_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each step of a full refresh read, left out, could not read and published."""
    warehouse = _new_warehouse(spark, source_dir)
    pipeline.monthly_refresh(spark, source_dir, warehouse, AS_OF)
    return read_table(spark, warehouse.run_report)


def feed_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source keys that repeat or are missing in the raw feeds, before facts are built."""
    return activity.feed_key_violations(
        _table(spark, source_dir, "scheduler_bookings"),
        _table(spark, source_dir, "expert_bookings_raw"),
        _table(spark, source_dir, "event_attendees"),
    )


# --- activity KPIs and reports ----------------------------------------------------


def _dim_and_facts(spark: SparkSession, source_dir: str, columns: Sequence[str] = activity.ACTIVITY_COLUMNS):
    dim = member_dim(spark, source_dir)
    return dim, member_events(spark, source_dir, dim, columns)


def monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct population members with activity per month since the activity start (KPI)."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.monthly_active_members(facts, dim, AS_OF)


def approx_monthly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of monthly active members, for large histories."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.approx_monthly_active_members(facts, dim, AS_OF)


def monthly_active_members_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active members split by the source of their activity."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.monthly_active_members_by_source(facts, dim, AS_OF)


def weekly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct population members with activity per Monday-to-Sunday week."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.weekly_active_members(facts, dim, AS_OF)


def trailing_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population members active in the 30 days up to the run's moment (KPI)."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.trailing_active_members(facts, dim, AS_OF)


def daily_trailing_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily series of trailing 30-day active members."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.daily_trailing_active_members(spark, facts, dim, AS_OF)


def activation_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day activation by join month for this year's matured members (KPI)."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.activation_by_cohort(dim, facts, AS_OF)


def activation_by_join_month_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """30-day activation by join month over every population member."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.activation_by_cohort(dim, facts, AS_OF, current_only=False)


def member_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per matured current member: facts within 30 days of joining and whether activated."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.member_activation(dim, facts, AS_OF)


def yearly_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts, matched facts and active population members per academic year."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.yearly_active_members(facts, dim, AS_OF)


def most_active_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty population members with most activity this academic year."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return kpis.most_active_members(facts, dim, AS_OF)


def match_rate_by_source_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of facts matched to a member, per source and month."""
    return reports.match_rate_by_source_month(member_events(spark, source_dir))


def member_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One activity profile per member: counts by source, first and last activity, active months."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.member_activity_summary(dim, facts)


def member_first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each member's first fact, its source, and days from joining to it."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return reports.member_first_touch(dim, facts)


def event_registration_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per calendar event: registrations, distinct attendees and matched members."""
    attendees = _table(spark, source_dir, "event_attendees")
    calendar = _table(spark, source_dir, "calendar_events")
    facts = activity.registration_events(attendees, calendar, member_dim(spark, source_dir))
    return reports.event_registration_counts(calendar, attendees, facts)


def unmatched_feed_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched facts per source and email, to guide fixes in membership records."""
    columns = ("source_system", "student_id", "event_at", "booker_email_norm")
    return reports.unmatched_feed_emails(member_events(spark, source_dir, columns=columns, unmatched_only=True))


def bookings_after_start(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts recorded after their meeting or event began, per source and month."""
    return reports.bookings_after_start(member_events(spark, source_dir))


def booking_lead_time_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest booking lead time per source and academic year."""
    return reports.booking_lead_time_by_source(member_events(spark, source_dir))


def booking_lead_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile lead time per source."""
    return reports.booking_lead_time_quantiles(member_events(spark, source_dir))


def orphan_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registrations for events missing from the calendar, which the fact build drops."""
    return reports.orphan_registrations(
        _table(spark, source_dir, "event_attendees"), _table(spark, source_dir, "calendar_events")
    )


def feed_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every normalised, non-NULL email of the three raw feeds, with its source (lazy)."""
    return reports.feed_emails(
        _table(spark, source_dir, "scheduler_bookings"),
        _table(spark, source_dir, "expert_bookings_raw"),
        _table(spark, source_dir, "event_attendees"),
    )


def approx_distinct_feed_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct emails per feed, to size identity matching."""
    return reports.approx_distinct_feed_emails(feed_emails(spark, source_dir))


def approx_top_feed_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails holding at least 1% of all feed emails: blanks and shared inboxes that skew joins."""
    return reports.approx_top_feed_emails(feed_emails(spark, source_dir))


def name_based_member_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unmatched facts linked to the single member carrying the booker's name."""
    dim = member_dim(spark, source_dir)
    facts = member_events(spark, source_dir, dim, unmatched_only=True)
    return reports.name_based_member_matching(dim, facts)


def activation_likelihood_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """This year's new members scored by their likelihood of activating within 30 days."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return likelihood.activation_likelihood(dim, facts, AS_OF)


def venture_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Activity per team account and academic year, credited to the team a member was in at the time."""
    return engagement.venture_engagement(
        _table(spark, source_dir, "member_terms"),
        member_events(spark, source_dir, columns=activity.ACTIVITY_COLUMNS),
        AS_OF,
    )


def activity_retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each join-month cohort that is active in each month since joining."""
    dim, facts = _dim_and_facts(spark, source_dir)
    return engagement.activity_retention_by_cohort(dim, facts, AS_OF)


def active_members_any_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish a sketch of active members per month and source, and count every span of months from these."""
    warehouse = pipeline.Warehouse(fresh_dir(spark, "warehouse"))
    dim, facts = _dim_and_facts(spark, source_dir)
    publish_table(engagement.activity_sketches(dim, facts, AS_OF), warehouse.activity_sketches)
    return engagement.active_members_any_span(read_table(spark, warehouse.activity_sketches))


def expert_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to five further experts for every member who has used expert office hours."""
    return recommendations.expert_recommendations(
        refreshed_bookings(spark, source_dir), member_dim(spark, source_dir), AS_OF
    )
