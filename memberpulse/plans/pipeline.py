"""The re-runnable monthly refresh.

Steps run in a fixed order -- bookings, dimension, facts, KPIs -- each reading
what the earlier steps published, all with one ``as_of``. Every step writes its
result as a new version, validates it and only then publishes it, all slices at
once. A step that fails, even while it writes, leaves readers the previous tables
in full. It stops the run; earlier steps stay published and re-running (or resuming
from the failed step) converges to the same tables as one clean run.

Next to the tables, a refresh publishes the fields of the export that it could not
read, the KPI values, and after a full run a report of rows read and published.

Steps do not cascade: rebuilding only the dimension leaves the stored facts'
``student_id`` as they were until the facts step runs again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from memberpulse.functions.academic import AcademicYear, parse_as_of
from memberpulse.operators.query import sql
from memberpulse.operators.validation import require_valid
from memberpulse.plans import activity, bookings, kpis, members
from memberpulse.schemas import EXPERT_BOOKINGS, MEMBER_DIM, MEMBER_DIM_CHANGES, MEMBER_EVENTS
from memberpulse.sources.tables import (
    publish_slices,
    publish_table,
    publish_version,
    published_version,
    read_input,
    read_published,
    read_slices,
    stage,
    stage_slices,
)

STEPS = ("bookings", "dimension", "facts", "kpis")

# Columns a fact must carry before it may be published.
FACT_REQUIRED = ("event_key", "source_system", "source_record_id", "event_type")

FEED_SOURCES = (activity.SCHEDULER[0], activity.EXPERT[0], activity.REGISTRATION[0])


@dataclass(frozen=True)
class Warehouse:
    """Where the published tables live; ``root`` is a folder every executor can reach."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def expert_bookings(self) -> str:
        return self.path("expert_bookings")

    @property
    def member_dim(self) -> str:
        return self.path("member_dim")

    @property
    def member_events(self) -> str:
        return self.path("member_events")

    @property
    def member_dim_history(self) -> str:
        return self.path("member_dim_history")

    @property
    def unreadable_booking_fields(self) -> str:
        return self.path("unreadable_booking_fields")

    @property
    def activity_sketches(self) -> str:
        return self.path("activity_sketches")

    @property
    def kpi_report(self) -> str:
        return self.path("kpi_report")

    @property
    def run_report(self) -> str:
        return self.path("run_report")

    @property
    def staging(self) -> str:
        return self.path("_staging")


def init_warehouse(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> None:
    """Publish the previously stored booking table into ``warehouse``, in slices by year."""
    stored = read_input(spark, source_dir, "expert_bookings")
    version = stage_slices(stored, warehouse.expert_bookings, "academic_year")
    publish_slices(spark, warehouse.expert_bookings, version)


def published_expert_bookings(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_slices(spark, warehouse.expert_bookings, EXPERT_BOOKINGS)


def published_member_dim(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_published(spark, published_version(spark, warehouse.member_dim), MEMBER_DIM)


def published_member_events(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return read_slices(spark, warehouse.member_events, MEMBER_EVENTS)


def refresh_expert_bookings(spark: SparkSession, source_dir: str, warehouse: Warehouse, as_of) -> None:
    """Replace the academic year of ``as_of`` in the published booking table.

    What could not be read of the year's export is published first, in a table of its own.
    """
    raw = read_input(spark, source_dir, "expert_bookings_raw")
    publish_table(bookings.unreadable_booking_fields(raw, as_of), warehouse.unreadable_booking_fields)
    version = stage_slices(
        bookings.clean_expert_bookings(raw, as_of), warehouse.expert_bookings, "academic_year"
    )
    publish_slices(spark, warehouse.expert_bookings, version, [AcademicYear.containing(as_of).label])


def backfill_expert_bookings(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> None:
    """Rebuild every academic year present in the export; other years stay as stored."""
    raw = read_input(spark, source_dir, "expert_bookings_raw")
    version = stage_slices(
        bookings.clean_all_expert_bookings(raw), warehouse.expert_bookings, "academic_year"
    )
    publish_slices(spark, warehouse.expert_bookings, version)


def _valid_dim(spark: SparkSession, path: str) -> DataFrame:
    dim = read_published(spark, path, MEMBER_DIM)
    require_valid(dim, "member_dim", "contact_id", ["contact_id"])
    return dim


def publish_member_dim(spark: SparkSession, dim: DataFrame, warehouse: Warehouse) -> None:
    """Publish ``dim`` as the new dimension if its ``contact_id`` is unique and never NULL.

    Until it is written and validated, and if either fails, readers see the previous one.
    """
    version = stage(dim, warehouse.member_dim, "version")
    _valid_dim(spark, version)
    publish_version(spark, warehouse.member_dim, version)


def refresh_member_dim(
    spark: SparkSession, source_dir: str, warehouse: Warehouse, strict: bool = False
) -> None:
    """Rebuild and replace the whole member dimension after validating its key."""
    terms = read_input(spark, source_dir, "member_terms")
    publish_member_dim(spark, members.build_member_dim(terms, strict), warehouse)


def merge_member_dim(spark: SparkSession, new: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge ``new`` into the published dimension through a change set, and return the change set.

    Only inserted, deleted and updated members differ between the published
    copy and the merged one; the merge is validated before it replaces the
    published copy.
    """
    published = published_member_dim(spark, warehouse)
    incoming = _valid_dim(spark, stage(new, warehouse.staging, "member_dim_new"))
    changes = read_published(
        spark,
        stage(members.member_dim_changes(published, incoming), warehouse.staging, "member_dim_changes"),
        MEMBER_DIM_CHANGES,
    )
    publish_member_dim(spark, members.apply_dim_changes(published, incoming, changes), warehouse)
    return changes


def publish_member_events(spark: SparkSession, facts: DataFrame, warehouse: Warehouse) -> None:
    """Replace the facts of all three feeds at once, if their keys are valid; other sources stay."""
    version = stage_slices(facts, warehouse.member_events, "source_system")
    require_valid(read_published(spark, version, MEMBER_EVENTS), "member_events", "event_key", FACT_REQUIRED)
    publish_slices(spark, warehouse.member_events, version, FEED_SOURCES)


def refresh_member_events(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> None:
    """Rebuild the fact table from the published bookings and dimension."""
    facts = activity.build_member_events(
        read_input(spark, source_dir, "scheduler_bookings"),
        published_expert_bookings(spark, warehouse),
        read_input(spark, source_dir, "event_attendees"),
        read_input(spark, source_dir, "calendar_events"),
        published_member_dim(spark, warehouse),
    )
    publish_member_events(spark, facts, warehouse)


def publish_run_report(spark: SparkSession, source_dir: str, warehouse: Warehouse, as_of) -> None:
    """Publish what a full refresh at ``as_of`` read, left out, could not read and published.

    One row per step and source. Rows are counted in the inputs and in the published versions,
    mostly from file footers or a column or two. Counters kept while writing would count rows
    twice when a lost executor's tasks run again.
    """
    published = {
        tag: f"coalesce((SELECT n FROM facts WHERE source_system = '{tag}'), 0L)" for tag in FEED_SOURCES
    }
    names = ("expert_bookings_raw", "member_terms", "scheduler_bookings", "event_attendees", "calendar_events")
    report = sql(
        spark,
        f"""
        WITH facts AS (SELECT source_system, count(*) AS n FROM {{facts}} GROUP BY source_system),
        registrations AS (SELECT event_id, count(*) AS n FROM {{event_attendees}} GROUP BY event_id)
        SELECT 'bookings' AS step, 'expert_bookings_raw' AS source, count(*) AS rows_read,
               count_if(start_local_from_slot IS NULL) AS rows_left_out,
               count_if({bookings.unreadable_row(as_of)}) AS rows_unreadable,
               (SELECT count(*) FROM {{expert_bookings}}
                WHERE academic_year = '{AcademicYear.containing(as_of).label}') AS rows_published
        FROM {{expert_bookings_raw}}
        UNION ALL
        SELECT 'dimension', 'member_terms', count(*), (SELECT count(*) FROM {{rejected}}), 0L,
               (SELECT count(*) FROM {{member_dim}})
        FROM {{member_terms}}
        UNION ALL
        SELECT 'facts', 'scheduler_bookings', count(*), 0L, 0L, {published[activity.SCHEDULER[0]]}
        FROM {{scheduler_bookings}}
        UNION ALL
        SELECT 'facts', 'expert_bookings', count(*), 0L, 0L, {published[activity.EXPERT[0]]}
        FROM {{expert_bookings}}
        UNION ALL
        SELECT 'facts', 'event_attendees', coalesce(sum(n), 0L), coalesce(sum(IF(id IS NULL, n, 0L)), 0L), 0L,
               {published[activity.REGISTRATION[0]]}
        FROM registrations LEFT JOIN (SELECT DISTINCT id FROM {{calendar_events}}) ON event_id = id
        """,
        rejected=members.rejected_member_terms(read_input(spark, source_dir, "member_terms")),
        facts=published_member_events(spark, warehouse),
        expert_bookings=published_expert_bookings(spark, warehouse),
        member_dim=published_member_dim(spark, warehouse),
        **{name: read_input(spark, source_dir, name) for name in names},
    )
    publish_table(report, warehouse.run_report)


def publish_member_dim_history(spark: SparkSession, source_dir: str, warehouse: Warehouse) -> None:
    """Publish every past state of the member dimension."""
    history = members.member_dim_history(read_input(spark, source_dir, "member_terms"))
    publish_table(history, warehouse.member_dim_history)


def kpi_report(dim: DataFrame, facts: DataFrame, as_of) -> dict[str, DataFrame]:
    """The seven dashboard KPIs for one ``as_of``, from one dimension and one fact table."""
    return {
        "total_members": kpis.total_members(dim, as_of),
        "members_by_term": kpis.members_by_term(dim, as_of),
        "new_members": kpis.new_members(dim, as_of),
        "cumulative_members": kpis.cumulative_members(dim, as_of),
        "monthly_active_members": kpis.monthly_active_members(facts, dim, as_of),
        "trailing_active_members": kpis.trailing_active_members(facts, dim, as_of),
        "activation_by_cohort": kpis.activation_by_cohort(dim, facts, as_of),
    }


def kpi_report_table(report: dict[str, DataFrame]) -> DataFrame:
    """The KPI results as one long table: kpi, segment, metric, value, value_at.

    ``segment`` is the row's term or month as text (NULL for single-row
    KPIs); numbers go to ``value`` and timestamps to ``value_at``. Each KPI
    is read once and unpivoted in place.
    """
    parts = []
    for name, df in report.items():
        types = dict(df.dtypes)
        segment = next((c for c in ("last_term", "month", "cohort_month") if c in types), None)
        seg_sql = f"CAST({segment} AS STRING)" if segment else "CAST(NULL AS STRING)"
        metrics = []
        for metric, dtype in types.items():
            if metric == segment:
                continue
            is_time = dtype.startswith("timestamp")
            value = "CAST(NULL AS DOUBLE)" if is_time else f"CAST({metric} AS DOUBLE)"
            value_at = f"CAST({metric} AS TIMESTAMP_NTZ)" if is_time else "CAST(NULL AS TIMESTAMP_NTZ)"
            metrics.append(f"named_struct('metric', '{metric}', 'value', {value}, 'value_at', {value_at})")
        parts.append(
            f"SELECT '{name}' AS kpi, segment, m.metric, m.value, m.value_at FROM ("
            f"SELECT {seg_sql} AS segment, explode(array({', '.join(metrics)})) AS m FROM {{{name}}})"
        )
    first = next(iter(report.values()))
    return sql(first.sparkSession, "\nUNION ALL\n".join(parts), **report)


@dataclass
class RefreshResult:
    as_of: str
    steps: tuple[str, ...]
    warehouse: Warehouse
    kpis: dict[str, DataFrame] = field(default_factory=dict)


def monthly_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    as_of,
    steps: Iterable[str] = STEPS,
    strict: bool = False,
) -> RefreshResult:
    """Run the chosen steps in the fixed order; the first failure stops the run.

    ``as_of`` is fixed once (local wall-clock time) and shared by every step.
    The KPI step publishes the values of all KPIs and returns each as a DataFrame
    over the published tables. A run of all steps ends with its report.
    """
    chosen = set(steps)
    unknown = chosen - set(STEPS)
    if unknown:
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEPS}")
    moment = parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")
    result = RefreshResult(moment, tuple(s for s in STEPS if s in chosen), warehouse)
    if "bookings" in chosen:
        refresh_expert_bookings(spark, source_dir, warehouse, moment)
    if "dimension" in chosen:
        refresh_member_dim(spark, source_dir, warehouse, strict)
    if "facts" in chosen:
        refresh_member_events(spark, source_dir, warehouse)
    if "kpis" in chosen:
        result.kpis = kpi_report(
            published_member_dim(spark, warehouse), published_member_events(spark, warehouse), moment
        )
        publish_table(kpi_report_table(result.kpis), warehouse.kpi_report)
    if chosen == set(STEPS):
        publish_run_report(spark, source_dir, warehouse, moment)
    return result
