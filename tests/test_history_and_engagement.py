"""Past states of members, team engagement, retention, spans, and what a refresh reports."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from memberpulse import jobs
from memberpulse.functions.academic import AcademicYear, term_ordinal
from memberpulse.plans import engagement, kpis, members, pipeline
from memberpulse.schemas import EXPERT_BOOKINGS, MEMBER_TERMS
from memberpulse.sources.tables import publish_slices, read_input, read_slices, read_table, stage_slices
from tests.golden import d, ts, write_tables

AS_OF = jobs.AS_OF


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="golden-"))


@pytest.fixture(scope="module")
def refreshed(spark, golden):
    warehouse = pipeline.Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    pipeline.init_warehouse(spark, golden, warehouse)
    pipeline.monthly_refresh(spark, golden, warehouse, AS_OF)
    return warehouse


def snapshot(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_failed_write_leaves_all_slices_as_they_were(spark, refreshed):
    before = snapshot(pipeline.published_member_events(spark, refreshed))
    facts = pipeline.published_member_events(spark, refreshed).withColumn("booker_name", F.lit("new"))
    failing = facts.repartition(4).withColumn(
        "event_type", F.expr("IF(spark_partition_id() = 3, raise_error('disk full'), event_type)")
    )
    with pytest.raises(Exception, match="disk full"):
        pipeline.publish_member_events(spark, failing, refreshed)
    assert snapshot(pipeline.published_member_events(spark, refreshed)) == before


def test_blank_missing_and_odd_slice_names_stay_apart(spark):
    path = tempfile.mkdtemp(prefix="slices-")
    values = ["", None, "null", "is ", "2024-2025", "50%/é: a=b"]
    rows = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "unique_id string, academic_year string")
    rows = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                         for c, t in ((f.name, f.dataType) for f in EXPERT_BOOKINGS.fields)])

    def stored():
        return {r.unique_id: r.academic_year for r in read_slices(spark, path, EXPERT_BOOKINGS).collect()}

    assert stored() == {}
    publish_slices(spark, path, stage_slices(rows, path, "academic_year"))
    assert stored() == {str(i): v for i, v in enumerate(values)}
    publish_slices(spark, path, stage_slices(rows.limit(0), path, "academic_year"), ["", "2024-2025"])
    assert stored() == {"1": None, "2": "null", "3": "is ", "5": "50%/é: a=b"}
    with pytest.raises(ValueError):
        publish_slices(spark, path, stage_slices(rows, path, "academic_year"), ["null"])


def test_run_report(spark, refreshed):
    assert snapshot(read_table(spark, refreshed.run_report)) == [
        ("bookings", "expert_bookings_raw", 5, 0, 0, 3),
        ("dimension", "member_terms", 9, 2, 0, 6),
        ("facts", "event_attendees", 3, 1, 0, 2),
        ("facts", "expert_bookings", 4, 0, 0, 3),
        ("facts", "scheduler_bookings", 6, 0, 0, 6),
    ]


def test_kpi_values_are_published(spark, refreshed):
    rows = read_table(spark, refreshed.kpi_report).collect()
    found = {(r.kpi, r.segment, r.metric): r.value_at or r.value for r in rows}
    assert found[("total_members", None, "total_ay_members")] == 4
    assert found[("new_members", None, "new_members_this_ay")] == 3
    assert found[("members_by_term", "2025 Fall", "members")] == 2
    assert found[("cumulative_members", "2026 Summer", "cumulative_members")] == 4
    assert found[("monthly_active_members", "2026-05-01 00:00:00", "active_members")] == 1
    assert found[("activation_by_cohort", "2025-09-01 00:00:00", "activation_rate")] == 0.5
    assert found[("activation_by_cohort", "2025-09-01 00:00:00", "min_event_at")] == ts("2025-10-05 00:00:00")


def test_a_failing_kpi_stops_the_run(spark, golden, monkeypatch):
    warehouse = pipeline.Warehouse(tempfile.mkdtemp(prefix="warehouse-"))
    pipeline.init_warehouse(spark, golden, warehouse)
    failing = F.expr("CAST(raise_error('no') AS INT) AS n")
    monkeypatch.setattr(kpis, "new_members", lambda dim, as_of: dim.select(failing))
    with pytest.raises(Exception, match="no"):
        pipeline.monthly_refresh(spark, golden, warehouse, AS_OF)
    assert pipeline.published_member_events(spark, warehouse).count() == 11
    with pytest.raises(FileNotFoundError):
        read_table(spark, warehouse.run_report)


def test_history_equals_dimensions_built_from_earlier_terms(spark, tiny_dir):
    terms = read_input(spark, tiny_dir, "member_terms")
    history = members.member_dim_history(terms).cache()
    assert history.count() == history.select("contact_id", "valid_from").distinct().count()
    for cutoff in (20193, 20222, 20251, 99999):
        then = members.build_member_dim(terms.where(f"{term_ordinal('lab_term')} <= {cutoff}"))
        valid = history.where(f"valid_from <= {cutoff} AND coalesce(valid_until > {cutoff}, true)")
        assert snapshot(valid.drop("valid_from", "valid_until")) == snapshot(then)


def test_engagement_is_credited_to_the_team_of_the_time(spark, tiny_dir):
    terms, facts = read_input(spark, tiny_dir, "member_terms"), jobs.member_events(spark, tiny_dir)
    teams = defaultdict(list)
    for r in terms.selectExpr("*", f"{term_ordinal('lab_term')} AS ordinal").collect():
        if r.contact_id and r.ordinal is not None and r.team_member_created:
            order = (r.team_member_created, r.ordinal)
            teams[r.contact_id].append((order, r.account_id))
    expected = defaultdict(lambda: [0, 0, set(), None])
    for fact in facts.where("student_id IS NOT NULL").collect():
        if fact.event_at is None or fact.event_at > ts(AS_OF):
            continue
        held = [t for t in teams[fact.student_id] if t[0][0] <= fact.event_at.date()]
        latest = [account for order, account in held if order == max(held)[0]] if held else [None]
        account = min(latest, key=lambda a: (a is None, a or ""))
        row = expected[(account, AcademicYear.containing(fact.event_at).label)]
        row[0] += 1
        row[1] += fact.source_system == "airtable"
        row[2].add(fact.student_id)
        row[3] = max(row[3] or fact.event_at, fact.event_at)
    found = engagement.venture_engagement(terms, facts, AS_OF).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        key: (n, experts, len(active), last) for key, (n, experts, active, last) in expected.items()
    }
    assert len(found) == len(expected) > 50


def test_tied_teams_and_facts_before_any_team(spark):
    columns = ("contact_id", "lab_term", "team_member_created", "account_id")
    rows = [("C1", "2025 Fall", d("2025-09-10"), "b"), ("C1", "2025 Fall", d("2025-09-10"), "a"),
            ("C1", "2025 Fall", d("2025-09-10"), None), ("C1", "2025 Spring", d("2025-09-10"), "0"),
            ("C1", "Winter", d("2025-09-11"), "x")]
    terms = spark.createDataFrame(
        [tuple(dict(zip(columns, r)).get(f.name) for f in MEMBER_TERMS.fields) for r in rows], MEMBER_TERMS
    )
    facts = spark.createDataFrame(
        [("C1", "oncehub", ts("2025-09-09 23:59:59")), ("C1", "airtable", ts("2025-09-10 00:00:00")),
         ("C1", "oncehub", ts("2025-09-12 00:00:00")), ("C1", "oncehub", None),
         (None, "oncehub", ts("2025-09-12 00:00:00"))],
        "student_id string, source_system string, event_at timestamp_ntz",
    )
    assert snapshot(engagement.venture_engagement(terms, facts, AS_OF)) == [
        ("a", "2025-2026", 2, 1, 1, ts("2025-09-12 00:00:00")),
        (None, "2025-2026", 1, 0, 1, ts("2025-09-09 23:59:59")),
    ]


def test_retention_by_cohort(spark, golden):
    rows = jobs.activity_retention_by_cohort(spark, golden).collect()
    found = {(r.cohort_month, r.months_after): tuple(r)[2:] for r in rows}
    september = ts("2025-09-01 00:00:00")
    assert found[(september, 0)] == (2, 0, 0.0)
    assert found[(september, 1)] == (2, 2, 1.0)
    assert found[(ts("2025-02-01 00:00:00"), 1)] == (1, 1, 1.0)
    assert max(after for cohort, after in found if cohort == september) == 8
    assert not any(cohort == ts("2026-06-01 00:00:00") for cohort, _ in found)


def test_span_counts_are_close_to_exact_ones(spark, small_dir):
    dim, facts = jobs.member_dim(spark, small_dir), jobs.member_events(spark, small_dir)
    population = {r[0] for r in dim.where(members.in_population("school_1")).select("contact_id").collect()}
    active, months, sources = defaultdict(set), set(), {"all"}
    for r in facts.where(f"event_at <= '{AS_OF}'").select("student_id", "event_at", "source_system").collect():
        if r.student_id in population:
            month = r.event_at.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            months.add(month)
            sources.add(r.source_system)
            active[month, r.source_system].add(r.student_id)
            active[month, "all"].add(r.student_id)
    found = {tuple(r)[:3]: r[3] for r in jobs.active_members_any_span(spark, small_dir).collect()}
    ordered = sorted(months)
    assert len(found) == len(sources) * len(ordered) * (len(ordered) + 1) // 2
    for first in range(0, len(ordered), 7):
        for source in sources:
            seen = set()
            for last in ordered[first:]:
                seen |= active[last, source]
                assert found[ordered[first], last, source] == pytest.approx(len(seen), rel=0.05)


def test_daily_and_sliding_counts_equal_counting_each_window(spark, tiny_dir):
    dim, facts = jobs.member_dim(spark, tiny_dir), jobs.member_events(spark, tiny_dir)
    population = {r[0] for r in dim.where(members.in_population("school_1")).select("contact_id").collect()}
    rows = facts.where("event_at IS NOT NULL").select("student_id", "event_at").collect()
    active = {(r.student_id, r.event_at.date()) for r in rows if r.student_id in population}
    for days in (1, 2, 30):
        windows = defaultdict(set)
        for member, day in active:
            for back in range(days):
                windows[day - dt.timedelta(days=back)].add(member)
        sliding = {r.window_start: r.active_members for r in kpis.sliding_active_members(facts, dim, days).collect()}
        assert sliding == {start: len(found) for start, found in windows.items()}
        daily = kpis.daily_trailing_active_members(spark, facts, dim, AS_OF, "2026-01-15", days).collect()
        assert len(daily) == 167
        for row in daily:
            assert row.active_members == len(windows.get(row.activity_day - dt.timedelta(days=days - 1), ()))


def test_recommendations_equal_scoring_every_expert(spark, tiny_dir):
    owners = {r.email: r.owner_id for r in jobs.email_owner_lookup(spark, tiny_dir).collect() if r.email}
    booked, current = defaultdict(set), set()
    for r in jobs.refreshed_bookings(spark, tiny_dir).where("expert IS NOT NULL").collect():
        member = owners.get((r.booker_email or "").strip(" ").lower())
        if member:
            booked[member].add(r.expert)
            if r.academic_year == "2025-2026":
                current.add(r.expert)
    members_of = defaultdict(set)
    for member, experts in booked.items():
        for expert in experts:
            members_of[expert].add(member)

    def similarity(a, b):
        return len(members_of[a] & members_of[b]) / len(members_of[a] | members_of[b])

    expected = {}
    for member, experts in booked.items():
        scores = sorted((-max(similarity(c, e) for e in experts), c) for c in current - experts)
        for place, (score, expert) in enumerate([s for s in scores if s[0] < 0][:5], 1):
            expected[member, place] = (expert, pytest.approx(-score))
    found = {(r.contact_id, r.place): (r.expert, r.score) for r in jobs.expert_recommendations(spark, tiny_dir).collect()}
    assert found == expected and len(found) > 5
