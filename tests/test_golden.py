"""The hand-made warehouse of ``tests/golden.py`` through every job, against known answers."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from memberpulse import jobs
from tests.golden import d, ts, write_tables


@pytest.fixture(scope="module")
def golden(spark):
    return write_tables(spark, tempfile.mkdtemp(prefix="golden-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_expert_bookings_refresh(spark, golden):
    out = jobs.expert_bookings_refresh(spark, golden)
    assert rows(out, "unique_id", "starting_at", "duration", "booker_grad_year", "academic_year") == [
        ("a0", ts("2025-03-01 10:00:00"), None, None, "2024-2025"),
        ("a1", ts("2026-06-20 09:00:00"), 30, 2027, "2025-2026"),
        ("a2", ts("2025-09-01 00:00:00"), None, None, "2025-2026"),
        ("a2", ts("2025-09-25 10:00:00"), 45, 2026, "2025-2026"),
    ]


def test_member_dim(spark, golden):
    out = jobs.build_member_dim(spark, golden)
    assert rows(out, "contact_id", "full_name", "preferred_email_norm", "first_term", "last_term", "join_date") == [
        ("C1", "Ada Lo", "ada@x.example", "2024 Fall", "2026 Spring", d("2024-09-10")),
        ("C2", "Bo", "bo@x.example", "2025 Fall", "2025 Fall", d("2025-09-05")),
        ("C3", "Cy Ng", None, "2026 Summer", "2026 Summer", d("2026-06-10")),
        ("C4", "Di Wu", None, "2025 Fall", "2025 Fall", d("2025-09-20")),
        ("C6", "Fay Yu", "", "2025 Fall", "2025 Fall", d("2025-09-12")),
        ("C7", "Gil Ra", None, "2025 Spring", "2025 Spring", d("2025-02-01")),
    ]


def test_member_events(spark, golden):
    out = jobs.build_member_events(spark, golden)
    assert rows(out, "event_key", "booker_name", "event_at", "student_id") == [
        ("airtable_a0", None, ts("2025-03-01 10:00:00"), "C7"),
        ("airtable_a1", None, ts("2026-06-20 09:00:00"), "C3"),
        ("airtable_a2", None, ts("2025-09-25 10:00:00"), "C4"),
        ("eventbrite_E1:p1", "Cy Ng", ts("2026-07-04 18:00:00"), "C3"),
        ("eventbrite_E2:p2", None, ts("2026-06-01 18:00:00"), "C1"),
        ("oncehub_1", None, ts("2026-06-15 10:00:00"), "C1"),
        ("oncehub_2", None, ts("2024-09-15 10:00:00"), None),
        ("oncehub_3", None, ts("2025-10-05 00:00:00"), "C2"),
        ("oncehub_4", None, ts("2025-10-12 09:00:00"), "C6"),
        ("oncehub_5", None, ts("2026-05-31 12:00:00"), "C7"),
        ("oncehub_6", None, ts("2026-02-01 10:00:00"), None),
    ]


def test_monthly_refresh_equals_fact_build(spark, golden):
    assert sorted(jobs.monthly_refresh(spark, golden).collect()) == sorted(
        jobs.build_member_events(spark, golden).collect()
    )


def test_membership_kpis(spark, golden):
    assert jobs.total_members(spark, golden).collect()[0][0] == 4
    assert [tuple(r) for r in jobs.members_by_term(spark, golden).collect()] == [
        ("2025 Fall", 2), ("2026 Spring", 1), ("2026 Summer", 1),
    ]
    assert jobs.new_members(spark, golden).collect()[0][0] == 3
    assert [tuple(r) for r in jobs.cumulative_members(spark, golden).collect()] == [
        ("2025 Fall", 2, 2), ("2026 Spring", 1, 3), ("2026 Summer", 1, 4),
    ]


def test_activity_kpis(spark, golden):
    assert [tuple(r) for r in jobs.monthly_active_members(spark, golden).collect()] == [
        (ts("2025-10-01 00:00:00"), 2), (ts("2026-05-01 00:00:00"), 1), (ts("2026-06-01 00:00:00"), 2),
    ]
    assert jobs.trailing_active_members(spark, golden).collect()[0][0] == 3


def test_activation_by_cohort(spark, golden):
    assert [tuple(r) for r in jobs.activation_by_cohort(spark, golden).collect()] == [
        (ts("2024-09-01 00:00:00"), 1, 0, None, None, Decimal("0.000")),
        (ts("2025-09-01 00:00:00"), 2, 1, ts("2025-10-05 00:00:00"), ts("2025-10-05 00:00:00"), Decimal("0.500")),
    ]


def test_member_activation_reproduces_cohorts(spark, golden):
    detail = jobs.member_activation(spark, golden)
    assert rows(detail, "contact_id", "window_events", "activated") == [
        ("C1", 0, False), ("C2", 1, True), ("C6", 0, False),
    ]


def test_kpi_report_holds_all_seven(spark, golden):
    kpis = {r.kpi for r in jobs.kpi_report(spark, golden).collect()}
    assert kpis == {
        "total_members", "members_by_term", "new_members", "cumulative_members",
        "monthly_active_members", "trailing_active_members", "activation_by_cohort",
    }
