"""Approximate and graph queries against brute-force answers; plan shapes of the main jobs."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from memberpulse import jobs
from memberpulse.operators.similar_names import LONG_NAME, closest_names
from memberpulse.operators.identity import EMAIL_FIELDS


def test_approx_distinct_emails_within_five_percent(spark, small_dir):
    distinct = defaultdict(set)
    for r in jobs.feed_emails(spark, small_dir).collect():
        distinct[r.source_system].add(r.email)
    exact = {source: len(values) for source, values in distinct.items()}
    approx = {r.source_system: r.approx_emails for r in jobs.approx_distinct_feed_emails(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for source, n in exact.items():
        assert abs(approx[source] - n) <= 0.05 * n


def test_approx_monthly_active_within_five_percent(spark, small_dir):
    exact = {r.month: r.active_members for r in jobs.monthly_active_members(spark, small_dir).collect()}
    approx = {r.month: r.approx_active_members for r in jobs.approx_monthly_active_members(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_heavy_hitters_cover_every_email_over_one_percent(spark, small_dir):
    values = [r.email for r in jobs.feed_emails(spark, small_dir).collect()]
    counts = Counter(values)
    n = len(values)
    got = {r.email: r.approx_count for r in jobs.approx_top_feed_emails(spark, small_dir).collect()}
    for email, c in counts.items():
        if c >= 0.01 * n:
            assert email in got and abs(got[email] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert email not in got


def test_lead_time_quantiles_are_actual_values_of_the_right_rank(spark, small_dir):
    facts = jobs.member_events(spark, small_dir)
    leads = defaultdict(list)
    for r in facts.where("booked_at <= event_at").select("source_system", "booked_at", "event_at").collect():
        leads[r.source_system].append((r.event_at - r.booked_at).total_seconds() / 3600)
    for r in jobs.booking_lead_time_quantiles(spark, small_dir).collect():
        values = sorted(leads[r.source_system])
        n = len(values)
        assert r.facts == n
        for q, got in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, got, abs_tol=1e-6)]
            assert ranks, f"{got} is not a lead time of {r.source_system}"
            target = math.ceil(q * n)
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_duplicate_clusters_match_union_find(spark, small_dir):
    dim = jobs.member_dim(spark, small_dir).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    holders = defaultdict(set)
    for row in dim:
        for col, _, _ in EMAIL_FIELDS:
            email = row[col]
            if email:
                holders[email].add(row.contact_id)
    for ids in holders.values():
        ids = sorted(ids)
        for other in ids[1:]:
            parent[find(other)] = find(ids[0])
    groups = defaultdict(list)
    for cid in {c for ids in holders.values() if len(ids) > 1 for c in ids}:
        groups[find(cid)].append(cid)
    want = {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}
    got = {r.contact_id: (r.cluster_id, r.cluster_size) for r in jobs.duplicate_member_clusters(spark, small_dir).collect()}
    assert got == want


PLAN_JOBS = (
    "build_member_dim",
    "scheduler_events",
    "registration_events",
    "kpi_report",
    "activation_by_cohort",
    "daily_trailing_active_members",
    "member_activity_summary",
    "superseded_member_emails",
)


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_have_no_nested_loops_products_or_python(spark, small_dir, name, capsys):
    getattr(jobs, name)(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "Scan parquet" in plan
    for forbidden in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, f"{name} plans a {forbidden}"


def test_member_emails_are_never_planned_as_broadcasts(spark, small_dir, capsys):
    jobs.superseded_member_emails(spark, small_dir).explain()
    assert "BroadcastHashJoin [email" not in capsys.readouterr().out


def test_scans_read_only_needed_columns(spark, small_dir, capsys):
    jobs.total_members(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema" in plan and "account_id" not in plan and "team_lead" not in plan


def test_name_matching_equals_brute_force(spark, small_dir):
    import re

    def key(name):
        if name is None:
            return None
        tokens = sorted(re.sub(r"[ \t\n\x0b\f\r]+", " ", name.lower()).strip(" ").split(" "))
        joined = " ".join(tokens)
        return joined or None

    holders = defaultdict(set)
    for r in jobs.member_dim(spark, small_dir).collect():
        k = key(r.full_name)
        if k:
            holders[k].add(r.contact_id)
    unique = {k: next(iter(v)) for k, v in holders.items() if len(v) == 1}
    want = {}
    for r in jobs.member_events(spark, small_dir).where("student_id IS NULL").collect():
        k = key(r.booker_name)
        if k in unique:
            want[r.event_key] = unique[k]
    links = jobs.name_based_member_matching(spark, small_dir).collect()
    got = {r.event_key: r.matched_contact_id for r in links if r.similarity == 1}
    assert got == want and got
    assert {r.event_key for r in links if r.similarity < 1}.isdisjoint(want)


def test_closest_names_equal_comparing_all(spark):
    import random

    pick = random.Random(4)
    known = ["".join(pick.choices("abcé ", k=pick.randint(1, 24))) for _ in range(150)] + ["ann", "ann"]
    asked = [None, "an", "zzz"]
    for name in known:
        for _ in range(pick.randint(0, 3)):
            at = pick.randint(0, len(name))
            name = name[:at] + pick.choice(["", "b", "x"]) + name[at + pick.randint(0, 1) :]
        asked.append(name)

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    expected = {}
    for name in set(asked) - {None, ""}:
        found = sorted((edits(name, k), k) for k in set(known))
        found = [(n, k) for n, k in found if n <= (2 if min(len(name), len(k)) >= LONG_NAME else 1)]
        if found:
            expected[name] = (found[0][1], found[0][0], sum(n == found[0][0] for n, _ in found))
    frames = [spark.createDataFrame([(n,) for n in names if n != ""], "name string") for names in (asked, known)]
    assert {r.name: tuple(r)[1:] for r in closest_names(*frames).collect()} == expected


def test_activation_model_beats_the_base_rate_on_held_out_members(spark):
    from memberpulse.plans import likelihood
    from tests.conftest import data_dir

    source = data_dir("sf0.1")
    dim = jobs.member_dim(spark, source)
    facts = jobs.member_events(spark, source, dim)
    (row,) = likelihood.held_out_brier(dim, facts, jobs.AS_OF, "2024-09-01").collect()
    assert row.members > 1000
    assert row.model_brier < row.prior_brier


def test_activation_scores_cover_this_years_new_members(spark, small_dir):
    scores = jobs.activation_likelihood_model(spark, small_dir).collect()
    assert len(scores) == jobs.new_members(spark, small_dir).collect()[0][0]
    assert all(0.0 < r.score < 1.0 for r in scores)
    assert all((r.activated is None) == (not r.matured) for r in scores)


def test_academic_year_bounds_reach_the_scan(spark, small_dir, capsys):
    jobs.clean_expert_bookings(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(start_local_from_slot" in plan and "LessThan(start_local_from_slot" in plan


@pytest.mark.parametrize(
    "name",
    [
        "activation_by_join_month_all",
        "activation_likelihood_model",
        "approx_monthly_active_members",
        "daily_trailing_active_members",
        "monthly_active_members",
        "monthly_active_members_by_source",
        "most_active_members",
        "trailing_active_members",
        "weekly_active_members",
    ],
)
def test_members_and_their_emails_are_not_broadcast_to_match_facts(spark, small_dir, name, capsys):
    getattr(jobs, name)(spark, small_dir).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "BroadcastHashJoin" in line]
    matched = ("booker_email_norm#", "student_id#")
    built_right = [line for line in joins if "BuildRight" in line and line.split("BroadcastHashJoin [")[1].startswith(matched)]
    assert not built_right


def test_members_meet_only_as_many_similar_experts_as_they_can_need(spark, small_dir, capsys):
    jobs.expert_recommendations(spark, small_dir).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "nearness#" in line]
    assert joins


def test_facts_without_names_and_booking_times_move_neither(spark, small_dir):
    dim = jobs.member_dim(spark, small_dir)
    whole = jobs.member_events(spark, small_dir, dim)
    linked = jobs.member_events(spark, small_dir, dim, ("event_key", "student_id"))
    plan = linked._jdf.queryExecution().optimizedPlan().toString()
    assert "booker_name" not in plan and "booked_at" not in plan
    assert sorted(linked.collect(), key=str) == sorted(whole.select("event_key", "student_id").collect(), key=str)
