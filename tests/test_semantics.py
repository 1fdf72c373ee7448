"""Edge cases of the cleaning, matching and KPI rules, on small rows built here.

All names and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from memberpulse.functions.academic import AcademicYear
from memberpulse.operators.identity import email_owner_lookup
from memberpulse.plans import activity, bookings, kpis, members, reports
from memberpulse.schemas import INPUT_SCHEMAS, MEMBER_DIM, MEMBER_EVENTS
from tests.golden import d, ts

AS_OF = "2026-06-30 12:00:00"


def table(spark, schema, rows):
    """Rows given as dicts; missing columns are NULL."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def terms(spark, rows):
    return table(spark, INPUT_SCHEMAS["member_terms"], rows)


def test_academic_year_rule():
    assert AcademicYear.containing("2026-06-30 12:00:00").terms == ("2025 Fall", "2026 Spring", "2026 Summer")
    assert AcademicYear.containing("2026-09-15").terms == ("2026 Fall", "2027 Spring", "2027 Summer")
    assert AcademicYear.containing("2026-08-31 23:59:59").label == "2025-2026"
    assert AcademicYear.containing("2026-09-01").label == "2026-2027"


def test_durations_round_half_away_from_zero(spark):
    base = dict(unique_id="x", start_local_from_slot=ts("2026-01-10 10:00:00"), created=ts("2026-01-01 00:00:00"))
    pairs = [
        ("2026-01-10T10:00:00", "2026-01-10T10:29:29", 29),
        ("2026-01-10T10:00:00", "2026-01-10T10:30:30", 31),
        ("2026-01-10T10:29:30", "2026-01-10T10:00:00", -30),
        ('2026-01-10"T"10:00:00.000', '2026-01-10"T"10:15:00', 15),
        ("", "2026-01-10T10:15:00", None),
        (None, "2026-01-10T10:15:00", None),
        ("garbage", "2026-01-10T10:15:00", None),
    ]
    raw = table(
        spark,
        INPUT_SCHEMAS["expert_bookings_raw"],
        [dict(base, id=i, start_iso_no_tz_from_slot=a, end_iso_no_tz_from_slot=b) for i, (a, b, _) in enumerate(pairs)],
    )
    cleaned = bookings.clean_expert_bookings(raw, AS_OF).collect()
    assert sorted((r.duration is None, r.duration or 0) for r in cleaned) == sorted(
        (want is None, want or 0) for _, _, want in pairs
    )


def test_graduation_year_only_whole_integers(spark):
    values = ["2027", "2026.0", "'27", "n/a", "", None]
    raw = table(
        spark,
        INPUT_SCHEMAS["expert_bookings_raw"],
        [
            dict(id=i, unique_id=f"u{i}", graduation_year=v, start_local_from_slot=ts("2026-01-10 10:00:00"),
                 created=ts("2026-01-01 00:00:00"))
            for i, v in enumerate(values)
        ],
    )
    got = {r.unique_id: r.booker_grad_year for r in bookings.clean_expert_bookings(raw, AS_OF).collect()}
    assert got == {"u0": 2027, "u1": None, "u2": None, "u3": None, "u4": None, "u5": None}
    problems = {(r.unique_id, r.field) for r in bookings.unreadable_booking_fields(raw, AS_OF).collect()}
    assert problems == {("u1", "graduation_year"), ("u2", "graduation_year"), ("u3", "graduation_year")}


def test_academic_year_bounds_and_null_starts(spark):
    starts = [None, "2025-08-31 23:59:59", "2025-09-01 00:00:00", "2026-08-31 23:59:59", "2026-09-01 00:00:00"]
    raw = table(
        spark,
        INPUT_SCHEMAS["expert_bookings_raw"],
        [
            dict(id=i, unique_id=f"u{i}", created=ts("2025-01-01 00:00:00"),
                 start_local_from_slot=ts(s) if s else None)
            for i, s in enumerate(starts)
        ],
    )
    kept = sorted(r.unique_id for r in bookings.clean_expert_bookings(raw, AS_OF).collect())
    assert kept == ["u2", "u3"]


def test_terms_readable_and_rejected(spark):
    df = terms(
        spark,
        [
            dict(contact_id="A", lab_term="2025 Fall", team_member_created=d("2025-09-01")),
            dict(contact_id="A", lab_term="Fall 2025", team_member_created=d("2025-09-02")),
            dict(contact_id="A", lab_term=" 2025 Fall", team_member_created=d("2025-09-03")),
            dict(contact_id="B", lab_term="2025 Winter", team_member_created=d("2025-09-04")),
            dict(contact_id="C", lab_term="2026 spring ", team_member_created=d("2026-01-04")),
            dict(contact_id=None, lab_term="2025 Fall", team_member_created=d("2025-09-05")),
            dict(contact_id="D", lab_term=None),
        ],
    )
    dim = {r.contact_id: r.last_term for r in members.build_member_dim(df).collect()}
    assert dim == {"A": "2025 Fall", "C": "2026 spring "}
    reasons = sorted((r.lab_term or "", r.reason) for r in members.rejected_member_terms(df).collect())
    assert reasons == sorted(
        [("Fall 2025", "bad_year"), (" 2025 Fall", "bad_year"), ("2025 Winter", "no_season"),
         ("2025 Fall", "no_contact"), ("", "no_season")]
    )
    with pytest.raises(Exception):
        members.build_member_dim(df, strict=True).collect()


def test_latest_row_wins_whole_and_join_date_from_earliest(spark):
    df = terms(
        spark,
        [
            dict(contact_id="A", lab_term="2024 Fall", team_member_created=d("2024-09-10"),
                 preferred_email="old@x.example", gender="F", team="T1"),
            dict(contact_id="A", lab_term="2026 Spring", team_member_created=d("2024-01-01"),
                 preferred_email=None, gender=None, team="T2"),
        ],
    )
    (row,) = members.build_member_dim(df).collect()
    assert row.preferred_email_norm is None and row.gender is None
    assert row.last_team == "T2" and row.first_team == "T1"
    assert row.join_date == d("2024-09-10")


def test_dimension_ignores_input_order(spark):
    base = [
        dict(contact_id=f"M{i % 7}", lab_term=f"{2020 + i % 4} {['Spring', 'Summer', 'Fall'][i % 3]}",
             team_member_created=d("2024-01-01") + dt.timedelta(days=i % 5), team=f"T{i % 3}",
             preferred_email=f"m{i % 4}@x.example", first_name=f"N{i % 2}")
        for i in range(60)
    ]
    shuffled = base[:]
    random.Random(7).shuffle(shuffled)
    a = sorted(members.build_member_dim(terms(spark, base)).collect())
    b = sorted(members.build_member_dim(terms(spark, shuffled).repartition(5)).collect())
    assert a == b


def test_email_priority_and_blank_matching(spark):
    dim = table(
        spark,
        MEMBER_DIM,
        [
            dict(contact_id="B", secondary_email_norm="shared@x.example"),
            dict(contact_id="A", preferred_email_norm="shared@x.example"),
            dict(contact_id="C", permanent_email_norm="tie@x.example"),
            dict(contact_id="D", permanent_email_norm="tie@x.example"),
            dict(contact_id="E", preferred_email_norm=""),
        ],
    )
    owners = {r.email: (r.owner_id, r.owner_rank, r.holders) for r in email_owner_lookup(dim).collect()}
    assert owners == {"shared@x.example": ("A", 1, 2), "tie@x.example": ("C", 3, 2), "": ("E", 1, 1)}
    feed = table(
        spark,
        INPUT_SCHEMAS["scheduler_bookings"],
        [
            dict(id="1", booker_email=" SHARED@x.example ", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
            dict(id="2", booker_email="", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
            dict(id="3", booker_email=None, starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
            dict(id="4", booker_email="\ttie@x.example", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
        ],
    )
    got = {r.source_record_id: r.student_id for r in activity.scheduler_events(feed, dim).collect()}
    assert got == {"1": "A", "2": "E", "3": None, "4": None}


def test_dedup_after_matching_keeps_best_matched_row(spark):
    dim = table(spark, MEMBER_DIM, [dict(contact_id="A", permanent_email_norm="a@x.example")])
    feed = table(
        spark,
        INPUT_SCHEMAS["scheduler_bookings"],
        [
            dict(id="9", booker_email="nobody@x.example", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
            dict(id="9", booker_email="A@X.example", starting_at=ts("2026-02-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
            dict(id="9", booker_email="nobody@x.example", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00")),
        ],
    )
    (row,) = activity.scheduler_events(feed, dim).collect()
    assert (row.student_id, row.event_at, row.booker_email_norm) == ("A", ts("2026-02-01 10:00:00"), "a@x.example")


def test_registration_takes_earlier_listing_and_drops_unknown_events(spark):
    dim = table(spark, MEMBER_DIM, [dict(contact_id="A", preferred_email_norm="a@x.example")])
    calendar = table(
        spark,
        INPUT_SCHEMAS["calendar_events"],
        [dict(id="E", starts_at=ts("2026-03-02 18:00:00")), dict(id="E", starts_at=ts("2026-03-01 18:00:00"))],
    )
    attendees = table(
        spark,
        INPUT_SCHEMAS["event_attendees"],
        [dict(event_id="E", attendee_id="p", first="A", last=None, email="a@x.example"),
         dict(event_id="X", attendee_id="q", email="a@x.example")],
    )
    (row,) = activity.registration_events(attendees, calendar, dim).collect()
    assert (row.event_key, row.event_at, row.booker_name) == ("eventbrite_E:p", ts("2026-03-01 18:00:00"), None)


def test_activation_rate_rounds_half_up(spark):
    members_rows = [
        dict(contact_id=f"M{i:03d}", school_1="Aldermere College", first_term="2025 Fall", last_term="2025 Fall",
             join_date=d("2025-09-10"))
        for i in range(400)
    ]
    facts_rows = [
        dict(event_key=f"k{i}", source_system="oncehub", source_record_id=str(i), event_type="booking",
             event_at=ts("2025-09-20 10:00:00"), student_id=f"M{i:03d}")
        for i in range(201)
    ]
    dim = table(spark, MEMBER_DIM, members_rows)
    facts = table(spark, MEMBER_EVENTS, facts_rows)
    (row,) = kpis.activation_by_cohort(dim, facts, AS_OF).collect()
    assert (row.new_members, row.activated, row.activation_rate) == (400, 201, Decimal("0.503"))


def test_empty_dimension_gives_zero_rows_and_zeros(spark):
    dim = table(spark, MEMBER_DIM, [])
    facts = table(spark, MEMBER_EVENTS, [])
    assert kpis.total_members(dim, AS_OF).collect()[0][0] == 0
    assert kpis.new_members(dim, AS_OF).collect()[0][0] == 0
    assert kpis.trailing_active_members(facts, dim, AS_OF).collect()[0][0] == 0
    assert kpis.members_by_term(dim, AS_OF).count() == 0
    assert kpis.monthly_active_members(facts, dim, AS_OF).count() == 0
    assert kpis.activation_by_cohort(dim, facts, AS_OF).count() == 0


def test_terms_compare_exactly_for_current_members(spark):
    dim = table(
        spark,
        MEMBER_DIM,
        [
            dict(contact_id="A", school_1="Aldermere College", last_term="2026 spring"),
            dict(contact_id="B", school_1="Aldermere College", last_term="2026 Spring "),
            dict(contact_id="C", school_1="Aldermere College", last_term="2026 Fall"),
            dict(contact_id="D", school_1="ALDERMERE law", last_term="2026 Spring"),
            dict(contact_id="E", school_1="Aldermere", last_term="2026 Spring"),
            dict(contact_id="F", school_1=None, last_term="2026 Spring"),
        ],
    )
    assert kpis.total_members(dim, AS_OF).collect()[0][0] == 1


def test_blank_emails_can_be_kept_from_matching(spark):
    dim = table(spark, MEMBER_DIM, [dict(contact_id="E", preferred_email_norm="")])
    feed = table(
        spark,
        INPUT_SCHEMAS["scheduler_bookings"],
        [dict(id="1", booker_email="  ", starting_at=ts("2026-01-01 10:00:00"), created_at=ts("2026-01-01 09:00:00"))],
    )
    empty = table(spark, INPUT_SCHEMAS["expert_bookings"], [])
    attendees = table(spark, INPUT_SCHEMAS["event_attendees"], [])
    calendar = table(spark, INPUT_SCHEMAS["calendar_events"], [])
    (matched,) = activity.build_member_events(feed, empty, attendees, calendar, dim).collect()
    (kept_out,) = activity.build_member_events(feed, empty, attendees, calendar, dim, match_blank=False).collect()
    assert (matched.student_id, kept_out.student_id) == ("E", None)


def test_key_violations_reports_each_rule(spark):
    from memberpulse.operators.validation import ValidationError, key_violations, require_valid

    facts = table(
        spark,
        MEMBER_EVENTS,
        [
            dict(event_key="k1", source_system="oncehub", source_record_id="1", event_type="booking"),
            dict(event_key="k1", source_system="oncehub", source_record_id="1", event_type="booking"),
            dict(event_key=None, source_system="oncehub", source_record_id=None, event_type="booking"),
            dict(event_key="k2", source_system=None, source_record_id="2", event_type="booking"),
            dict(event_key="k3", source_system="oncehub", source_record_id="3", event_type="booking"),
        ],
    )
    required = ("event_key", "source_system", "source_record_id", "event_type")
    found = sorted((r.rule, r.key or "", r.rows) for r in key_violations(facts, "event_key", required).collect())
    assert found == [
        ("duplicate_key", "k1", 2),
        ("null_key", "", 1),
        ("null_source_record_id", "", 1),
        ("null_source_system", "k2", 1),
    ]
    with pytest.raises(ValidationError):
        require_valid(facts, "member_events", "event_key", required)
    require_valid(facts.where("event_key = 'k3'"), "member_events", "event_key", required)


def test_a_mistyped_year_stops_no_job(spark):
    # Made up: a year typed twice.
    df = terms(
        spark,
        [
            dict(contact_id="A", lab_term="2025202520 Fall", team_member_created=d("2025-09-01")),
            dict(contact_id="B", lab_term="2025 Fall", team_member_created=d("2025-09-01")),
        ],
    )
    dim = members.build_member_dim(df)
    assert {r.contact_id for r in dim.collect()} == {"A", "B"}
    counts = {r.term_year: (r.term_ordinal, r.members) for r in members.term_enrollment_counts(df).collect()}
    assert counts == {2025202520: (None, 1), 2025: (20253, 1)}
    assert members.member_term_path(df).count() == 2
    assert members.returning_members_by_first_term(dim).count() == 2


def test_event_ids_may_hold_the_key_separator(spark):
    calendar = spark.createDataFrame([("E:1", None)], "id string, starts_at timestamp_ntz")
    attendees = spark.createDataFrame([("E:1", "a")], "event_id string, attendee_id string")
    facts = spark.createDataFrame([("E:1:a", "M")], "source_record_id string, student_id string")
    (row,) = reports.event_registration_counts(calendar, attendees, facts).collect()
    assert (row.event_id, row.registrations, row.matched_members) == ("E:1", 1, 1)


def test_unmatched_facts_alone_equal_those_among_all(spark):
    dim = table(spark, MEMBER_DIM, [dict(contact_id="m1", preferred_email_norm="a@x.example")])
    # Repeats of one booking, made up: a match in any of them makes it a member's.
    rows = [("b1", "a@x.example", "Ann"), ("b1", "z@x.example", "Zoe"), ("b2", "y@x.example", "Yan"),
            ("b2", "w@x.example", "Wim"), ("b3", None, None), ("b4", "a@x.example", None)]
    feed = [dict(id=i, booker_email=e, booker=n, created_at=ts("2026-01-01 00:00:00")) for i, e, n in rows]
    feeds = [table(spark, INPUT_SCHEMAS["scheduler_bookings"], feed)] + [
        table(spark, INPUT_SCHEMAS[name], []) for name in ("expert_bookings", "event_attendees", "calendar_events")
    ]
    want = activity.build_member_events(*feeds, dim).where("student_id IS NULL").collect()
    assert sorted(activity.build_member_events(*feeds, dim, unmatched_only=True).collect()) == sorted(want)
    assert {(r.source_record_id, r.booker_name) for r in want} == {("b2", "Wim"), ("b3", None)}
