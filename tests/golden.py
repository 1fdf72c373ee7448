"""A small hand-made warehouse whose every output is known, written as Parquet tables.

All names, emails and bookings are made up for the tests. The moment is
2026-06-30 12:00 (academic year 2025-2026), the jobs' fixed ``AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from memberpulse.schemas import INPUT_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def member_terms():
    s = INPUT_SCHEMAS["member_terms"]
    rows = [
        ("C1", "2024 Fall", "2024-09-10", "Ada", "Lo", "old@x.example", None, None, None, "Aldermere College"),
        ("C1", "2026 Spring", "2026-01-20", "Ada", "Lo", " Ada@X.example ", None, None, None, "Aldermere College"),
        ("C2", "2025 Fall", "2025-09-05", "Bo", "", "bo@x.example", None, None, "ada@x.example", "aldermere Law School"),
        ("C3", "2026 Summer", "2026-06-10", "Cy", "Ng", "", "cy@x.example", None, None, "Aldermere College"),
        ("C4", "2025 Fall", "2025-09-20", "Di", "Wu", None, None, "di@x.example", None, "Aldermere"),
        ("C5", "2026 Winter", "2026-01-05", "Ed", "Oz", "ed@x.example", None, None, None, "Aldermere College"),
        ("C6", "2025 Fall", "2025-09-12", "Fay", "Yu", " ", None, None, None, "Aldermere College"),
        ("C7", "2025 Spring", "2025-02-01", "Gil", "Ra", None, None, None, "gil@x.example", "Aldermere College"),
        (None, "2025 Fall", "2025-09-01", "No", "Id", None, None, None, None, "Aldermere College"),
    ]
    out = []
    for cid, term, joined, first, last, pref, sma, perm, sec, school in rows:
        out.append(
            _row(
                s, contact_id=cid, lab_term=term, team_member_created=d(joined), first_name=first,
                last_name=last, preferred_email=pref, sma_registration_email=sma, permanent_email=perm,
                secondary_email=sec, home_school_affiliation_1=school, team=f"Team {cid}",
            )
        )
    return s, out


def scheduler_bookings():
    s = INPUT_SCHEMAS["scheduler_bookings"]
    rows = [
        ("1", "ADA@x.example", "2026-06-15 10:00:00"),
        ("2", "old@x.example", "2024-09-15 10:00:00"),
        ("3", "bo@x.example", "2025-10-05 00:00:00"),
        ("4", "", "2025-10-12 09:00:00"),
        ("5", "gil@x.example", "2026-05-31 12:00:00"),
        ("6", None, "2026-02-01 10:00:00"),
    ]
    return s, [
        _row(s, id=i, booker_email=e, starting_at=ts(at), created_at=ts(at) - dt.timedelta(days=3))
        for i, e, at in rows
    ]


def expert_bookings_raw():
    s = INPUT_SCHEMAS["expert_bookings_raw"]
    rows = [
        (1, "a1", "cy@x.example", "2026-06-20 09:00:00", '2026-06-20"T"09:00:00', '2026-06-20"T"09:29:30', "2027"),
        (2, "a2", "nobody@x.example", "2025-09-01 00:00:00", None, None, ""),
        (3, "a2", "di@x.example", "2025-09-25 10:00:00", "2025-09-25T10:00:00", "2025-09-25T10:45:00", "2026"),
        (4, "a3", "bo@x.example", "2025-08-31 23:59:59", None, None, None),
        (5, "a4", "bo@x.example", "2026-09-01 00:00:00", None, None, None),
    ]
    return s, [
        _row(
            s, id=i, unique_id=u, student_email=e, start_local_from_slot=ts(st),
            start_iso_no_tz_from_slot=a, end_iso_no_tz_from_slot=b, graduation_year=g,
            created=ts(st) - dt.timedelta(days=1),
        )
        for i, u, e, st, a, b, g in rows
    ]


def expert_bookings():
    s = INPUT_SCHEMAS["expert_bookings"]
    return s, [
        _row(s, unique_id="a0", booker_email="gil@x.example", starting_at=ts("2025-03-01 10:00:00"),
             academic_year="2024-2025"),
        _row(s, unique_id="a9", booker_email="bo@x.example", starting_at=ts("2025-11-01 10:00:00"),
             academic_year="2025-2026"),
    ]


def calendar_events():
    s = INPUT_SCHEMAS["calendar_events"]
    return s, [
        _row(s, id="E1", name="Showcase", starts_at=ts("2026-07-04 18:00:00")),
        _row(s, id="E2", name="Mixer", starts_at=ts("2026-06-01 18:00:00")),
    ]


def event_attendees():
    s = INPUT_SCHEMAS["event_attendees"]
    return s, [
        _row(s, event_id="E1", attendee_id="p1", first="Cy", last="Ng", email="cy@x.example"),
        _row(s, event_id="E2", attendee_id="p2", first="Ada", last=None, email="ada@x.example"),
        _row(s, event_id="E9", attendee_id="p3", first="Bo", last="Li", email="bo@x.example"),
    ]


TABLES = {
    "member_terms": member_terms,
    "scheduler_bookings": scheduler_bookings,
    "expert_bookings_raw": expert_bookings_raw,
    "expert_bookings": expert_bookings,
    "calendar_events": calendar_events,
    "event_attendees": event_attendees,
}


def write_tables(spark, folder: str, overrides: dict | None = None) -> str:
    """Write the golden tables (or replacement rows for some of them) under ``folder``."""
    overrides = overrides or {}
    for name, make in TABLES.items():
        schema, rows = make()
        rows = overrides.get(name, rows)
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
