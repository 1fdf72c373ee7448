"""Streaming facts: a stopped and resumed query ends where one batch run does."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from memberpulse.plans import activity, members
from memberpulse.schemas import EVENT_ATTENDEES, SCHEDULER_BOOKINGS
from memberpulse.sources.tables import read_input
from memberpulse.streaming import facts as streaming


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_resume_from_checkpoint_without_loss_or_duplicates(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-")
    bookings = read_input(spark, small_dir, "scheduler_bookings")
    attendees = read_input(spark, small_dir, "event_attendees")
    calendar = read_input(spark, small_dir, "calendar_events")
    dim = members.build_member_dim(read_input(spark, small_dir, "member_terms"))

    # Arrival in two rounds: half of each feed, then the rest (rows split by a hash).
    for part, cond in (("first", "pmod(hash(*), 2) = 0"), ("second", "pmod(hash(*), 2) = 1")):
        bookings.where(cond).repartition(3).write.mode("append").parquet(f"{root}/in/bookings")
        attendees.where(cond).repartition(3).write.mode("append").parquet(f"{root}/in/attendees")
        b = spark.readStream.schema(SCHEDULER_BOOKINGS).option("maxFilesPerTrigger", 2).parquet(f"{root}/in/bookings")
        a = spark.readStream.schema(EVENT_ATTENDEES).option("maxFilesPerTrigger", 2).parquet(f"{root}/in/attendees")
        query = streaming.start_update_stream(
            streaming.member_event_updates(b, a, calendar, dim), f"{root}/facts", f"{root}/checkpoint",
            available_now=True, keys=("event_key",), snapshot_every=2,
        )
        query.awaitTermination()

    streamed = streaming.streamed_member_events(spark, f"{root}/facts")
    snapshots = streaming.batch_ids(spark, f"{root}/facts/snapshots", streaming.MEMBER_EVENTS)
    assert snapshots, "expected periodic snapshots of the update log"
    batch = activity.scheduler_events(bookings, dim).unionByName(activity.registration_events(attendees, calendar, dim))
    assert multiset(streamed) == multiset(batch)


def test_replayed_batch_overwrites_its_own_output(spark):
    root = tempfile.mkdtemp(prefix="sink-")
    writer = streaming.batch_writer(f"{root}/sink")
    rows = spark.createDataFrame([("e1", 1), ("e2", 2)], "key string, v int")
    writer(rows, 0)
    writer(rows, 0)
    assert spark.read.parquet(f"{root}/sink/updates").count() == 2


def test_incremental_monthly_counts_equal_batch_after_resume(spark, small_dir):
    from memberpulse.plans import kpis

    root = tempfile.mkdtemp(prefix="stream-")
    bookings = read_input(spark, small_dir, "scheduler_bookings")
    attendees = read_input(spark, small_dir, "event_attendees")
    calendar = read_input(spark, small_dir, "calendar_events")
    dim = members.build_member_dim(read_input(spark, small_dir, "member_terms"))
    start, end = "2025-09-01 00:00:00", "2026-06-30 12:00:00"
    for cond in ("pmod(hash(*), 3) = 0", "pmod(hash(*), 3) <> 0"):
        bookings.where(cond).repartition(3).write.mode("append").parquet(f"{root}/in/bookings")
        attendees.where(cond).repartition(3).write.mode("append").parquet(f"{root}/in/attendees")
        b = spark.readStream.schema(SCHEDULER_BOOKINGS).option("maxFilesPerTrigger", 2).parquet(f"{root}/in/bookings")
        a = spark.readStream.schema(EVENT_ATTENDEES).option("maxFilesPerTrigger", 2).parquet(f"{root}/in/attendees")
        writer = streaming.monthly_counts_writer(f"{root}/facts", f"{root}/counts", start, end, snapshot_every=2)
        query = streaming.start_update_stream(
            streaming.member_event_updates(b, a, calendar, dim), f"{root}/facts", f"{root}/checkpoint",
            available_now=True, writer=writer,
        )
        query.awaitTermination()
    streamed = streaming.streamed_monthly_active_members(spark, f"{root}/counts", dim)
    facts = activity.scheduler_events(bookings, dim).unionByName(activity.registration_events(attendees, calendar, dim))
    assert multiset(streamed) == multiset(kpis.monthly_active_members(facts, dim, end, start))


def test_owners_of_emails_are_worked_out_before_the_stream_starts(spark, small_dir):
    feeds = [
        spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(small_dir)
        for name, schema in (("scheduler_bookings", SCHEDULER_BOOKINGS), ("event_attendees", EVENT_ATTENDEES))
    ]
    dim = members.build_member_dim(read_input(spark, small_dir, "member_terms"))
    updates = streaming.member_event_updates(*feeds, read_input(spark, small_dir, "calendar_events"), dim)
    plan = updates._jdf.queryExecution().analyzed().toString()
    assert "starts_at" in plan and "lab_term" not in plan


def test_a_batch_of_facts_is_worked_out_once_for_facts_and_counts(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    evaluated = spark.sparkContext.accumulator(0)

    def seen(row):
        evaluated.add(1)
        return row

    # Members and events made up for the test.
    at = dt.datetime(2026, 1, 5)
    rows = [(f"k{i}", "oncehub", f"{i}", "booking", None, None, at, at, f"m{i % 3}") for i in range(6)]
    writer = streaming.monthly_counts_writer(f"{root}/facts", f"{root}/counts", "2025-09-01", "2026-06-30")
    for batch_id in range(2):
        batch = spark.sparkContext.parallelize(rows, 2).map(seen)
        writer(spark.createDataFrame(batch, streaming.MEMBER_EVENTS), batch_id)
    assert evaluated.value == 2 * len(rows)


def test_stream_state_is_kept_on_disk_unless_the_session_says_otherwise(spark, small_dir):
    root = tempfile.mkdtemp(prefix="state-")
    key = "spark.sql.streaming.stateStore.providerClass"
    attendees = spark.readStream.schema(EVENT_ATTENDEES).option("pathGlobFilter", "event_attendees.parquet")
    updates = streaming.registration_pair_updates(attendees.parquet(small_dir))
    query = streaming.start_update_stream(updates, f"{root}/pairs", f"{root}/checkpoint", available_now=True)
    query.awaitTermination()
    metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
    assert any(name.startswith("rocksdb") for name in metrics)
    assert spark.conf.get(key, None) is None
