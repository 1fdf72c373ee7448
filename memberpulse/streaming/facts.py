"""Incremental member facts and registration counts over streamed feeds.

Scheduler bookings and event registrations arrive as unbounded streams in any
order and any micro-batch split. Each arriving row is conformed and matched
to a member exactly as in the batch fact build (a stream-static equi-join
with the email owner table), and the best candidate per source key is kept
by a streaming aggregation: the minimum of the same order-encoding struct the
batch build uses. Spark's state store, on disk, holds one row per source key, so a
late row or a correction changes only its own key, nothing is dropped for
lateness, and the final state equals the batch result whatever the arrival
order.

Each micro-batch emits the keys whose best row changed (update mode). The
sink writes them to ``<sink>/updates/batch_id=<n>``, overwriting that folder
when a batch is replayed after a failure, so together with the checkpoint
the output is exactly-once. Every few batches it also writes a snapshot of
the newest version of every key; readers take the newest snapshot plus the
updates after it, so reads do not grow with the length of the log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from memberpulse.functions.academic import ts_lit
from memberpulse.functions.cleaning import month_start
from memberpulse.operators.identity import email_owners
from memberpulse.operators.query import sql
from memberpulse.plans.members import in_population
from memberpulse.plans.activity import best_matched_sql, registration_candidates_sql, scheduler_candidates_sql
from memberpulse.schemas import MEMBER_EVENTS, columns
from memberpulse.sources.tables import stage
from memberpulse.sources.workspace import fresh_dir

BATCH_COLUMN = "batch_id"


def member_event_updates(
    bookings: DataFrame, attendees: DataFrame, calendar: DataFrame, dim: DataFrame
) -> DataFrame:
    """Streaming best fact per source key from streaming ``bookings`` and ``attendees``.

    ``calendar`` and ``dim`` are static. The owner of every email is worked out
    and stored once, before the stream starts, not again in every micro-batch.
    The result is a streaming aggregate to run in update mode.
    """
    spark = dim.sparkSession
    owners = spark.read.parquet(stage(email_owners(dim), fresh_dir(spark, "owners"), "owners"))
    candidates = f"{scheduler_candidates_sql()}\nUNION ALL\n{registration_candidates_sql()}"
    return sql(
        spark,
        best_matched_sql(candidates, "SELECT * FROM {owners}"),
        bookings=bookings,
        attendees=attendees,
        calendar=calendar,
        owners=owners,
    )


# Where a stream keeps its state if the session doesn't say: on local disk, within a fixed part of an
# executor's memory, however many keys there are. A batch uploads only what it changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}

# Every this many micro-batches the sink also writes a snapshot of the newest version of each key.
SNAPSHOT_EVERY = 10


def _updates(sink: str) -> str:
    return f"{sink.rstrip('/')}/updates"


def _snapshots(sink: str) -> str:
    return f"{sink.rstrip('/')}/snapshots"


def batch_ids(spark: SparkSession, folder: str, schema) -> list[int]:
    """Batch numbers present under ``folder`` (from its file listing; empty if it does not exist)."""
    try:
        files = spark.read.schema(f"{_ddl(schema)}, {BATCH_COLUMN} BIGINT").parquet(folder).inputFiles()
    except AnalysisException:
        return []
    marker = f"/{BATCH_COLUMN}="
    return sorted({int(f.split(marker, 1)[1].split("/", 1)[0]) for f in files if marker in f})


def batch_writer(sink: str, schema=None, keys: tuple[str, ...] = (), snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function for a sink of keyed updates.

    Batch ``n`` goes to ``<sink>/updates/batch_id=n``, replacing any earlier
    attempt of the same batch. Given ``schema`` and ``keys``, every
    ``snapshot_every``-th batch also writes the newest version of every key
    to ``<sink>/snapshots/batch_id=n``, so readers start from the latest
    snapshot instead of the whole update log. A snapshot depends only on
    batches up to ``n``, so a replayed batch rewrites the same snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{_updates(sink)}/{BATCH_COLUMN}={batch_id}")
        if schema is not None and keys and (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            snapshot = latest_versions(spark, sink, schema, keys, upto=batch_id)
            snapshot.write.mode("overwrite").parquet(f"{_snapshots(sink)}/{BATCH_COLUMN}={batch_id}")

    return write


def start_update_stream(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str | None = None,
    keys: tuple[str, ...] = (),
    snapshot_every: int = SNAPSHOT_EVERY,
    writer=None,
) -> StreamingQuery:
    """Run a streaming aggregate into ``sink`` in update mode, recording progress under ``checkpoint``.

    A stopped query restarted with the same checkpoint resumes from the last
    committed batch without loss or duplicates. With ``keys``, the sink also
    keeps periodic snapshots (see :func:`batch_writer`); ``writer`` replaces
    the per-batch function (see :func:`monthly_counts_writer`).
    """
    schema = updates.schema if keys else None
    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(writer or batch_writer(sink, schema, keys, snapshot_every))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A query takes over its session's settings when it starts.
    conf = updates.sparkSession.conf
    added = [key for key in STATE_STORE if conf.get(key, None) is None]
    for key in added:
        conf.set(key, STATE_STORE[key])
    try:
        return writer.start()
    finally:
        for key in added:
            conf.unset(key)


def latest_versions(
    spark: SparkSession, sink: str, schema, keys: tuple[str, ...], upto: int | None = None
) -> DataFrame:
    """The newest version of every key written by a streaming sink of updates.

    Reads the newest snapshot (at or before ``upto``) and the updates after
    it. An aggregate (``max_by`` on the batch number), combined map-side, so
    a key updated in many batches costs one partial row per map task.
    """
    cols = ", ".join(f"newest.`{f.name}` AS `{f.name}`" for f in schema.fields)
    row = ", ".join(f"'{f.name}', `{f.name}`" for f in schema.fields)
    group = ", ".join(f"`{k}`" for k in keys)
    ddl = f"{_ddl(schema)}, {BATCH_COLUMN} BIGINT"
    snapshots = [n for n in batch_ids(spark, _snapshots(sink), schema) if upto is None or n <= upto]
    base = snapshots[-1] if snapshots else -1
    bound = "" if upto is None else f" AND {BATCH_COLUMN} <= {int(upto)}"
    frames = {"updates": spark.read.schema(ddl).parquet(_updates(sink))}
    parts = [f"SELECT * FROM {{updates}} WHERE {BATCH_COLUMN} > {base}{bound}"]
    if base >= 0:
        frames["snapshot"] = spark.read.schema(ddl).parquet(_snapshots(sink))
        parts.append(f"SELECT * FROM {{snapshot}} WHERE {BATCH_COLUMN} = {base}")
    versions = " UNION ALL ".join(parts)
    return sql(
        spark,
        f"""
        SELECT {cols} FROM (
          SELECT {group}, max_by(named_struct({row}), {BATCH_COLUMN}) AS newest
          FROM ({versions}) GROUP BY {group}
        )
        """,
        **frames,
    )


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def streamed_member_events(spark: SparkSession, sink: str) -> DataFrame:
    """The fact table maintained by :func:`start_update_stream` over :func:`member_event_updates`."""
    return latest_versions(spark, sink, MEMBER_EVENTS, ("event_key",))


def registration_pair_updates(attendees: DataFrame) -> DataFrame:
    """Streaming per-(event, attendee) registration counts and latest registration time.

    Keying the state by the pair spreads even the showcase event across
    partitions; the per-event roll-up happens when the counts are read.
    """
    return sql(
        attendees.sparkSession,
        """
        SELECT event_id, attendee_id, count(1) AS registrations, max(created_at) AS last_created_at
        FROM {attendees} GROUP BY event_id, attendee_id
        """,
        attendees=attendees,
    )


PAIR_SCHEMA = columns(
    "event_id STRING, attendee_id STRING, registrations BIGINT, last_created_at TIMESTAMP_NTZ"
)


def streamed_registration_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per event: registrations, distinct attendees and latest registration time, from the pair sink."""
    pairs = latest_versions(spark, sink, PAIR_SCHEMA, ("event_id", "attendee_id"))
    return sql(
        spark,
        """
        SELECT event_id, CAST(sum(registrations) AS BIGINT) AS registrations,
               CAST(count(1) AS BIGINT) AS attendees, max(last_created_at) AS last_created_at
        FROM {pairs} GROUP BY event_id
        """,
        pairs=pairs,
    )


MONTH_MEMBER_SCHEMA = columns("month TIMESTAMP_NTZ, student_id STRING, facts BIGINT")


def monthly_counts_writer(sink: str, counts_sink: str, start, end, snapshot_every: int = SNAPSHOT_EVERY):
    """A ``foreachBatch`` function that maintains facts and per-(month, member) fact counts.

    Each batch's updated facts are written as in :func:`batch_writer`. The
    previous version of every updated fact (newest snapshot plus later
    updates, limited to the batch's keys) leaves its (month, member) with
    -1 and the new version enters with +1, counting only facts with
    ``start <= event_at <= end``. Changed counts go to ``counts_sink`` as
    keyed updates, so a correction moves a fact between months exactly once
    and a replayed batch rewrites the same output.
    """
    write_facts = batch_writer(sink, MEMBER_EVENTS, ("event_key",), snapshot_every)
    write_counts = batch_writer(counts_sink, MONTH_MEMBER_SCHEMA, ("month", "student_id"), snapshot_every)
    def window(alias: str = "") -> str:
        return (
            f"{alias}event_at BETWEEN {ts_lit(start)} AND {ts_lit(end)} AND {alias}student_id IS NOT NULL"
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written first and read back, so that the stream's state is worked through once, not for every use below.
        write_facts(batch, batch_id)
        new = spark.read.schema(MEMBER_EVENTS).parquet(f"{_updates(sink)}/{BATCH_COLUMN}={batch_id}")
        before = batch_ids(spark, _updates(sink), MEMBER_EVENTS)
        previous = (
            latest_versions(spark, sink, MEMBER_EVENTS, ("event_key",), upto=batch_id - 1)
            if [b for b in before if b < batch_id] else None
        )
        frames = {"new": new}
        old_part = ""
        if previous is not None:
            frames["old"] = previous
            old_part = f"""
              UNION ALL
              SELECT {month_start('o.event_at')} AS month, o.student_id, -1 AS d
              FROM {{old}} o LEFT SEMI JOIN {{new}} n ON o.event_key = n.event_key
              WHERE {window('o.')}
            """
        deltas = sql(
            spark,
            f"""
            SELECT month, student_id, sum(d) AS d FROM (
              SELECT {month_start('event_at')} AS month, student_id, 1 AS d FROM {{new}} WHERE {window()}
              {old_part}
            ) GROUP BY month, student_id HAVING sum(d) <> 0
            """,
            **frames,
        )
        counted = batch_ids(spark, _updates(counts_sink), MONTH_MEMBER_SCHEMA)
        if [b for b in counted if b < batch_id]:
            prior = latest_versions(spark, counts_sink, MONTH_MEMBER_SCHEMA, ("month", "student_id"), upto=batch_id - 1)
            counts = sql(
                spark,
                """
                SELECT d.month, d.student_id, CAST(coalesce(p.facts, 0) + d.d AS BIGINT) AS facts
                FROM {deltas} d LEFT JOIN {prior} p ON d.month = p.month AND d.student_id = p.student_id
                """,
                deltas=deltas,
                prior=prior,
            )
        else:
            counts = sql(spark, "SELECT month, student_id, CAST(d AS BIGINT) AS facts FROM {deltas}", deltas=deltas)
        write_counts(counts, batch_id)

    return write


def streamed_monthly_active_members(spark: SparkSession, counts_sink: str, dim: DataFrame) -> DataFrame:
    """Monthly active population members from the maintained (month, member) fact counts."""
    counts = latest_versions(spark, counts_sink, MONTH_MEMBER_SCHEMA, ("month", "student_id"))
    return sql(
        spark,
        f"""
        SELECT c.month, CAST(count(1) AS BIGINT) AS active_members
        FROM {{counts}} c LEFT SEMI JOIN (SELECT contact_id FROM {{dim}} WHERE {in_population('school_1')}) p
          ON c.student_id = p.contact_id
        WHERE c.facts > 0
        GROUP BY c.month ORDER BY c.month
        """,
        counts=counts,
        dim=dim,
    )
