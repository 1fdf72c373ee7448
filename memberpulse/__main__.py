"""Command line: run the monthly refresh, or any single job, on a folder of input tables.

    python -m memberpulse refresh --sources DIR --warehouse DIR [--as-of TS] [--steps a,b]
    python -m memberpulse job NAME --sources DIR [--rows N]
    python -m memberpulse stream --bookings DIR --attendees DIR --calendar PATH --warehouse DIR
                                 --sink DIR --checkpoint DIR [--once]
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from memberpulse import jobs
from memberpulse.plans import pipeline
from memberpulse.schemas import CALENDAR_EVENTS, EVENT_ATTENDEES, SCHEDULER_BOOKINGS
from memberpulse.streaming import facts as streaming
from memberpulse.session import build_session, cluster_conf


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="memberpulse", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    refresh = sub.add_parser("refresh", help="re-runnable monthly rebuild, then the KPIs")
    refresh.add_argument("--sources", required=True, help="folder holding <table>.parquet inputs")
    refresh.add_argument("--warehouse", required=True, help="shared folder of the published tables")
    refresh.add_argument("--as-of", default=None, help="local wall-clock time; default now")
    refresh.add_argument("--steps", default=",".join(pipeline.STEPS), help="subset of " + ",".join(pipeline.STEPS))
    refresh.add_argument("--init", action="store_true", help="first seed the booking table from the sources")

    job = sub.add_parser("job", help="run one job and print its rows")
    job.add_argument("name")
    job.add_argument("--sources", required=True)
    job.add_argument("--rows", type=int, default=50)
    stream = sub.add_parser("stream", help="keep the fact table current from arriving feed files")
    stream.add_argument("--bookings", required=True, help="folder where scheduler booking files arrive")
    stream.add_argument("--attendees", required=True, help="folder where registration files arrive")
    stream.add_argument("--calendar", required=True, help="Parquet path of the event calendar")
    stream.add_argument("--warehouse", required=True, help="warehouse holding the published dimension")
    stream.add_argument("--sink", required=True, help="shared folder for the maintained facts")
    stream.add_argument("--checkpoint", required=True, help="shared folder for stream progress")
    stream.add_argument("--once", action="store_true", help="process what has arrived, then stop")
    stream.add_argument("--every", default="1 minute", help="micro-batch interval when not --once")

    for p in (refresh, job, stream):
        p.add_argument("--executors", type=int, default=None, help="size settings for this many executors")

    args = parser.parse_args(argv)
    spark = build_session(conf=cluster_conf(args.executors) if args.executors else None)
    if args.command == "refresh":
        warehouse = pipeline.Warehouse(args.warehouse)
        if args.init:
            pipeline.init_warehouse(spark, args.sources, warehouse)
        as_of = args.as_of or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")
        steps = [s.strip() for s in args.steps.split(",") if s.strip()]
        result = pipeline.monthly_refresh(spark, args.sources, warehouse, as_of, steps)
        for name, df in result.kpis.items():
            print(f"\n== {name}")
            df.show(truncate=False)
        return 0
    if args.command == "stream":
        updates = streaming.member_event_updates(
            spark.readStream.schema(SCHEDULER_BOOKINGS).parquet(args.bookings),
            spark.readStream.schema(EVENT_ATTENDEES).parquet(args.attendees),
            spark.read.schema(CALENDAR_EVENTS).parquet(args.calendar),
            pipeline.published_member_dim(spark, pipeline.Warehouse(args.warehouse)),
        )
        query = streaming.start_update_stream(
            updates, args.sink, args.checkpoint, available_now=args.once,
            processing_time=None if args.once else args.every, keys=("event_key",),
        )
        query.awaitTermination()
        return 0
    func = getattr(jobs, args.name, None)
    if func is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name}")
    func(spark, args.sources).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
