"""Run a live job on the event topic until it is stopped.

    spark-submit --packages <the Kafka connector> shopsentry/live.py JOB TARGET CHECKPOINT \\
        --servers HOST:PORT,... --topic NAME [--every "1 minute"]

``JOB`` is ``monitor`` (totals per event type), ``landing`` (raw JSON text by
arrival day), ``traffic`` (both, to be compared), ``bursts`` (burst alerts) or
``wakeups`` (accounts active again after two weeks). Its results go to ``TARGET`` and its
progress to ``CHECKPOINT``; started again with both, it goes on where it
stopped. ``--files`` reads a Parquet mirror of the topic instead of Kafka, and
``--once`` stops when everything present has been read.
"""

from __future__ import annotations

import argparse
import sys

from shopsentry.plans.reconciliation import follow_traffic
from shopsentry.session import build_session
from shopsentry.sources.messages import file_records, kafka_records
from shopsentry.streaming.bursts import store_live_alerts
from shopsentry.streaming.dormant import store_activity
from shopsentry.streaming.landing import land_records
from shopsentry.streaming.monitor import monitor

JOBS = {"monitor": monitor, "landing": land_records, "traffic": follow_traffic, "bursts": store_live_alerts, "wakeups": store_activity}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopsentry.live", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("target")
    parser.add_argument("checkpoint")
    parser.add_argument("--servers", help="Kafka brokers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--starting", default="latest", help="first offsets of a new checkpoint")
    parser.add_argument("--files", help="Parquet mirror of the topic")
    parser.add_argument("--every", default="1 minute", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="stop at the end of what is there")
    args = parser.parse_args(argv)
    if bool(args.files) == bool(args.servers and args.topic):
        parser.error("give either --servers and --topic, or --files")
    if args.job == "traffic" and args.topic and args.starting == "latest":
        parser.error("traffic needs a position that both of its queries find: --starting earliest, or offsets")

    spark = build_session(app_name=f"shopsentry-{args.job}")
    records = file_records(spark, args.files) if args.files else kafka_records(spark, args.servers, args.topic, args.starting)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    started = JOBS[args.job](records, args.target, args.checkpoint, trigger)
    queries = started if isinstance(started, list) else [started]
    if not args.once:
        spark.streams.awaitAnyTermination()  # raises if it failed
    for query in queries:
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
