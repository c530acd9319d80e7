"""Burst alerts while the events stream in.

Every event counts for each second from which it lies at most ``max_seconds``
away, so the state is one small set of distinct events for each account and
second. Arrival order and day don't matter, and no event is too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsentry.functions.decode import utf8_text
from shopsentry.functions.times import event_epoch
from shopsentry.sources.counters import read_latest, write_batch
from shopsentry.sources.raw import parse_json_lines
from shopsentry.streaming.monitor import start_stream

LIVE_ALERT_SCHEMA = T.StructType(
    [T.StructField("user_id", T.StringType()), T.StructField("burst_start", T.TimestampType()), T.StructField("events", T.LongType())]
)


def burst_starts(records: DataFrame, n: int = 5, max_seconds: int = 1) -> DataFrame:
    """``user_id, burst_start, events`` for every second with an event of the
    user from which at least ``n`` distinct events lie within ``max_seconds``."""
    events = parse_json_lines(records.select(utf8_text("value").alias("value")))
    timed = events.select("user_id", "item_id", event_epoch("event_time").alias("t")).dropna(subset=["user_id", "t"])
    starts = timed.withColumn("start", F.explode(F.sequence(F.col("t") - max_seconds, F.col("t"))))
    counted = starts.groupBy("user_id", "start").agg(F.collect_set(F.struct("t", "item_id")).alias("found"))
    own = F.exists("found", lambda e: e["t"] == F.col("start"))
    return counted.where(own & (F.size("found") >= n)).select(
        "user_id", F.timestamp_seconds("start").alias("burst_start"), F.size("found").cast("long").alias("events")
    )


def store_live_alerts(
    records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, n: int = 5, max_seconds: int = 1
) -> StreamingQuery:
    """Publish new and grown alerts of each micro-batch to ``target``. Progress
    and state live in ``checkpoint``; a restarted query goes on from there."""
    alerts = burst_starts(records, n, max_seconds)
    return start_stream(alerts, lambda batch, batch_id: write_batch(batch, batch_id, target), checkpoint, trigger, store=target)


def read_live_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Every alert with its latest number of events."""
    return read_latest(spark, target, LIVE_ALERT_SCHEMA, ["user_id", "burst_start"], "events")
