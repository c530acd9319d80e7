"""Events per second per type in fixed windows of arrival time (stream).

A stateful aggregation on ``(window_start, event_type)`` in update mode: each
micro-batch emits the new totals of the windows it touched, and the store
keeps the newest total per window. By default there is no watermark, so
every record counts however late it arrives; the state then holds one row
per window and type, which grows with elapsed time (1,440 windows a day)
and not with the volume of records. A ``watermark`` on the record timestamp
bounds the state instead, at the price of ignoring records that arrive
later than that behind the newest one seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsentry.functions.times import window_start
from shopsentry.sources.counters import read_latest, write_batch
from shopsentry.streaming.monitor import decode_events, start_stream

RATE_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("events", T.LongType(), True),
    ]
)


def windowed_counts(records: DataFrame, window_seconds: int = 60,
                    watermark: str | None = None) -> DataFrame:
    """Running ``window_start, event_type, events`` by record timestamp.

    ``watermark`` (such as ``"10 minutes"``) lets Spark drop the state of
    windows that far behind the newest timestamp seen.
    """
    events = decode_events(records, keep=("timestamp",))
    if watermark:
        events = events.withWatermark("timestamp", watermark)
        grouped = events.groupBy(
            F.window("timestamp", f"{window_seconds} seconds").alias("_w"), "event_type"
        )
        counted = grouped.agg(F.count(F.lit(1)).alias("events"))
        return counted.select(F.col("_w.start").alias("window_start"), "event_type", "events")
    start = window_start(F.unix_seconds("timestamp"), window_seconds)
    return events.groupBy(start.alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def store_event_rates(records: DataFrame, target: str, checkpoint: str, window_seconds: int = 60,
                      trigger: dict | None = None, watermark: str | None = None) -> StreamingQuery:
    """Keep updated window counts in a store at ``target``."""
    counts = windowed_counts(records, window_seconds, watermark)
    return start_stream(counts, lambda batch, batch_id: write_batch(batch, batch_id, target),
                        checkpoint, trigger, store=target)


def read_event_rates(spark: SparkSession, target: str, window_seconds: int = 60) -> DataFrame:
    """``window_start, event_type, events, per_second`` from the store."""
    latest = read_latest(spark, target, RATE_SCHEMA, ["window_start", "event_type"], "events")
    return latest.select(
        "window_start",
        "event_type",
        "events",
        (F.col("events") / F.lit(float(window_seconds))).alias("per_second"),
    )
