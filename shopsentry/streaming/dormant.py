"""Accounts that wake up after a long silence, while the events stream in.

Two records of an account in the same stretch of ``quiet_days`` are less than
that apart, so a silence lies between the last record of one stretch and the
first of the next. The state is these two times for each account and stretch.
Spark combines a micro-batch before it reaches the state, however busy an
account is, and no record is too late: one that breaks a silence removes its
alert from the next read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsentry.sources.counters import read_latest, write_batch
from shopsentry.streaming.monitor import decode_events, start_stream

DAY = 86_400
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("stretch", T.LongType()),
        T.StructField("seen", T.StructType([T.StructField("first", T.TimestampType()), T.StructField("last", T.TimestampType())])),
    ]
)


def activity(records: DataFrame, quiet_days: int = 14) -> DataFrame:
    """First and last record of each account in each stretch of ``quiet_days``."""
    events = decode_events(records, keep=("timestamp",)).where("user_id is not null and timestamp is not null")
    stretch = F.floor(F.unix_micros("timestamp") / (quiet_days * DAY * 1_000_000))
    return events.groupBy("user_id", stretch.alias("stretch")).agg(F.struct(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).alias("seen"))


def store_activity(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, quiet_days: int = 14) -> StreamingQuery:
    """Keep the activity of all accounts in a store at ``target``, from which
    :func:`read_wakeups` gives the alerts at any time."""
    if quiet_days < 1:
        raise ValueError(f"quiet_days must be at least 1, got {quiet_days}")
    return start_stream(activity(records, quiet_days), lambda batch, batch_id: write_batch(batch, batch_id, target), checkpoint, trigger, store=target)


def wakeups(seen: DataFrame, quiet_days: int = 14) -> DataFrame:
    """``user_id, last_seen, woke_at`` of every silence of ``quiet_days``."""
    before = F.lag("seen.last").over(Window.partitionBy("user_id").orderBy("stretch"))
    pairs = seen.select("user_id", before.alias("last_seen"), F.col("seen.first").alias("woke_at"))
    return pairs.where(F.unix_micros("woke_at") - F.unix_micros("last_seen") >= quiet_days * DAY * 1_000_000)


def read_wakeups(spark: SparkSession, target: str, quiet_days: int = 14) -> DataFrame:
    """The alerts as they stand after the newest micro-batch."""
    return wakeups(read_latest(spark, target, ACTIVITY_SCHEMA, ["user_id", "stretch"], "seen"), quiet_days)
