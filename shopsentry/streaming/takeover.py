"""Payments from another address than a login shortly before, as they happen.

Logins and payments of the log are joined as two streams. The log arrives day
by day, and an event can belong to the day before the one it arrives on. So
once a day's events are seen, those more than two days older can't pair any
more, and the watermark removes them from the state. Time is cut into buckets
of the longest gap, and a login also waits in the next bucket: an account's
events are spread over tasks by bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsentry.functions.times import event_epoch, utc_day_of_epoch
from shopsentry.session import path_exists

TAKEOVER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("user_id", "login_time", "login_ip", "pay_time", "pay_ip", "item_id")])
#: Events arrive on their own day or the next, in any order.
LATENESS = "48 hours"


def _events(log: DataFrame, kind: str, prefix: str, max_seconds: int) -> DataFrame:
    """Timed events of one type, each once, with their bucket."""
    t = event_epoch("event_time")
    day_before = F.date_format(F.date_sub(F.try_to_date("dt", "yyyy-MM-dd"), 1), "yyyy-MM-dd")
    timely = utc_day_of_epoch(t).isin(F.col("dt"), day_before)
    own = log.where((F.col("event_type") == kind) & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull() & timely)
    names = {"event_time": f"{prefix}_time", "ip_address": f"{prefix}_ip", "item_id": f"{prefix}_item"}
    return (
        own.select(F.col("user_id").alias(f"{prefix}_user"), F.timestamp_seconds(t).alias(f"{prefix}_at"), *(F.col(c).alias(n) for c, n in names.items()))
        .withWatermark(f"{prefix}_at", LATENESS)
        .dropDuplicates()
        .withColumn(f"{prefix}_bucket", F.floor(F.unix_seconds(f"{prefix}_at") / (max_seconds + 1)))
    )


def takeover_payments(log: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Pairs of a login and a payment of the same account from another address,
    0 to ``max_seconds`` later. Works on a log read as a stream or at once."""
    if max_seconds < 0:
        raise ValueError(f"max_seconds must not be negative, got {max_seconds}")
    logins = _events(log, "login", "login", max_seconds)
    logins = logins.withColumn("login_bucket", F.explode(F.array("login_bucket", F.col("login_bucket") + 1)))
    payments = _events(log, "pay", "pay", max_seconds)
    same_event = (F.col("login_time") == F.col("pay_time")) & F.col("login_item").eqNullSafe(F.col("pay_item"))
    near = (F.col("pay_at") >= F.col("login_at")) & (F.col("pay_at") <= F.col("login_at") + F.expr(f"interval {int(max_seconds)} seconds"))
    pairs = logins.join(
        payments,
        (F.col("login_user") == F.col("pay_user")) & (F.col("login_bucket") == F.col("pay_bucket")) & near & (F.col("login_ip") != F.col("pay_ip")) & ~same_event,
    )
    return pairs.select(F.col("login_user").alias("user_id"), "login_time", "login_ip", "pay_time", "pay_ip", F.col("pay_item").alias("item_id"))


def store_takeovers(log: DataFrame, target: str, checkpoint: str, trigger: dict | None = None, max_seconds: int = 300) -> StreamingQuery:
    """Append the alerts of each micro-batch to the Parquet table ``target``.
    Progress and open events live in ``checkpoint``."""
    writer = takeover_payments(log, max_seconds).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start(target)


def read_takeovers(spark: SparkSession, target: str) -> DataFrame:
    """Every alert once; logins that differ only in their item give equal ones."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], TAKEOVER_SCHEMA)
    return spark.read.schema(TAKEOVER_SCHEMA).parquet(target).distinct()
