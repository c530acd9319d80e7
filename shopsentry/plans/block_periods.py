"""Block periods: from when until when each account was blocked for its alerts.

An alert blocks its account for some days, from the day that it is about.
Alerts during a block, or on the day after it, prolong it. Every run stores
all periods known by then under its day and starts from those of the newest
day before, so alerts are read once and any past state can be looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsentry.operators.reach import real_day
from shopsentry.session import listed_days, validate_day
from shopsentry.sources.layers import read_layer, write_day

PERIOD_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("blocked_from", T.DateType()),
    T.StructField("blocked_until", T.DateType()),
    T.StructField("alert_days", T.ArrayType(T.DateType())),
    T.StructField("risk_types", T.ArrayType(T.StringType())),
    T.StructField("dt", T.StringType()),
])


def merge_periods(periods: DataFrame, alerts: DataFrame, block_days: int = 7) -> DataFrame:
    """``periods`` with ``alerts`` ``(user_id, dt, risk_type)`` added.

    ``blocked_until`` is the last blocked day. Alerts may come late, in any
    order and again: the result is that of all alerts at once. Periods keep the
    length that they were stored with. Alerts without an account or a real day
    block nobody. An account never has more rows here than it has alert days.
    """
    if block_days < 1:
        raise ValueError(f"block_days must be at least 1, got {block_days}")
    dated = alerts.select("user_id", real_day("dt").alias("blocked_from"), "risk_type").where("user_id is not null and blocked_from is not null")
    new = dated.groupBy("user_id", "blocked_from").agg(F.collect_set("risk_type").alias("risk_types")).select(
        "user_id", "blocked_from", F.date_add("blocked_from", block_days - 1).alias("blocked_until"), F.array("blocked_from").alias("alert_days"), "risk_types"
    )
    order = Window.partitionBy("user_id").orderBy("blocked_from")
    before = F.max("blocked_until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("blocked_from") > F.date_add(before, 1), F.lit(True)).cast("int")
    parts = periods.select(*new.columns).union(new).withColumn("starts", starts)
    numbered = parts.withColumn("period", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    every = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
    return numbered.groupBy("user_id", "period").agg(
        F.min("blocked_from").alias("blocked_from"), F.max("blocked_until").alias("blocked_until"), every("alert_days"), every("risk_types")
    ).drop("period")


def store_periods(spark: SparkSession, root: str, alerts: DataFrame, dt: str, block_days: int = 7) -> DataFrame:
    """Add ``alerts`` to the periods under ``root`` as the run of day ``dt``,
    and return all periods.

    Running a day again replaces what it added, so alerts that a corrected run
    no longer raises are gone from its periods too. Days stored after ``dt``
    have to be run again to follow.
    """
    earlier = [day for day in listed_days(spark, root) if day < validate_day(dt)]
    known = read_layer(spark, root, PERIOD_SCHEMA, earlier[-1]) if earlier else spark.createDataFrame([], PERIOD_SCHEMA)
    write_day(merge_periods(known, alerts, block_days).withColumn("dt", F.lit(dt)), root, dt)
    return read_layer(spark, root, PERIOD_SCHEMA, dt)
