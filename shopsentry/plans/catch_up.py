"""Bring a warehouse up to date after missed or failed runs.

All landed days that are not complete run together, so a long gap costs a few
large Spark jobs instead of several small ones a day. A day counts as complete
only when its last step has succeeded. After a failure the next start repeats
the days of the failed one: layers replace them, and alerts that were served
already are not served again.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.plans.backfill import run_backfill
from shopsentry.plans.daily import Warehouse
from shopsentry.session import listed_days, validate_day
from shopsentry.sources.layers import write_days
from shopsentry.sources.raw import attach_day, define_raw_table, read_raw
from shopsentry.sources.served import export_alerts

#: Layers by the name of their table.
LAYER_TABLES = {"clean": "clean_log", "profile": "user_profile", "blacklist": "blacklist", "served": "served_blacklist"}


def catch_up(
    spark: SparkSession,
    landing_root: str,
    warehouse: Warehouse,
    database: str,
    check_time: datetime | Column | None = None,
) -> list[str]:
    """Run every landed day that ``warehouse`` lacks and list all layers as
    tables of ``database``; returns the days that were run."""
    landed = {validate_day(dt) for dt in listed_days(spark, landing_root)}
    days = sorted(landed.difference(listed_days(spark, warehouse.completed)))
    raw_log = f"{database}.raw_log"
    if not spark.catalog.tableExists(raw_log):
        define_raw_table(spark, raw_log, landing_root)
    for dt in days:
        attach_day(spark, raw_log, dt, f"{landing_root}/dt={dt}")
    if days:
        chosen = F.col("dt").isin(days)
        raw = read_raw(spark, raw_log, fmt="table").where(chosen)
        layers = run_backfill(spark, raw, warehouse, check_time, days=set(days))
        export_alerts(layers["alerts"].where(chosen), warehouse.served, skip_existing=True, days=days)
    warehouse.register(spark, database)
    if days:
        done = spark.createDataFrame([(dt, dt) for dt in days], "day string, dt string")
        write_days(done.coalesce(1), warehouse.completed)
    return days


def layer_rows(spark: SparkSession, database: str, days: list[str]) -> DataFrame:
    """``dt, layer, rows`` of every day and layer table, 0 where it has none."""
    rows = spark.createDataFrame([(dt, layer, 0) for dt in days for layer in LAYER_TABLES], "dt string, layer string, rows long")
    for layer, table in LAYER_TABLES.items():
        held = spark.table(f"{database}.{table}").where(F.col("dt").isin(days)).groupBy("dt").count()
        rows = rows.union(held.select("dt", F.lit(layer), "count"))
    return rows.groupBy("dt", "layer").agg(F.sum("rows").alias("rows"))
