"""The live counters and the landing side by side on one event topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsentry.sources.raw import parse_json_lines
from shopsentry.streaming.landing import land_records, read_landed_lines
from shopsentry.streaming.monitor import read_type_counts, store_type_counts


def follow_traffic(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Count and land the same stream. Each query keeps its own progress, so a
    new topic must be read from a position that both find again: ``earliest``
    or given offsets, not ``latest``."""
    return [
        store_type_counts(records, f"{target}/counts", f"{checkpoint}/counts", trigger),
        land_records(records, f"{target}/landing", f"{checkpoint}/landing", trigger),
    ]


def read_reconciliation(spark: SparkSession, target: str) -> DataFrame:
    """``event_type, live_count, landed_count`` as both sides stand now."""
    live = read_type_counts(spark, f"{target}/counts")
    landed = parse_json_lines(read_landed_lines(spark, f"{target}/landing"), "line")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = live.select("event_type", F.col("count").alias("live"), none.alias("landed")).union(landed.select("event_type", none, one))
    return both.groupBy("event_type").agg(F.sum("live").alias("live_count"), F.sum("landed").alias("landed_count"))
