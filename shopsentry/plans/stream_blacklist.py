"""From the event stream to the blacklist.

Records land as text by arrival day; each landed day is then read as raw
JSON lines, cleaned and flagged with the burst rule, and the clean and
blacklist layers are written for every landed day. Events count on their
arrival day, so a burst whose records arrive on two days is judged per day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from shopsentry.plans.backfill import run_backfill
from shopsentry.plans.daily import Warehouse
from shopsentry.sources.raw import parse_json_lines
from shopsentry.streaming.landing import land_records, read_landed_lines


def stream_to_blacklist(
    spark: SparkSession,
    records: DataFrame,
    landing_root: str,
    checkpoint: str,
    warehouse: Warehouse,
    check_time: datetime | Column | None = None,
) -> DataFrame:
    """Land all available records, then clean and flag every landed day."""
    query = land_records(records, landing_root, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    landed = parse_json_lines(read_landed_lines(spark, landing_root), "line")
    layers = run_backfill(spark, landed, warehouse, check_time, profile=False)
    return layers["alerts"]
