"""Events per second per type in fixed windows of event time (batch)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.functions.times import event_epoch, window_start
from shopsentry.operators.burst import epoch_sql


def event_rate(events: DataFrame, time_col: str = "event_time", window_seconds: int = 60) -> DataFrame:
    """``window_start, event_type, events, per_second`` over well-formed times.

    Windows are ``[start, start + window_seconds)`` of the event's own time,
    regardless of ``dt``, so late rows join the window they happened in. One
    hash aggregation with map-side partial counts.
    """
    if window_seconds < 1:
        raise ValueError(f"window_seconds must be positive, got {window_seconds}")
    timed = events.select("event_type", event_epoch(time_col).alias("_t")).where(
        F.col("_t").isNotNull()
    )
    counted = timed.groupBy(
        window_start(F.col("_t"), window_seconds).alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"))
    return counted.select(
        "window_start",
        "event_type",
        "events",
        (F.col("events") / F.lit(float(window_seconds))).alias("per_second"),
    )


# DuckDB reference of one-minute event rates over view ``risk_log``.
EVENT_RATE_SQL = f"""
WITH timed AS (SELECT event_type, {epoch_sql("event_time")} AS t FROM risk_log)
SELECT make_timestamp((t - (t % 60)) * 1000000) AS window_start, event_type,
       CAST(count(*) AS BIGINT) AS events, count(*) / 60.0 AS per_second
FROM timed WHERE t IS NOT NULL
GROUP BY 1, 2
"""
