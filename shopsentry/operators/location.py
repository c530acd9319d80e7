"""The location-change rule: a user's address changes within ``max_seconds``.

A ``(dt, user_id)`` is flagged when two of its timed events carry different
non-NULL locations at most ``max_seconds`` apart.

Plan: times are cut into buckets of ``w = max(max_seconds, 1)`` seconds. Two
events in one bucket are at most ``w - 1`` apart, events two or more buckets
apart are more than ``max_seconds`` apart, so only a bucket and its
successor need looking at. Every event is sent to the pair it opens and to
the pair it closes, and one aggregation per ``(dt, user_id, pair)`` keeps the
smallest and largest location and the outer times of each side. A pair is
flagged when either side holds two locations, or the sides hold one each,
different, with the gap between them within ``max_seconds``. The work is a
hash aggregation with map-side partials; no user's events are ever sorted
or gathered in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.functions.times import event_epoch
from shopsentry.operators.burst import alert_rows, epoch_sql
from shopsentry.operators.clean import CLEAN_LOG_SQL
from shopsentry.schemas import LOCATION_LABEL


def location_users(
    clean: DataFrame, location: str = "ip_address", max_seconds: int = 300
) -> DataFrame:
    """Distinct ``dt, user_id`` whose location changes within ``max_seconds``."""
    if max_seconds < 0:
        raise ValueError(f"max_seconds must not be negative, got {max_seconds}")
    width = max(max_seconds, 1)
    timed = clean.select(
        "dt", "user_id", F.col(location).alias("_loc"), event_epoch("event_time").alias("_t")
    ).where(F.col("_t").isNotNull() & F.col("_loc").isNotNull())
    bucket = F.floor(F.col("_t") / F.lit(width)).cast("long")
    sides = timed.select(
        "dt",
        "user_id",
        "_loc",
        "_t",
        F.explode(
            F.array(
                F.struct(bucket.alias("pair"), F.lit(0).alias("side")),
                F.struct((bucket - 1).alias("pair"), F.lit(1).alias("side")),
            )
        ).alias("_p"),
    )
    left = F.col("_p.side") == 0
    right = F.col("_p.side") == 1
    pairs = sides.groupBy("dt", "user_id", F.col("_p.pair").alias("_pair")).agg(
        F.min(F.when(left, F.col("_loc"))).alias("l_lo"),
        F.max(F.when(left, F.col("_loc"))).alias("l_hi"),
        F.max(F.when(left, F.col("_t"))).alias("l_last"),
        F.min(F.when(right, F.col("_loc"))).alias("r_lo"),
        F.max(F.when(right, F.col("_loc"))).alias("r_hi"),
        F.min(F.when(right, F.col("_t"))).alias("r_first"),
    )
    changed = (
        (F.col("l_lo") != F.col("l_hi"))
        | (F.col("r_lo") != F.col("r_hi"))
        | (
            (F.col("l_lo") != F.col("r_lo"))
            & ((F.col("r_first") - F.col("l_last")) <= F.lit(max_seconds))
        )
    )
    return pairs.where(F.coalesce(changed, F.lit(False))).select("dt", "user_id").distinct()


def location_alerts(
    clean: DataFrame,
    location: str = "ip_address",
    max_seconds: int = 300,
    label: str = LOCATION_LABEL,
    check_time: datetime | Column | None = None,
) -> DataFrame:
    """One blacklist row per ``(dt, user_id)`` caught by the location rule."""
    return alert_rows(location_users(clean, location, max_seconds), label, check_time)


# DuckDB reference of the location alerts for every day (max_seconds 300),
# over view ``risk_log``; ``$check_time`` stands for a TIMESTAMP literal.
LOCATION_ALERTS_SQL = f"""
WITH timed AS (
  SELECT dt, user_id, ip_address, {epoch_sql("event_time")} AS t
  FROM ({CLEAN_LOG_SQL}) clean
),
steps AS (
  SELECT dt, user_id, ip_address, t,
         lag(ip_address) OVER w AS prev_ip, lag(t) OVER w AS prev_t
  FROM timed WHERE t IS NOT NULL AND ip_address IS NOT NULL
  WINDOW w AS (PARTITION BY dt, user_id ORDER BY t, ip_address)
)
SELECT DISTINCT user_id, '{LOCATION_LABEL}' AS risk_type, $check_time AS check_time, dt
FROM steps
WHERE prev_ip IS NOT NULL AND prev_ip <> ip_address AND t - prev_t <= 300
"""
