"""Daily activity profile per user, exact and approximate.

Plan of the exact profile: the distinct address count makes Spark aggregate
twice, first by ``(dt, user_id, ip_address)`` and then by ``(dt, user_id)``,
each with a map-side partial step. No reducer ever receives more than one
partial row per map task and group, so an account holding a large share of
the log does not overload a task.

The approximate profile replaces the distinct count with a mergeable HLL
sketch and needs a single exchange on ``(dt, user_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.operators.clean import CLEAN_LOG_SQL


def user_profile(clean: DataFrame) -> DataFrame:
    """One row per ``(dt, user_id)`` of the clean log.

    ``total_actions`` counts clean rows; ``unique_ip_count`` counts distinct
    non-NULL addresses (``''`` counts); first and last activity are the
    smallest and largest non-NULL ``event_time`` compared as text.
    """
    return (
        clean.groupBy("dt", "user_id")
        .agg(
            F.count(F.lit(1)).alias("total_actions"),
            F.count_distinct("ip_address").alias("unique_ip_count"),
            F.min("event_time").alias("first_active_time"),
            F.max("event_time").alias("last_active_time"),
        )
        .select(
            "user_id",
            "dt",
            "total_actions",
            "unique_ip_count",
            "first_active_time",
            "last_active_time",
        )
    )


def approx_distinct(col: str, lg_config_k: int = 12):
    """Approximate distinct count of a string column with an HLL sketch.

    Values are prefixed so that ``''`` counts as a value like any other.
    The sketch keeps exact coupons while a group is small, so small counts
    come out exact in practice and large ones within the sketch's error.
    """
    tagged = F.concat(F.lit("#"), F.col(col))
    return F.hll_sketch_estimate(F.hll_sketch_agg(tagged, lg_config_k))


def approx_user_profile(clean: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """The profile with ``approx_unique_ip_count`` instead of the exact count.

    Counts of 0 and 1 are exact (taken from the smallest and largest address)
    and the estimate never exceeds ``total_actions``.
    """
    agg = clean.groupBy("dt", "user_id").agg(
        F.count(F.lit(1)).alias("total_actions"),
        approx_distinct("ip_address", lg_config_k).alias("_est"),
        F.min("ip_address").alias("_ip_lo"),
        F.max("ip_address").alias("_ip_hi"),
        F.min("event_time").alias("first_active_time"),
        F.max("event_time").alias("last_active_time"),
    )
    approx = (
        F.when(F.col("_ip_lo").isNull(), F.lit(0))
        .when(F.col("_ip_lo") == F.col("_ip_hi"), F.lit(1))
        .otherwise(F.least(F.greatest(F.col("_est"), F.lit(2)), F.col("total_actions")))
    )
    return agg.select(
        "user_id",
        "dt",
        "total_actions",
        approx.cast("long").alias("approx_unique_ip_count"),
        "first_active_time",
        "last_active_time",
    )


# DuckDB reference of the profile for every day, over view ``risk_log``.
USER_PROFILE_SQL = f"""
SELECT user_id, dt,
       CAST(count(*) AS BIGINT) AS total_actions,
       CAST(count(DISTINCT ip_address) AS BIGINT) AS unique_ip_count,
       min(event_time) AS first_active_time,
       max(event_time) AS last_active_time
FROM ({CLEAN_LOG_SQL}) clean
GROUP BY dt, user_id
"""
