"""Figures of the risk dashboard, as DataFrames.

The dashboard shows the latest alerts of the served table, how they split by
risk type, the newest detection clock time, and live traffic counters. The
top-k runs as Spark's ``TakeOrderedAndProject`` (a bounded top-k per task,
then a merge), so only ``limit`` rows per task ever move. The one-row
figures are global aggregations, which always return exactly one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.functions.decode import counter_key
from shopsentry.functions.times import clock_part
from shopsentry.schemas import DASHBOARD_LIMIT, TRAFFIC_TYPES

SERVED_COLUMNS = ("user_id", "risk_type", "check_time", "dt")


def _newest_first() -> list[Column]:
    return [
        F.col("check_time").desc_nulls_last(),
        F.col("dt").desc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("risk_type").asc_nulls_last(),
    ]


def latest_alerts(served: DataFrame, limit: int = DASHBOARD_LIMIT) -> DataFrame:
    """The newest ``limit`` served rows with their position ``rank``.

    Order: ``check_time`` descending as text, NULL last; then ``dt``
    descending, ``user_id`` and ``risk_type`` ascending. Rows tied in all
    four columns are interchangeable. The ranking window sees only the
    ``limit`` rows the top-k keeps, so ``limit`` must be a bounded size;
    figures over the whole table come from :func:`alert_summary` or
    :func:`alert_summary_all` applied to it directly.
    """
    if limit is None or limit < 1:
        raise ValueError(f"limit must be a positive row count, got {limit!r}")
    rows = served.select(*SERVED_COLUMNS).orderBy(*_newest_first()).limit(limit)
    ranked = rows.withColumn("rank", F.row_number().over(Window.orderBy(*_newest_first())))
    return ranked.select(F.col("rank").cast("int").alias("rank"), *SERVED_COLUMNS)


def alert_summary(alerts: DataFrame) -> DataFrame:
    """``black_count, last_check_clock``: rows shown and the clock time of
    the newest non-NULL detection, ``--:--:--`` if there is none."""
    return alerts.agg(
        F.count(F.lit(1)).alias("black_count"),
        clock_part(F.max("check_time")).alias("last_check_clock"),
    )


def alert_summary_all(served: DataFrame) -> DataFrame:
    """Figures over the whole served table: all rows, distinct alerts
    ``(dt, user_id, risk_type)`` with a type, distinct users, newest clock."""
    alert_key = F.when(
        F.col("risk_type").isNotNull(), F.struct("dt", "user_id", "risk_type")
    )
    return served.agg(
        F.count(F.lit(1)).alias("black_count"),
        F.count_distinct(alert_key).alias("distinct_alerts"),
        F.count_distinct("user_id").alias("distinct_users"),
        clock_part(F.max("check_time")).alias("last_check_clock"),
    )


def risk_distribution(alerts: DataFrame) -> DataFrame:
    """``position, risk_type, count`` of the shown alerts, NULL types left
    out; position 1 is the largest count, ties by ``risk_type``."""
    counted = alerts.where(F.col("risk_type").isNotNull()).groupBy("risk_type").count()
    order = Window.orderBy(F.col("count").desc(), F.col("risk_type").asc())
    return counted.select(
        F.row_number().over(order).cast("int").alias("position"), "risk_type", "count"
    )


def _traffic_figures(types: Sequence[str]) -> dict[str, Column]:
    return {
        t: F.coalesce(
            F.sum(F.when(F.col("counter_key") == counter_key(F.lit(t)), F.col("counter_value"))),
            F.lit(0),
        ).cast("long")
        for t in types
    }


def _traffic_columns(types: Sequence[str]) -> list[Column]:
    figures = _traffic_figures(types)
    total = F.lit(0).cast("long")
    for c in figures.values():
        total = total + c
    return [total.alias("total_traffic")] + [figures[t].alias(t) for t in types]


def traffic_kpis(counters: DataFrame, types: Sequence[str] = TRAFFIC_TYPES) -> DataFrame:
    """One row: each type's published counter (0 when missing) and their sum
    as ``total_traffic``; other types are left out of the total.

    ``counters`` holds ``counter_key, counter_value``, one row per key.
    """
    return counters.agg(*_traffic_columns(types))


def dashboard_row(counters: DataFrame, served: DataFrame, limit: int = DASHBOARD_LIMIT) -> DataFrame:
    """One refresh of the dashboard: traffic figures and blacklist figures.

    The counters and the shown alerts are reduced in one aggregate pass over
    their union, so the row exists even when either source is empty and no
    join is needed.
    """
    shown = latest_alerts(served, limit)
    union = counters.select(
        "counter_key",
        "counter_value",
        F.lit(None).cast("string").alias("check_time"),
        F.lit(0).alias("_shown"),
    ).unionByName(
        shown.select(
            F.lit(None).cast("string").alias("counter_key"),
            F.lit(None).cast("long").alias("counter_value"),
            "check_time",
            F.lit(1).alias("_shown"),
        )
    )
    return union.agg(
        *_traffic_columns(TRAFFIC_TYPES),
        F.coalesce(F.sum("_shown"), F.lit(0)).cast("long").alias("black_count"),
        clock_part(F.max("check_time")).alias("last_check_clock"),
    )


def dashboard(counters: DataFrame, served: DataFrame, limit: int = DASHBOARD_LIMIT) -> dict[str, DataFrame]:
    """Every figure of the dashboard, by name: ``traffic`` (one row),
    ``latest`` (the ranked list), ``summary`` (one row), ``distribution``
    (risk types of the list) and ``refresh`` (all figures in one row)."""
    shown = latest_alerts(served, limit)
    return {
        "traffic": traffic_kpis(counters),
        "latest": shown,
        "summary": alert_summary(shown),
        "distribution": risk_distribution(shown),
        "refresh": dashboard_row(counters, served, limit),
    }


# DuckDB references over view ``served_blacklist``.
LATEST_ALERTS_SQL = """
SELECT CAST(row_number() OVER (
         ORDER BY check_time DESC NULLS LAST, dt DESC NULLS LAST,
                  user_id ASC NULLS LAST, risk_type ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, risk_type, check_time, dt
FROM served_blacklist
ORDER BY rank
LIMIT 50
"""

_CLOCK_SQL = (
    "coalesce(CASE WHEN length(max(check_time)) > 11 THEN substr(max(check_time), 12) "
    "ELSE max(check_time) END, '--:--:--')"
)

ALERT_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS black_count, {_CLOCK_SQL} AS last_check_clock
FROM ({LATEST_ALERTS_SQL}) shown
"""

ALERT_SUMMARY_ALL_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS black_count,
       CAST(count(DISTINCT CASE WHEN risk_type IS NOT NULL THEN (dt, user_id, risk_type) END) AS BIGINT)
         AS distinct_alerts,
       CAST(count(DISTINCT user_id) AS BIGINT) AS distinct_users,
       {_CLOCK_SQL} AS last_check_clock
FROM served_blacklist
"""

RISK_DISTRIBUTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, risk_type ASC) AS INTEGER) AS position,
       risk_type, CAST(count(*) AS BIGINT) AS count
FROM ({LATEST_ALERTS_SQL}) shown
WHERE risk_type IS NOT NULL
GROUP BY risk_type
"""
