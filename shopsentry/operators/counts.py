"""Row counts of the log: per day and type, per stage, distinct users.

All of them are single hash aggregations with map-side partial counts; the
per-stage counts meet in one final aggregation instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.operators.clean import CLEAN_LOG_SQL
from shopsentry.operators.profile import approx_distinct

# Stages of the daily flow, in report order.
STAGES = ("raw", "with_user", "clean", "profile", "alert")


def daily_type_counts(raw: DataFrame) -> DataFrame:
    """Rows per ``(dt, event_type)``, repeats and user-less rows included;
    NULL and ``''`` types are groups of their own."""
    return raw.groupBy("dt", "event_type").agg(F.count(F.lit(1)).alias("events"))


def approx_daily_users(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct ``user_id`` per day among rows with a user.

    Users are compared exactly (``''`` is a user). The sketch's relative
    error at ``lg_config_k = 14`` is about 0.8%.
    """
    return (
        raw.where(F.col("user_id").isNotNull())
        .groupBy("dt")
        .agg(approx_distinct("user_id", lg_config_k).cast("long").alias("approx_users"))
    )


def stage_counts(raw: DataFrame, clean: DataFrame, alerts: DataFrame) -> DataFrame:
    """``dt, stage, rows`` for every ``dt`` of ``raw``: raw, with_user, clean,
    profile and alert, 0 where a stage holds nothing for the day.

    A profile row is one user of a day's clean rows, so the clean and profile
    counts come from the same per-user counts in one branch.
    """
    zero = F.lit(0).cast("long")

    def tagged(df: DataFrame, **counts) -> DataFrame:
        return df.groupBy("dt").agg(*[counts.get(s, zero).alias(s) for s in STAGES])

    per_user = clean.groupBy("dt", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    parts = [
        tagged(raw, raw=F.count(F.lit(1)), with_user=F.count("user_id")),
        tagged(per_user, clean=F.sum("_n"), profile=F.count(F.lit(1))),
        tagged(alerts, alert=F.count(F.lit(1))),
    ]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    per_day = merged.groupBy("dt").agg(
        *[F.sum(s).alias(s) for s in STAGES], F.max("raw").alias("_has_raw")
    )
    stack = ", ".join(f"'{s}', `{s}`" for s in STAGES)
    return (
        per_day.where(F.col("_has_raw") > 0)
        .select("dt", F.expr(f"stack({len(STAGES)}, {stack}) AS (stage, rows)"))
        .select("dt", "stage", F.col("rows").cast("long").alias("rows"))
    )


# DuckDB reference of rows per day and type, over view ``risk_log``.
DAILY_TYPE_COUNTS_SQL = """
SELECT dt, event_type, CAST(count(*) AS BIGINT) AS events
FROM risk_log GROUP BY dt, event_type
"""

# DuckDB reference of the exact distinct users per day, over view ``risk_log``.
DAILY_USERS_SQL = """
SELECT dt, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM risk_log WHERE user_id IS NOT NULL GROUP BY dt
"""


def stage_counts_sql(burst_alerts_sql: str) -> str:
    """DuckDB reference of the stage counts over view ``risk_log``."""
    return f"""
WITH raw AS (
  SELECT dt, CAST(count(*) AS BIGINT) AS raw, CAST(count(user_id) AS BIGINT) AS with_user
  FROM risk_log GROUP BY dt
),
clean AS (SELECT dt, count(*) AS n, count(DISTINCT user_id) AS users FROM ({CLEAN_LOG_SQL}) c GROUP BY dt),
alert AS (SELECT dt, count(*) AS n FROM ({burst_alerts_sql}) a GROUP BY dt),
per_day AS (
  SELECT raw.dt, raw.raw, raw.with_user,
         coalesce(clean.n, 0) AS clean, coalesce(clean.users, 0) AS profile,
         coalesce(alert.n, 0) AS alert
  FROM raw LEFT JOIN clean USING (dt) LEFT JOIN alert USING (dt)
)
SELECT dt, 'raw' AS stage, CAST(raw AS BIGINT) AS rows FROM per_day
UNION ALL SELECT dt, 'with_user', CAST(with_user AS BIGINT) FROM per_day
UNION ALL SELECT dt, 'clean', CAST(clean AS BIGINT) FROM per_day
UNION ALL SELECT dt, 'profile', CAST(profile AS BIGINT) FROM per_day
UNION ALL SELECT dt, 'alert', CAST(alert AS BIGINT) FROM per_day
"""
