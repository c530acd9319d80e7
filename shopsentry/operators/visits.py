"""Visits: stretches of an account's events without a long pause.

A busy account's events are never sorted in one task. Events are first cut into
visits within each UTC day. These pieces are few, because a pause lies between
any two of them, and so an account's pieces can be put in order and joined
where no pause separates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.functions.times import event_epoch

DAY = 86_400
COUNTED = {"views": "view_product", "claims": "get_coupon", "orders": "submit_order", "payments": "pay"}


def account_visits(clean: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """One row for each visit of an account, over all days of a clean log.

    An event ``gap_seconds`` or more after the one before it starts a new visit.
    ``blind_payments`` are payments before the visit's first product view.
    Events without a well-formed time belong to no visit.
    """
    if gap_seconds < 1:
        raise ValueError(f"gap_seconds must be at least 1, got {gap_seconds}")
    timed = clean.select("user_id", "event_type", event_epoch("event_time").alias("t")).where("t is not null")
    number = lambda kind: F.count(F.when(F.col("event_type") == kind, 1))
    moments = timed.groupBy("user_id", "t").agg(F.count("*").alias("events"), *(number(kind).alias(name) for name, kind in COUNTED.items()))

    day = moments.withColumn("day", F.floor(F.col("t") / DAY))
    pieces = _numbered(day, ["user_id", "day"], "t", "t", gap_seconds)
    pieces = _merged(pieces.withColumns({"first": F.col("t"), "last": F.col("t")}), ["user_id", "day", "visit"])
    visits = _merged(_numbered(pieces.drop("visit"), ["user_id"], "first", "last", gap_seconds), ["user_id", "visit"])
    return visits.select(
        "user_id", F.timestamp_seconds("first").alias("visit_start"), F.timestamp_seconds("last").alias("visit_end"), "events", *COUNTED, "blind_payments"
    )


def _numbered(parts: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """``parts`` with the number of their ``visit`` among those of ``keys``."""
    order = Window.partitionBy(*keys).orderBy(start)
    starts = F.coalesce(F.col(start) - F.lag(end).over(order) >= gap_seconds, F.lit(True))
    return parts.withColumn("starts", starts.cast("int")).withColumn("visit", F.sum("starts").over(order)).drop("starts")


def _merged(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Parts of the same visit as one; ``viewed`` is the time of its first view."""
    if "viewed" not in parts.columns:
        parts = parts.withColumns({"viewed": F.when(F.col("views") > 0, F.col("t")), "blind_payments": F.when(F.col("views") == 0, F.col("payments")).otherwise(0)})
    first_view = F.min("viewed").over(Window.partitionBy(*keys))
    earlier = first_view.isNull() | (F.col("first") < first_view)
    blind = F.when(F.col("viewed") == first_view, F.col("blind_payments")).when(earlier, F.col("payments")).otherwise(0)
    return parts.withColumn("blind", blind).groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("viewed").alias("viewed"), F.sum("blind").alias("blind_payments"),
        *(F.sum(c).alias(c) for c in ("events", *COUNTED)),
    )


# DuckDB reference of the visits, over a view ``clean`` of the clean log.
ACCOUNT_VISITS_SQL = """
WITH timed AS (
  SELECT user_id, event_type, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS t FROM clean
  WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_id ORDER BY t) < INTERVAL 1800 SECOND THEN 0 ELSE 1 END AS starts
  FROM timed WHERE t IS NOT NULL
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM marked),
viewed AS (SELECT *, min(CASE WHEN event_type = 'view_product' THEN t END) OVER (PARTITION BY user_id, visit) AS first_view FROM numbered)
SELECT user_id, min(t) AS visit_start, max(t) AS visit_end, count(*) AS events,
       count(*) FILTER (event_type = 'view_product') AS views, count(*) FILTER (event_type = 'get_coupon') AS claims,
       count(*) FILTER (event_type = 'submit_order') AS orders, count(*) FILTER (event_type = 'pay') AS payments,
       count(*) FILTER (event_type = 'pay' AND (first_view IS NULL OR t < first_view)) AS blind_payments
FROM viewed GROUP BY user_id, visit
"""
