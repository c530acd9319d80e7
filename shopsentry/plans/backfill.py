"""Every day of the log in one run, with the daily rules.

All transforms group by ``dt`` as well as their own keys, so one run over
many days gives exactly what the daily jobs give day by day. Layers are
written with dynamic partition overwrite (one partition per day) and read
back for the next step; a day of the input that yields no output rows is
cleared, as its daily run would clear it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.operators.burst import burst_alerts
from shopsentry.operators.clean import clean_events
from shopsentry.operators.location import location_alerts
from shopsentry.operators.profile import user_profile
from shopsentry.plans.daily import Warehouse
from shopsentry.schemas import ALERT_SCHEMA, LOG_SCHEMA, PROFILE_SCHEMA
from shopsentry.sources.layers import read_layer, replace_days


def clean_backfill(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, rebalance: bool = True
) -> DataFrame:
    """Clean all days of ``raw`` into the clean layer; returns the layer.

    The dedup shuffle is hashed on all event keys with a map-side partial
    step, which keeps any hot key or pile of copies from landing on one
    reducer. The clean rows are then regrouped by day, which adaptive
    execution splits and merges to files of the advisory size. Without
    ``rebalance`` that shuffle is saved, and every reducer writes a file for
    each day it holds.
    """
    return run_backfill(spark, raw, warehouse, profile=False, alerts=False, rebalance=rebalance)["clean"]


def profile_backfill(
    spark: SparkSession, clean: DataFrame, warehouse: Warehouse, days: set[str] | None = None
) -> DataFrame:
    """Profiles of all days of ``clean`` (or of ``days``) into the profile layer."""
    replace_days(clean, user_profile, warehouse.profile, rebalance=True, days=days)
    return read_layer(spark, warehouse.profile, PROFILE_SCHEMA)


def burst_backfill(
    spark: SparkSession,
    clean: DataFrame,
    warehouse: Warehouse,
    check_time: datetime | Column | None = None,
    days: set[str] | None = None,
) -> DataFrame:
    """Burst alerts of all days of ``clean`` (or of ``days``) into the
    blacklist layer."""
    replace_days(
        clean,
        lambda df: burst_alerts(df, check_time=check_time),
        warehouse.blacklist,
        rebalance=True,
        days=days,
    )
    return read_layer(spark, warehouse.blacklist, ALERT_SCHEMA)


def run_backfill(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    check_time: datetime | Column | None = None,
    profile: bool = True,
    alerts: bool = True,
    rebalance: bool = True,
    days: set[str] | None = None,
) -> dict[str, DataFrame]:
    """Clean every day of ``raw``, then profile and flag it; returns the
    stored layers by name (``clean``, ``profile``, ``alerts``).

    The run covers ``days``, by default those of ``raw``: a day whose rows no
    longer give clean rows, profiles or alerts is cleared in that layer. Other
    days that the warehouse holds are neither read nor written.
    """
    days = replace_days(raw, clean_events, warehouse.clean, rebalance=rebalance, days=days)
    clean = read_layer(spark, warehouse.clean, LOG_SCHEMA)
    layers = {"clean": clean}
    covered = clean.where(F.col("dt").isin(sorted(days)))
    if profile:
        layers["profile"] = profile_backfill(spark, covered, warehouse, days)
    if alerts:
        layers["alerts"] = burst_backfill(spark, covered, warehouse, check_time, days)
    return layers


def combined_blacklist(
    clean: DataFrame,
    check_time: datetime | Column | None = None,
    location: str = "ip_address",
    max_seconds: int = 300,
) -> DataFrame:
    """Alerts of both rules, one row per ``(dt, user_id, risk_type)``."""
    bursts = burst_alerts(clean, check_time=check_time)
    moves = location_alerts(clean, location=location, max_seconds=max_seconds, check_time=check_time)
    return bursts.unionByName(moves)
