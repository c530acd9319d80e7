"""Cleaning of the raw log: drop rows without a user, then one row per event.

An event is one ``(dt, user_id, event_time, item_id)``; NULL keys compare
equal. Of several copies the one with the smallest
``(event_type, ip_address, device_id)`` survives, compared by code point with
NULL after every value, so the result never depends on row order.

Plan: a single hash exchange on the four key columns. The survivor is a
``min`` over a struct, so copies are combined map-side before the shuffle. A
hot account spreads over many reducers because its events differ in time and
item.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.schemas import DEDUP_KEYS, LOG_SCHEMA, SURVIVOR_ORDER

_PICK = "__survivor"


def _nulls_last_key(columns: Sequence[str]) -> Column:
    fields = []
    for name in columns:
        fields.append(F.col(name).isNull().alias(f"{name}__missing"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def drop_missing_users(raw: DataFrame) -> DataFrame:
    """Rows whose ``user_id`` is not NULL; ``''`` and all other values stay."""
    return raw.where(F.col("user_id").isNotNull())


def dedup_events(
    df: DataFrame,
    keys: Sequence[str] = DEDUP_KEYS,
    order: Sequence[str] = SURVIVOR_ORDER,
    day: str = "dt",
) -> DataFrame:
    """One row per ``(day, *keys)``: the smallest ``order`` with NULLs last.

    Columns outside the key and the order ride along with the survivor; the
    output keeps the input's column order. The aggregation is partial on the
    map side, so however many copies one event has, each map task sends at
    most one of them through the shuffle.
    """
    group = [day, *keys]
    rest = [c for c in df.columns if c not in group and c not in order]
    pick = _nulls_last_key([*order, *rest])
    kept = df.groupBy(*group).agg(F.min(pick).alias(_PICK))
    return kept.select(
        *[F.col(c) if c in group else F.col(f"{_PICK}.{c}").alias(c) for c in df.columns]
    )


def clean_events(raw: DataFrame) -> DataFrame:
    """The clean log: users only, one row per event, values unchanged."""
    cols = [f.name for f in LOG_SCHEMA.fields]
    return dedup_events(drop_missing_users(raw.select(*cols)))


# DuckDB reference of the clean log over view ``risk_log``, all days.
CLEAN_LOG_SQL = """
SELECT user_id, event_time, event_type, ip_address, device_id, item_id, dt
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY dt, user_id, event_time, item_id
      ORDER BY event_type ASC NULLS LAST, ip_address ASC NULLS LAST, device_id ASC NULLS LAST
  ) AS rn
  FROM risk_log
  WHERE user_id IS NOT NULL
) t
WHERE rn = 1
"""
