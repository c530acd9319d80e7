"""The burst rule: ``n`` clean events of a user within ``max_seconds``.

Event times are whole seconds, so a window ``[s, s + k]`` holds an event at
second ``e`` exactly when ``s`` is one of ``e - k .. e``. Every timed event
is therefore sent to its ``k + 1`` possible window starts and counted there;
a user is flagged when some start collects ``n`` events. This is one hash
aggregation on ``(dt, user_id, start)`` with a map-side partial count:
there is no per-user sort, and an account with a huge share of the log is
spread over as many reducers as it has distinct seconds.

The evidence listing (every run of ``n`` consecutive events within the span)
is derived from the same per-start counts by arithmetic on positions, so it
never orders a user's events either.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.functions.times import epoch_text, event_epoch
from shopsentry.operators.clean import CLEAN_LOG_SQL
from shopsentry.schemas import BURST_LABEL

# Rows emitted per chunk when a count is expanded back into rows.
EXPAND_CHUNK = 4096


def as_timestamp(check_time: datetime | Column | None) -> Column:
    """A detection time as a TIMESTAMP column.

    ``None`` means the query's current time (one value for the whole query).
    A naive ``datetime`` is read as UTC.
    """
    if check_time is None:
        return F.current_timestamp()
    if isinstance(check_time, Column):
        return check_time.cast("timestamp")
    if check_time.tzinfo is None:
        check_time = check_time.replace(tzinfo=timezone.utc)
    delta = check_time - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def timed_events(clean: DataFrame, time_col: str = "event_time") -> DataFrame:
    """``dt, user_id, _t``: clean events whose time parses, in epoch seconds."""
    return clean.select("dt", "user_id", event_epoch(time_col).alias("_t")).where(
        F.col("_t").isNotNull()
    )


def _check_params(n: int, max_seconds: int) -> None:
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    if max_seconds < 0:
        raise ValueError(f"max_seconds must not be negative, got {max_seconds}")


def alert_rows(flagged: DataFrame, label: str, check_time) -> DataFrame:
    """Blacklist rows ``user_id, risk_type, check_time, dt`` of flagged users."""
    return flagged.select(
        "user_id",
        F.lit(label).alias("risk_type"),
        as_timestamp(check_time).alias("check_time"),
        "dt",
    )


def burst_users(clean: DataFrame, n: int = 5, max_seconds: int = 1) -> DataFrame:
    """Distinct ``dt, user_id`` with ``n`` timed events within ``max_seconds``."""
    _check_params(n, max_seconds)
    timed = timed_events(clean)
    starts = timed.select(
        "dt",
        "user_id",
        F.explode(F.sequence(F.col("_t") - F.lit(max_seconds), F.col("_t"))).alias("_start"),
    )
    full = starts.groupBy("dt", "user_id", "_start").count().where(F.col("count") >= n)
    return full.select("dt", "user_id").distinct()


def burst_alerts(
    clean: DataFrame,
    n: int = 5,
    max_seconds: int = 1,
    label: str = BURST_LABEL,
    check_time: datetime | Column | None = None,
) -> DataFrame:
    """One blacklist row per ``(dt, user_id)`` caught by the burst rule.

    Only events whose time is exactly ``yyyy-MM-dd HH:mm:ss`` take part;
    events of different ``dt`` never combine, even across midnight.
    """
    return alert_rows(burst_users(clean, n, max_seconds), label, check_time)


def expand_counts(df: DataFrame, count_col: str, keys: list[str]) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks.

    Counts are cut into chunks of at most ``EXPAND_CHUNK``; chunks are hash
    partitioned before they are expanded, so one huge count never becomes
    one huge task.
    """
    chunk = F.lit(EXPAND_CHUNK)
    chunks = df.where(F.col(count_col) > 0).select(
        *keys,
        count_col,
        F.explode(F.sequence(F.lit(0), ((F.col(count_col) - 1) / chunk).cast("long"))).alias(
            "_chunk"
        ),
    )
    sized = chunks.select(
        *keys,
        "_chunk",
        F.least(chunk, F.col(count_col) - F.col("_chunk") * chunk).cast("int").alias("_size"),
    ).repartition(*[F.col(k) for k in keys], F.col("_chunk"))
    return sized.select(*keys, F.explode(F.array_repeat(F.lit(0), F.col("_size"))).alias("_r")).drop(
        "_r"
    )


def burst_window_matches(clean: DataFrame, n: int = 5, max_seconds: int = 1) -> DataFrame:
    """Every run of ``n`` consecutive timed events of a user on a day whose
    span is at most ``max_seconds``.

    For sorted times ``t1 <= ... <= tm`` of a ``(dt, user_id)``, one row per
    ``i`` with ``t(i+n-1) - ti <= max_seconds``: ``start_time = ti`` and
    ``fifth_time = t(i+n-1)`` as text, and ``gap_seconds`` their difference.

    With ``c_j`` the number of events at second ``s + j`` and ``C_j`` the
    running sum, the ``p``-th event at ``s`` ends its run at ``s + j`` exactly
    when ``C_(j-1) < p + n - 1 <= C_j``; this gives the number of runs per
    start and gap without ordering the events.
    """
    _check_params(n, max_seconds)
    timed = timed_events(clean)
    offsets = timed.select(
        "dt",
        "user_id",
        F.explode(F.sequence(F.lit(0), F.lit(max_seconds))).alias("_j"),
        "_t",
    ).select("dt", "user_id", (F.col("_t") - F.col("_j")).alias("_start"), "_j")
    per_start = offsets.groupBy("dt", "user_id", "_start").agg(
        *[
            F.sum(F.when(F.col("_j") == j, 1).otherwise(0)).alias(f"_c{j}")
            for j in range(max_seconds + 1)
        ]
    )
    per_start = per_start.where(F.col("_c0") > 0)
    c0 = F.col("_c0")
    runs = []
    running_prev = F.lit(0).cast("long")
    running = F.lit(0).cast("long")
    for j in range(max_seconds + 1):
        running = running + F.col(f"_c{j}")
        hi = F.least(c0, running - F.lit(n - 1))
        lo = F.greatest(F.lit(0), running_prev - F.lit(n - 1))
        runs.append(
            F.struct(F.lit(j).cast("long").alias("gap"), F.greatest(F.lit(0), hi - lo).alias("k"))
        )
        running_prev = running
    by_gap = per_start.select(
        "dt", "user_id", "_start", F.explode(F.array(*runs)).alias("_g")
    ).select("dt", "user_id", "_start", F.col("_g.gap").alias("_gap"), F.col("_g.k").alias("_k"))
    rows = expand_counts(by_gap, "_k", ["dt", "user_id", "_start", "_gap"])
    return rows.select(
        "dt",
        "user_id",
        epoch_text(F.col("_start")).alias("start_time"),
        epoch_text(F.col("_start") + F.col("_gap")).alias("fifth_time"),
        F.col("_gap").alias("gap_seconds"),
    )


def epoch_sql(c: str) -> str:
    """DuckDB expression: epoch seconds of a strictly formatted time, else NULL."""
    return (
        f"CASE WHEN regexp_full_match({c}, "
        "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
        f"THEN CAST(epoch(try_strptime({c}, '%Y-%m-%d %H:%M:%S')) AS BIGINT) END"
    )


# DuckDB reference of every burst run, all days, over view ``risk_log``.
BURST_WINDOW_MATCHES_SQL = f"""
WITH timed AS (
  SELECT dt, user_id, event_time, {epoch_sql("event_time")} AS t
  FROM ({CLEAN_LOG_SQL}) clean
),
ordered AS (
  SELECT dt, user_id, event_time, t,
         lead(event_time, 4) OVER w AS fifth_text,
         lead(t, 4) OVER w AS fifth_t
  FROM timed WHERE t IS NOT NULL
  WINDOW w AS (PARTITION BY dt, user_id ORDER BY t)
)
SELECT dt, user_id, event_time AS start_time, fifth_text AS fifth_time,
       CAST(fifth_t - t AS BIGINT) AS gap_seconds
FROM ordered
WHERE fifth_t IS NOT NULL AND fifth_t - t <= 1
"""

# DuckDB reference of the burst alerts for every day; ``$check_time`` stands
# for a TIMESTAMP literal.
BURST_ALERTS_SQL = f"""
SELECT DISTINCT user_id, '{BURST_LABEL}' AS risk_type, $check_time AS check_time, dt
FROM ({BURST_WINDOW_MATCHES_SQL}) m
"""
