"""Hot keys: one account with a third of the rows, one event with many copies."""

from datetime import datetime

from pyspark.sql import functions as F

from shopsentry.operators.burst import burst_users, burst_window_matches
from shopsentry.operators.clean import clean_events
from shopsentry.operators.location import location_users
from shopsentry.operators.profile import user_profile
from shopsentry.schemas import LOG_SCHEMA

DAY = "2026-01-04"
BASE = datetime(2026, 1, 4, 0, 0, 0)


def skewed_log(spark, n=60000):
    """A made-up log: a bot with a third of the rows in bursts of 6 per
    second, one event copied 20,000 times, and quiet users."""
    ids = spark.range(n)
    kind = F.col("id") % 3
    second = (F.col("id") / 3).cast("long")
    bot_time = F.from_unixtime(F.lit(int((BASE - datetime(1970, 1, 1)).total_seconds())) + (second / 6).cast("long"))
    rows = ids.select(
        F.when(kind == 0, F.lit("bot")).otherwise(F.concat(F.lit("u_"), (F.col("id") % 997).cast("string"))).alias("user_id"),
        F.when(kind == 0, bot_time)
        .otherwise(F.from_unixtime(F.lit(int((BASE - datetime(1970, 1, 1)).total_seconds())) + F.col("id") * 7 % 86400))
        .alias("event_time"),
        F.lit("get_coupon").alias("event_type"),
        F.concat(F.lit("10.0.0."), (F.col("id") % 4).cast("string")).alias("ip_address"),
        F.lit("dev").alias("device_id"),
        F.concat(F.lit("item_"), F.col("id").cast("string")).alias("item_id"),
        F.lit(DAY).alias("dt"),
    )
    copies = spark.range(20000).select(
        F.lit("copier").alias("user_id"),
        F.lit(f"{DAY} 08:00:00").alias("event_time"),
        F.when(F.col("id") % 2 == 0, F.lit("pay")).otherwise(F.lit("login")).alias("event_type"),
        F.lit("10.9.9.9").alias("ip_address"),
        F.lit("dev").alias("device_id"),
        F.lit("same_item").alias("item_id"),
        F.lit(DAY).alias("dt"),
    )
    return rows.unionByName(copies).select(*[f.name for f in LOG_SCHEMA.fields])


def test_hot_account_and_copies_give_exact_results(spark):
    log = skewed_log(spark).repartition(8)
    clean = clean_events(log)
    copier = clean.where(F.col("user_id") == "copier").collect()
    assert len(copier) == 1 and copier[0].event_type == "login"
    per_user = {r.user_id: r for r in user_profile(clean).collect()}
    assert per_user["bot"].total_actions == 20000
    assert per_user["bot"].unique_ip_count == 4
    assert per_user["copier"].total_actions == 1
    flagged = {r.user_id for r in burst_users(clean).collect()}
    assert "bot" in flagged and "copier" not in flagged
    runs = burst_window_matches(clean).where(F.col("user_id") == "bot").count()
    # 20,000 bot events, six per second: every run of five starts within a
    # second or its successor, so all but the last four events start one.
    assert runs == 20000 - 4
    assert "bot" in {r.user_id for r in location_users(clean).collect()}


def test_aggregations_combine_map_side(spark):
    clean = clean_events(skewed_log(spark, 3000))
    for df in (clean, user_profile(clean), burst_users(clean), location_users(clean)):
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
        exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
        assert exchanges
        for i in exchanges:
            assert "Aggregate(" in lines[i + 1], "\n".join(lines)
