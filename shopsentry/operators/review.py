"""Evidence and histories for reviewing flagged accounts and landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.functions.times import event_epoch
from shopsentry.operators.components import connected_components
from shopsentry.operators.joins import with_groups
from shopsentry.schemas import BURST_LABEL, LOCATION_LABEL
from shopsentry.session import stored
from shopsentry.sources.raw import line_events, names_user

UNNAMED_DEVICES = ("", "unknown")
SALE_TYPES = ("get_coupon", "submit_order", "pay")


def location_change_pairs(clean: DataFrame, max_seconds: int = 300) -> DataFrame:
    """Neighbouring events of a user and day with different addresses at most
    ``max_seconds`` apart, in order of time and then address.

    Events are sorted within time buckets of ``max_seconds``, each seen once
    more in the next bucket, so even the busiest account is split.
    """
    timed = clean.select("dt", "user_id", "event_time", "ip_address", event_epoch("event_time").alias("t")).dropna(
        subset=["t", "ip_address"]
    )
    own = F.floor(F.col("t") / max(max_seconds, 1))
    spread = timed.withColumn("own", own).withColumn("bucket", F.explode(F.array("own", F.col("own") + 1)))
    order = Window.partitionBy("dt", "user_id", "bucket").orderBy("t", "ip_address", "event_time")
    before = F.lag(F.struct("event_time", "ip_address", "t")).over(order)
    gap = F.col("t") - F.col("before.t")
    return (
        spread.withColumn("before", before)
        .where((F.col("own") == F.col("bucket")) & (F.col("before.ip_address") != F.col("ip_address")) & (gap <= max_seconds))
        .select(
            "dt",
            "user_id",
            F.col("before.event_time").alias("from_time"),
            F.col("before.ip_address").alias("from_ip"),
            F.col("event_time").alias("to_time"),
            F.col("ip_address").alias("to_ip"),
            gap.alias("gap_seconds"),
        )
    )


def alert_overlap(runs: DataFrame, changes: DataFrame) -> DataFrame:
    """Users with burst runs and address changes on the same day, with the
    number of each."""
    keys = ["dt", "user_id"]
    return runs.groupBy(*keys).agg(F.count("*").alias("burst_runs")).join(
        changes.groupBy(*keys).agg(F.count("*").alias("address_changes")), keys
    )


def latest_per_alert(served: DataFrame) -> DataFrame:
    """One row per ``(dt, user_id, risk_type)`` with its latest detection time."""
    folded = served.groupBy("dt", "user_id", "risk_type").agg(F.max("check_time").alias("check_time"))
    return folded.select("user_id", "risk_type", "check_time", "dt")


def account_history(alerts: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per flagged account: its alert days by rule, and its activity
    over all days."""
    days = alerts.select("user_id", "dt", "risk_type").distinct().groupBy("user_id", "dt").agg(
        F.max(F.coalesce(F.col("risk_type") == BURST_LABEL, F.lit(False)).cast("long")).alias("burst"),
        F.max(F.coalesce(F.col("risk_type") == LOCATION_LABEL, F.lit(False)).cast("long")).alias("location"),
    )
    flagged = days.groupBy("user_id").agg(
        F.count("*").alias("alert_days"),
        F.sum("burst").alias("burst_days"),
        F.sum("location").alias("location_days"),
        F.min("dt").alias("first_alert_dt"),
        F.max("dt").alias("last_alert_dt"),
    )
    activity = profiles.groupBy("user_id").agg(F.count("*").alias("active_days"), F.sum("total_actions").alias("total_actions"))
    zero = F.lit(0).cast("long")
    return flagged.join(activity, "user_id", "left").select(
        *flagged.columns, F.coalesce("active_days", zero).alias("active_days"), F.coalesce("total_actions", zero).alias("total_actions")
    )


def device_pairs(uses: DataFrame) -> DataFrame:
    """Distinct ``user_id, device_id`` of the rows that name both."""
    known = F.col("user_id").isNotNull() & (F.col("user_id") != "") & F.col("device_id").isNotNull()
    return uses.where(known & ~F.col("device_id").isin(*UNNAMED_DEVICES)).select("user_id", "device_id").distinct()


def device_rings(pairs: DataFrame) -> DataFrame:
    """Accounts tied together by shared devices, over any number of steps.

    ``pairs`` come from :func:`device_pairs`. Accounts and devices are the
    nodes of one graph, so a device shared by many accounts costs one link for
    each of them and not one for each pair.
    """
    nodes = connected_components(pairs.select(F.concat(F.lit("u"), "user_id").alias("a"), F.concat(F.lit("d"), "device_id").alias("b")))
    user = F.startswith("node", F.lit("u"))
    name = F.expr("substring(node, 2)")
    rings = nodes.groupBy("root").agg(
        F.min(F.when(user, name)).alias("ring_id"), F.count(F.when(user, 1)).alias("accounts"), F.count(F.when(~user, 1)).alias("devices")
    )
    members = nodes.where(user).select("root", name.alias("user_id"))
    rings = stored(rings.where("accounts > 1"), "rings")
    return with_groups(members, rings, ["root"], "accounts").select("user_id", "ring_id", "accounts", "devices")


def ring_alert_days(rings: DataFrame, alerts: DataFrame) -> DataFrame:
    """The days on which members of a ring were flagged, with the number of
    members flagged and of all its accounts."""
    flagged = alerts.select("user_id", "dt").distinct().join(rings, "user_id")
    counted = flagged.groupBy("ring_id", "dt").agg(F.count("*").alias("flagged_accounts"), F.max("accounts").alias("accounts"))
    return counted.select("ring_id", "dt", "flagged_accounts", "accounts")


def landed_file_audit(lines: DataFrame) -> DataFrame:
    """What each landed file holds: its lines, their events, the lines without
    any event of a user, and the lines that repeat another one of the file.

    Equal lines are counted first, so each is parsed once.
    """
    once = lines.groupBy("dt", "file_name", "line").agg(F.count("*").alias("n"))
    judged = once.select(
        "dt", "file_name", "n", F.size(line_events(F.col("line"))).alias("events"), (~names_user(F.col("line"))).cast("long").alias("rejected")
    )
    return judged.groupBy("dt", "file_name").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("n") * F.col("events")).alias("events"),
        F.sum(F.col("n") * F.col("rejected")).alias("rejected_lines"),
        F.sum(F.col("n") - 1).alias("repeated_lines"),
    )


def brushed_items(clean: DataFrame, flagged: DataFrame) -> DataFrame:
    """Claims, orders and payments of each item and day, and how many of them
    came from accounts that ``flagged`` (``dt, user_id``) has for that day.
    """
    number = lambda kind, name: F.count(F.when(F.col("event_type") == kind, 1)).alias(name)
    names = ["claims", "orders", "payments"]
    counts = [number(*pair) for pair in zip(SALE_TYPES, names)]
    own = stored(clean.where(F.col("event_type").isin(*SALE_TYPES)).groupBy("dt", "user_id", "item_id").agg(*counts), "sales")
    accounts = own.groupBy("dt", "user_id").agg(F.count("*").alias("items"))
    brushing = stored(accounts.join(flagged.select("dt", "user_id").distinct(), ["dt", "user_id"], "left_semi"), "brushing")
    zeros = [F.lit(0).cast("long")] * 3
    total = own.select("dt", "item_id", *names, *(z.alias(f"flagged_{n}") for z, n in zip(zeros, names)))
    both = total.union(with_groups(own, brushing, ["dt", "user_id"], "items").select("dt", "item_id", *zeros, *names))
    return both.groupBy("dt", "item_id").agg(*(F.sum(c).alias(c) for c in total.columns[2:]))


def ring_coupons(claims: DataFrame, rings: DataFrame) -> DataFrame:
    """Coupons that at least two accounts of a ring claimed.

    ``claims`` holds ``user_id, event_time, item_id``, repeats included. They
    are counted for each account first, so a busy one is a row a coupon.
    """
    once = claims.where(F.col("item_id") != "").select("user_id", "event_time", "item_id").distinct()
    counted = once.groupBy("user_id", "item_id").agg(F.count("*").alias("n"))
    return (
        counted.join(rings, "user_id")
        .groupBy("ring_id", "item_id")
        .agg(F.count("*").alias("by"), F.sum("n").alias("claims"), F.max("accounts").alias("ring_accounts"))
        .where("by > 1")
        .select("ring_id", "item_id", F.col("by").alias("accounts"), "claims", "ring_accounts")
    )
