"""Purchases made without looking: coupon, order and payment, no product view.

A small automaton follows each account: a claimed coupon, then an order, then
a payment make a purchase, and a product view sets it back to the start. What
an hour does to the automaton can be told for each state in which the hour may
begin. So hours are worked out apart from each other, in any task, and only
their outcomes are put in order for an account, however busy it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.functions.times import event_epoch

HOUR = 3600
KINDS = {"viewed": "view_product", "claimed": "get_coupon", "ordered": "submit_order", "paid": "pay"}
_RUN = "struct<state:int,purchases:bigint,first:bigint,last:bigint>"


def _run(state: Column, purchases: Column, first: Column, last: Column) -> Column:
    return F.struct(state.alias("state"), purchases.alias("purchases"), first.alias("first"), last.alias("last")).cast(_RUN)


def _begin(state: int) -> Column:
    return _run(F.lit(state), F.lit(0), F.lit(None), F.lit(None))


def _after_second(run: Column, second: Column) -> Column:
    """``run`` after the events of one second."""
    state = F.when(second["viewed"], 0).otherwise(run["state"])
    state = F.when(second["claimed"], F.greatest(state, F.lit(1))).otherwise(state)
    bought = second["paid"] & ((state == 2) | (second["ordered"] & (state == 1)))
    state = F.when(bought, 0).when(second["ordered"] & (state == 1), 2).otherwise(state)
    at = F.when(bought, second["t"])
    return _run(state, run["purchases"] + bought.cast("bigint"), F.coalesce(run["first"], at), F.coalesce(at, run["last"]))


def _after_hour(run: Column, hour: Column) -> Column:
    """``run`` after an hour whose outcome is known for every state."""
    own = F.get(hour["runs"], run["state"])
    return _run(own["state"], run["purchases"] + own["purchases"], F.coalesce(run["first"], own["first"]), F.coalesce(own["last"], run["last"]))


def unseen_purchases(clean: DataFrame) -> DataFrame:
    """``user_id, purchases, first_paid, last_paid`` of every account that
    claimed a coupon, ordered and paid, in this order and without a product
    view in between. Other events may lie between them.

    Each step counts for one purchase. Events of the same second count in the
    order view, claim, order, payment, and several of a type count as one.
    Events without a well-formed time are left out.
    """
    timed = clean.select("user_id", "event_type", event_epoch("event_time").alias("t"))
    timed = timed.where(F.col("t").isNotNull() & F.col("event_type").isin(*KINDS.values()))
    seconds = timed.groupBy("user_id", "t").agg(*(F.max(F.col("event_type") == kind).alias(name) for name, kind in KINDS.items()))
    hours = seconds.groupBy("user_id", F.floor(F.col("t") / HOUR).alias("hour")).agg(F.array_sort(F.collect_list(F.struct("t", *KINDS))).alias("seconds"))
    runs = F.array(*(F.aggregate("seconds", _begin(state), _after_second) for state in range(3)))
    outcomes = hours.select("user_id", F.struct("hour", runs.alias("runs")).alias("outcome"))
    whole = outcomes.groupBy("user_id").agg(F.array_sort(F.collect_list("outcome")).alias("hours"))
    found = whole.select("user_id", F.aggregate("hours", _begin(0), _after_hour).alias("run")).where("run.purchases > 0")
    return found.select("user_id", "run.purchases", F.timestamp_seconds("run.first").alias("first_paid"), F.timestamp_seconds("run.last").alias("last_paid"))
