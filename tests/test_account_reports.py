"""Reports and live alerts about accounts against plain Python, on the given
tables and on small made-up logs."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from shopsentry import jobs
from shopsentry.operators import joins, reach, review, risk
from shopsentry.operators.burst import burst_users
from shopsentry.operators.clean import clean_events
from shopsentry.operators.purchases import unseen_purchases
from shopsentry.operators.visits import account_visits
from shopsentry.plans.backfill import combined_blacklist
from shopsentry.plans.block_periods import store_periods
from shopsentry.schemas import RECORD_SCHEMA
from shopsentry.sources.messages import log_stream
from shopsentry.streaming.dormant import read_wakeups, store_activity
from shopsentry.streaming.takeover import read_takeovers, store_takeovers
from tests import plain_reports as plain
from tests.helpers import event, log_df, norm

NOW = {"availableNow": True}


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def log(spark, tables):
    return jobs.risk_log(spark, tables).collect()


@pytest.fixture(scope="module")
def clean(spark, tables):
    return clean_events(jobs.risk_log(spark, tables)).cache()


def test_brushed_item_report(spark, tables, clean):
    flagged = {tuple(r) for r in burst_users(clean).select("dt", "user_id").collect()}
    assert flagged and norm(jobs.brushed_item_report(spark, tables).collect()) == norm(plain.brushed_items(clean.collect(), flagged))


def test_account_visits(spark, tables, clean):
    found = jobs.account_visits(spark, tables).collect()
    assert norm(found) == norm(plain.visits(clean.collect()))
    with pytest.raises(ValueError):
        account_visits(clean, 0)


def test_visits_run_on_over_days_and_end_at_the_gap(spark):
    start, draw = datetime(2026, 1, 4, 20), random.Random(3)
    times = [start + timedelta(seconds=1799 * i) for i in range(120)]  # no pause for two days
    times += [times[-1] + timedelta(seconds=1800 * i) for i in (1, 2)]
    kinds = ["pay", "view_product", "login", "get_coupon", "submit_order"]
    rows = [event("busy", str(t), f"i{i}", etype=draw.choice(kinds)) for i, t in enumerate(times) for _ in range(2)]
    rows += [event("", "2026-01-04 24:00:00", "x"), event("", None, "x")]
    made = log_df(spark, rows)
    found = account_visits(made).collect()
    assert len(found) == 3 and norm(found) == norm(plain.visits(made.collect()))


def test_unseen_purchases(spark, tables, clean):
    found = jobs.unseen_purchases(spark, tables).collect()
    assert found and norm(found) == norm(plain.unseen_purchases(clean.collect()))


def test_unseen_purchases_run_on_over_hours(spark):
    start, draw = datetime(2026, 1, 4, 20), random.Random(12)
    kinds = ["view_product", "get_coupon", "get_coupon", "submit_order", "submit_order", "pay", "pay", "login"]
    rows = [event(f"u{draw.randint(0, 30)}", str(start + timedelta(seconds=draw.choice([1, 600]) * draw.randint(0, 200))), f"i{i}", etype=draw.choice(kinds)) for i in range(2000)]
    rows += [event("slow", str(start + timedelta(hours=30 * i)), "x", etype=kind) for i, kind in enumerate(["get_coupon", "submit_order", "login", "pay"])]
    rows += [event("", None, "x"), event("", "2026-01-04 24:00:00", "x"), event("quick", str(start), "x"), event("quick", str(start), "x", etype="submit_order"), event("quick", str(start), "x", etype="get_coupon")]
    made = log_df(spark, rows)
    found = unseen_purchases(made).collect()
    assert {"slow", "quick"} <= {r.user_id for r in found} and norm(found) == norm(plain.unseen_purchases(made.collect()))


def test_block_periods(spark, tables, clean):
    columns = ["user_id", "dt", "risk_type"]
    alerts = jobs.served_history(spark, tables).select(*columns).union(combined_blacklist(clean).select(*columns)).collect()
    found = jobs.account_block_periods(spark, tables).collect()
    assert norm(found) == norm(plain.block_periods(alerts))


def test_block_periods_grow_day_by_day(spark, tmp_root):
    draw, start = random.Random(13), datetime(2026, 1, 1)
    alerts = [(draw.choice("abcdef"), str((start + timedelta(days=draw.randint(0, 60))).date()), draw.choice(["r", "s", None])) for _ in range(60)]
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, dt string, risk_type string")
    runs = [alerts[:25], alerts[20:40] + [(None, "2026-01-01", "r"), ("a", "2026-02-30", "r")], [], alerts[40:]]  # late and repeated alerts
    said = lambda rows: norm((r.user_id, r.blocked_from, r.blocked_until, len(r.alert_days), ",".join(r.risk_types)) for r in rows)
    store = lambda day, rows: store_periods(spark, f"{tmp_root}/periods", frame(rows), f"2026-03-0{day}", 3).collect()
    for day, rows in enumerate(runs, 1):
        found = store(day, rows)
    assert said(found) == norm(plain.block_periods(alerts, 3))
    assert said(store(4, alerts[40:50])) == norm(plain.block_periods(alerts[:50], 3))  # a corrected run withdraws alerts
    with pytest.raises(ValueError):
        store_periods(spark, f"{tmp_root}/periods", frame([]), "2026-03-05", 0)


def test_address_reach_reads_stored_days(spark, tables, log):
    found = {(r.dt, r.ip_address): r.accounts for r in jobs.address_reach(spark, tables).collect()}
    assert found == plain.address_reach(log)


def test_sketches_of_busy_addresses_stay_close(spark):
    users = spark.range(60_000).select(
        F.when(F.col("id") == 0, "").otherwise(F.col("id").cast("string")).alias("user_id"), F.lit("100.64.0.1").alias("ip_address"),
        F.concat(F.lit("2026-01-0"), F.col("id") % 9 + 1).alias("dt"),
    )
    sketches = reach.address_sketches(users.union(users).union(users.limit(1).select("user_id", "ip_address", F.lit("2026-02-30"))))
    for days, r in ((7, 7), (1, 1)):
        last = reach.address_reach(sketches, days).where("dt = '2026-01-09'").first()
        assert abs(last.accounts / (60_000 / 9 * r) - 1) < 0.1
    assert abs(reach.accounts_between(sketches, "2026-01-01", "2026-01-09").first().accounts / 60_000 - 1) < 0.1


def test_ring_coupons(spark):
    draw = random.Random(8)
    claims = [(draw.choice("abcdx"), draw.choice(["t1", "t2", None]), draw.choice(["c1", "c2", "", None])) for _ in range(60)]
    rings = spark.createDataFrame([(u, "ab"[u > "b"], 2, 1) for u in "abcd"], "user_id string, ring_id string, accounts bigint, devices bigint")
    found = review.ring_coupons(spark.createDataFrame(claims, "user_id string, event_time string, item_id string"), rings)
    assert norm(found.collect()) == norm(plain.ring_coupons(claims, rings.collect()))


@pytest.mark.parametrize(("pairs_in_a_task", "chain", "shortfall"), [(risk.RING_PAIRS, 12, risk.SHORTFALL), (20, 3, 0.02)])
def test_risk_spreads_along_devices(spark, monkeypatch, pairs_in_a_task, chain, shortfall):
    monkeypatch.setattr(risk, "RING_PAIRS", pairs_in_a_task)
    monkeypatch.setattr(risk, "SHORTFALL", shortfall)
    draw = random.Random(9)
    uses = {(f"u{draw.randint(0, 40)}", f"d{draw.randint(0, 45)}") for _ in range(60)}
    uses |= {(f"chain{i:02}", f"link{i + k}") for i in range(chain) for k in (0, 1)} | {(f"u{i}", f"own{i}") for i in range(40)}
    uses |= {(f"crowd{i}", "hub") for i in range(30)} | {("crowd1", "side"), ("crowd2", "side")}
    flagged = {"chain00", "u1", "u2", "u3", "crowd1", "crowd2", "crowd3", "alone"}
    pairs = review.device_pairs(spark.createDataFrame(sorted(uses), "user_id string, device_id string"))
    rings = review.device_rings(pairs)
    found = {r.user_id: (r.risk, r.flagged_contacts) for r in risk.risk_spread(pairs, rings, spark.createDataFrame([(u,) for u in flagged], "user_id string")).collect()}
    want = plain.risk_spread(uses, rings.collect(), flagged)
    assert found.keys() == want.keys() and f"chain{chain - 1:02}" in want
    for user, (value, contacts) in want.items():
        assert abs(found[user][0] / value - 1) <= shortfall and found[user][1] == contacts


def test_rows_find_their_group_whatever_its_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "BUSY_SHARE", 0.3)
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 90 + ["cold"] * 9 + ["none", None])], "k string, i int")
    groups = spark.createDataFrame([("hot", 1, 90), ("cold", 2, 9), ("unused", 3, 0)], "k string, v int, n int")
    found = joins.with_groups(rows, groups, ["k"], "n").collect()
    assert sorted((r.i, r.v) for r in found) == [(i, 1 + (i > 89)) for i in range(99)]


def test_takeovers_as_the_log_arrives_day_by_day(spark, tmp_root):
    draw, start = random.Random(10), datetime(2026, 1, 4, 12)
    rows = []
    for _ in range(700):
        at = start + timedelta(seconds=draw.randint(0, 1500) + 86_400 * draw.randint(0, 3) + draw.choice([0, 43_000]))
        arrived = at.date() + timedelta(days=draw.choice([0, 0, 1, 2]))
        rows.append(event(draw.choice(["u", "v", ""]), str(at), draw.choice(["a", "b", "", None]), str(arrived), draw.choice(["login", "pay", "Pay"]), draw.choice(["1", "2", "", None])))
    rows += [event("u", "2026-01-04T12:00:00", "a"), event(None, "2026-01-04 12:00:00", "a")] + rows[:50]
    log = log_df(spark, rows)
    days = sorted({r[-1] for r in rows})
    for part in (days[:2], days[2:3], days[3:]):
        log.where(F.col("dt").isin(part)).coalesce(1).write.mode("append").parquet(f"{tmp_root}/log")
        store_takeovers(log_stream(spark, f"{tmp_root}/log"), f"{tmp_root}/alerts", f"{tmp_root}/progress", NOW).awaitTermination()
    found = read_takeovers(spark, f"{tmp_root}/alerts").collect()
    want = plain.takeovers(log.collect())
    assert len(want) > 50 and norm(found) == norm(want)


def test_takeovers_of_the_log(spark, tables, log):
    assert norm(jobs.takeover_payment_alerts(spark, tables).collect()) == norm(plain.takeovers(log))


def test_wakeups_are_withdrawn_by_late_records(spark, tmp_root):
    draw, start = random.Random(11), datetime(2026, 1, 1)
    events = [(draw.choice(["a", "b", "c", "", None]), start + timedelta(days=draw.randint(0, 120), microseconds=draw.randint(0, 5))) for _ in range(40)]
    events += [("edge", start), ("edge", start + timedelta(days=14)), ("near", start), ("near", start + timedelta(days=14, microseconds=-1))]
    for part in (events[:20], events[15:]):  # resent records overlap
        values = spark.createDataFrame(part, "user_id string, timestamp timestamp")
        value = F.to_json(F.struct("user_id")).cast("binary")
        records = values.select(*(value.alias("value") if f.name == "value" else F.col("timestamp") if f.name == "timestamp" else F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA))
        records.coalesce(1).write.mode("append").parquet(f"{tmp_root}/topic")
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{tmp_root}/topic")
        store_activity(stream, f"{tmp_root}/activity", f"{tmp_root}/progress", NOW).awaitTermination()
    micros = lambda rows: sorted((u, *(int((t.replace(tzinfo=None) - start).total_seconds() * 1e6) for t in ts)) for u, *ts in rows)
    found = read_wakeups(spark, f"{tmp_root}/activity").select("user_id", F.to_timestamp_ntz(F.col("last_seen").cast("string")), F.to_timestamp_ntz(F.col("woke_at").cast("string"))).collect()
    want = plain.wakeups(events)
    assert ("edge", start, start + timedelta(days=14)) in want and micros(found) == micros(want)
