"""Small hand-built cases for cleaning, the burst rule and the location rule."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import event, log_df
from shopsentry.operators.burst import burst_alerts, burst_window_matches
from shopsentry.operators.clean import clean_events
from shopsentry.operators.location import location_alerts
from shopsentry.operators.profile import user_profile
from shopsentry.schemas import BURST_LABEL

DAY = "2026-01-04"
NEXT = "2026-01-05"
CHECK = datetime(2026, 1, 5, 1, 0, tzinfo=timezone.utc)


def _times(user, times, same_item=False, null_item=False, dts=None):
    rows = []
    for i, (t, dt) in enumerate(zip(times, dts or [DAY] * len(times))):
        item = None if null_item else ("same" if same_item else f"item_{i}")
        rows.append(event(user, t, item, dt=dt))
    return rows


def edge_rows():
    """Users named after the case they pin, with the times they send."""

    def at(clock):
        return f"{DAY} {clock}"

    rows = []
    rows += _times("exact", [at("12:00:00")] * 5)
    rows += _times("four", [at("12:00:00")] * 4)
    rows += _times("span1", [at("12:00:00")] * 3 + [at("12:00:01")] * 2)
    rows += _times("span2", [at("12:00:00")] * 4 + [at("12:00:02")])
    rows += _times("sliding", [at("11:00:00")] + [at("12:00:59")] * 2 + [at("12:01:00")] * 3)
    rows += _times("twice", [at("09:00:00")] * 5 + [at("15:00:00")] * 6)
    rows += _times("same_item", [at("12:00:00")] * 10, same_item=True)
    rows += _times("null_item", [at("12:00:00")] * 5, null_item=True)
    rows += _times(
        "midnight",
        [at("23:59:59")] * 3 + [f"{NEXT} 00:00:00"] * 2,
        dts=[DAY] * 3 + [NEXT] * 2,
    )
    rows += _times("bad_time", ["n/a"] * 5)
    rows += _times("null_time", [None] * 5)
    rows += _times("", [at("12:00:00")] * 5)
    rows += _times(None, [at("12:00:00")] * 5)
    return rows


EXPECTED_CLEAN = {
    "exact": 5, "four": 4, "span1": 5, "span2": 5, "sliding": 6, "twice": 11,
    "same_item": 1, "null_item": 1, "midnight": 5, "bad_time": 5, "null_time": 5, "": 5,
}
EXPECTED_FLAGGED = {"exact", "span1", "sliding", "twice", ""}


def test_clean_counts(spark):
    clean = clean_events(log_df(spark, edge_rows()))
    got = {r.user_id: r["count"] for r in clean.groupBy("user_id").count().collect()}
    assert got == EXPECTED_CLEAN


def test_burst_rule_edges(spark):
    clean = clean_events(log_df(spark, edge_rows()))
    alerts = burst_alerts(clean, check_time=CHECK).collect()
    assert {r.user_id for r in alerts} == EXPECTED_FLAGGED
    assert len(alerts) == len(EXPECTED_FLAGGED)
    assert {r.risk_type for r in alerts} == {BURST_LABEL}
    assert {r.dt for r in alerts} == {DAY}
    assert {r.check_time.astimezone(timezone.utc) for r in alerts} == {CHECK}


def test_burst_runs_edges(spark):
    clean = clean_events(log_df(spark, edge_rows()))
    runs = burst_window_matches(clean).collect()
    per_user = {}
    for r in runs:
        per_user.setdefault(r.user_id, []).append((r.start_time, r.fifth_time, r.gap_seconds))
    assert set(per_user) == EXPECTED_FLAGGED
    assert per_user["exact"] == [(f"{DAY} 12:00:00", f"{DAY} 12:00:00", 0)]
    assert per_user["span1"] == [(f"{DAY} 12:00:00", f"{DAY} 12:00:01", 1)]
    assert sorted(per_user["sliding"]) == [(f"{DAY} 12:00:59", f"{DAY} 12:01:00", 1)]
    assert sorted(per_user["twice"]) == [
        (f"{DAY} 09:00:00", f"{DAY} 09:00:00", 0),
        (f"{DAY} 15:00:00", f"{DAY} 15:00:00", 0),
        (f"{DAY} 15:00:00", f"{DAY} 15:00:00", 0),
    ]


def test_survivor_is_smallest_type_nulls_last(spark):
    rows = [
        event("u", f"{DAY} 10:00:00", "g", etype="pay", ip="2"),
        event("u", f"{DAY} 10:00:00", "g", etype=None, ip="0"),
        event("u", f"{DAY} 10:00:00", "g", etype="login", ip="1"),
    ]
    (kept,) = clean_events(log_df(spark, rows)).collect()
    assert kept.event_type == "login" and kept.ip_address == "1"


def test_survivor_tie_falls_to_address_then_device(spark):
    rows = [
        event("u", f"{DAY} 10:00:00", "g", ip=None, device="a"),
        event("u", f"{DAY} 10:00:00", "g", ip="9", device="z"),
        event("u", f"{DAY} 10:00:00", "g", ip="9", device=None),
    ]
    (kept,) = clean_events(log_df(spark, rows)).collect()
    assert (kept.ip_address, kept.device_id) == ("9", "z")


def test_cleaning_is_idempotent_and_keeps_values(spark):
    raw = log_df(spark, edge_rows() + [event(" u_sp\t", f"{DAY} 10:00:00", "x", ip="")])
    once = clean_events(raw)
    twice = clean_events(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.where(F.col("user_id") == " u_sp\t").where(F.col("ip_address") == "").count() == 1


def abuser_rows():
    """Two abusive accounts made up for the test (addresses included), each
    batch repeated three times as a collector resending would."""
    geo = [
        ("u_traveller", f"{DAY} 10:00:00", "login", "192.0.2.17", "phone_a", "", DAY),
        ("u_traveller", f"{DAY} 10:05:00", "pay", "198.51.100.44", "phone_a", "goods_31", DAY),
    ]
    speed = [
        ("u_coupon_script", f"{DAY} 12:00:00", "get_coupon", "192.0.2.200", "script_b",
         f"coupon_spring_{i}", DAY)
        for i in range(10)
    ]
    return (geo + speed) * 3


def test_two_abusive_accounts(spark):
    clean = clean_events(log_df(spark, abuser_rows()))
    assert clean.count() == 12
    prof = {r.user_id: r for r in user_profile(clean).collect()}
    geo, speed = prof["u_traveller"], prof["u_coupon_script"]
    assert (geo.total_actions, geo.unique_ip_count) == (2, 2)
    assert (geo.first_active_time, geo.last_active_time) == (f"{DAY} 10:00:00", f"{DAY} 10:05:00")
    assert (speed.total_actions, speed.unique_ip_count) == (10, 1)
    assert {r.user_id for r in burst_alerts(clean).collect()} == {"u_coupon_script"}
    assert {r.user_id for r in location_alerts(clean).collect()} == {"u_traveller"}


def test_location_window_bounds(spark):
    rows = [
        event("at_limit", f"{DAY} 10:00:00", "a", ip="1"),
        event("at_limit", f"{DAY} 10:05:00", "b", ip="2"),
        event("too_far", f"{DAY} 10:00:00", "a", ip="1"),
        event("too_far", f"{DAY} 10:05:01", "b", ip="2"),
        event("same_ip", f"{DAY} 10:00:00", "a", ip="1"),
        event("same_ip", f"{DAY} 10:00:01", "b", ip="1"),
        event("empty_ip", f"{DAY} 10:00:00", "a", ip=""),
        event("empty_ip", f"{DAY} 10:00:01", "b", ip="1"),
        event("null_ip", f"{DAY} 10:00:00", "a", ip=None),
        event("null_ip", f"{DAY} 10:00:01", "b", ip="1"),
        event("between", f"{DAY} 10:00:00", "a", ip="1"),
        event("between", f"{DAY} 10:04:00", "b", ip="1"),
        event("between", f"{DAY} 10:09:01", "c", ip="2"),
    ]
    flagged = {r.user_id for r in location_alerts(clean_events(log_df(spark, rows))).collect()}
    assert flagged == {"at_limit", "empty_ip"}
    wider = {
        r.user_id
        for r in location_alerts(clean_events(log_df(spark, rows)), max_seconds=600).collect()
    }
    assert flagged <= wider and "between" in wider and "too_far" in wider
