"""Review of flagged accounts against plain Python on random logs."""

import json
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shopsentry.operators import review
from shopsentry.operators.components import connected_components
from shopsentry.operators.location import location_alerts
from shopsentry.schemas import RECORD_SCHEMA, SERVED_SCHEMA
from shopsentry.streaming.bursts import read_live_alerts, store_live_alerts
from tests.helpers import event, log_df, norm

DAYS = ("2026-01-04", "2026-01-05")
START = datetime(2026, 1, 4, 23, 50)


def clock(seconds):
    return str(START + timedelta(seconds=seconds))


@pytest.mark.parametrize("seed", [1, 2])
def test_location_change_pairs(spark, seed):
    draw = random.Random(seed)
    rows = {
        event(draw.choice(["u", "v", ""]), clock(draw.randint(0, 2500)), f"i{i}", draw.choice(DAYS), ip=draw.choice(["1", "2", "", None]))
        for i in range(150)
    }
    rows |= {event("u", "2026-01-04 25:00:00", "bad", DAYS[0], ip="9"), event("v", None, "none", DAYS[0], ip="9")}
    days = defaultdict(list)
    for user, time, _, ip, _, _, dt in rows:
        if ip is not None and time and time[11:13] != "25":
            days[dt, user].append((time, ip))
    want = []
    for (dt, user), seen in days.items():
        seen.sort()
        for (t1, a), (t2, b) in zip(seen, seen[1:]):
            gap = int((datetime.fromisoformat(t2) - datetime.fromisoformat(t1)).total_seconds())
            if a != b and gap <= 300:
                want.append((dt, user, t1, a, t2, b, gap))
    log = log_df(spark, list(rows))
    pairs = review.location_change_pairs(log)
    assert want and norm(pairs.collect()) == norm(want)
    flagged = location_alerts(log).select("dt", "user_id").distinct()
    assert norm(flagged.collect()) == norm({w[:2] for w in want})


def test_served_alerts_fold_to_the_latest(spark):
    rows = [("u", "r", "t1", "d"), ("u", "r", "t2", "d"), ("u", "r", None, "d"), ("u", None, None, "d"), ("u", None, None, "d"), ("", "r", "t1", "d")]
    folded = review.latest_per_alert(spark.createDataFrame(rows, SERVED_SCHEMA))
    assert norm(folded.collect()) == norm([("u", "r", "t2", "d"), ("u", None, None, "d"), ("", "r", "t1", "d")])


def components(links):
    group = {n: n for link in links for n in link}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_device_rings_and_their_alert_days(spark):
    draw = random.Random(4)
    uses = [(f"u{draw.randint(0, 60)}", f"d{draw.randint(0, 70)}") for _ in range(70)]
    uses += [(f"chain{i}", f"link{i + k}") for i in range(40) for k in (0, 1)]
    ignored = [("u1", "unknown"), ("chain1", "unknown"), ("u2", ""), ("chain2", ""), ("", "d1"), (None, "d1"), ("u3", None)]
    rings = review.device_rings(review.device_pairs(spark.createDataFrame(uses * 2 + ignored, "user_id string, device_id string")))
    group = components([("u" + u, "d" + d) for u, d in uses])
    members = defaultdict(lambda: (set(), set()))
    for node, root in group.items():
        members[root][node[0] == "d"].add(node[1:])
    want = [(u, min(users), len(users), len(devices)) for users, devices in members.values() if len(users) > 1 for u in users]
    assert norm(rings.collect()) == norm(want)

    alerts = [(draw.choice(["chain3", "chain9", "u5", "nobody"]), draw.choice(DAYS), draw.choice("ab")) for _ in range(12)]
    ring_of = {u: (ring, n) for u, ring, n, _ in want}
    flagged = Counter((*ring_of[u], dt) for u, dt in {a[:2] for a in alerts} if u in ring_of)
    found = review.ring_alert_days(rings, spark.createDataFrame(alerts, "user_id string, dt string, risk_type string"))
    assert norm(found.collect()) == norm([(ring, dt, k, n) for (ring, n, dt), k in flagged.items()])


def test_components_ignore_loops_and_missing_ends(spark):
    links = spark.createDataFrame([("a", "a"), ("b", None), ("c", "d"), ("d", "c")], "a string, b string")
    assert {r.node for r in connected_components(links).collect()} == {"c", "d"}
    assert connected_components(links.limit(0)).count() == 0


def test_landed_file_audit(spark):
    # Lines made up for the test, some of them broken on purpose.
    user, none = json.dumps({"user_id": "a"}), json.dumps({"item_id": "x"})
    files = {"one": [user, user, none, "", "{broken"], "two": [f"[{user}, {none}, {user}]", "[]"]}
    lines = [("d", name, i, line) for name, held in files.items() for i, line in enumerate(held)]
    audit = review.landed_file_audit(spark.createDataFrame(lines, "dt string, file_name string, line_no bigint, line string"))
    assert norm(audit.collect()) == norm([("d", "one", 5, 4, 3, 1), ("d", "two", 2, 3, 1, 0)])


def test_live_bursts_count_every_record_once(spark, tmp_root):
    draw = random.Random(6)
    events = [(draw.choice(["u", "", None]), clock(600 + draw.randint(-4, 4)), draw.choice(["a", "b", "c", None])) for _ in range(60)]
    events += [("u", "2026-01-05 0:00:00", "late"), ("u", None, "none")]
    for k, part in enumerate((events[:30], events[20:])):  # resent records overlap
        values = [(json.dumps(dict(zip(("user_id", "event_time", "item_id"), e))).encode(),) for e in part]
        names = {f.name: F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA.fields}
        records = spark.createDataFrame(values, "value binary").select(*((names | {"value": F.col("value")}).values()))
        records.coalesce(1).write.mode("append").parquet(f"{tmp_root}/topic")
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(f"{tmp_root}/topic")
        store_live_alerts(stream, f"{tmp_root}/alerts", f"{tmp_root}/progress", {"availableNow": True}).awaitTermination()
    once = defaultdict(set)
    for user, time, item in set(events):
        if user is not None and time and len(time) == 19:
            once[user].add((datetime.fromisoformat(time), item))
    want = []
    for user, seen in once.items():
        for start in {t for t, _ in seen}:
            n = sum(timedelta(0) <= t - start <= timedelta(seconds=1) for t, _ in seen)
            if n >= 5:
                want.append((user, start.replace(tzinfo=timezone.utc), n))
    found = read_live_alerts(spark, f"{tmp_root}/alerts").withColumn("burst_start", F.unix_seconds("burst_start"))
    assert want and norm(found.collect()) == norm([(u, int(t.timestamp()), n) for u, t, n in want])
