"""Properties of the rules against brute-force versions on generated logs."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import log_df
from shopsentry.operators.burst import burst_users, burst_window_matches
from shopsentry.operators.clean import clean_events
from shopsentry.operators.location import location_users
from shopsentry.operators.profile import user_profile

BASE = datetime(2026, 1, 4, 23, 59, 50)
DAYS = ["2026-01-04", "2026-01-05"]

# Logs made up for the test: a few users, items and addresses, times around
# midnight, some malformed or missing.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "", None]),
        st.one_of(st.integers(min_value=0, max_value=25), st.just(-1)),
        st.sampled_from(["i1", "i2", "i3", None]),
        st.sampled_from(["1.1.1.1", "2.2.2.2", "", None]),
        st.sampled_from(DAYS),
        st.sampled_from(["pay", "login", None]),
    ),
    max_size=40,
)


def to_log(rows):
    out = []
    for user, offset, item, ip, dt, etype in rows:
        time = "bad" if offset < 0 else (BASE + timedelta(seconds=offset)).strftime("%Y-%m-%d %H:%M:%S")
        out.append((user, time, etype, ip, "dev", item, dt))
    return out


def clean_brute(rows):
    best = {}
    for r in rows:
        user, time, etype, ip, dev, item, dt = r
        if user is None:
            continue
        key = (dt, user, time, item)
        rank = tuple((v is None, v or "") for v in (etype, ip, dev))
        if key not in best or rank < best[key][0]:
            best[key] = (rank, r)
    return [v[1] for v in best.values()]


def seconds(time):
    if time == "bad":
        return None
    return int((datetime.strptime(time, "%Y-%m-%d %H:%M:%S") - datetime(1970, 1, 1)).total_seconds())


def by_user(rows):
    groups = {}
    for user, time, etype, ip, dev, item, dt in rows:
        t = seconds(time)
        if t is not None:
            groups.setdefault((dt, user), []).append((t, ip))
    return groups


def burst_brute(rows, n=5, k=1):
    flagged, runs = set(), []
    for key, events in by_user(rows).items():
        ts = sorted(t for t, _ in events)
        for i in range(len(ts) - n + 1):
            if ts[i + n - 1] - ts[i] <= k:
                flagged.add(key)
                runs.append((key[0], key[1], ts[i], ts[i + n - 1] - ts[i]))
    return flagged, sorted(runs)


def location_brute(rows, max_seconds):
    flagged = set()
    for key, events in by_user(rows).items():
        ev = [(t, ip) for t, ip in events if ip is not None]
        if any(a[1] != b[1] and abs(a[0] - b[0]) <= max_seconds for a in ev for b in ev):
            flagged.add(key)
    return flagged


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows_strategy)
def test_clean_matches_brute_force(spark, rows):
    log = to_log(rows)
    got = [tuple(r) for r in clean_events(log_df(spark, log)).collect()]
    assert sorted(got, key=repr) == sorted(clean_brute(log), key=repr)


@SETTINGS
@given(rows=rows_strategy, n=st.integers(min_value=2, max_value=6), k=st.integers(min_value=0, max_value=3))
def test_burst_matches_brute_force(spark, rows, n, k):
    log = to_log(rows)
    clean = clean_events(log_df(spark, log))
    flagged, runs = burst_brute(clean_brute(log), n, k)
    assert {(r.dt, r.user_id) for r in burst_users(clean, n, k).collect()} == flagged
    got_runs = sorted(
        (r.dt, r.user_id, seconds(r.start_time), r.gap_seconds)
        for r in burst_window_matches(clean, n, k).collect()
    )
    assert got_runs == runs


@SETTINGS
@given(rows=rows_strategy, max_seconds=st.sampled_from([0, 1, 3, 7, 300]))
def test_location_matches_brute_force(spark, rows, max_seconds):
    log = to_log(rows)
    clean = clean_events(log_df(spark, log))
    got = {(r.dt, r.user_id) for r in location_users(clean, max_seconds=max_seconds).collect()}
    assert got == location_brute(clean_brute(log), max_seconds)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(min_value=1, max_value=7))
def test_results_ignore_partitioning(spark, rows, parts):
    log = log_df(spark, to_log(rows))
    a = clean_events(log)
    b = clean_events(log.repartition(parts))
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    assert sorted(burst_users(a).collect()) == sorted(burst_users(b).collect())


def profile_brute(rows):
    groups = {}
    for user, time, etype, ip, dev, item, dt in clean_brute(rows):
        g = groups.setdefault((dt, user), {"n": 0, "ips": set(), "times": []})
        g["n"] += 1
        if ip is not None:
            g["ips"].add(ip)
        if time is not None:
            g["times"].append(time)
    return {
        k: (g["n"], len(g["ips"]), min(g["times"], default=None), max(g["times"], default=None))
        for k, g in groups.items()
    }


@SETTINGS
@given(rows=rows_strategy)
def test_profile_matches_brute_force(spark, rows):
    log = to_log(rows)
    got = {
        (r.dt, r.user_id): (r.total_actions, r.unique_ip_count, r.first_active_time, r.last_active_time)
        for r in user_profile(clean_events(log_df(spark, log))).collect()
    }
    assert got == profile_brute(log)
