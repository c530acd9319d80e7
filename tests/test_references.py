"""Jobs compared with their DuckDB references over the given tables."""

import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from helpers import norm
from shopsentry import jobs
from shopsentry.operators.counts import DAILY_USERS_SQL

SCALES = ["sf0.01", "odd"]

CASES = [
    ("clean_log_backfill", jobs.CLEAN_LOG_BACKFILL_SQL),
    ("user_profile_backfill", jobs.USER_PROFILE_BACKFILL_SQL),
    ("burst_alert_backfill", jobs.BURST_ALERT_BACKFILL_SQL),
    ("burst_window_matches", jobs.BURST_WINDOW_MATCHES_JOB_SQL),
    ("location_change_alerts", jobs.LOCATION_CHANGE_ALERTS_SQL),
    ("combined_daily_blacklist", jobs.COMBINED_DAILY_BLACKLIST_SQL),
    ("stage_row_counts", jobs.STAGE_ROW_COUNTS_SQL),
    ("daily_type_counts", jobs.DAILY_TYPE_COUNTS_JOB_SQL),
    ("event_rate", jobs.EVENT_RATE_JOB_SQL),
    ("clean_log_job", jobs.CLEAN_LOG_JOB_SQL),
    ("user_profile_job", jobs.USER_PROFILE_JOB_SQL),
    ("burst_alert_job", jobs.BURST_ALERT_JOB_SQL),
    ("daily_risk_batch", jobs.DAILY_RISK_BATCH_SQL),
    ("layer_day_read", jobs.LAYER_DAY_READ_SQL),
    ("latest_alerts", jobs.LATEST_ALERTS_JOB_SQL),
    ("alert_summary", jobs.ALERT_SUMMARY_JOB_SQL),
    ("alert_summary_all", jobs.ALERT_SUMMARY_ALL_JOB_SQL),
    ("risk_type_distribution", jobs.RISK_TYPE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference(spark, data_root, scale, name, sql):
    sf_dir = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, sf_dir).collect()
    expected = duck_for(sf_dir).execute(sql).fetchall()
    assert norm(got) == norm(expected)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_daily_users_within_error(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    exact = dict(duck_for(sf_dir).execute(DAILY_USERS_SQL).fetchall())
    got = {r.dt: r.approx_users for r in jobs.approx_daily_users(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for dt, n in exact.items():
        if n < 10:
            assert got[dt] == n
        else:
            assert abs(got[dt] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_profile_within_error(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    exact = {(r[1], r[0]): r for r in duck_for(sf_dir).execute(jobs.USER_PROFILE_BACKFILL_SQL).fetchall()}
    got = jobs.approx_user_profile(spark, sf_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.dt, r.user_id)]
        assert (r.total_actions, r.first_active_time, r.last_active_time) == (e[2], e[4], e[5])
        n = e[3]
        if n <= 1:
            assert r.approx_unique_ip_count == n
        else:
            assert abs(r.approx_unique_ip_count - n) <= max(1, 0.1 * n)
        assert r.approx_unique_ip_count <= r.total_actions


def test_stage_laws(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    rows = jobs.stage_row_counts(spark, sf_dir).collect()
    per_day = {}
    for r in rows:
        per_day.setdefault(r.dt, {})[r.stage] = r.rows
    for stages in per_day.values():
        assert stages["raw"] >= stages["with_user"] >= stages["clean"] >= stages["profile"] >= stages["alert"]
    raw_total = spark.read.parquet(f"{sf_dir}/risk_log.parquet").count()
    assert sum(s["raw"] for s in per_day.values()) == raw_total


def test_profile_sums_to_clean_rows(spark, data_root):
    sf_dir = f"{data_root}/odd"
    prof = jobs.user_profile_backfill(spark, sf_dir)
    clean = jobs.clean_log_backfill(spark, sf_dir)
    assert prof.agg(F.sum("total_actions")).first()[0] == clean.count()
