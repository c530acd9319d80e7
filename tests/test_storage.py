"""Layer reruns, the raw table, the served table and plan shapes."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from helpers import event, log_df
from shopsentry.__main__ import job_names, main
from shopsentry.operators.burst import burst_alerts
from shopsentry.operators.clean import clean_events
from shopsentry.operators.dashboard import alert_summary, dashboard, dashboard_row, latest_alerts, risk_distribution
from shopsentry.schemas import LOG_SCHEMA, SERVED_SCHEMA
from shopsentry.sources.counters import COUNTER_SCHEMA
from shopsentry.sources.layers import read_layer, register_layer, write_day, write_days, write_layer
from shopsentry.sources.raw import attach_day, define_raw_table, read_landed, read_raw
from shopsentry.sources.served import ServedTable, append_served, export_alerts, export_jdbc, read_served

D1, D2 = "2026-01-03", "2026-01-04"


def two_days(spark):
    return log_df(
        spark,
        [event("a", f"{D1} 10:00:00", "x", dt=D1), event("b", f"{D2} 10:00:00", "y", dt=D2),
         event("c", f"{D2} 11:00:00", "z", dt=D2)],
    )


def test_day_overwrite_keeps_other_days_and_clears_on_empty(spark, tmp_root):
    root = f"{tmp_root}/layer"
    write_days(two_days(spark), root)
    write_day(log_df(spark, [event("new", f"{D2} 12:00:00", "n", dt=D2)]), root, D2)
    got = {(r.dt, r.user_id) for r in read_layer(spark, root, LOG_SCHEMA).collect()}
    assert got == {(D1, "a"), (D2, "new")}
    write_day(log_df(spark, []), root, D2)
    back = read_layer(spark, root, LOG_SCHEMA)
    assert {(r.dt, r.user_id) for r in back.collect()} == {(D1, "a")}
    assert dict(back.dtypes)["dt"] == "string"
    write_day(log_df(spark, []), root, D2)
    assert read_layer(spark, root, LOG_SCHEMA).count() == 1


def test_day_read_prunes_to_one_partition(spark, tmp_root):
    root = f"{tmp_root}/layer"
    write_days(two_days(spark), root)
    df = read_layer(spark, root, LOG_SCHEMA, D1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and D1 in plan
    assert df.count() == 1
    assert read_layer(spark, root, LOG_SCHEMA, "2026-02-01").count() == 0


def _land(root, day, lines):
    os.makedirs(f"{root}/dt={day}", exist_ok=True)
    with open(f"{root}/dt={day}/events.c01.1.log", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def test_raw_table_attach(spark, tmp_root):
    # Landed lines made up for the test, several deliberately broken.
    root = f"{tmp_root}/landing"
    good = json.dumps({"user_id": "u_1", "event_time": f"{D2} 10:00:00", "item_id": "g"})
    _land(root, D2, [good, "", "  ", "null", "[]", "{bad", '{"user_id": 7}', "﻿" + good])
    _land(root, D1, [good])
    table = "test_raw.events"
    define_raw_table(spark, table, root)
    assert spark.table(table).count() == 0
    with pytest.raises(FileNotFoundError):
        attach_day(spark, table, "2026-01-09", f"{root}/dt=2026-01-09")
    attach_day(spark, table, D2, f"{root}/dt={D2}")
    attach_day(spark, table, D2, f"{root}/dt={D2}")
    rows = read_raw(spark, table, D2, fmt="table").collect()
    assert len(rows) == 5
    assert sorted(r.user_id or "-" for r in rows) == ["-", "-", "7", "u_1", "u_1"]
    assert read_raw(spark, table, D1, fmt="table").count() == 0
    plan = read_raw(spark, table, D2, fmt="table")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    define_raw_table(spark, table, root)
    assert os.path.exists(f"{root}/dt={D2}/events.c01.1.log")
    assert read_landed(spark, root).count() == 6


def served_sample(spark):
    """Served rows made up for the test: 40 burst alerts and 20 location alerts."""
    rows = [(f"u_{i:02d}", "高频刷单", "2026-01-05 01:00:00", "2026-01-04") for i in range(40)]
    rows += [(f"u_{i:02d}", "location_change", "2026-01-04 02:00:00", "2026-01-03") for i in range(20)]
    return spark.createDataFrame(rows, SERVED_SCHEMA)


def test_export_appends_and_skip_existing_appends_once(spark, tmp_root):
    served = ServedTable(path=f"{tmp_root}/served")
    alerts = served_sample(spark).select(
        "user_id", "risk_type", F.to_timestamp("check_time").alias("check_time"), "dt"
    )
    export_alerts(alerts, served)
    export_alerts(alerts, served)
    assert read_served(spark, served).count() == 120
    fresh = ServedTable(path=f"{tmp_root}/served_skip")
    assert export_alerts(alerts, fresh, skip_existing=True).count() == 60
    assert export_alerts(alerts, fresh, skip_existing=True).count() == 0
    assert read_served(spark, fresh).count() == 60


def test_export_text_of_detection_time(spark, tmp_root):
    served = ServedTable(path=f"{tmp_root}/served")
    clean = clean_events(log_df(spark, [event("bot", f"{D2} 12:00:00", f"i{i}", dt=D2) for i in range(5)]))
    for ts, text in [
        (datetime(2026, 1, 5, 1, 2, 3, 250000, tzinfo=timezone.utc), "2026-01-05 01:02:03.25"),
        (datetime(2026, 1, 5, 1, 2, 3, 0, tzinfo=timezone.utc), "2026-01-05 01:02:03"),
        (datetime(2026, 1, 5, 1, 2, 3, 1, tzinfo=timezone.utc), "2026-01-05 01:02:03.000001"),
    ]:
        (row,) = export_alerts(burst_alerts(clean, check_time=ts), served).collect()
        assert row.check_time == text


def test_failed_export_raises_and_leaves_table(spark, tmp_root):
    served = ServedTable(path=f"{tmp_root}/served")
    append_served(served_sample(spark), served)
    boom = served_sample(spark).select(
        "user_id", "risk_type", F.raise_error(F.lit("export failed")).cast("timestamp").alias("check_time"), "dt"
    )
    with pytest.raises(Exception):
        export_alerts(boom, served)
    assert read_served(spark, served).count() == 60


def test_rules_use_no_python_and_no_user_sort(spark, data_root):
    clean = clean_events(spark.read.schema(LOG_SCHEMA).parquet(f"{data_root}/sf0.001/risk_log.parquet"))
    plan = burst_alerts(clean)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Window" not in plan


def test_day_filter_reaches_the_log_scan(spark, data_root):
    log = spark.read.schema(LOG_SCHEMA).parquet(f"{data_root}/sf0.001/risk_log.parquet")
    day = clean_events(log.where(F.col("dt") == "2026-01-05"))
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dt,2026-01-05)" in plan and "IsNotNull(user_id)" in plan


def test_dashboard_figures_on_empty_sources(spark):
    empty_served = spark.createDataFrame([], SERVED_SCHEMA)
    empty_counters = spark.createDataFrame([], COUNTER_SCHEMA)
    (summary,) = alert_summary(latest_alerts(empty_served)).collect()
    assert (summary.black_count, summary.last_check_clock) == (0, "--:--:--")
    (row,) = dashboard_row(empty_counters, empty_served).collect()
    assert row.asDict() == {"total_traffic": 0, "view_product": 0, "login": 0, "get_coupon": 0, "pay": 0,
                            "black_count": 0, "last_check_clock": "--:--:--"}
    shown = latest_alerts(served_sample(spark))
    assert [r.rank for r in shown.collect()] == list(range(1, 51))
    (figures,) = alert_summary(shown).collect()
    assert (figures.black_count, figures.last_check_clock) == (50, "01:00:00")
    assert [(r.risk_type, r["count"]) for r in risk_distribution(shown).orderBy("position").collect()] == [
        ("高频刷单", 40), ("location_change", 10)
    ]
    (full,) = alert_summary(served_sample(spark)).collect()
    assert full.black_count == 60
    with pytest.raises(ValueError):
        latest_alerts(served_sample(spark), limit=None)


def test_registered_layer_lists_its_days(spark, tmp_root):
    root = f"{tmp_root}/layer"
    write_days(two_days(spark), root)
    register_layer(spark, "test_layers.clean_log", root, LOG_SCHEMA)
    parts = sorted(r[0] for r in spark.sql("SHOW PARTITIONS test_layers.clean_log").collect())
    assert parts == [f"dt={D1}", f"dt={D2}"]
    assert spark.table("test_layers.clean_log").where(F.col("dt") == D2).count() == 2


def test_command_line_runs_a_job(spark, data_root, tmp_root):
    assert {"daily_type_counts", "burst_alert_backfill", "realtime_monitor_job"} <= set(job_names())
    assert main(["daily_type_counts", f"{data_root}/sf0.001", f"{tmp_root}/out"]) == 0
    assert spark.read.parquet(f"{tmp_root}/out").count() > 0


def test_write_layer_and_named_dashboard(spark, tmp_root):
    root = f"{tmp_root}/layer"
    write_layer(two_days(spark), root)
    write_layer(log_df(spark, []), root, D1)
    assert {r.dt for r in read_layer(spark, root, LOG_SCHEMA).collect()} == {D2}
    counters = spark.createDataFrame([("realtime:count:login", 3), ("realtime:count:add_cart", 2)], COUNTER_SCHEMA)
    figures = dashboard(counters, served_sample(spark))
    assert set(figures) == {"traffic", "latest", "summary", "distribution", "refresh"}
    assert figures["traffic"].first().total_traffic == 3
    assert figures["latest"].count() == 50
    assert figures["refresh"].first().black_count == 50


def test_served_table_settings_and_failed_jdbc_export_raise(spark):
    with pytest.raises(ValueError):
        ServedTable(path="/x", jdbc_url="jdbc:h2:mem:x", jdbc_table="t")
    with pytest.raises(ValueError):
        ServedTable(jdbc_url="jdbc:h2:mem:x")
    alerts = served_sample(spark).select(
        "user_id", "risk_type", F.to_timestamp("check_time").alias("check_time"), "dt"
    )
    # A made-up URL that no JDBC driver accepts: the export must raise.
    with pytest.raises(Exception):
        export_jdbc(alerts, "jdbc:nosuchdb://nowhere/risk", "served", {"user": "u"})


def test_paths_with_quotes_work_in_table_statements(spark, tmp_root):
    root = f"{tmp_root}/it's landing"
    _land(root, D2, [json.dumps({"user_id": "q"})])
    define_raw_table(spark, "test_raw.quoted", root, comment="the 'raw' log")
    attach_day(spark, "test_raw.quoted", D2, f"{root}/dt={D2}")
    assert [r.user_id for r in read_raw(spark, "test_raw.quoted", D2, fmt="table").collect()] == ["q"]
