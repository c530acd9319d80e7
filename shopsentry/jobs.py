"""Scheduled jobs over a folder of tables, each ``job(spark, tables_dir)``.

``tables_dir`` holds one Parquet file or folder per table, named
``<table>.parquet``: ``risk_log`` (the landed event log), ``risk_messages``
(records of the event topic) and ``served_blacklist`` (the served alert
table's history). Every job returns a DataFrame of its result; jobs that
store layers write them under a fresh folder of the shared work root
(``spark.checkpoint.dir``) unless a warehouse is given, and return what
reads back from storage.

Defaults of a T+1 batch: a daily job runs the latest day of the log, and
alerts are stamped with the nominal run time, midnight UTC after the last
day processed, so that reruns give identical tables. Pass ``check_time`` to
stamp another time, such as the wall clock.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.functions.times import utc_day
from shopsentry.operators import counts as counts_ops
from shopsentry.operators.burst import burst_alerts
from shopsentry.operators.burst import burst_window_matches as burst_runs
from shopsentry.functions.decode import utf8_text
from shopsentry.operators.clean import clean_events
from shopsentry.operators.dashboard import (
    alert_summary as summarize_alerts,
    alert_summary_all as summarize_all_alerts,
    dashboard_row,
    latest_alerts as newest_alerts,
    risk_distribution,
    traffic_kpis as traffic_figures,
)
from shopsentry.operators import review
from shopsentry.operators.burst import burst_users
from shopsentry.operators.location import location_alerts
from shopsentry.operators.profile import approx_user_profile as approx_profile
from shopsentry.operators.profile import user_profile
from shopsentry.operators.purchases import unseen_purchases as unseen_purchases_of
from shopsentry.operators.rates import event_rate as rate_by_minute
from shopsentry.operators.reach import SKETCH_SCHEMA, address_sketches, real_day
from shopsentry.operators.reach import address_reach as reach_of
from shopsentry.operators.risk import risk_spread
from shopsentry.operators.visits import account_visits as visits_of
from shopsentry.plans.backfill import clean_backfill, combined_blacklist, run_backfill
from shopsentry.plans.block_periods import store_periods
from shopsentry.plans.catch_up import catch_up, layer_rows
from shopsentry.plans.daily import Warehouse, run_daily, run_daily_from_landing
from shopsentry.plans.reconciliation import follow_traffic, read_reconciliation
from shopsentry.plans.stream_blacklist import stream_to_blacklist as land_and_flag
from shopsentry.schemas import ALERT_SCHEMA, LOG_SCHEMA, PROFILE_SCHEMA
from shopsentry.session import ensure_checkpoint_dir, listed_days, stored, validate_day, work_folder
from shopsentry.sources.counters import COUNTER_SCHEMA, compact_store, read_counters
from shopsentry.sources.layers import read_layer, write_day, write_days
from shopsentry.sources.messages import file_records, log_stream, read_records
from shopsentry.sources.raw import attach_day, define_raw_table, names_user, parse_json_lines, read_landed, read_raw, recover_days
from shopsentry.sources.served import ServedTable, export_alerts, read_served
from shopsentry.streaming.bursts import read_live_alerts, store_live_alerts
from shopsentry.streaming.dormant import read_wakeups, store_activity
from shopsentry.streaming.landing import land_records, read_landed_lines
from shopsentry.streaming.monitor import decode_events, monitor, read_type_counts, store_type_counts
from shopsentry.streaming.rates import read_event_rates, store_event_rates
from shopsentry.streaming.takeover import read_takeovers, store_takeovers

from shopsentry.operators.burst import BURST_ALERTS_SQL, BURST_WINDOW_MATCHES_SQL
from shopsentry.operators.clean import CLEAN_LOG_SQL
from shopsentry.operators.counts import DAILY_TYPE_COUNTS_SQL, stage_counts_sql
from shopsentry.operators.dashboard import (
    ALERT_SUMMARY_ALL_SQL,
    ALERT_SUMMARY_SQL,
    LATEST_ALERTS_SQL,
    RISK_DISTRIBUTION_SQL,
)
from shopsentry.operators.location import LOCATION_ALERTS_SQL
from shopsentry.operators.profile import USER_PROFILE_SQL
from shopsentry.operators.rates import EVENT_RATE_SQL

AVAILABLE_NOW = {"availableNow": True}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def risk_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed event log with its fixed string schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(tables_dir, "risk_log"))


def served_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served alert table's rows, repeats included."""
    return read_served(spark, ServedTable(path=table_path(tables_dir, "served_blacklist")))


def latest_day(log: DataFrame) -> str:
    """The newest ``dt`` of a log (one aggregate value)."""
    day = log.agg(F.max("dt")).first()[0]
    if day is None:
        raise ValueError("the log holds no day")
    return validate_day(day)


def nominal_run_time(last_day: str) -> datetime:
    """Midnight UTC after ``last_day``: when a T+1 batch of that day runs."""
    day = datetime.strptime(validate_day(last_day), "%Y-%m-%d").replace(tzinfo=timezone.utc)
    return day + timedelta(days=1)


def _warehouse(spark: SparkSession, name: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse(work_folder(spark, name))


def _stamp(log: DataFrame, check_time) -> datetime | Column:
    return check_time if check_time is not None else nominal_run_time(latest_day(log))


# ---- daily jobs -------------------------------------------------------------


def clean_log_job(spark: SparkSession, tables_dir: str, dt: str | None = None,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Clean one day (the latest by default) into the clean layer."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    wh = _warehouse(spark, "clean_log_job", warehouse)
    write_day(clean_events(log.where(F.col("dt") == dt)), wh.clean, dt)
    return read_layer(spark, wh.clean, LOG_SCHEMA, dt)


def user_profile_job(spark: SparkSession, tables_dir: str, dt: str | None = None,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Profile one day of the clean log into the profile layer."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    wh = _warehouse(spark, "user_profile_job", warehouse)
    clean = clean_log_job(spark, tables_dir, dt, wh)
    write_day(user_profile(clean), wh.profile, dt)
    return read_layer(spark, wh.profile, PROFILE_SCHEMA, dt)


def burst_alert_job(spark: SparkSession, tables_dir: str, dt: str | None = None,
                    check_time=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Flag one day's bursts into the blacklist layer."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    check_time = check_time if check_time is not None else nominal_run_time(dt)
    wh = _warehouse(spark, "burst_alert_job", warehouse)
    clean = clean_log_job(spark, tables_dir, dt, wh)
    write_day(burst_alerts(clean, check_time=check_time), wh.blacklist, dt)
    return read_layer(spark, wh.blacklist, ALERT_SCHEMA, dt)


def daily_risk_batch(spark: SparkSession, tables_dir: str, dt: str | None = None,
                     check_time=None, warehouse: Warehouse | None = None,
                     served: ServedTable | None = None) -> DataFrame:
    """Run one day end to end and report rows per stage."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    check_time = check_time if check_time is not None else nominal_run_time(dt)
    wh = _warehouse(spark, "daily_risk_batch", warehouse)
    return run_daily(spark, log, wh, dt, served, check_time)


# ---- backfills over every day -----------------------------------------------


def clean_log_backfill(spark: SparkSession, tables_dir: str,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Clean every day of the log into the clean layer."""
    wh = _warehouse(spark, "clean_log_backfill", warehouse)
    return clean_backfill(spark, risk_log(spark, tables_dir), wh)


def user_profile_backfill(spark: SparkSession, tables_dir: str,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Profiles of every day into the profile layer."""
    wh = _warehouse(spark, "user_profile_backfill", warehouse)
    return run_backfill(spark, risk_log(spark, tables_dir), wh, alerts=False)["profile"]


def burst_alert_backfill(spark: SparkSession, tables_dir: str, check_time=None,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Burst alerts of every day into the blacklist layer."""
    log = risk_log(spark, tables_dir)
    wh = _warehouse(spark, "burst_alert_backfill", warehouse)
    return run_backfill(spark, log, wh, _stamp(log, check_time), profile=False)["alerts"]


def approx_user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles of every day with an approximate distinct address count."""
    return approx_profile(clean_events(risk_log(spark, tables_dir)))


def burst_window_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every burst run behind the burst alerts, all days."""
    return burst_runs(clean_events(risk_log(spark, tables_dir)))


def location_change_alerts(spark: SparkSession, tables_dir: str, max_seconds: int = 300,
                           check_time=None) -> DataFrame:
    """Location-change alerts of every day."""
    log = risk_log(spark, tables_dir)
    return location_alerts(clean_events(log), max_seconds=max_seconds,
                           check_time=_stamp(log, check_time))


def combined_daily_blacklist(spark: SparkSession, tables_dir: str, check_time=None) -> DataFrame:
    """Alerts of both rules for every day."""
    log = risk_log(spark, tables_dir)
    return combined_blacklist(stored(clean_events(log), "clean"), check_time=_stamp(log, check_time))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per day at each stage: raw, with_user, clean, profile, alert."""
    log = risk_log(spark, tables_dir)
    clean = stored(clean_events(log), "clean")
    return counts_ops.stage_counts(log, clean, burst_users(clean))


def daily_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows per day and event type."""
    return counts_ops.daily_type_counts(risk_log(spark, tables_dir))


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct users per day."""
    return counts_ops.approx_daily_users(risk_log(spark, tables_dir))


def event_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per second per type in one-minute windows of event time."""
    return rate_by_minute(risk_log(spark, tables_dir))


def layer_day_read(spark: SparkSession, tables_dir: str, dt: str | None = None,
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Store the clean layer for every day, then read back one day."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    wh = _warehouse(spark, "layer_day_read", warehouse)
    write_days(clean_events(log), wh.clean, rebalance=True)
    return read_layer(spark, wh.clean, LOG_SCHEMA, dt)


# ---- jobs over a landing folder, a served table or a stored layer -----------


def landed_events(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every landed line under ``landing_root`` with the six fields."""
    return read_landed(spark, landing_root)


def define_and_recover_raw_table(spark: SparkSession, table: str, landing_root: str) -> DataFrame:
    """Define the raw table over a landing folder and register every landed
    day; returns the table's rows."""
    define_raw_table(spark, table, landing_root)
    recover_days(spark, table)
    return read_raw(spark, table, fmt="table")


def attach_latest_landed_day(spark: SparkSession, table: str, landing_root: str) -> DataFrame:
    """Define the raw table, attach the newest landed day (twice, which is
    harmless) and return that day's rows as the table shows them."""
    define_raw_table(spark, table, landing_root)
    dt = latest_landed_day(spark, landing_root)
    attach_day(spark, table, dt, f"{landing_root}/dt={dt}")
    attach_day(spark, table, dt, f"{landing_root}/dt={dt}")
    return read_raw(spark, table, dt, fmt="table")


def daily_batch_from_landing(spark: SparkSession, table: str, landing_root: str,
                             warehouse: Warehouse, dt: str | None = None, check_time=None) -> DataFrame:
    """Run the newest landed day (or ``dt``) end to end from the landing folder.

    The raw table is defined by the first run and keeps the days of earlier ones.
    """
    if not spark.catalog.tableExists(table):
        define_raw_table(spark, table, landing_root)
    dt = validate_day(dt) if dt else latest_landed_day(spark, landing_root)
    check_time = check_time if check_time is not None else nominal_run_time(dt)
    return run_daily_from_landing(spark, table, landing_root, dt, warehouse, check_time=check_time)


def warehouse_catch_up(spark: SparkSession, landing_root: str, warehouse: Warehouse, database: str,
                       check_time=None) -> DataFrame:
    """Run every landed day that the warehouse lacks; returns the rows of every
    landed day in each named table."""
    check_time = check_time if check_time is not None else nominal_run_time(latest_landed_day(spark, landing_root))
    catch_up(spark, landing_root, warehouse, database, check_time)
    return layer_rows(spark, database, listed_days(spark, landing_root))


def latest_landed_day(spark: SparkSession, landing_root: str) -> str:
    """The newest ``dt=<day>`` folder under a landing root (a listing, no scan)."""
    days = listed_days(spark, landing_root)
    if not days:
        raise FileNotFoundError(f"nothing landed under {landing_root}")
    return validate_day(days[-1])


def blacklist_export(spark: SparkSession, tables_dir: str, served: ServedTable, dt: str | None = None,
                     check_time=None, warehouse: Warehouse | None = None) -> DataFrame:
    """Flag the latest day (or ``dt``), store its blacklist partition, append
    it to ``served``, and return the served table after the export."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    check_time = check_time if check_time is not None else nominal_run_time(dt)
    wh = _warehouse(spark, "blacklist_export", warehouse)
    alerts = burst_alerts(clean_events(log.where(F.col("dt") == dt)), check_time=check_time)
    write_day(alerts, wh.blacklist, dt)
    export_alerts(read_layer(spark, wh.blacklist, ALERT_SCHEMA, dt), served)
    return read_served(spark, served)


def blacklist_export_skip_existing(spark: SparkSession, tables_dir: str, served: ServedTable,
                                   dt: str | None = None, check_time=None) -> DataFrame:
    """Export the latest day's (or ``dt``'s) alerts of both rules to
    ``served``, leaving out alerts it already holds; returns the appended rows."""
    log = risk_log(spark, tables_dir)
    dt = validate_day(dt) if dt else latest_day(log)
    check_time = check_time if check_time is not None else nominal_run_time(dt)
    candidates = combined_blacklist(stored(clean_events(log.where(F.col("dt") == dt)), "clean"), check_time=check_time)
    return export_alerts(candidates, served, skip_existing=True, days=[dt])


def layer_day_overwrite(spark: SparkSession, layer_root: str, dt: str | None = None) -> DataFrame:
    """Replace the newest day (or ``dt``) of a stored log layer with its clean
    rows and return the whole layer as it reads back.

    The replacement is read from the folder it replaces, so it is
    checkpointed to the shared folder first.
    """
    layer = read_layer(spark, layer_root, LOG_SCHEMA)
    dt = validate_day(dt) if dt else latest_day(layer)
    ensure_checkpoint_dir(spark)
    replacement = clean_events(read_layer(spark, layer_root, LOG_SCHEMA, dt)).checkpoint(eager=True)
    write_day(replacement, layer_root, dt)
    return read_layer(spark, layer_root, LOG_SCHEMA)


# ---- served table and dashboard ---------------------------------------------


def latest_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard's 50 newest served alerts with their rank."""
    return newest_alerts(served_history(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and newest clock time of the dashboard's list."""
    return summarize_alerts(newest_alerts(served_history(spark, tables_dir)))


def alert_summary_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures over the whole served table."""
    return summarize_all_alerts(served_history(spark, tables_dir))


def risk_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split of the dashboard's list by risk type."""
    return risk_distribution(newest_alerts(served_history(spark, tables_dir)))


# ---- stream jobs --------------------------------------------------------------


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_records(spark, table_path(tables_dir, "risk_messages"))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload columns of every record, identified by partition and offset."""
    records = read_records(spark, table_path(tables_dir, "risk_messages"))
    return decode_events(records, keep=("partition", "offset"))


def message_source_read(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Read the topic as a stream into a record table, resumable from its
    checkpoint; returns the stored records."""
    root = root or work_folder(spark, "message_source_read")
    query = (
        _records(spark, tables_dir)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**AVAILABLE_NOW)
        .start(f"{root}/records")
    )
    query.awaitTermination()
    return read_records(spark, f"{root}/records")


def stream_type_counts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Running count per event type from the stream, as last emitted."""
    root = root or work_folder(spark, "stream_type_counts")
    store_type_counts(_records(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint",
                      AVAILABLE_NOW).awaitTermination()
    return read_type_counts(spark, f"{root}/counts")


def realtime_monitor_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish running totals per type to the counter store; returns it."""
    root = root or work_folder(spark, "realtime_monitor_job")
    monitor(_records(spark, tables_dir), f"{root}/counters", f"{root}/checkpoint",
            AVAILABLE_NOW).awaitTermination()
    return read_counters(spark, f"{root}/counters")


def traffic_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live traffic figures from the counter store the monitor publishes."""
    return traffic_figures(realtime_monitor_job(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard refresh: traffic counters and blacklist figures."""
    counters = realtime_monitor_job(spark, tables_dir)
    return dashboard_row(counters, served_history(spark, tables_dir))


def stream_landing_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the stream as text by arrival day; returns what reads back."""
    root = root or work_folder(spark, "stream_landing_job")
    land_records(_records(spark, tables_dir), f"{root}/landing", f"{root}/checkpoint",
                 AVAILABLE_NOW).awaitTermination()
    return read_landed_lines(spark, f"{root}/landing")


def event_rate_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Events per second per type in one-minute windows of arrival time."""
    root = root or work_folder(spark, "event_rate_stream")
    store_event_rates(_records(spark, tables_dir), f"{root}/rates", f"{root}/checkpoint",
                      trigger=AVAILABLE_NOW).awaitTermination()
    return read_event_rates(spark, f"{root}/rates")


def stream_to_blacklist(spark: SparkSession, tables_dir: str, check_time=None,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Land the stream by arrival day, then clean and flag every landed day."""
    wh = _warehouse(spark, "stream_to_blacklist", warehouse)
    if check_time is None:
        records = read_records(spark, table_path(tables_dir, "risk_messages"))
        last_day = records.agg(F.max(utc_day("timestamp"))).first()[0]
        check_time = nominal_run_time(last_day) if last_day else None
    return land_and_flag(spark, _records(spark, tables_dir), f"{wh.root}/landing",
                         f"{wh.root}/landing_checkpoint", wh, check_time)


# ---- review of flagged accounts ----------------------------------------------


def location_change_pairs(spark: SparkSession, tables_dir: str, max_seconds: int = 300) -> DataFrame:
    """The address changes behind the location alerts, all days."""
    return review.location_change_pairs(clean_events(risk_log(spark, tables_dir)), max_seconds)


def daily_alert_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users flagged by both rules on a day, with the evidence of each."""
    clean = stored(clean_events(risk_log(spark, tables_dir)), "clean")
    return review.alert_overlap(burst_runs(clean), review.location_change_pairs(clean))


def served_alert_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served alerts, repeated and renewed exports folded to one row."""
    return review.latest_per_alert(served_history(spark, tables_dir))


def flagged_account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every account flagged in the served table or the present log, with its
    alert days and activity."""
    clean = stored(clean_events(risk_log(spark, tables_dir)), "clean")
    return review.account_history(_known_alerts(spark, tables_dir, clean), user_profile(clean))


def _known_alerts(spark: SparkSession, tables_dir: str, clean: DataFrame) -> DataFrame:
    """Alerts exported earlier and those of the clean log, repeats included."""
    columns = ["user_id", "dt", "risk_type"]
    return served_history(spark, tables_dir).select(*columns).union(combined_blacklist(clean).select(*columns))


def _message_events(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    records = read_records(spark, table_path(tables_dir, name))
    return parse_json_lines(records.select(utf8_text("value").alias("value")))


def _device_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and their devices in the log and a sale's stream."""
    pair = ["user_id", "device_id"]
    uses = risk_log(spark, tables_dir).select(*pair).union(_message_events(spark, tables_dir, "sale_messages").select(*pair))
    return stored(review.device_pairs(uses), "device-pairs")


def device_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of accounts tied together by devices in the log and a sale's stream."""
    return review.device_rings(_device_pairs(spark, tables_dir))


def coupon_claims_by_ring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coupons that several accounts of one device ring claimed, in the log or
    in a sale's stream."""
    columns = ["event_type", "user_id", "event_time", "item_id"]
    events = risk_log(spark, tables_dir).select(*columns).union(_message_events(spark, tables_dir, "sale_messages").select(*columns))
    return review.ring_coupons(events.where("event_type = 'get_coupon'"), device_rings(spark, tables_dir))


def account_risk_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts without a burst alert, by how closely devices tie them to
    accounts with one."""
    pairs = _device_pairs(spark, tables_dir)
    clean = clean_events(risk_log(spark, tables_dir))
    flagged = burst_users(clean).select("user_id").union(live_burst_alerts(spark, tables_dir).select("user_id"))
    return risk_spread(pairs, review.device_rings(pairs), stored(flagged.distinct(), "flagged"))


def brushed_item_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of every item and day, and the part that brushing accounts made."""
    clean = stored(clean_events(risk_log(spark, tables_dir)), "clean")
    return review.brushed_items(clean, burst_users(clean))


def account_visits(spark: SparkSession, tables_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Every account's events, split into visits."""
    return visits_of(clean_events(risk_log(spark, tables_dir)), gap_seconds)


def unseen_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that claim a coupon, order and pay without viewing a product."""
    return unseen_purchases_of(clean_events(risk_log(spark, tables_dir)))


def account_block_periods(spark: SparkSession, tables_dir: str, root: str | None = None, block_days: int = 7) -> DataFrame:
    """From when until when every flagged account was blocked: the periods of
    the alerts served earlier, brought up to date with those of the log."""
    root = root or work_folder(spark, "account_block_periods")
    served, log = served_history(spark, tables_dir), risk_log(spark, tables_dir)
    last_day = latest_day(log)
    day = real_day("dt")
    before = served.where(day < F.lit(last_day).cast("date")).agg(F.max("dt")).first()[0]
    if before is not None:
        store_periods(spark, f"{root}/block_periods", served.where(F.col("dt") <= before), before, block_days)
        served = served.where(F.col("dt") > before)
    columns = ["user_id", "dt", "risk_type"]
    alerts = combined_blacklist(clean_events(log)).select(*columns).union(served.select(*columns))
    periods = store_periods(spark, f"{root}/block_periods", alerts, last_day, block_days)
    return periods.select(
        "user_id", "blocked_from", "blocked_until", F.size("alert_days").cast("long").alias("alert_days"), F.array_join("risk_types", ",").alias("risk_types")
    )


def address_reach(spark: SparkSession, tables_dir: str, days: int = 7, root: str | None = None) -> DataFrame:
    """Accounts behind each address over the last ``days`` days of each day,
    from stored daily sketches."""
    root = root or work_folder(spark, "address_reach")
    write_days(address_sketches(risk_log(spark, tables_dir)), f"{root}/address_accounts", rebalance=True)
    return reach_of(read_layer(spark, f"{root}/address_accounts", SKETCH_SCHEMA), days)


def ring_alert_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which members of a device ring were flagged."""
    clean = stored(clean_events(risk_log(spark, tables_dir)), "clean")
    return review.ring_alert_days(device_rings(spark, tables_dir), _known_alerts(spark, tables_dir, clean))


def landed_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, events, rejected and repeated lines of every landed file."""
    return review.landed_file_audit(spark.read.parquet(table_path(tables_dir, "log_lines")))


def rejected_line_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landed lines without any event of a user, stored by day for inspection."""
    root = root or work_folder(spark, "rejected_line_quarantine")
    lines = spark.read.parquet(table_path(tables_dir, "log_lines"))
    lost = lines.where(~names_user(F.col("line")))
    columns = ["dt", "file_name", "line_no", "line"]
    write_days(lost.select(*columns), f"{root}/rejected", rebalance=True)
    return spark.read.schema(lines.select(*columns).schema).parquet(f"{root}/rejected").select(*columns)


def counter_store_compaction(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Fold the monitor's counter store to one value per key in a new store,
    with which the monitor can go on; returns the new store."""
    root = root or work_folder(spark, "counter_store_compaction")
    realtime_monitor_job(spark, tables_dir, root)
    compact_store(spark, f"{root}/counters", f"{root}/compacted", COUNTER_SCHEMA, ["counter_key"], "counter_value")
    return read_counters(spark, f"{root}/compacted")


def live_burst_alerts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Burst alerts raised from a sale's event stream, as last published."""
    root = root or work_folder(spark, "live_burst_alerts")
    sale = file_records(spark, table_path(tables_dir, "sale_messages"))
    store_live_alerts(sale, f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return read_live_alerts(spark, f"{root}/alerts")


def live_alert_reconciliation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Alerts per account from the live stream and from the daily blacklist
    over the same records."""
    root = root or work_folder(spark, "live_alert_reconciliation")
    sale = file_records(spark, table_path(tables_dir, "sale_messages"))
    daily = land_and_flag(spark, sale, f"{root}/landing", f"{root}/landing-checkpoint", Warehouse(f"{root}/warehouse"))
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    live = live_burst_alerts(spark, tables_dir, f"{root}/live").select("user_id", one.alias("live"), none.alias("daily"))
    both = live.union(daily.select("user_id", none, one))
    return both.groupBy("user_id").agg(F.sum("live").alias("live_alerts"), F.sum("daily").alias("daily_alerts"))


def traffic_reconciliation(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Events per type as the live counters and as the landed files have them."""
    root = root or work_folder(spark, "traffic_reconciliation")
    for query in follow_traffic(_records(spark, tables_dir), root, f"{root}/progress", AVAILABLE_NOW):
        query.awaitTermination()
    return read_reconciliation(spark, root)


def takeover_payment_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, max_seconds: int = 300) -> DataFrame:
    """Payments from another address than a login shortly before, found while
    the log arrives."""
    root = root or work_folder(spark, "takeover_payment_alerts")
    log = log_stream(spark, table_path(tables_dir, "risk_log"))
    store_takeovers(log, f"{root}/alerts", f"{root}/checkpoint", AVAILABLE_NOW, max_seconds).awaitTermination()
    return read_takeovers(spark, f"{root}/alerts")


def dormant_account_alerts(spark: SparkSession, tables_dir: str, root: str | None = None, quiet_days: int = 14) -> DataFrame:
    """Accounts that became active again after ``quiet_days`` without a record."""
    root = root or work_folder(spark, "dormant_account_alerts")
    store_activity(_records(spark, tables_dir), f"{root}/activity", f"{root}/checkpoint", AVAILABLE_NOW, quiet_days).awaitTermination()
    return read_wakeups(spark, f"{root}/activity", quiet_days)


# ---- DuckDB references of the jobs, over views named after the tables --------

LATEST_DAY_SQL = "(SELECT max(dt) FROM risk_log)"
NOMINAL_RUN_TIME_SQL = "(SELECT CAST(CAST(max(dt) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) FROM risk_log)"

CLEAN_LOG_BACKFILL_SQL = CLEAN_LOG_SQL
CLEAN_LOG_JOB_SQL = f"SELECT * FROM ({CLEAN_LOG_SQL}) c WHERE dt = {LATEST_DAY_SQL}"
USER_PROFILE_BACKFILL_SQL = USER_PROFILE_SQL
USER_PROFILE_JOB_SQL = f"SELECT * FROM ({USER_PROFILE_SQL}) p WHERE dt = {LATEST_DAY_SQL}"
BURST_ALERT_BACKFILL_SQL = BURST_ALERTS_SQL.replace("$check_time", NOMINAL_RUN_TIME_SQL)
BURST_ALERT_JOB_SQL = f"SELECT * FROM ({BURST_ALERT_BACKFILL_SQL}) a WHERE dt = {LATEST_DAY_SQL}"
BURST_WINDOW_MATCHES_JOB_SQL = BURST_WINDOW_MATCHES_SQL
LOCATION_CHANGE_ALERTS_SQL = LOCATION_ALERTS_SQL.replace("$check_time", NOMINAL_RUN_TIME_SQL)
COMBINED_DAILY_BLACKLIST_SQL = (
    f"SELECT * FROM ({BURST_ALERT_BACKFILL_SQL}) b\nUNION ALL\nSELECT * FROM ({LOCATION_CHANGE_ALERTS_SQL}) l"
)
STAGE_ROW_COUNTS_SQL = stage_counts_sql(BURST_ALERT_BACKFILL_SQL)
DAILY_TYPE_COUNTS_JOB_SQL = DAILY_TYPE_COUNTS_SQL
EVENT_RATE_JOB_SQL = EVENT_RATE_SQL
LAYER_DAY_READ_SQL = CLEAN_LOG_JOB_SQL
DAILY_RISK_BATCH_SQL = f"""
WITH s AS ({STAGE_ROW_COUNTS_SQL})
SELECT dt, stage, rows FROM s WHERE dt = {LATEST_DAY_SQL}
UNION ALL
SELECT dt, 'exported', rows FROM s WHERE dt = {LATEST_DAY_SQL} AND stage = 'alert'
"""
LATEST_ALERTS_JOB_SQL = LATEST_ALERTS_SQL
ALERT_SUMMARY_JOB_SQL = ALERT_SUMMARY_SQL
ALERT_SUMMARY_ALL_JOB_SQL = ALERT_SUMMARY_ALL_SQL
RISK_TYPE_DISTRIBUTION_SQL = RISK_DISTRIBUTION_SQL
