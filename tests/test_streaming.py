"""Streams from record files: totals, restarts, replays, landing, rates."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsentry import jobs
from shopsentry.operators.dashboard import traffic_kpis
from shopsentry.plans.stream_blacklist import stream_to_blacklist
from shopsentry.sources.counters import COUNTER_SCHEMA, compact_store, read_counters, read_latest, write_batch
from shopsentry.sources.messages import file_records, read_records
from shopsentry.streaming.landing import land_records, read_landed_lines
from shopsentry.streaming.monitor import decode_events, monitor, store_type_counts
from shopsentry.streaming.rates import read_event_rates, store_event_rates

START = datetime(2026, 1, 4, 23, 59, 0, tzinfo=timezone.utc)
AVAILABLE_NOW = {"availableNow": True}


def msg(etype):
    return ('{"user_id": "u_1", "event_type": "%s", "event_time": "2026-01-04 12:00:00"}' % etype).encode()


# Message values made up for the test, one list per micro-batch; one line is
# deliberately broken.
BATCHES = [
    [msg("login")] * 3 + [msg("pay")],
    [msg("login")] * 2 + [msg("add_cart"), b'{"user_id": "u_1", "event_ty', msg("")],
    [msg("login")],
]


def write_batches(folder, batches, first=0, offset=0):
    os.makedirs(folder, exist_ok=True)
    for n, values in enumerate(batches, start=first):
        stamps = [START + timedelta(seconds=30 * (offset + i)) for i in range(len(values))]
        table = pa.table(
            {
                "key": pa.array([None] * len(values), pa.binary()),
                "value": pa.array(values, pa.binary()),
                "topic": ["shop_events"] * len(values),
                "partition": pa.array([0] * len(values), pa.int32()),
                "offset": pa.array(range(offset, offset + len(values)), pa.int64()),
                "timestamp": pa.array(stamps, pa.timestamp("us", tz="UTC")),
                "timestampType": pa.array([0] * len(values), pa.int32()),
            }
        )
        pq.write_table(table, f"{folder}/records-{n:04d}.parquet")
        offset += len(values)
    return offset


TYPE_SCHEMA = T.StructType([T.StructField("event_type", T.StringType()), T.StructField("count", T.LongType())])


def test_monitor_totals_restart_and_replay(spark, tmp_root):
    src, store, ck = f"{tmp_root}/src", f"{tmp_root}/counters", f"{tmp_root}/ck"
    offset = write_batches(src, BATCHES[:2])
    records = file_records(spark, src, max_files_per_trigger=1)
    monitor(records, store, ck, AVAILABLE_NOW).awaitTermination()
    assert dict(read_counters(spark, store).collect()) == {
        "realtime:count:login": 5, "realtime:count:pay": 1, "realtime:count:add_cart": 1,
    }
    write_batches(src, BATCHES[2:], first=2, offset=offset)
    monitor(file_records(spark, src, max_files_per_trigger=1), store, ck, AVAILABLE_NOW).awaitTermination()
    final = dict(read_counters(spark, store).collect())
    assert final == {"realtime:count:login": 6, "realtime:count:pay": 1, "realtime:count:add_cart": 1}
    batches = sorted(os.listdir(store))
    last = batches[-1]
    stored = spark.read.parquet(f"{store}/{last}")
    replay = spark.createDataFrame(stored.collect(), stored.schema)
    write_batch(replay, int(last.split("=")[1]), store)
    assert dict(read_counters(spark, store).collect()) == final
    (kpi,) = traffic_kpis(read_counters(spark, store)).collect()
    assert kpi.asDict() == {"total_traffic": 7, "view_product": 0, "login": 6, "get_coupon": 0, "pay": 1}


def test_type_counts_keep_blank_and_null(spark, tmp_root):
    src = f"{tmp_root}/src"
    write_batches(src, BATCHES)
    store_type_counts(file_records(spark, src, max_files_per_trigger=1), f"{tmp_root}/counts",
                      f"{tmp_root}/ck", AVAILABLE_NOW).awaitTermination()
    got = {r.event_type: r["count"] for r in read_latest(
        spark, f"{tmp_root}/counts", TYPE_SCHEMA, ["event_type"], "count").collect()}
    assert got == {"login": 6, "pay": 1, "add_cart": 1, "": 1, None: 1}


def test_type_counts_do_not_depend_on_batching(spark, tmp_root, data_root):
    records = read_records(spark, f"{data_root}/sf0.001/risk_messages.parquet")
    rows = records.orderBy("partition", "offset").collect()
    src = f"{tmp_root}/src"
    os.makedirs(src)
    schema = records.schema
    for n, chunk in enumerate(range(0, len(rows), 150)):
        spark.createDataFrame(rows[chunk:chunk + 150], schema).toPandas().to_parquet(
            f"{src}/records-{n:04d}.parquet"
        )
    store_type_counts(file_records(spark, src, max_files_per_trigger=1), f"{tmp_root}/counts",
                      f"{tmp_root}/ck", AVAILABLE_NOW).awaitTermination()
    streamed = {r.event_type: r["count"] for r in read_latest(
        spark, f"{tmp_root}/counts", TYPE_SCHEMA, ["event_type"], "count").collect()}
    batch = {r.event_type: r["count"] for r in decode_events(records).groupBy("event_type").count().collect()}
    assert streamed == batch
    assert sum(streamed.values()) == len(rows)


def test_landing_by_arrival_day_survives_restart(spark, tmp_root):
    src, land, ck = f"{tmp_root}/src", f"{tmp_root}/landing", f"{tmp_root}/ck"
    offset = write_batches(src, BATCHES[:1] + [[b"\xffbad bytes", msg("pay")]])
    land_records(file_records(spark, src, 1), land, ck, AVAILABLE_NOW).awaitTermination()
    write_batches(src, BATCHES[2:], first=2, offset=offset)
    land_records(file_records(spark, src, 1), land, ck, AVAILABLE_NOW).awaitTermination()
    rows = read_landed_lines(spark, land).collect()
    assert len(rows) == 7
    per_day = {}
    for r in rows:
        per_day[r.dt] = per_day.get(r.dt, 0) + 1
    assert per_day == {"2026-01-04": 2, "2026-01-05": 5}
    assert "�bad bytes" in {r.line for r in rows}


def test_stream_rates_equal_batch_rates(spark, tmp_root, data_root):
    path = f"{data_root}/sf0.001/risk_messages.parquet"
    store_event_rates(file_records(spark, path), f"{tmp_root}/rates", f"{tmp_root}/ck",
                      trigger=AVAILABLE_NOW).awaitTermination()
    got = sorted(tuple(r) for r in read_event_rates(spark, f"{tmp_root}/rates").collect())
    events = decode_events(read_records(spark, path), keep=("timestamp",))
    minute = F.timestamp_seconds(F.unix_seconds("timestamp") - F.unix_seconds("timestamp") % 60)
    expected = sorted(
        (r.w, r.event_type, r.n, r.n / 60.0)
        for r in events.groupBy(minute.alias("w"), "event_type").agg(F.count("*").alias("n")).collect()
    )
    assert got == expected
    assert sum(r[2] for r in got) == read_records(spark, path).count()


def burst_msg(i, when="2026-01-04 12:00:00"):
    return ('{"user_id": "bot", "event_type": "get_coupon", "event_time": "%s", "item_id": "c%d"}' % (when, i)).encode()


def test_monitor_publishes_totals_to_a_client(spark, tmp_root):
    class FileCounterClient:
        """A made-up key-value client for the test: each SET is appended to
        a file, one file per task. Defined here so it ships by value."""

        def __init__(self, folder):
            import uuid

            self.path = f"{folder}/{uuid.uuid4().hex}.txt"

        def set(self, key, value):
            with open(self.path, "a", encoding="utf-8") as fh:
                fh.write(f"{key}\t{value}\n")

    src, sets = f"{tmp_root}/src", f"{tmp_root}/sets"
    os.makedirs(sets)
    write_batches(src, BATCHES)
    folder = sets
    monitor(file_records(spark, src, max_files_per_trigger=1), f"{tmp_root}/store", f"{tmp_root}/ck",
            AVAILABLE_NOW, client_factory=lambda: FileCounterClient(folder)).awaitTermination()
    final = {}
    for name in sorted(os.listdir(sets), key=lambda n: os.path.getmtime(f"{sets}/{n}")):
        for line in open(f"{sets}/{name}", encoding="utf-8"):
            key, value = line.rstrip("\n").split("\t")
            final[key] = int(value)
    assert final == {"realtime:count:login": 6, "realtime:count:pay": 1, "realtime:count:add_cart": 1}


def test_record_stream_resumes_without_loss_or_repeats(spark, tmp_root):
    src, out, ck = f"{tmp_root}/src", f"{tmp_root}/records", f"{tmp_root}/ck"
    offset = write_batches(src, BATCHES[:2])

    def run():
        query = (file_records(spark, src, 1).writeStream.format("parquet")
                 .option("checkpointLocation", ck).trigger(**AVAILABLE_NOW).start(out))
        query.awaitTermination()

    run()
    write_batches(src, BATCHES[2:], first=2, offset=offset)
    run()
    run()
    got = read_records(spark, out).select("partition", "offset").collect()
    assert sorted(r.offset for r in got) == list(range(sum(len(b) for b in BATCHES)))


def test_watermarked_rates_match_while_nothing_is_late(spark, tmp_root):
    src = f"{tmp_root}/src"
    write_batches(src, BATCHES)
    store_event_rates(file_records(spark, src, 1), f"{tmp_root}/rates", f"{tmp_root}/ck",
                      trigger=AVAILABLE_NOW, watermark="1 hour").awaitTermination()
    got = {(r.window_start, r.event_type): r.events for r in read_event_rates(spark, f"{tmp_root}/rates").collect()}
    assert sum(got.values()) == sum(len(b) for b in BATCHES)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_monitor_equals_batch_counts(spark, tmp_root, data_root, scale):
    path = f"{data_root}/{scale}/risk_messages.parquet"
    monitor(file_records(spark, path), f"{tmp_root}/store", f"{tmp_root}/ck", AVAILABLE_NOW).awaitTermination()
    got = dict(read_counters(spark, f"{tmp_root}/store").collect())
    events = decode_events(read_records(spark, path))
    expected = {
        f"realtime:count:{r.event_type}": r["count"]
        for r in events.groupBy("event_type").count().collect()
        if r.event_type not in (None, "")
    }
    assert got == expected


def test_store_refuses_a_new_checkpoint(spark, tmp_root):
    src = f"{tmp_root}/src"
    write_batches(src, BATCHES[:1])
    monitor(file_records(spark, src), f"{tmp_root}/store", f"{tmp_root}/ck1", AVAILABLE_NOW).awaitTermination()
    with pytest.raises(ValueError):
        monitor(file_records(spark, src), f"{tmp_root}/store", f"{tmp_root}/ck2", AVAILABLE_NOW)
    monitor(file_records(spark, src), f"{tmp_root}/store", f"{tmp_root}/ck1", AVAILABLE_NOW).awaitTermination()


def test_compacted_store_keeps_values_and_takes_new_batches(spark, tmp_root):
    src, old, new, ck = f"{tmp_root}/src", f"{tmp_root}/old", f"{tmp_root}/new", f"{tmp_root}/ck"
    offset = write_batches(src, BATCHES[:2])
    monitor(file_records(spark, src, 1), old, ck, AVAILABLE_NOW).awaitTermination()
    before = dict(read_counters(spark, old).collect())
    compact_store(spark, old, new, COUNTER_SCHEMA, ["counter_key"], "counter_value")
    assert dict(read_counters(spark, new).collect()) == before
    assert len(os.listdir(new)) == 1
    write_batches(src, BATCHES[2:], first=2, offset=offset)
    monitor(file_records(spark, src, 1), new, ck, AVAILABLE_NOW).awaitTermination()
    assert dict(read_counters(spark, new).collect())["realtime:count:login"] == 6


def test_monitor_with_rocksdb_state_store(spark, tmp_root):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        src = f"{tmp_root}/src"
        write_batches(src, BATCHES)
        monitor(file_records(spark, src, 1), f"{tmp_root}/store", f"{tmp_root}/ck", AVAILABLE_NOW).awaitTermination()
        assert dict(read_counters(spark, f"{tmp_root}/store").collect()) == {
            "realtime:count:login": 6, "realtime:count:pay": 1, "realtime:count:add_cart": 1,
        }
    finally:
        spark.conf.set(key, before)


def test_source_read_and_landing_keep_every_record(spark, data_root):
    sf = f"{data_root}/sf0.01"
    records = read_records(spark, f"{sf}/risk_messages.parquet")
    read_back = jobs.message_source_read(spark, sf)
    assert Counter(map(tuple, read_back.collect())) == Counter(map(tuple, records.collect()))
    landed = jobs.stream_landing_job(spark, sf)
    per_day = {r.dt: r["count"] for r in landed.groupBy("dt").count().collect()}
    expected = {
        r.d: r["count"]
        for r in records.select(F.date_format(F.to_utc_timestamp("timestamp", spark.conf.get(
            "spark.sql.session.timeZone")), "yyyy-MM-dd").alias("d")).groupBy("d").count().collect()
    }
    assert per_day == expected
