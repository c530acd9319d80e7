"""Runs that follow one another: shared layers, named tables, bounded stores."""

import glob
import os
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from shopsentry import live
from shopsentry.__main__ import main
from shopsentry.operators.dashboard import latest_alerts
from shopsentry.plans.catch_up import LAYER_TABLES
from shopsentry.schemas import SERVED_SCHEMA
from shopsentry.sources.counters import COUNTER_SCHEMA, read_counters, write_batch
from shopsentry.sources.messages import kafka_options
from shopsentry.sources.served import day_conditions, newest_query
from tests.helpers import log_df, norm

DAYS = ("2026-01-04", "2026-01-05")


def _land(spark, root, rows):
    log = log_df(spark, rows)
    line = F.to_json(F.struct(*log.drop("dt").columns)).alias("value")
    log.select(line, "dt").write.mode("append").partitionBy("dt").text(root)


def _tables(spark, database):
    return {name: norm(spark.table(f"{database}.{name}").collect()) for name in LAYER_TABLES.values()}


def test_counter_store_stays_bounded_and_exact(spark, tmp_root):
    store, totals, draw = f"{tmp_root}/store", {}, random.Random(5)
    for batch_id in range(15):
        changed = {k: totals.get(k, 0) + draw.randint(1, 9) for k in draw.sample(["a", "b", "c", "d", "e", None], 2)}
        if batch_id == 0:
            changed["only once"] = 1
        totals |= changed
        batch = spark.createDataFrame(list(changed.items()), COUNTER_SCHEMA).coalesce(1)
        for _ in range(2 if batch_id % 3 < 2 else 1):  # some batches are replayed
            write_batch(batch, batch_id, store, fold_every=3)
        assert dict(read_counters(spark, store).collect()) == totals
    assert len(os.listdir(store)) == 6


def test_live_jobs_read_a_mirror_of_the_topic(spark, data_root, tmp_root):
    mirror = f"{data_root}/sf0.001/risk_messages.parquet"
    for _ in range(2):  # the second run finds nothing new
        assert live.main(["monitor", f"{tmp_root}/counters", f"{tmp_root}/progress", "--files", mirror, "--once"]) == 0
    assert read_counters(spark, f"{tmp_root}/counters").count() > 0
    with pytest.raises(SystemExit):
        live.main(["landing", "target", "progress", "--servers", "broker:9092"])


def test_kafka_settings():
    assert kafka_options("b1:9092,b2:9092", "events", options={"maxOffsetsPerTrigger": 1000}) == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "1000",
    }


def test_database_finds_the_newest_alerts_itself(spark):
    draw = random.Random(3)
    pick = lambda *values: draw.choice([*values, None])
    rows = [(pick("u1", "u2", "u3"), pick("r1", "r2"), pick("t1", "t2", "t3"), pick(*DAYS)) for _ in range(200)]
    served = spark.createDataFrame(rows, SERVED_SCHEMA)
    con = duckdb.connect()
    con.register("served", served.toPandas())
    expected = [tuple(r)[1:] for r in latest_alerts(served, 50).orderBy("rank").collect()]
    assert con.execute(newest_query("served", 50)).fetchall() == expected


def test_days_are_read_side_by_side():
    assert day_conditions([DAYS[1], DAYS[0], DAYS[1]]) == [f"dt = '{d}'" for d in DAYS]
    with pytest.raises(ValueError):
        day_conditions(["2026-01-04' OR '1' = '1"])
