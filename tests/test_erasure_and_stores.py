"""Erasure from stored layers, compacted counter stores, and exports in one
transaction. Accounts and rows are made up for the tests."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shopsentry import live
from shopsentry.plans import erasure
from shopsentry.plans.erasure import erase_accounts
from shopsentry.plans.reconciliation import read_reconciliation
from shopsentry.schemas import LOG_SCHEMA
from shopsentry.sources.counters import COUNTER_SCHEMA, compact_store, read_counters, write_batch
from shopsentry.sources.layers import StoredLayer, write_days
from shopsentry.sources.served import one_transaction
from tests.helpers import event, log_df, norm

DAYS = ("2026-01-04", "2026-01-05", "2026-01-06")


def rows_of(spark, layer):
    return norm(spark.read.schema(layer.schema).parquet(layer.root).collect())


@pytest.mark.parametrize("limit", [erasure.SMALL_REQUEST, 0])
def test_only_a_large_request_shuffles_the_kept_rows_again(spark, tmp_root, monkeypatch, limit):
    layer = StoredLayer("raw", f"{tmp_root}/raw", LOG_SCHEMA)
    write_days(log_df(spark, [event(u, f"{dt} 10:00:00", "i", dt) for u in ("gone", "stays") for dt in DAYS]), layer.root)
    shuffled = []

    def watched(rows, root, rebalance=False):
        shuffled.append(rebalance)
        write_days(rows, root, rebalance)

    monkeypatch.setattr(erasure, "write_days", watched)
    monkeypatch.setattr(erasure, "SMALL_REQUEST", limit)
    report = erase_accounts(spark, [layer], spark.createDataFrame([("gone",)], "user_id string"), f"{tmp_root}/erasures")
    assert norm(report.collect()) == [("raw", dt, 1, 1) for dt in DAYS]
    assert shuffled == [limit == 0]


@pytest.mark.parametrize("last", [1, 4])
def test_replay_after_compaction_keeps_every_counter(spark, tmp_root, last):
    batch = lambda *rows: spark.createDataFrame(rows, COUNTER_SCHEMA)
    write_batch(batch(("a", 1), ("b", 1)), last - 1, f"{tmp_root}/old", fold_every=4)
    write_batch(batch(("a", 2)), last, f"{tmp_root}/old", fold_every=4)
    for into in ("new", "newer"):
        compact_store(spark, f"{tmp_root}/{'old' if into == 'new' else 'new'}", f"{tmp_root}/{into}", COUNTER_SCHEMA, ["counter_key"], "counter_value")
        write_batch(batch(("a", 2)), last, f"{tmp_root}/{into}", fold_every=4)
        assert norm(read_counters(spark, f"{tmp_root}/{into}").collect()) == [("a", 2), ("b", 1)]
    for k in range(last + 1, last + 10):
        write_batch(batch(("a", k)), k, f"{tmp_root}/newer", fold_every=4)
    assert norm(read_counters(spark, f"{tmp_root}/newer").collect()) == [("a", last + 9), ("b", 1)]


def test_an_export_is_one_transaction_of_bounded_size(spark):
    rows = spark.range(100).repartition(8)
    assert one_transaction(rows, 100).rdd.getNumPartitions() == 1
    with pytest.raises(ValueError, match="fewer days"):
        one_transaction(rows, 99)


def test_traffic_is_followed_from_the_command_line(spark, data_root, tmp_root):
    topic = f"{data_root}/sf0.001/risk_messages.parquet"
    assert live.main(["traffic", f"{tmp_root}/t", f"{tmp_root}/c", "--files", topic, "--once"]) == 0
    counts = read_reconciliation(spark, f"{tmp_root}/t")
    assert counts.agg(F.sum("live_count")).first()[0] == spark.read.parquet(topic).count()
    with pytest.raises(SystemExit):
        live.main(["traffic", f"{tmp_root}/t", f"{tmp_root}/c", "--servers", "none:1", "--topic", "x"])
