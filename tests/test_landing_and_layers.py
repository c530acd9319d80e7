"""Records land unchanged, JSON is read strictly, and days are replaced safely."""

import glob

import pytest
from pyspark.sql import functions as F

from shopsentry.functions.decode import parse_object
from shopsentry.schemas import EVENT_SCHEMA, LOG_SCHEMA
from shopsentry.sources.layers import read_layer, write_day
from shopsentry.sources.raw import parse_json_lines
from shopsentry.streaming.landing import land_records, read_landed_lines

DAY = "2026-01-04"


def log_rows(spark, n, days=1):
    return spark.range(n).select(
        F.concat(F.lit("u"), F.col("id") % 97).alias("user_id"),
        F.lit(f"{DAY} 10:00:00").alias("event_time"),
        *(F.lit("x").alias(c) for c in ("event_type", "ip_address", "device_id")),
        F.col("id").cast("string").alias("item_id"),
        F.format_string("2026-01-%02d", F.col("id") % days + 1).alias("dt"),
    )


def test_values_land_as_they_are(spark, tmp_root):
    # Values made up for the test: line breaks, a byte-order mark, blanks.
    values = ['﻿{"user_id": "a"}', '{\n  "user_id": "b"\n}', "c\r", "", "\n", "d\r\n", ' {"user_id": "e"}']
    rows = [(v.encode(), f"{DAY} 10:00:00") for v in values]
    source = f"{tmp_root}/source"
    schema = "value binary, timestamp timestamp"
    spark.createDataFrame(rows, "value binary, t string").select("value", F.to_timestamp("t").alias("timestamp")).write.parquet(source)
    land_records(spark.readStream.schema(schema).parquet(source), f"{tmp_root}/landed", f"{tmp_root}/progress", {"availableNow": True}).awaitTermination()
    landed = read_landed_lines(spark, f"{tmp_root}/landed")
    assert sorted(r.line for r in landed.collect()) == sorted(values)
    users = {r.user_id for r in parse_json_lines(landed, "line").collect()}
    assert users == {"a", "b", "e", None}


def test_only_strict_json_counts(spark):
    # Broken JSON made up for the test.
    lines = ["{'user_id': 'single'}", '{"user_id": NaN}', '["{\\"user_id\\":\\"fake\\"}"]', '[{"user_id": "real"}, 5, "{}"]']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, value string")
    assert [r.u for r in df.where("n < 2").select(parse_object("value", EVENT_SCHEMA)["user_id"].alias("u")).collect()] == [None, None]
    assert sorted((r.n, r.user_id) for r in parse_json_lines(df).collect()) == [(0, None), (1, None), (3, "real")]


def test_failed_rewrite_keeps_the_old_day(spark, tmp_root):
    rows = log_rows(spark, 50)
    write_day(rows, tmp_root, "2026-01-01")
    broken = rows.withColumn("item_id", F.when(F.col("item_id") == "49", F.raise_error(F.lit("stopped"))).otherwise(F.col("item_id")))
    with pytest.raises(Exception, match="stopped"):
        write_day(broken, tmp_root, "2026-01-01")
    assert read_layer(spark, tmp_root, LOG_SCHEMA, "2026-01-01").count() == 50
    write_day(rows.limit(0), tmp_root, "2026-01-01")
    assert read_layer(spark, tmp_root, LOG_SCHEMA, "2026-01-01").count() == 0
