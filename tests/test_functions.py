"""Column functions, including under a session time zone other than UTC."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from shopsentry.functions import (
    clock_part,
    counter_key,
    epoch_text,
    event_epoch,
    timestamp_text,
    utc_day,
    utf8_text,
)

TIMES = [
    ("2026-01-01 00:00:00", 1767225600),
    ("2026-02-28 23:59:59", 1772323199),
    ("2026-02-30 00:00:00", None),
    ("2026-01-01 24:00:00", None),
    ("2026-01-01T00:00:00", None),
    (" 2026-01-01 00:00:00", None),
    ("2026-01-01 00:00:00.5", None),
    ("2026/01/01 00:00:00", None),
    ("n/a", None),
    ("", None),
    (None, None),
]


@pytest.fixture(params=["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_event_epoch_is_strict_and_zone_free(spark, zone):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r.e for r in df.select(event_epoch("t").alias("e")).collect()]
    assert got == [e for _, e in TIMES]


def test_formatting_is_zone_free(spark, zone):
    ts = datetime(2026, 1, 5, 1, 2, 3, 450000, tzinfo=timezone.utc)
    row = spark.createDataFrame([(ts, 1767225599)], "ts timestamp, e long").select(
        timestamp_text("ts").alias("text"),
        utc_day("ts").alias("day"),
        epoch_text(F.col("e")).alias("etext"),
    ).first()
    assert (row.text, row.day, row.etext) == ("2026-01-05 01:02:03.45", "2026-01-05", "2025-12-31 23:59:59")


def test_clock_part_and_counter_key(spark):
    df = spark.createDataFrame(
        [("2026-01-05 01:00:00",), ("2026-01-05 01:00:00.123",), ("short",), (None,)], "t string"
    )
    got = [r.c for r in df.select(clock_part("t").alias("c")).collect()]
    assert got == ["01:00:00", "01:00:00.123", "short", "--:--:--"]
    keys = spark.createDataFrame([("login",), ("",)], "t string").select(counter_key("t").alias("k"))
    assert [r.k for r in keys.collect()] == ["realtime:count:login", "realtime:count:"]


def test_utf8_repair_matches_python(spark):
    # Byte strings made up for the test, several of them deliberately invalid.
    samples = [b"ok", b"ab\xffcd", b"\xe2\x82", b"\xc0\xaf", b"\xed\xa0\x80", b"caf\xc3\xa9", b""]
    df = spark.createDataFrame([(s,) for s in samples], "b binary")
    got = [r.s for r in df.select(utf8_text("b").alias("s")).collect()]
    assert got == [s.decode("utf-8", "replace") for s in samples]
