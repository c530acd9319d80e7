"""Decoding of stream values and landed lines against a plain-Python parser."""

import json
import os
from collections import Counter

import pytest

from shopsentry.schemas import EVENT_FIELDS, PAYLOAD_FIELDS
from shopsentry.sources.messages import read_records
from shopsentry.sources.raw import read_landed
from shopsentry.streaming.monitor import decode_events

ANY = object()
WS = " \t\r\n"


def field(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    return ANY


def first_object(text):
    """The JSON object a text starts with after white space, else None."""
    s = text.lstrip(WS)
    if not s.startswith("{"):
        return None
    try:
        obj, _ = json.JSONDecoder().raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def same(got, expected):
    return all(e is ANY or g == e for g, e in zip(got, expected))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_message_decode_matches_python(spark, data_root, scale):
    records = read_records(spark, f"{data_root}/{scale}/risk_messages.parquet")
    raw = {(r.partition, r.offset): r.value for r in records.select("partition", "offset", "value").collect()}
    decoded = decode_events(records, keep=("partition", "offset")).collect()
    assert len(decoded) == len(raw)
    for r in decoded:
        obj = first_object(bytes(raw[(r.partition, r.offset)]).decode("utf-8", "replace"))
        expected = [None] * 3 if obj is None else [field(obj.get(f)) for f in PAYLOAD_FIELDS]
        assert same([r[f] for f in PAYLOAD_FIELDS], expected), (r, expected)


def expected_rows(line):
    s = line.lstrip("﻿").lstrip(WS)
    if s == "":
        return []
    if s.startswith("["):
        try:
            items, _ = json.JSONDecoder().raw_decode(s)
        except ValueError:
            return [[None] * len(EVENT_FIELDS)]
        return [[field(i.get(f)) for f in EVENT_FIELDS] for i in items if isinstance(i, dict)]
    obj = first_object(s)
    if obj is None:
        return [[None] * len(EVENT_FIELDS)]
    return [[field(obj.get(f)) for f in EVENT_FIELDS]]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_landed_lines_parse_like_python(spark, data_root, scale, tmp_root):
    lines = spark.read.parquet(f"{data_root}/{scale}/log_lines.parquet").collect()
    files = {}
    for r in sorted(lines, key=lambda r: (r.dt, r.file_name, r.line_no)):
        files.setdefault((r.dt, r.file_name), []).append(r.line)
    expected = []
    for (dt, name), content in files.items():
        os.makedirs(f"{tmp_root}/dt={dt}", exist_ok=True)
        with open(f"{tmp_root}/dt={dt}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(content) + "\n")
        for line in content:
            expected += [tuple(row) + (dt,) for row in expected_rows(line)]
    got = Counter(tuple(r) for r in read_landed(spark, tmp_root).collect())
    assert sum(got.values()) == len(expected)
    loose = []
    for row in expected:
        if any(v is ANY for v in row):
            loose.append(row)
        else:
            assert got[row] > 0, row
            got[row] -= 1
    for row in loose:
        match = next(g for g, n in got.items() if n > 0 and same(g, row))
        got[match] -= 1


def test_arrays_give_one_row_per_object(spark, tmp_root):
    # Lines made up for the test, several deliberately malformed.
    lines = [
        '[{"user_id": "a"}, 5, null, "s", {"user_id": 7}]',
        "[1, 2]",
        "[]",
        '[{"user_id": "t"}',
        '  [ {"user_id": "ws"} ] trailing',
        '\ufeff{"user_id": "bom"}',
        "null",
        "   ",
    ]
    os.makedirs(f"{tmp_root}/dt=2026-01-04")
    with open(f"{tmp_root}/dt=2026-01-04/f.log", "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted((r.user_id or "-") for r in read_landed(spark, tmp_root).collect())
    assert got == ["-", "-", "7", "a", "bom", "ws"]
