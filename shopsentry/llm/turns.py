"""Turns of conversations in order, also where one conversation is very long."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.session import stored

#: Places that are summed up together before sums are carried onwards.
STRETCH = 4096


def turn_hashes(role: Column, text: Column) -> tuple[Column, Column]:
    """Two 64-bit hashes that tell one (role, text) from all others."""
    return F.xxhash64(role, text), F.xxhash64(F.lit(1), text, role)


def numbered(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``key`` in
    ``order`` (NULLs first).

    Rows are sorted by ranges over all keys, so a long conversation lies in
    many tasks. A range counts from 0; the few keys that began in an earlier
    range then get what was counted there.
    """
    kept = stored(rows, "turns").withColumn("seq", F.monotonically_increasing_id())
    by = [key, *order, "seq"]
    ranged = kept.repartitionByRange(*by).sortWithinPartitions(*by).drop("seq")
    at = ranged.columns.index(key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, so_far = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            codes = batch.column(at).dictionary_encode(null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1))
            lengths = np.diff(starts, append=n)
            place = np.arange(n) - np.repeat(starts, lengths)
            first, end = batch.column(at)[0].as_py(), batch.column(at)[n - 1].as_py()
            if so_far and first == last:
                place[: lengths[0]] += so_far
            last, so_far = end, int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(n, part, np.int32)), pa.array(place)], names=[*batch.schema.names, "part", "place"])

    schema = ranged.select("*", F.lit(0).alias("part"), F.lit(0).cast("long").alias("place")).schema
    counted = stored(ranged.mapInArrow(run, schema), "places")
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy(key, "part").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    # At most one key runs on into each range, so this is one row a range.
    carried = sizes.where("before is not null").select(F.col(key).alias("k"), F.col("part").alias("p"), "before")
    found = counted.join(F.broadcast(carried), F.col(key).eqNullSafe(F.col("k")) & (F.col("part") == F.col("p")), "left")
    return found.withColumn("place", F.col("place") + F.coalesce("before", F.lit(0))).select(*rows.columns, "place")


def carried(rows: DataFrame, key: str, place: str, values: dict[str, str], combine, merge, backwards: bool = False) -> DataFrame:
    """``rows`` with what ``combine`` makes of each of ``values`` (column to
    new name) over all earlier places of the key, or all later ones; 0 at the
    end. ``merge`` joins two such results.

    Stretches of places are combined first, so that the longest key is never
    run through in one task.
    """
    stretch = F.floor(F.col(place) / STRETCH)
    order = lambda c: F.desc(c) if backwards else F.asc(c)
    before = lambda keys, by: Window.partitionBy(*keys).orderBy(order(by)).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    marked = rows.withColumn("stretch", stretch)
    sums = marked.groupBy(key, "stretch").agg(*(combine(F.col(v)).alias(v) for v in values))
    sums = sums.select(key, "stretch", *(combine(F.col(v)).over(before([key], "stretch")).alias(f"far_{v}") for v in values))
    near = marked.select("*", *(combine(F.col(v)).over(before([key, "stretch"], place)).alias(f"near_{v}") for v in values))
    found = near.join(sums, [key, "stretch"])
    return found.select(*rows.columns, *(merge(F.coalesce(f"far_{v}", zero), F.coalesce(f"near_{v}", zero)).alias(n) for v, n in values.items()))
