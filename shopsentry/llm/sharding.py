"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key and cut into ranges. A size-weighted sample of
keys gives the quantiles that bound the ranges, so a range holds about the
same number of bytes wherever large records lie. The exact size of every range
then shows where each shard should end, and the range there is subdivided: its
records are summed up in order to find the cut. A range never holds much more
than its share even if one text makes up a third of the table, because the low
bits of a key tell copies apart.

A text whose copies fill a notable part of a shard would make it uneven, or be
divided at a cut. Such texts are given to the emptiest shards first, whole, and
the ranges fill up the rest. Only a text larger than a shard is divided.

Records move once. Everything is a column expression; the driver sees sampled
keys, one row a range and one row a shard.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.session import stored

RANGES_PER_SHARD = 8
DRAWS_PER_RANGE = 32
RANGE_BYTES = 1 << 30
#: A text whose copies take more than this share of a shard gets its place
#: before all others; there are at most ``shards / WHOLE_SHARE`` of them.
WHOLE_SHARE = 0.02
_COPY_BITS = 24
_TEXT_BITS = ~((1 << _COPY_BITS) - 1)


def _key(text: Column, id: Column) -> Column:
    """The text's hash, its low bits replaced by the record's."""
    low = (1 << _COPY_BITS) - 1
    return F.xxhash64(text).bitwiseAND(_TEXT_BITS).bitwiseOR(F.xxhash64(id, text).bitwiseAND(low))


def range_of(key: Column, bounds: list[int]) -> Column:
    """Number of ``bounds`` (ascending) up to ``key``, by binary search."""
    if not bounds:
        return F.lit(0)
    listed = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.coalesce(F.get(listed, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at)
    )


def place_large_texts(texts: list[tuple[int, int]], total: int, shards: int) -> tuple[list[int], list[int]]:
    """The shard of each of ``texts`` ``(key, size)``, the largest first into
    the emptiest, and the bytes that every shard then has room for."""
    loads, placed = [(0, k) for k in range(shards)], {}
    for key, size in sorted(texts, key=lambda t: (-t[1], t[0])):
        load, placed[key] = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, placed[key]))
    rest, level, below = total - sum(size for _, size in texts), 0, 0
    for n, (load, _) in enumerate(sorted(loads), 1):
        if n > 1 and load * (n - 1) - below >= rest:
            break
        below += load
        level = (rest + below) / n
    filled = {k: load for load, k in loads}
    return [placed[key] for key, _ in texts], [int(max(0, level - filled[k])) for k in range(shards)]


def shard_cuts(keys: DataFrame, room: list[int], divided: set[int]) -> tuple[list[int], list[int]]:
    """Range bounds and shard cuts (first keys) for ``keys`` ``(key, size)``,
    so that each shard gets about as many bytes as it has ``room`` for. The
    cuts are among the bounds. Both lie between texts, or within those whose
    key is in ``divided``.
    """
    total, shards = keys.agg(F.sum("size")).first()[0] or 0, len(room)
    if not total:
        return [], [(1 << 63) - 1] * (shards - 1)
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)
    step = max(1.0, total / (ranges * DRAWS_PER_RANGE))
    # A record is drawn once for each full step of its size, and by chance for the rest.
    chance = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    drawn = keys.withColumn("draws", F.floor(F.col("size") / step + chance)).where("draws > 0")
    sample = sorted((r["key"], r["draws"]) for r in drawn.select("key", "draws").collect())
    weight, so_far, bounds = sum(n for _, n in sample), 0, []
    for key, n in sample:
        if so_far * ranges // weight != (so_far + n) * ranges // weight:
            text = key & _TEXT_BITS
            bounds.append(key if text in divided else text)
        so_far += n
    bounds = sorted(set(bounds))

    ranged = keys.withColumn("range", range_of(F.col("key"), bounds))
    sizes = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
    before, so_far = {}, 0
    for k in sorted(sizes):
        before[k] = so_far
        so_far += sizes[k]
    filled, starts = list(before), list(before.values())
    ends = [min(end, total) for end in accumulate(room)]
    goals = [(j, filled[bisect_right(starts, end) - 1], end) for j, end in enumerate(ends[:-1], 1)]

    # Only the ranges in which a shard ends are looked at record by record.
    crossed = ranged.where(F.col("range").isin([k for _, k, _ in goals]))
    order = Window.partitionBy("range").orderBy("key")
    rows = crossed.withColumn("end", F.sum("size").over(order))
    text = F.col("key").bitwiseAND(_TEXT_BITS)
    texts = Window.partitionBy("range", "text")
    rows = rows.withColumn("text", text).select(
        "range", "key", "end", F.min("key").over(texts).alias("first"), F.min(F.col("end") - F.col("size")).over(texts).alias("from"), F.max("end").over(texts).alias("to")
    )
    cases = [F.struct(F.lit(k).alias("range"), F.lit(j).alias("shard"), F.lit(goal - before[k]).alias("goal")) for j, k, goal in goals]
    if not cases:
        return bounds, []
    whole = ~text.isin(*divided)
    past = F.when(whole, F.col("from") + F.col("to") >= 2 * F.col("goal")).otherwise(F.col("end") > F.col("goal"))
    own = F.explode(F.filter(F.array(*cases), lambda g: g["range"] == F.col("range")))
    found = rows.select("*", own.alias("case")).withColumns({"goal": F.col("case.goal"), "shard": F.col("case.shard")}).where(past).groupBy("shard").agg(F.min(F.when(whole, F.col("first")).otherwise(F.col("key"))).alias("key"))
    cuts = {r["shard"]: r["key"] for r in found.collect()}
    for j, k, _ in goals:  # past the last text of its range: the next range begins the shard
        cuts.setdefault(j, bounds[k] if k < len(bounds) else (1 << 63) - 1)
    cuts = sorted(cuts.values())
    return sorted({*bounds, *cuts}), cuts


def shard_by_size(docs: DataFrame, shards: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard,
    gapless from 0. The sizes of the shards, in bytes of text and 8 for each
    row, are nearly equal.

    Copies of a text stay in one shard unless they are larger than one. NULL
    texts count as empty; columns named ``shard`` or ``slot`` are replaced. Rows equal in id and text may swap slots when the
    result is computed again. An empty table gives no rows.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    key = _key(value, F.col(f"`{id}`"))
    keys = stored(docs.select(key.alias("key"), (F.octet_length(value) + 8).cast("bigint").alias("size")), "keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    text_key = F.col("key").bitwiseAND(_TEXT_BITS)
    sizes = keys.groupBy(text_key.alias("key")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    notable = sorted(map(tuple, sizes.where(F.col("size") >= WHOLE_SHARE * total / shards).collect()))
    large = [t for t in notable if t[1] <= total / shards]
    owner_of, room = place_large_texts([t[:2] for t in large], total, shards)
    large_keys = [t[0] for t in large]
    nth = lambda key: range_of(key.bitwiseAND(_TEXT_BITS), large_keys)
    is_large = lambda key: nth(key) != range_of(key.bitwiseAND(_TEXT_BITS) - 1, large_keys)
    keys = keys.where(~is_large(F.col("key")))
    bounds, cuts = shard_cuts(keys, room, {t[0] for t in notable} - {*large_keys})
    counts = {r["range"]: r["count"] for r in keys.groupBy(range_of(F.col("key"), bounds).alias("range")).count().collect()}
    # The first range of each shard starts at slot 0.
    first, so_far, shard, held = [], 0, 0, [0] * shards
    for k in range(len(bounds) + 1):
        own = bisect_right(cuts, bounds[k - 1]) if k else 0
        so_far = so_far if own == shard else 0
        shard = own
        first.append((so_far, own))
        so_far += counts.get(k, 0)
        held[own] = so_far
    for own, (_, _, n) in zip(owner_of, large):  # each is a range of its own behind the others
        first.append((held[own], own))
        held[own] += n
    places = F.split(F.lit(",".join(str(n) for n, _ in first)), ",").cast("array<bigint>")
    owners = F.split(F.lit(",".join(str(s) for _, s in first)), ",").cast("array<int>")
    ranged = docs.drop("shard", "slot").withColumn("__key", key)
    at = F.when(is_large(F.col("__key")), nth(F.col("__key")) + len(bounds)).otherwise(range_of(F.col("__key"), bounds))
    ranged = ranged.withColumn("__range", at)
    order = Window.partitionBy("__range").orderBy("__key", id)
    placed = ranged.withColumn("slot", F.row_number().over(order) - 1 + F.get(places, F.col("__range")))
    return placed.withColumn("shard", F.get(owners, F.col("__range"))).drop("__key", "__range")
