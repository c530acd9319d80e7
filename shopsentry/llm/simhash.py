"""Near-duplicate documents by SimHash, searched with unequal bit partitions.

A fingerprint has bit ``i`` set if more than half of the document's shingle
hashes have it set. Two fingerprints are linked if they differ in at most
``max_bits`` bits, and documents joined by a chain of links form a group.

Search, over distinct fingerprints only: bits that go together are put into
the same partition, and each partition gets a threshold ``t >= -1`` so that
the sum of ``t + 1`` is ``max_bits + 1``. Fingerprints within ``max_bits``
then differ in at most ``t`` bits in some partition. A dynamic program picks
the thresholds with the fewest expected candidates; each fingerprint probes
the index with its own partition value and those ``t`` bits away, and the
candidates are verified. The plan is drawn from a bounded sample; it decides
the cost and never the result.

A partition value shared by more than ``BUCKET`` fingerprints is not paired
up. Its fingerprints are compared through the values one bit away from them:
two fingerprints within two bits have such a value in common, and no more
than 65 fingerprints share one. So neither copies nor near copies of a hot
text ever meet as all pairs or in one task.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.blocks import text_blocks, words
from shopsentry.llm.text_columns import add_text_columns, whole_row
from shopsentry.operators.components import connected_components
from shopsentry.session import stored

BUCKET = 64
PLAN_SAMPLE = 1500
SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _majority(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each row the bits set in more than half of ``hashes[first[i]:first[i+1]]``;
    rows must not be empty. Eight counters share a word, so at most 255 hashes
    are added before they are spread out.
    """
    sizes = np.diff(first)
    pieces = (sizes + 254) // 255
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = first[row] + 255 * piece
    rows = np.cumsum(pieces) - pieces
    out = np.zeros(len(sizes), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), rows, axis=0)
        over = (2 * counts > sizes[:, None]).astype(np.uint8)
        out |= np.ascontiguousarray(over).view(np.uint64).ravel() << np.uint64(shift)
    return out


def simhash_block(data: np.ndarray, bounds: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprints of a block's texts."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    space = (data == 32) | ((data >= 9) & (data <= 13))
    # One space after each word, so that a shingle is one stretch of bytes.
    keep = ~space
    keep[1:] |= ~space[:-1]
    before = np.concatenate([[0], np.cumsum(keep)])
    starts, ends, first = words(space, bounds)
    text = np.where(space, np.uint8(32), table[data])[keep].tobytes()
    starts, ends = before[starts], before[ends]
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(at + shingle, first[row + 1]) - 1
    h = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (h(text[a:b], SEED) for a, b in zip(starts[at].tolist(), ends[last].tolist())), np.uint64, len(at)
    )
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(shingles)
    if len(full):
        out[full] = _majority(hashes, np.concatenate([[0], np.cumsum(shingles[full])]))
    return out


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with a ``simhash`` (the 64 bits as a signed long) in place of
    its text.

    Words are separated by ASCII white space, A to Z count as lower case, and
    repeated shingles count each time. A text with fewer words than a shingle
    is one shingle; one without words, and NULL, has the fingerprint 0.
    """

    def bits(texts: pa.Array) -> list[pa.Array]:
        parts = [simhash_block(data, bounds, shingle) for _, _, data, bounds in text_blocks(texts)]
        return [pa.array(np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64))]

    return add_text_columns(docs, text, {"simhash": "bigint"}, bits)


def bit_partitions(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each partition to probe.

    Bits are grouped by their correlation in the sample. For every number of
    partitions the thresholds come from a dynamic program over the expected
    number of probes and of candidates among ``total`` fingerprints.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    spread = bits - bits.mean(0) if len(bits) else np.zeros((1, 64))
    scale = np.sqrt((spread**2).sum(0)) + 1e-9
    alike = np.abs(spread.T @ spread / np.outer(scale, scale))
    pairs = sample[:, None] ^ sample[None, :]
    per_pair = total**2 / max(1, len(sample) * (len(sample) - 1))
    best: tuple[float, list[tuple[int, int]]] = (np.inf, [])
    for parts in range(1, max_bits + 2):
        free, groups = set(range(64)), []
        for k in range(parts):
            size = (64 - sum(map(len, groups))) // (parts - k)
            group = [min(free, key=lambda i: -alike[i, list(free)].sum())]
            free.remove(group[0])
            while len(group) < size:
                group.append(max(sorted(free), key=lambda i: alike[i, group].sum()))
                free.remove(group[-1])
            groups.append(group)
        # plan[s]: the cheapest thresholds so far whose t + 1 add up to s.
        plan: dict[int, tuple[float, list[tuple[int, int]]]] = {0: (0.0, [])}
        for group in groups:
            mask = sum(1 << i for i in group)
            apart = np.bitwise_count(pairs & np.uint64(mask))
            step: dict[int, tuple[float, list[tuple[int, int]]]] = {}
            for (had, (cost, chosen)), t in product(plan.items(), (-1, 0, 1)):
                if (s := had + t + 1) > max_bits + 1:
                    continue
                found = (apart <= t).sum() - (len(sample) if t >= 0 else 0)
                more = 0 if t < 0 else total * (1 if t == 0 else 1 + len(group)) + found * per_pair
                if cost + more < step.get(s, (np.inf,))[0]:
                    step[s] = cost + more, chosen + [(mask, t)] * (t >= 0)
            plan = step
        if max_bits + 1 in plan and plan[max_bits + 1][0] < best[0]:
            best = plan[max_bits + 1]
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _flips(value: F.Column, mask: int) -> F.Column:
    """``value`` and every value one bit of ``mask`` away."""
    bits = [_signed(1 << i) for i in range(64) if mask >> i & 1]
    listed = F.split(F.lit(",".join(map(str, [0, *bits]))), ",").cast("array<bigint>")
    return F.transform(listed, lambda bit: value.bitwiseXOR(bit))


def _keys(part: int, codes: F.Column) -> F.Column:
    """Index keys of several values of one partition."""
    return F.transform(codes, lambda code: F.struct(F.lit(part).alias("part"), code.alias("code")))


def fingerprint_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``simhash``, each
    once) at most ``max_bits`` (0, 1 or 2) apart: enough of them to join every
    two such fingerprints by a path of links.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    prints = prints.select("simhash")
    if max_bits == 0:
        return prints.select(F.col("simhash").alias("a"), F.col("simhash").alias("b")).where(F.lit(False))
    total = prints.count()
    share = min(1.0, PLAN_SAMPLE / max(total, 1))
    drawn = prints.where(F.pmod(F.xxhash64("simhash"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([r[0] for r in drawn.collect()], np.int64).view(np.uint64)
    plan = bit_partitions(sample, total, max_bits)

    own = [F.struct(F.lit(k).alias("part"), F.col("simhash").bitwiseAND(_signed(m)).alias("code")) for k, (m, _) in enumerate(plan)]
    index = prints.select(F.explode(F.array(*own)).alias("key"), "simhash").select("key.*", "simhash")
    tried = [_keys(k, _flips(F.col("simhash").bitwiseAND(_signed(m)), m if t else 0)) for k, (m, t) in enumerate(plan)]
    probes = prints.select(F.explode(F.concat(*tried)).alias("key"), F.col("simhash").alias("a")).select("key.*", "a")

    keys = ["part", "code"]
    hot = stored(index.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > BUCKET).select(*keys), "hot-codes")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    pairs = (
        probes.join(index.join(hot, keys, "left_anti").withColumnRenamed("simhash", "b"), keys)
        .where((F.col("a") != F.col("b")) & (apart <= max_bits))
        .select("a", "b")
    )
    crowded = probes.join(hot, keys, "left_semi").select(F.col("a").alias("simhash")).distinct()
    near = crowded.select(F.explode(_flips(F.col("simhash"), (1 << 64) - 1)).alias("centre"), "simhash")
    group = near.groupBy("centre").agg(F.min("simhash").alias("a"), F.collect_set("simhash").alias("members"))
    if max_bits == 1:
        group = group.where(F.array_contains("members", F.col("centre"))).withColumn("a", F.col("centre"))
    stars = group.where(F.size("members") > 1).select("a", F.explode("members").alias("b"))
    return pairs.union(stars.where(F.col("a") != F.col("b")))


def near_duplicate_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``(id, simhash, component_id)`` for every row of ``docs``; ``component_id``
    is the smallest id of the row's group, NULL if no row of it has an id.

    Rows without words share the fingerprint 0 and are grouped like any
    others. Repeated rows stay; no rows give no rows.
    """
    marked = stored(fingerprints(docs.select(F.col(id), F.col(text)), text, shingle), "simhash")
    prints = stored(marked.groupBy("simhash").agg(F.min(id).alias("least")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "simhash")
    rooted = prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = stored(rooted.join(least, "root").select("simhash", "component_id"), "groups")
    return marked.join(groups, "simhash").select(id, "simhash", "component_id")


#: Rows of ``(id, simhash)`` that are sent to every executor at most.
BROADCAST_ROWS = 2_000_000


def _sized(rows: DataFrame) -> DataFrame:
    """``rows`` as the small side of a join if they are few, else as they are."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the
    smallest id (NULL last), of several such rows any one.
    """
    rows = docs.select(whole_row(docs), F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    marked = stored(fingerprints(rows, "text", shingle), "marked")
    prints = stored(marked.groupBy("simhash").agg(F.min("id").alias("least")), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "simhash")
    rooted = prints.join(roots, "simhash", "left").withColumn("root", F.coalesce("root", "simhash"))
    first = rooted.groupBy("root").agg(F.min(F.struct(F.col("least").isNull().alias("last"), "least", "simhash")).alias("first"))
    first = first.select(F.col("first.least").alias("first_k"), F.col("first.simhash").alias("first_s"))

    # The same id and fingerprint stand for one row, or for several that tie.
    # Rows meet the first of their group by both, so no group is one join key.
    rows = marked.groupBy(F.col("id").alias("k"), F.col("simhash").alias("s")).agg(F.count("*").alias("n"))
    own = F.col("k").eqNullSafe(F.col("first_k")) & (F.col("s") == F.col("first_s"))
    judged = stored(rows.join(first, own, "left").select("k", "s", "n", F.col("first_s").isNotNull().alias("stays")), "judged")

    same = F.col("id").eqNullSafe(F.col("k")) & (F.col("simhash") == F.col("s"))
    kept = marked.join(_sized(judged.where(~F.col("stays") | (F.col("n") > 1)).select("k", "s")), same, "left_anti")
    tied = judged.where(F.col("stays") & (F.col("n") > 1)).select("k", "s")
    if not tied.isEmpty():
        kept = kept.union(marked.join(_sized(tied), same, "left_semi").dropDuplicates(["id", "simhash"]))
    return kept.select("row.*")
