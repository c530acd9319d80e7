"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once; the top bits choose one of
``BINS`` bins, and each bin keeps its smallest hash. An empty bin borrows from
a bin picked by a hash of its own number, tried again until one is filled, so
every pair of documents borrows alike (optimal densification). Four bits of
each bin are stored, taken after the bin's own number is mixed in, so that bins
with the same borrowed hash differ. They agree by chance in one of sixteen
bins, and the likeness of two fingerprints corrects for that.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.blocks import mix, prefix_hash, stretch_hash, text_blocks, words
from shopsentry.llm.sharding import range_of
from shopsentry.llm.text_columns import add_text_columns

SHINGLE = 5
BINS = 512
BITS = 4
#: Bytes of text in a range of documents that one task compares; ranges are
#: larger where there would be more than ``MOST_RANGES``.
RANGE_BYTES = 16 << 20
MOST_RANGES = 50_000
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def bin_codes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stored bits of every bin ``(rows x BINS)`` of a block, and which
    rows have words. A to Z count as lower case; a text with fewer than five
    words is one shingle.
    """
    lower = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends, first = words(space, bounds)
    counts = np.diff(first)
    shingles = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    row = np.repeat(np.arange(len(counts)), shingles)
    at = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    prefix = prefix_hash(stretch_hash(prefix_hash(lower), starts, ends))
    hashes = stretch_hash(prefix, at, np.minimum(at + SHINGLE, first[row + 1]))
    shift = np.uint64(64 - BINS.bit_length() + 1)
    table = np.full(len(counts) * BINS, _EMPTY)
    np.minimum.at(table, row * BINS + (hashes >> shift).astype(np.int64), hashes)
    table = table.reshape(-1, BINS)
    full = counts > 0
    filled = table != _EMPTY
    row, column = np.nonzero(~filled & full[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        source = (mix((column + BINS * attempt).astype(np.uint64)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, source]
        table[row[found], column[found]] = table[row[found], source[found]]
        row, column = row[~found], column[~found]
    return (mix(table ^ mix(np.arange(1, BINS + 1, dtype=np.uint64))) & np.uint64((1 << BITS) - 1)).astype(np.uint8), full


def likeness(a: np.ndarray, b: np.ndarray, a_full: np.ndarray, b_full: np.ndarray) -> np.ndarray:
    """Estimated share of common shingles, row by row; texts without words are
    like each other and unlike all others.
    """
    chance = 0.5**BITS
    near = np.clip(((a == b).mean(1) - chance) / (1 - chance), 0, 1)
    return np.where(a_full & b_full, near, (a_full == b_full).astype(float))


def packed_text(codes: np.ndarray, full: np.ndarray) -> list[str]:
    """Two bins a byte, as hexadecimal text; empty for a text without words."""
    return [r.tobytes().hex() if f else "" for r, f in zip(codes[:, ::2] << BITS | codes[:, 1::2], full)]


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    parts = [bin_codes(data, bounds) for _, _, data, bounds in text_blocks(pa.array(texts, pa.large_string()))]
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def fingerprint(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a ``fingerprint`` in place of the text."""

    def printed(texts: pa.Array) -> list[pa.Array]:
        found = [packed_text(*bin_codes(data, bounds)) for _, _, data, bounds in text_blocks(texts)]
        return [pa.array(sum(found, []), pa.string())]

    return add_text_columns(docs, text, {"fingerprint": "string"}, printed)


def compare_with_next(docs: DataFrame, id: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """How fingerprints react to edits, for every row of ``docs``.

    The edited text has its last third replaced by the start of the next
    document's, by descending id (after the last comes the first). Returns the
    id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness to
    the edited text and to the next document. NULL texts count as empty; NULL
    ids come last.

    Ids are whole numbers. The texts move once, into ranges of ids. The first document of a range is
    also sent to the range before it, whose last document needs it.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id}`").alias("id"), value.alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = parts or min(size // RANGE_BYTES + 1, MOST_RANGES)
    points = [k / parts for k in range(1, parts)] or [0.5]
    cuts = sorted(set(rows.agg(F.percentile_approx("id", points, max(10_000, 20 * parts))).first()[0] or []))
    # Parts count downwards in id, so that they follow one another in order.
    part = F.when(F.col("id").isNull(), F.lit(len(cuts) + 1)).otherwise(F.lit(len(cuts)) - range_of(F.col("id"), cuts))
    ranged = rows.withColumn("part", part)
    heads = sorted((r["part"], r["head"]) for r in ranged.groupBy("part").agg(F.max("id").alias("head")).collect())
    head_of, before = [None] * (len(cuts) + 2), [None] * (len(cuts) + 2)
    for k, (own, head) in enumerate(heads):
        head_of[own], before[own] = head, heads[k - 1][0]
    listed = lambda values, kind: F.get(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), F.col("part"))
    also = F.when(F.col("id").eqNullSafe(listed(head_of, "bigint")), listed(before, "int"))
    guest = F.when(also.isNotNull(), F.array(F.struct(also.alias("to"), F.lit(True).alias("guest")))).otherwise(F.array())
    sent = ranged.select("id", "text", F.explode(F.concat(F.array(F.struct(F.col("part").alias("to"), F.lit(False).alias("guest"))), guest)).alias("p"))
    ordered = sent.select("p.to", "p.guest", "id", "text").repartitionById(len(cuts) + 2, F.col("to")).sortWithinPartitions(
        "to", "guest", F.desc_nulls_last("id"), F.xxhash64("text")
    )

    def compared(ids: list, texts: list[str]) -> pa.RecordBatch:
        """For all texts but the last, which is the last one's next."""
        edited = []
        for own, following in zip(texts[:-1], texts[1:]):
            n = len(own) // 3
            edited.append(own[: len(own) - n] + following[:n])
        codes, full = _codes(texts)
        new, new_full = _codes(edited)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, id_type),
                pa.array([len(t) for t in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
                pa.array(packed_text(codes[:-1], full[:-1]), pa.string()),
                pa.array(packed_text(new, new_full), pa.string()),
                pa.array(likeness(codes[:-1], new, full[:-1], new_full)),
                pa.array(likeness(codes[:-1], codes[1:], full[:-1], full[1:])),
            ],
            names=names,
        )

    names = [id, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["bigint", "string", "string", "string", "double", "double"]
    schema = rows.select(F.col("id").alias(id), *(F.lit(None).cast(k).alias(n) for n, k in zip(names[1:], kinds))).schema
    id_type = rows.select("id").limit(0).toArrow().schema.field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size, current = [], [], 0, None
        for batch in batches:
            for to, guest, own, value in zip(*(c.to_pylist() for c in batch.columns)):
                if to != current:  # whatever is left is a guest
                    ids, texts, size, current = [], [], 0, to
                elif guest and len(texts) == 0:
                    continue
                ids.append(own)
                texts.append(value)
                size += len(value)
                if len(texts) > 1 and (guest or size > 1_000_000):
                    yield compared(ids[:-1], texts)
                    ids, texts, size = ([], [], 0) if guest else (ids[-1:], texts[-1:], len(value))

    return ordered.mapInArrow(run, schema)
