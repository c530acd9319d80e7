"""Packing of token sequences into training sequences of a fixed length.

Documents are cut only where they are longer than a sequence. The packing is
planned on the number of pieces of each length: a sequence starts with the
longest piece left, and its gap is closed exactly by one, two or three lengths
that are still available, found in an index of their sums. If none fit, the
longest piece that does goes in and the smaller gap is tried again. A pattern
is used as often as its lengths last, so the plan grows with the number of
lengths and not of documents. Pieces then take their places by their rank
among the pieces of the same length, spread over many tasks.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.llm.blocks import text_blocks
from shopsentry.llm.word_tokens import word_tokenizer
from shopsentry.session import stored

CAPACITY = 4096
END_ID = 1
BUCKET_ROWS = 100_000


def tokenizer_file(folder: str | None = None) -> str:
    """The word-level tokenizer in ``folder``, by default ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """The token sequence of every document (its ids, then ``END_ID``) in
    pieces of at most ``capacity``: ``(id, piece, start, length, ids_crc32)``
    and, if asked for, the ``ids``. ``tokenizer`` is a file's path, read by the
    driver. NULL texts count as empty; they still get an ``END_ID``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    names = ["piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(definition)
        for batch in batches:
            for row, _, data, bounds in text_blocks(batch.column(0)):
                ids, limits = encoder.encode(data, bounds)
                ids = np.insert(ids, limits[1:], END_ID)
                limits = limits + np.arange(len(limits))
                size = np.diff(limits)
                pieces = -(-size // capacity)
                source = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(source)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, size[source] - start)
                first = limits[source] + start
                parts = [ids[a:b] for a, b in zip(first.tolist(), (first + length).tolist())]
                out = [piece.astype(np.int32), start, length, np.fromiter(map(crc32, parts), np.int64, len(parts))]
                arrays = [batch.column(1).take(pa.array(source + row)), *map(pa.array, out)]
                if keep_ids:
                    offsets = np.append(first - limits[0], limits[-1] - limits[0]).astype(np.int32)
                    arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(arrays, names=[id, *names])

    kinds = ["int", "bigint", "bigint", "bigint"] + ["array<int>"] * keep_ids
    schema = docs.select(F.col(id), *(F.lit(None).cast(k).alias(n) for n, k in zip(names, kinds))).schema
    return docs.select(F.col(text).cast("string").alias("__text"), F.col(id)).mapInArrow(run, schema)


def _closing(gap: int, left: np.ndarray) -> list[int] | None:
    """At most three lengths that fill ``gap`` exactly, as far as ``left``
    allows; few and long ones first.
    """
    if left[gap]:
        return [gap]
    have = np.flatnonzero(left[:gap])[::-1]
    for a in have[left[gap - have] > 0].tolist():
        if a != gap - a or left[a] > 1:
            return [a, gap - a]
    if not len(have):
        return None
    # Sums of two available lengths, by a convolution of what is there.
    size = 1 << (2 * gap).bit_length()
    there = np.fft.rfft((left[:gap] > 0).astype(float), size)
    sums = np.fft.irfft(there * there, size)[: gap + 1] > 0.5
    for a in have[sums[gap - have]].tolist():
        rest = gap - a
        for b in have[(have < rest)].tolist():
            if left[rest - b] and all(n <= left[x] for x, n in Counter([a, b, rest - b]).items()):
                return [a, b, rest - b]
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows ``(length, first rank, uses, first sequence, offset)``: pieces of a
    length with ranks from ``first rank`` on go to consecutive sequences.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    used, rows, sequence = np.zeros_like(left), [], 0
    while (have := np.flatnonzero(left)).size:
        pattern, gap = [], capacity
        while gap and have.size:
            pattern.append(int(have[-1]))
            gap -= pattern[-1]
            left[pattern[-1]] -= 1
            if gap and (more := _closing(gap, left)):
                pattern += more
                np.subtract.at(left, more, 1)
                gap = 0
            have = np.flatnonzero(left[: gap + 1])
        need = Counter(pattern)
        uses = 1 + min(int(left[x]) // n for x, n in need.items())
        offset = 0
        for length in pattern:
            rows.append((length, used[length], uses, sequence, offset))
            used[length] += uses
            offset += length
        for length, n in need.items():
            left[length] -= n * (uses - 1)
        sequence += uses
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (column ``length``, 1 to ``capacity``) with ``sequence_id``
    and ``offset``. ``pieces`` must give the same rows each time it is read.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(counts, capacity)
    buckets = 1 + sum(counts.values()) // BUCKET_ROWS
    keys = ["length", "__bucket"]
    own = [c for c in pieces.columns if c not in ("sequence_id", "offset", "ids")]
    spread = pieces.withColumn("__bucket", F.pmod(F.xxhash64(*own), F.lit(buckets)))
    sizes = spread.groupBy(*keys).agg(F.count("*").alias("n"))
    before = sizes.select(*keys, (F.sum("n").over(Window.partitionBy("length").orderBy("__bucket")) - F.col("n")).alias("__before"))
    order = F.row_number().over(Window.partitionBy(*keys).orderBy(*own))
    ranked = spread.withColumn("__rank", order).join(before, keys).withColumn("__rank", F.col("__rank") + F.col("__before") - 1)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    slots = plan[:, 0] << 44 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            at = np.searchsorted(slots, length << 44 | rank, "right") - 1
            sequence = plan[at, 3] + rank - plan[at, 1]
            yield pa.RecordBatch.from_arrays([*batch.columns[2:], pa.array(sequence), pa.array(plan[at, 4])], names=[*kept, "sequence_id", "offset"])

    schema = pieces.select(*kept, F.lit(None).cast("bigint").alias("sequence_id"), F.lit(None).cast("bigint").alias("offset")).schema
    return ranked.select(F.col("length").alias("__length"), "__rank", *kept).mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, keep_ids: bool = False
) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack(stored(token_pieces(docs, tokenizer, id, text, capacity, keep_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from packed pieces that kept their ids."""
    parts = packed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
