"""Removal of long repeated passages, within and between documents.

A window of ``length`` bytes is repeated if the same bytes start anywhere else
too. Longest-previous-factor arrays answer this from the suffix order: with
equal prefixes sorted by position, the previous smaller position beside a
suffix is an earlier match. The corpus is too large for one suffix array, so
windows first meet by content. Each window belongs to the k-gram with the
smallest hash inside it, its anchor; equal windows have equal anchors, and
consecutive windows mostly share one, so they travel as one segment of bytes.

- A segment that occurs more than once is repeated as a whole. Copies of any
  number are counted by partial aggregation and never gathered.
- Different segments with the same anchor may still share windows. One copy
  of each is read again, and suffix arrays over these segments find them.
- An anchor with more than ``CROWD`` different segments, as at the edges of a
  passage quoted everywhere, is split further: its windows are hashed and
  counted one by one, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.blocks import prefix_hash, stretch_hash, text_blocks
from shopsentry.operators.joins import with_groups
from shopsentry.session import stored

LENGTH = 400
GRAM = 32
CROWD = 2000
GROUP_BYTES = 100_000
_PLACE_BITS = 28


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, windows, anchor hash, segment hash)`` of a block."""
    windows = len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    prefix = prefix_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = stretch_hash(prefix, at, at + GRAM)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = np.uint64((1 << _PLACE_BITS) - 1)
    least = (grams & ~low) | at.astype(np.uint64)
    span, width = 1, length - GRAM + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & low).astype(np.int64)
    fits = np.zeros(windows + 1, np.int32)
    first, last = bounds[:-1], bounds[1:] - length + 1
    whole = last > first
    fits[first[whole]] += 1
    np.add.at(fits, last[whole], -1)
    fits = np.cumsum(fits[:-1]) > 0
    new = fits.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | ~fits[:-1]
    new[first[whole]] = True
    stop = ~fits
    start = np.flatnonzero(new)
    edge = np.append(np.flatnonzero(new | stop), windows)
    count = edge[np.searchsorted(edge, start, "right")] - start
    row = np.searchsorted(bounds, start, "right") - 1
    return row, start - bounds[row], count, grams[anchor[start]], stretch_hash(prefix, start, start + count + length - 1)


def _segment_table(docs: DataFrame, length: int) -> DataFrame:
    """The segments of every document ``(id, twin, text)``."""
    names = ["start", "windows", "anchor", "segment"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, bounds in text_blocks(batch.column(2)):
                row, start, count, anchor, segment = segments(data, bounds, length)
                source = pa.array(row + first)
                own = [start.astype(np.int32), count.astype(np.int32), anchor.view(np.int64), segment.view(np.int64)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(source), batch.column(1).take(source), *map(pa.array, own)], names=["id", "twin", *names])

    kinds = ["int", "int", "bigint", "bigint"]
    schema = docs.select("id", "twin", *(F.lit(None).cast(k).alias(n) for n, k in zip(names, kinds))).schema
    return docs.select("id", "twin", "text").mapInArrow(run, schema)


def previous_matches(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the suffixes at ``starts`` (increasing) whether its first
    ``length`` bytes occur at an earlier start, and whether at a later one.

    Ranks of doubling prefixes give the suffix order.
    """
    size = 1
    rank = np.append(data.astype(np.int64) + 1, 0)
    while 2 * size <= length:
        if size == 1:  # eight bytes fit into one number
            while size < 8 and 2 * size <= length:
                rank = rank << (8 * size) | np.append(rank[size:], np.zeros(size, np.int64))
                size *= 2
            rank = np.unique(rank, return_inverse=True)[1]
            continue
        pair = rank * (len(rank) + 1) + np.append(rank[size:], np.zeros(size, np.int64))
        rank = np.unique(pair, return_inverse=True)[1]
        size *= 2
    pair = rank[starts] * (len(rank) + 1) + rank[np.minimum(starts + length - size, len(rank) - 1)]
    order = np.argsort(pair, kind="stable")  # ties by position
    same = pair[order][1:] == pair[order][:-1]
    earlier, later = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def anchor_groups(anchor: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of rows, sorted by ``anchor``, that hold whole anchors and about
    ``GROUP_BYTES`` each: one suffix order over many anchors would find no more
    matches, and sorting it takes several times as long.
    """
    if not len(anchor):
        return []
    starts = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
    filled = np.cumsum(size)[starts - 1] // GROUP_BYTES
    cuts = starts[np.diff(filled, prepend=0) > 0].tolist()
    return list(zip([0, *cuts], [*cuts, len(anchor)]))


def _match_spans(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated spans ``(id, twin, start, end)`` among different segments."""

    def judged(rows: pa.Table) -> pa.RecordBatch:
        place = rows.column("start").to_numpy().astype(np.int64)
        windows = rows.column("windows").to_numpy().astype(np.int64)
        data = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8)
        size = windows + length - 1
        begin = np.cumsum(size) - size
        source = np.repeat(np.arange(len(size)), windows)
        offset = np.arange(len(source)) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = previous_matches(data, begin[source] + offset, length)
        hit = earlier if keep_first else earlier | later
        before = np.concatenate([[False], hit[:-1] & (source[1:] == source[:-1])])
        after = np.concatenate([hit[1:] & (source[1:] == source[:-1]), [False]])
        a, b = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
        own = pa.array(source[a])
        start, end = place[source[a]] + offset[a], place[source[b]] + offset[b] + length
        columns = [rows.column(n).combine_chunks().take(own) for n in ("id", "twin")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(start), pa.array(end)], names=["id", "twin", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            anchor = rows.column("anchor").to_numpy()
            cut_at = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0  # the last anchor may go on
            size = rows.column("windows").to_numpy()[:cut_at].astype(np.int64) + length - 1
            for a, b in anchor_groups(anchor[:cut_at], size):
                yield judged(rows.slice(a, b - a))
            held = rows.slice(cut_at).to_batches()
        if held:
            yield judged(pa.Table.from_batches(held))

    schema = cut.select("id", "twin", F.lit(0).cast("bigint").alias("start"), F.lit(0).cast("bigint").alias("end")).schema
    ordered = cut.repartition("anchor").sortWithinPartitions("anchor", "id", "twin", "start")
    return ordered.select("id", "twin", "anchor", "start", "windows", "bytes").mapInArrow(run, schema)


def _crowded_spans(cut: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for segments of crowded anchors, window by window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 5000):
                rows = batch.slice(k, 5000)
                windows = rows.column(4).to_numpy().astype(np.int64)
                prefix = prefix_hash(np.frombuffer(b"".join(rows.column(5).to_pylist()), np.uint8))
                begin = np.cumsum(windows + length - 1) - windows - length + 1
                source = np.repeat(np.arange(len(windows)), windows)
                offset = np.arange(len(source)) - np.repeat(np.cumsum(windows) - windows, windows)
                start = begin[source] + offset
                hashes = stretch_hash(prefix, start, start + length).view(np.int64)
                own = pa.array(source)
                place = rows.column(3).to_numpy()[source] + offset
                columns = [rows.column(j).take(own) for j in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(hashes), pa.array(place)], names=["id", "twin", "anchor", "window", "start"])

    schema = cut.select("id", "twin", "anchor", F.lit(0).cast("bigint").alias("window"), F.lit(0).cast("bigint").alias("start")).schema
    windows = stored(cut.select("id", "twin", "anchor", "start", "windows", "bytes").mapInArrow(run, schema), "windows")
    place = F.struct("id", "twin", "start")
    often = windows.groupBy("anchor", "window").agg(F.count("*").alias("n"), F.min(place).alias("first")).where("n > 1")
    found = windows.join(often, ["anchor", "window"])
    if keep_first:
        found = found.where(place != F.col("first"))
    return found.select("id", "twin", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """``(id, twin, spans)`` of ``docs`` ``(id, twin, text)``: the merged byte
    spans to remove. ``twin`` is a hash of the text, so that a repeated id
    stands for its own text.
    """
    table = stored(_segment_table(docs, length), "segments")
    key = ["anchor", "segment", "windows"]
    place = F.struct("id", "twin", "start")
    kinds = stored(table.groupBy(*key).agg(F.count("*").alias("n"), F.min(place).alias("first")), "kinds")
    again = with_groups(table, kinds.where("n > 1").select(*key, "first", "n"), key, "n")
    if keep_first:
        again = again.where(place != F.col("first"))
    whole = again.select("id", "twin", F.col("start").cast("bigint"), (F.col("start") + F.col("windows") + length - 1).cast("bigint").alias("end"))

    shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    needed = kinds.join(shared, "anchor").select("first.*", "anchor", "windows", "kinds")
    lists = needed.groupBy("id", "twin").agg(F.collect_list(F.struct("anchor", "start", "windows", "kinds")).alias("cuts"))
    same = F.col("d.id").eqNullSafe(F.col("l.id")) & (F.col("d.twin") == F.col("l.twin"))
    texts = docs.alias("d").join(lists.alias("l"), same).select("d.id", "d.twin", F.col("d.text").cast("binary").alias("text"), "cuts")
    # Rows that repeat an id and its text would cut the same segments twice.
    once = texts.select("id", "twin", F.explode("cuts").alias("c"), "text").select(
        "id", "twin", "c.*", F.substring("text", F.col("c.start") + 1, F.col("c.windows") + length - 1).alias("bytes")
    )
    cut = stored(once, "cuts").dropDuplicates(["id", "twin", "start"])
    spans = whole.union(_match_spans(cut.where(F.col("kinds") <= CROWD), length, keep_first))
    spans = spans.union(_crowded_spans(cut.where(F.col("kinds") > CROWD), length, keep_first))
    return spans.groupBy("id", "twin").agg(_merged(F.array_sort(F.collect_set(F.struct("start", "end")))).alias("spans"))


def _merged(spans: F.Column) -> F.Column:
    """Sorted spans with those that touch or overlap joined."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(done: F.Column, s: F.Column) -> F.Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"))
        joined = F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= s["start"]), joined).otherwise(F.concat(done, F.array(s)))

    return F.aggregate(spans, F.array().cast(kind), add)


def remove_repeats(
    docs: DataFrame, id: str = "doc_id", text: str = "text", length: int = LENGTH, keep_first: bool = True
) -> DataFrame:
    """``(id, n_bytes, spans, kept)`` for every row of ``docs``: the byte spans
    removed from its text and the bytes that are left.

    With ``keep_first`` the first copy stays, by id and then by place;
    otherwise every copy goes. Matches never cross documents, and are judged
    on the input. NULL texts count as empty, texts under ``length`` bytes stay
    whole, and rows that repeat an id and its text are treated alike.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id}`").alias("id"), F.xxhash64(value).alias("twin"), value.alias("text"))
    spans = stored(repeated_spans(rows, length, keep_first), "spans")
    same = F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.twin") == F.col("s.twin"))
    found = rows.alias("d").join(spans.alias("s"), same, "left").select("d.id", "d.text", "s.spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for value, gaps in zip(batch.column(1), batch.column(2)):
                raw, at, parts = value.as_py().encode(), 0, []
                for gap in gaps.as_py() or ():
                    parts.append(raw[at : gap["start"]])
                    at = gap["end"]
                kept.append(b"".join([*parts, raw[at:]]))
                sizes.append(len(raw))
            arrays = [batch.column(0), pa.array(sizes, pa.int64()), batch.column(2), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=[id, "n_bytes", "spans", "kept"])

    schema = found.select(F.col("id").alias(id), F.lit(0).cast("bigint").alias("n_bytes"), "spans", F.lit(None).cast("binary").alias("kept")).schema
    return found.mapInArrow(run, schema)
