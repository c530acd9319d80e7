"""Benchmark passages in training documents, found by the q-gram lemma.

A passage of ``n`` characters that differs from an item by at most ``k`` edits
shares at least ``n + 1 - q - k * q`` of the item's character q-grams with it,
and all of them lie on neighbouring diagonals (document position minus item
position). Shared q-grams are therefore counted in overlapping bands of
diagonals; bands that reach the bound are verified by an alignment confined to
the band. Long items are also sought by overlapping windows, each with its own
bound and alignment, so that a quote of a part is found too. The items are the query set: an index of them, in blocks of bounded
size, goes to every task, and the documents are read where they lie.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.blocks import LETTER, NUMBER, character_tables, code_points, prefix_hash, stretch_hash, text_blocks
from shopsentry.llm.text_columns import add_text_columns, whole_row

Q = 10
EDIT_RATE = 0.08
#: Symbols of a window and from one window to the next: a quote of an item is
#: found from ``WINDOW + STEP - 1`` symbols on, wherever it starts.
WINDOW = 96
STEP = 16
ITEM_BLOCK_BYTES = 4_000_000
_COST = 1 << 32


def _symbols(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Letters and digits in lower case with one space between words; row
    bounds in them; each symbol's code point position; row bounds in those.
    """
    points, bounds = code_points(data, bounds)
    kind, lower = character_tables()
    kind = kind[points]
    word = (kind == LETTER) | (kind == NUMBER)
    keep = word.copy()
    keep[1:] |= word[:-1]
    rows = bounds[:-1][np.diff(bounds) > 0]
    keep[rows] = word[rows]  # what ended the row before doesn't count
    at = np.flatnonzero(keep)
    return np.where(word, lower[points], 32)[at], np.searchsorted(at, bounds), at, bounds


@dataclass
class ItemIndex:
    """Items as symbols, and their q-grams sorted by hash. What is sought are
    the whole items and then the windows of each: ``owner`` has the item,
    ``begin`` and ``size`` the place in it, and ``windows`` the first window of
    each item, with the end of the last one.
    """

    ids: list
    symbols: list[np.ndarray]
    owner: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    windows: np.ndarray
    edits: np.ndarray
    shared: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple], q: int, edit_rate: float) -> ItemIndex:
        ids, symbols = [], []
        for item, text in rows:
            raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
            found = _symbols(raw, np.array([0, len(raw)]))[0]
            found = found[:-1] if len(found) and found[-1] == 32 else found
            if len(found) >= q:
                ids.append(item)
                symbols.append(found)
        size = np.array([len(s) for s in symbols], np.int64)
        many = np.where(size > WINDOW, 1 - (WINDOW - size) // STEP, 0)
        windows = len(size) + np.concatenate([[0], np.cumsum(many)]).astype(np.int64)
        owner = np.concatenate([np.arange(len(size)), np.repeat(np.arange(len(size)), many)])
        begin = np.minimum((np.arange(len(owner)) - windows[owner]) * STEP, size[owner] - WINDOW)
        begin[: len(size)] = 0
        sought = np.concatenate([size, np.full(many.sum(), WINDOW)])
        edits = np.minimum((sought * edit_rate).astype(np.int64), (sought - q) // q)
        keys = [stretch_hash(prefix_hash(s), a := np.arange(len(s) + 1 - q), a + q) for s in symbols]
        keys = np.concatenate([np.zeros(0, np.uint64), *keys])
        item = np.repeat(np.arange(len(size)), size + 1 - q)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(size + 1 - q) - (size + 1 - q), size + 1 - q)
        order = np.argsort(keys, kind="stable")
        present = np.zeros(1 << 22, bool)
        present[keys >> np.uint64(42)] = True
        return cls(ids, symbols, owner, begin, sought, windows, edits, sought + 1 - q - edits * q, keys[order], item[order], place[order], present)

    def matches(self, data: np.ndarray, bounds: np.ndarray, q: int) -> list[tuple[int, int, int, int, int]]:
        """``(row, item, start, end, edits)``, the best place of each item in
        each row, or of its best window where the whole item isn't there; places
        are code points of the original text.
        """
        text, first, at, limits = _symbols(data, bounds)
        if len(text) < q or not len(self.ids):
            return []
        start = np.arange(len(text) + 1 - q)
        hashes = stretch_hash(prefix_hash(text), start, start + q)
        hit = np.flatnonzero(self.present[hashes >> np.uint64(42)])
        hit = hit[self._dense(hit)]
        low = np.searchsorted(self.keys, hashes[hit], "left")
        many = np.searchsorted(self.keys, hashes[hit], "right") - low
        entry = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
        hit = np.repeat(hit, many)
        row = np.searchsorted(first, hit, "right") - 1
        inside = hit + q <= first[row + 1]
        hit, row, entry = hit[inside], row[inside], entry[inside]
        row, sought, diagonal = self._sought(row, self.item[entry], self.place[entry], hit, q)
        width = self.edits[sought] + 1
        shift = max(map(len, self.symbols))
        band = (diagonal + shift) // width
        bands = len(text) + shift + 2
        code = (row * len(self.owner) + sought) * bands + band
        code, count = np.unique(np.concatenate([code, code[band > 0] - 1]), return_counts=True)
        row, sought = np.divmod(code // bands, len(self.owner))
        enough = count >= self.shared[sought]
        row, sought, band = row[enough], sought[enough], (code % bands)[enough]
        best: dict[tuple[int, int], tuple[bool, int, int, int]] = {}
        for r, n, b in zip(row.tolist(), sought.tolist(), band.tolist()):
            k, i, part = int(self.edits[n]), int(self.owner[n]), n >= len(self.ids)
            if part and best.get((r, i), (True, 1)) < (True, 1):
                continue  # the whole item or an exact window is there
            low = b * (k + 1) - shift
            symbols = self.symbols[i][self.begin[n] : self.begin[n] + self.size[n]]
            found = (part, *_align(symbols, text, int(first[r]), int(first[r + 1]), low, 2 * (k + 1)))
            if found[1] <= k and found < best.get((r, i), (True, k + 1, 0, 0)):
                best[r, i] = found
        out = []
        for (r, i), (_, edits, a, b) in sorted(best.items()):
            out.append((r, i, int(at[a] - limits[r]), int(at[b - 1] + 1 - limits[r]), edits))
        return out

    def _sought(self, row: np.ndarray, item: np.ndarray, place: np.ndarray, hit: np.ndarray, q: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, what is sought, and diagonal in it, for every shared q-gram in
        its whole item and in each window around it.
        """
        out = [(row, item, hit - place)]
        for k in range(-1, WINDOW // STEP + 2):
            window = self.windows[item] + place // STEP - k
            own = np.flatnonzero((window >= self.windows[item]) & (window < self.windows[item + 1]))
            window = window[own]
            inside = place[own] - self.begin[window]
            fits = (inside >= 0) & (inside + q <= WINDOW)
            own, window, inside = own[fits], window[fits], inside[fits]
            out.append((row[own], window, hit[own] - inside))
        return tuple(map(np.concatenate, zip(*out)))

    def _dense(self, hit: np.ndarray) -> np.ndarray:
        """Hits that have enough others near them to be part of any match."""
        need = int(self.shared.min())
        reach = max(len(s) for s in self.symbols) + int(self.edits.max())
        mark = np.zeros(len(hit) + 1, np.int64)
        if len(hit) >= need:
            good = np.flatnonzero(hit[need - 1 :] - hit[: len(hit) - need + 1] <= reach)
            np.add.at(mark, good, 1)
            np.add.at(mark, good + need, -1)
        return np.cumsum(mark[:-1]) > 0


def _align(item: np.ndarray, text: np.ndarray, row: int, end: int, low: int, width: int) -> tuple[int, int, int]:
    """Fewest edits, start and end of the whole ``item`` in ``text[row:end]``
    along the diagonals ``[low, low + width)``. A cell holds the cost and the
    start of its path in one number, so the cheapest path carries its start.
    """
    step = np.arange(width, dtype=np.int64)
    padded = np.zeros(len(item) + width, np.uint32)
    a, b = max(row, low), min(end, low + len(item) + width)
    if a >= b:
        return len(item), row, row
    padded[a - low : b - low] = text[a:b]
    # Nothing is skipped before the row starts: those starts cost too much.
    cells = np.where((step + low >= row) & (step + low <= end), 0, len(item) * _COST) + step
    for i, symbol in enumerate(item):
        missing = np.append(cells[1:], 1 << 61) + _COST
        cells = np.minimum(cells + (padded[i : i + width] != symbol) * _COST, missing)
        cells = np.minimum.accumulate(cells - step * _COST) + step * _COST
    at = int(np.argmin(cells))
    cost, start = divmod(int(cells[at]), _COST)
    return cost, max(row, start + low), min(end, len(item) + at + low)


def _matches(texts: pa.Array, index: ItemIndex, q: int) -> np.ndarray:
    """``(row, item, start, end, edits)`` of an array of texts, by row."""
    found = [(row + r, *more) for row, _, data, bounds in text_blocks(texts) for r, *more in index.matches(data, bounds, q)]
    return np.array(found, np.int64).reshape(-1, 5)


def mark_matches(docs: DataFrame, index: ItemIndex, text: str = "text", keep_text: bool = True, q: int = Q) -> DataFrame:
    """``docs`` with ``matches``, an array of ``(item, start, end, edits)``."""
    kind = "array<struct<item:bigint,start:bigint,end:bigint,edits:bigint>>"

    def matches(texts: pa.Array) -> list[pa.Array]:
        table = _matches(texts, index, q)
        offsets = np.searchsorted(table[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(table[:, k]) for k in range(1, 5)], ["item", "start", "end", "edits"])
        return [pa.ListArray.from_arrays(pa.array(offsets), values)]

    return add_text_columns(docs, text, {"matches": kind}, matches, keep_text)


def item_indexes(items: DataFrame, item: str = "item_id", text: str = "text", q: int = Q, edit_rate: float = EDIT_RATE) -> Iterator[ItemIndex]:
    """Indexes of the items, each over about ``ITEM_BLOCK_BYTES`` of them."""
    rows = items.select(F.col(item), F.col(text))
    size = rows.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == k)
        yield ItemIndex.build([tuple(r) for r in part.collect()], q, edit_rate)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row ``(id, item, start, end, edits)`` for every document that holds
    a benchmark item, or a window of a long one, with at most ``EDIT_RATE``
    edits a character: the best place, in code points. The place and edits are
    those of the whole item if it is there, else of the best window.

    Case, punctuation and white space don't count. Items of under ``Q``
    symbols have no q-gram and match nothing, as do NULL and empty texts.
    Repeated documents or items each give their own rows.
    """
    out = None
    for index in item_indexes(items, item, item_text):
        names = F.lit(None).cast(items.schema[item].dataType)
        marked = mark_matches(docs.select(F.col(id), F.col(text)), index, text, keep_text=False)
        rows = marked.select(id, F.explode("matches").alias("m"))
        if index.ids:
            spark = docs.sparkSession
            listed = spark.createDataFrame(list(enumerate(index.ids)), f"place bigint, name {items.schema[item].dataType.simpleString()}")
            rows = rows.join(F.broadcast(listed), F.col("m.item") == F.col("place"))
            names = F.col("name")
        rows = rows.select(id, names.alias(item), "m.start", "m.end", "m.edits")
        out = rows if out is None else out.union(rows)
    return out


def without_benchmark(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold a benchmark item or a window of one.
    All columns stay as they are; ``text`` must be a string column.
    """
    place = docs.columns.index(text)

    def keeping(index: ItemIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[_matches(batch.column(0).field(place), index, Q)[:, 0]] = False
                yield batch.filter(pa.array(clean))

        return run

    rows = docs.select(whole_row(docs))
    for index in item_indexes(items):
        rows = rows.mapInArrow(keeping(index), rows.schema)
    return rows.select("row.*")
