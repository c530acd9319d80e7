"""Token ids of whole texts for tokenizers that work word by word.

A byte-pair tokenizer that lower-cases, drops white space and marks word ends
gives each word the same ids wherever it stands. So the words of a block are
found and hashed as arrays, and only words that a worker has not met before go
through the tokenizer.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Tokenizer

from shopsentry.llm.blocks import LETTER, NUMBER, SPACE, character_tables, code_points, prefix_hash, stretch_hash

KNOWN_WORDS = 3_000_000
_APOSTROPHE = ord("'")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if it is printable,
    else the next free one from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def _plain() -> np.ndarray:
    """Characters that Unicode normalisation leaves alone whatever follows and
    whose lower case is one character. Texts with others are given to the
    tokenizer whole.
    """
    plain = np.zeros(0x110000, bool)
    for first, end in ((0, 0x300), (0x400, 0x483), (0x48A, 0x530), (0x2010, 0x2065), (0x20A0, 0x20C0), (0x4E00, 0x9FA6)):
        plain[first:end] = True
    plain[0x130] = False
    return plain


def word_bounds(kind: np.ndarray, lower: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words: runs of letters, single digits, runs of
    other signs, and the English endings 's 't 'm 'd 're 've 'll.
    """
    n = len(kind)
    edge = np.zeros(n + 3, bool)
    edge[bounds] = True
    edge[n:] = True
    start = (kind != SPACE) & ((kind == NUMBER) | edge[:n])
    start[1:] |= (kind[1:] != SPACE) & (kind[1:] != kind[:-1])
    far_kind, far = np.append(kind, [SPACE] * 3), np.append(lower, [0] * 3)
    at = np.flatnonzero((lower == _APOSTROPHE) & start)
    at = at[(far_kind[at + 1] == LETTER) & ~edge[at + 1]]
    one, two = far[at + 1], np.where(edge[at + 2], 0, far[at + 2])
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, 0)
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b))] = 2
    at, size = at[size > 0], size[size > 0]
    start[at + 1] = False
    after = at + 1 + size
    after = after[after < n]
    start[after[kind[after] == LETTER]] = True
    stop = np.flatnonzero(np.append(start | (kind == SPACE) | edge[:n], True))
    starts = np.flatnonzero(start)
    return starts, stop[np.searchsorted(stop, starts, "right")]


def _places(symbols: np.ndarray, wanted: list[int]) -> np.ndarray:
    """Where ``wanted`` starts in ``symbols``."""
    at = np.flatnonzero(symbols[: max(0, len(symbols) + 1 - len(wanted))] == wanted[0])
    for k, symbol in enumerate(wanted):
        at = at[symbols[at + k] == symbol]
    return at


class WordTokenizer:
    """Ids of texts by the tokenizer in ``definition`` (the JSON of its file).

    Texts that contain one of its added tokens, such as an end-of-text mark,
    are given to it whole: it doesn't cut those into words.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.letters = _byte_letters()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = [[ord(c) for c in t.content.lower()] for t in added if t.content]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        if len(self.keys) > KNOWN_WORDS:
            self._forget()
        tokenize = self.tokenizer.model.tokenize
        found = [[t.id for t in tokenize(w.encode().decode("latin-1").translate(self.letters))] for w in words]
        size = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, size.sum())
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.keys, keys)
        self.place = np.insert(self.place, at, self.used + np.cumsum(size) - size)
        self.size = np.insert(self.size, at, size)
        self.keys = np.insert(self.keys, at, keys)
        self.used += len(flat)

    def _known(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, keys)
        return at, at < len(self.keys) if not len(self.keys) else (self.keys[np.minimum(at, len(self.keys) - 1)] == keys)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block and the bounds of its rows in them."""
        points, limits = code_points(data, bounds)
        rows = len(bounds) - 1
        kind, lower = character_tables()
        kind, lower = kind[points], lower[points]
        whole = np.concatenate([np.flatnonzero(~_plain()[points]), *(_places(lower, t) for t in self.added)])
        odd = np.unique(np.searchsorted(limits, whole, "right") - 1)
        for r in odd:
            kind[limits[r] : limits[r + 1]] = SPACE
        starts, ends = word_bounds(kind, lower, limits)
        keys, first, word = np.unique(stretch_hash(prefix_hash(lower), starts, ends), return_index=True, return_inverse=True)
        at, known = self._known(keys)
        if not known.all():
            new = np.flatnonzero(~known)
            text = lower.astype("<u4").tobytes().decode("utf-32-le")
            self._learn(keys[new], [text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at, known = self._known(keys)
            if not known.all():  # the older words were forgotten
                return self.encode(data, bounds)
        place, size = self.place[at][word], self.size[at][word]
        total = np.cumsum(size)
        ids = self.ids[np.repeat(place - total + size, size) + np.arange(total[-1] if len(total) else 0)]
        row_bounds = np.concatenate([[0], total])[np.searchsorted(starts, limits)]
        if not len(odd):
            return ids, row_bounds
        parts = [ids[a:b] for a, b in zip(row_bounds[:-1], row_bounds[1:])]
        for r in odd:
            text = data[bounds[r] : bounds[r + 1]].tobytes().decode("utf-8", "replace")
            parts[r] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


@cache
def word_tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each worker process, with the words it has met."""
    return WordTokenizer(definition)
