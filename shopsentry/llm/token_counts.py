"""Token counts of whole texts under a unigram tokenizer.

A word is split into the vocabulary pieces with the highest total score. The
best score of a prefix doesn't depend on what follows, so the distinct words
of a block go into a trie and each prefix is scored once for all words that
share it. A word's count is stored where it ends in the trie, and workers
remember it for later texts. Only counts leave a task; nothing is shuffled.
"""

from __future__ import annotations

import math
import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopsentry.llm.blocks import SPACE, character_tables, code_points, prefix_hash, stretch_hash, text_blocks, words
from shopsentry.llm.text_columns import add_text_columns

WORD_START = "▁"
KNOWN_WORDS = 4_000_000


def ranked_scores(folder: str | None = None) -> dict[str, float]:
    """Pieces of the 32k piece vocabulary in ``folder`` (by default
    ``TOKENIZER_DIR``). The file ranks its pieces by frequency but has no
    probabilities, so Zipf's law gives them: the logarithm of 1 / rank, scaled.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    scale = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {p: -math.log(r) - scale for r, p in enumerate(pieces, 1)}


class UnigramCounter:
    """Counts the pieces of words. A character outside the vocabulary costs
    more than any piece and counts as many tokens as it has UTF-8 bytes.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        text = "".join(scores)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        size = np.fromiter(map(len, scores), np.int64, len(scores))
        end = np.cumsum(size)
        keys = stretch_hash(prefix_hash(points), end - size, end)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.fromiter(scores.values(), float)[order]
        self.longest = int(size.max(initial=1))
        self.unknown = float(self.scores.min(initial=0)) - 10
        self.words, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def trie_counts(self, points: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Tokens of the words ``points[first[i]:first[i + 1]]``."""
        size = np.diff(first)
        place = np.arange(len(points))
        begin = np.repeat(first[:-1], size)
        prefix = prefix_hash(points)
        # Each distinct prefix is a node; its first occurrence stands for it.
        _, at, node = np.unique(stretch_hash(prefix, begin, place + 1), return_index=True, return_inverse=True)
        depth = at - begin[at] + 1
        order = np.argsort(depth, kind="stable")
        levels = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
        best, tokens = np.zeros(len(at)), np.zeros(len(at), np.int64)
        width = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        for d in range(1, len(levels)):
            nodes = order[levels[d - 1] : levels[d]]
            last = at[nodes]
            before = node[last - 1] if d > 1 else None
            score = self.unknown + (best[before] if d > 1 else 0)
            count = width[last] + (tokens[before] if d > 1 else 0)
            score, count = np.broadcast_to(score, len(nodes)).copy(), np.array(count)
            for k in range(1, min(d, self.longest) + 1):
                piece = stretch_hash(prefix, last + 1 - k, last + 1)
                found = np.minimum(np.searchsorted(self.keys, piece), len(self.keys) - 1)
                known = self.keys[found] == piece
                parent = node[last - k] if d > k else None
                total = self.scores[found] + (best[parent] if d > k else 0)
                better = known & (total > score)
                score[better] = total[better]
                count[better] = (1 + tokens[parent[better]]) if d > k else 1
            best[nodes], tokens[nodes] = score, count
        return tokens[node[first[1:] - 1]]

    def count(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and tokens of every row of a block."""
        points, bounds = code_points(data, bounds)
        starts, ends, first = words(character_tables()[0][points] == SPACE, bounds)
        keys, example, word = np.unique(stretch_hash(prefix_hash(points), starts, ends), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(keys, self.words, assume_unique=True))
        if len(new):
            if len(self.words) > KNOWN_WORDS:
                self.words, self.counts = self.words[:0], self.counts[:0]
                new = np.arange(len(keys))
            start, size = starts[example[new]], (ends - starts)[example[new]] + 1
            begin = np.concatenate([[0], np.cumsum(size)])
            letters = points[np.repeat(start - 1 - begin[:-1], size) + np.arange(begin[-1])]
            letters[begin[:-1]] = ord(WORD_START)
            at = np.searchsorted(self.words, keys[new])
            self.counts = np.insert(self.counts, at, self.trie_counts(letters, begin))
            self.words = np.insert(self.words, at, keys[new])
        tokens = np.concatenate([[0], np.cumsum(self.counts[np.searchsorted(self.words, keys)][word])]).astype(np.int64)
        return np.diff(first), np.diff(tokens[first])


@cache
def _counter(scores: tuple[tuple[str, float], ...]) -> UnigramCounter:
    return UnigramCounter(dict(scores))


def count_tokens(docs: DataFrame, scores: dict[str, float], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` in place of the text. Words
    lie between white space; NULL and empty texts have none.
    """
    pieces = tuple(scores.items())

    def counts(texts: pa.Array) -> list[pa.Array]:
        counter = _counter(pieces)
        found = [counter.count(data, bounds) for _, _, data, bounds in text_blocks(texts)]
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)])) for k in (0, 1)]

    return add_text_columns(docs, text, {"n_words": "bigint", "n_tokens": "bigint"}, counts)
