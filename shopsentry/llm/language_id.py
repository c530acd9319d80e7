"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of character n-grams,
fitted on a bounded sample of labelled texts. The n-grams of all languages lie
in one sorted array of hashes per order, with a column of log-probabilities
for each language, so one binary search scores a character for all of them. A
text gets the language with the lowest cross-entropy per character, and is
rejected if even that is higher than texts of that length and language show.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.blocks import LETTER, character_tables, code_points, text_blocks
from shopsentry.llm.text_columns import add_text_columns

ORDER = 4
SAMPLE_BYTES = 3_000_000
UNKNOWN = "und"
#: Share of a normal distribution within one standard deviation.
ONE_SIGMA = 0.683
#: Share of the labelled texts of a language that count as ordinary.
ORDINARY = 0.98
#: Texts are rejected from so many times the excess of ordinary ones on. Mixed
#: texts in known languages reach three times that.
MARGIN = 4
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _grams(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the n-grams (n from 1) that end at each symbol, the symbols,
    and the row bounds. Letters count in lower case; whatever lies between
    words is one space. A row starts after spaces.
    """
    points, bounds = code_points(data, bounds)
    kind, lower = character_tables()
    letter = kind[points] == LETTER
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    rows = bounds[:-1][np.diff(bounds) > 0]
    keep[rows] = letter[rows]  # what ended the row before doesn't count
    symbols = np.where(letter, lower[points], 32)[keep].astype(np.uint64)
    first = np.concatenate([[0], np.cumsum(keep)])[bounds]
    starts = first[:-1][np.diff(first) > 0]
    grams, back, scale = [symbols], symbols, np.uint64(1)
    for _ in range(ORDER - 1):
        back = np.concatenate([back[:1], back[:-1]])
        back[starts] = 32
        scale = np.uint64(int(scale) * int(_BASE) & 0xFFFFFFFFFFFFFFFF)
        grams.append(grams[-1] + back * scale)
    return grams, symbols, first


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted


@dataclass
class LanguageModel:
    """Sorted n-gram hashes by order with log-probabilities by language, the
    same for the weight that a history leaves to shorter n-grams, and for each
    language the usual cross-entropy, its spread and the rejection limit.
    """

    languages: list[str]
    keys: list[np.ndarray]
    logp: list[np.ndarray]
    histories: list[np.ndarray]
    rest: list[np.ndarray]
    unseen: float
    usual: np.ndarray
    spread: np.ndarray
    subject: np.ndarray
    limit: np.ndarray

    def cross_entropy(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(rows x languages, symbols of each row)``."""
        grams, symbols, first = _grams(data, bounds)
        size = np.diff(first)
        total = np.zeros((len(size), len(self.languages)))
        full = np.flatnonzero(size)
        if not len(full):
            return total, size
        at, hit = _find(self.keys[-1], grams[-1])
        missed = np.flatnonzero(~hit)
        for k in range(len(self.languages)):
            total[full, k] = -np.add.reduceat(np.where(hit, self.logp[-1][k][at], 0), first[:-1][full], dtype=float)
        row = np.searchsorted(first, missed, "right") - 1
        for n in range(ORDER - 1, -1, -1):
            if n < ORDER - 1:
                at, hit = _find(self.keys[n], grams[n][missed])
                for k in range(len(self.languages)):
                    total[:, k] -= np.bincount(row[hit], self.logp[n][k][at[hit]], len(size))
                missed, row = missed[~hit], row[~hit]
            at, known = _find(self.histories[n], grams[n][missed] - symbols[missed])
            for k in range(len(self.languages)):
                total[:, k] -= np.bincount(row[known], self.rest[n][k][at[known]], len(size))
        total -= np.bincount(row, minlength=len(size))[:, None] * self.unseen
        return total / np.maximum(size, 1)[:, None], size

    def deviation(self, language: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How far texts of these sizes stray from the usual cross-entropy: by
        chance, less the longer they are, and by subject, at any length.
        """
        return np.sqrt(self.subject[language] ** 2 + self.spread[language] ** 2 / np.maximum(size, 1))

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index (-1: no letter), score, and whether it is rejected."""
        entropy, size = self.cross_entropy(data, bounds)
        best = entropy.argmin(1)
        least = entropy[np.arange(len(best)), best]
        weight = np.exp((least[:, None] - entropy) * np.minimum(size, 50)[:, None]).sum(1)
        excess = (least - self.usual[best]) / self.deviation(best, size)
        empty = size == 0
        return np.where(empty, -1, best), np.where(empty, 0.0, 1 / weight), empty | (excess > self.limit[best])


def _join(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode("utf-8", "replace") for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate([[0], np.cumsum([len(r) for r in raw])]).astype(np.int64)


def _fifths(texts: list[str]) -> list[str]:
    steps = [max(1, -(-len(t) // 5)) for t in texts]
    return [t[i : i + step] for t, step in zip(texts, steps) for i in range(0, max(1, len(t)), step)]


def fit(samples: dict[str, list[str]]) -> LanguageModel:
    """A model of the languages of ``samples``. Every fifth text only sets the
    rejection limits; fewer than five texts are cut up for that.
    """
    languages = sorted(samples)
    samples = {name: texts if len(texts) >= 5 else _fifths(texts) for name, texts in samples.items()}
    by_language = []
    for name in languages:
        texts = samples[name]
        grams, symbols, _ = _grams(*_join([t for i, t in enumerate(texts) if i % 5 or len(texts) < 5]))
        tables = []
        shorter = [np.zeros(len(symbols), np.uint64), *grams[:-1]]
        for n in range(ORDER):
            keys, index, counts = np.unique(grams[n], return_index=True, return_counts=True)
            tables.append([keys, counts, keys - symbols[index], shorter[n][index]])
        for n in range(ORDER - 1):  # shorter n-grams count what they follow, not how often they occur
            suffix, counts = np.unique(tables[n + 1][3], return_counts=True)
            tables[n][1] = counts[np.searchsorted(suffix, tables[n][0])]
        by_language.append(tables)

    unseen = 1 / (1 + len(np.unique(np.concatenate([t[0][0] for t in by_language]))))
    model = LanguageModel(languages, [], [], [], [], float(np.log(unseen)), np.zeros(len(languages)), np.ones(len(languages)), np.ones(len(languages)), np.full(len(languages), np.inf))
    for n in range(ORDER):
        keys, index = np.unique(np.concatenate([t[n][0] for t in by_language]), return_index=True)
        history = np.concatenate([t[n][2] for t in by_language])[index]
        suffix = np.concatenate([t[n][3] for t in by_language])[index]
        histories = np.unique(history)
        logp, rest = [], []
        for k, tables in enumerate(by_language):
            own, counts, before, _ = tables[n]
            ones, twos = (counts == 1).sum(), (counts == 2).sum()
            discount = ones / (ones + 2 * twos) if ones and twos else 0.5
            at = np.searchsorted(histories, before)
            total = np.bincount(at, counts, len(histories))
            left = np.where(total > 0, discount * np.bincount(at, minlength=len(histories)) / np.maximum(total, 1), 1.0)
            where, found = _find(own, keys)
            count = np.where(found, np.maximum(counts[where] - discount, 0), 0)
            at = np.searchsorted(histories, history)
            lower = unseen if n == 0 else np.exp(model.logp[n - 1][k][np.searchsorted(model.keys[n - 1], suffix)])
            logp.append(np.log(count / np.maximum(total[at], 1) + left[at] * lower))
            rest.append(np.log(left))
        for table, new in ((model.keys, keys), (model.logp, logp), (model.histories, histories), (model.rest, rest)):
            table.append(new)

    # Medians and quantiles: single junk or mislabelled texts don't move them.
    for k, name in enumerate(languages):
        entropy, size = model.cross_entropy(*_join(samples[name][::5]))
        entropy, size = entropy[size > 0, k], size[size > 0]
        if len(size):
            long = entropy[size >= np.median(size)]
            model.usual[k] = np.median(long)
            model.spread[k] = max(1.0, np.quantile(np.abs(entropy - model.usual[k]) * np.sqrt(size), ONE_SIGMA))
            model.subject[k] = max(0.05, np.quantile(np.abs(long - model.usual[k]), ONE_SIGMA))
            excess = (entropy - model.usual[k]) / model.deviation(np.full(len(size), k), size)
            model.limit[k] = MARGIN * max(3.0, np.quantile(excess, ORDINARY, method="lower"))
    return model


def fit_on(docs: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """A model of the labelled rows of ``docs``.

    About ``sample_bytes`` of text a language are drawn by hash, copies only
    once. A text of over a tenth of that takes part with its beginning, and
    every language gets at least one text.
    """
    most = sample_bytes // 10
    part = F.when(F.octet_length(text) <= most, F.col(text)).otherwise(F.substring(text, 1, most // 4))
    rows = docs.select(part.alias("text"), F.col(lang).alias("lang")).dropna()
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    texts = rows.select("lang", F.xxhash64("text").alias("hash"), draw.alias("draw"), F.octet_length("text").alias("size")).distinct()
    share = F.lit(0)
    for name, size, first in texts.groupBy("lang").agg(F.sum("size"), F.min("draw")).collect():
        share = F.when(F.col("lang") == name, max(first + 1, int(min(1.0, sample_bytes / max(size, 1)) * (1 << 30)))).otherwise(share)
    samples: dict[str, list[str]] = {}
    for name, value in rows.where(draw < share).distinct().orderBy(F.xxhash64("text")).toArrow().select(["lang", "text"]).to_pandas().itertuples(index=False):
        samples.setdefault(name, []).append(value)
    return fit(samples) if samples else None


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", keep_text: bool = True
) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1, how clearly the language
    beats the others) and ``rejected``; columns of these names are replaced.

    NULL texts and texts without a letter are ``und`` with score 0 and are
    rejected; so is every text if there is no model.
    """
    names = np.array([*(model.languages if model else []), UNKNOWN], object)

    def judged(texts: pa.Array) -> list[pa.Array]:
        n = len(texts)
        best, score, rejected = np.full(n, -1), np.zeros(n), np.ones(n, bool)
        for row, end, data, bounds in text_blocks(texts) if model else ():
            best[row:end], score[row:end], rejected[row:end] = model.predict(data, bounds)
        return [pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)]

    return add_text_columns(docs, text, {"lang_pred": "string", "score": "double", "rejected": "boolean"}, judged, keep_text)
