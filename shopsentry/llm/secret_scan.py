"""Secrets in texts: known patterns, and tokens that look random.

Three patterns find assigned passwords, access keys and hexadecimal keys. A
battery of randomness tests adds other tokens. The characters of a token infer
its encoding; then a chi-squared test compares their counts with a uniform
alphabet, runs tests look at changes between the lower and upper half of the
alphabet and between digits and other characters, and the serial correlation at
neighbouring characters. The null hypothesis is ordinary text, whose
chi-squared statistic grows with length and in which digits stand together. So
a short token needs to look more uniform than a long one, or to change more
often; both pieces of evidence are combined. Over all tokens of
the table the Benjamini-Hochberg procedure keeps the expected share of
ordinary text among the reported tokens below ``FALSE_SHARE``.

Everything is a column expression; texts never leave the row they are in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.text_columns import whole_row
from shopsentry.session import stored

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
FALSE_SHARE = 0.05
#: Probability that two characters of ordinary text are equal.
TEXT_REPEAT = 0.065
#: Changes between digits and other characters for each character of ordinary text.
TEXT_CHANGES = 0.05
_BINS_PER_DECADE = 20

#: Encodings by the characters that a token may have, tightest first.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
)


def _matches(text: Column, pattern: str) -> Column:
    """``(start, end, found)`` of every match, leftmost and without overlap;
    places are code points. Between two matches lies one piece of the split
    text, so adding up lengths gives the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.transform(F.split(text, pattern, -1), F.length)
    zero = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def add(state: Column, item: Column) -> Column:
        start = state["end"] + item["piece"]
        end = start + F.length(item["found"])
        span = F.struct(start.alias("start"), end.alias("end"), item["found"].alias("found"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    items = F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda f, p: F.struct(f.alias("found"), p.alias("piece")))
    spans = F.aggregate(items, zero, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast("array<struct<start:int,end:int,found:string>>"))


def _normal(z: Column) -> Column:
    """Share of the normal distribution below ``z``."""
    return 1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))


def _ordinary(token: Column) -> Column:
    """Probability that ordinary text of this length looks as random as ``token``."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(token.rlike(pattern), letters).otherwise(alphabet)
    changes = F.regexp_count(token, F.lit("(?<=[0-9])[^0-9]|(?<=[^0-9])[0-9]"))
    described = F.struct(F.split(token, "").alias("chars"), F.length(token).cast("double").alias("n"), alphabet.alias("abc"), changes.alias("changes"))

    def tests(t: Column) -> Column:
        size = F.length(t["abc"]).cast("double")
        values = F.transform(t["chars"], lambda c: F.instr(t["abc"], c).cast("double"))
        return F.struct(
            t["n"].alias("n"),
            size.alias("size"),
            F.aggregate(
                F.array_distinct(t["chars"]),
                F.lit(0.0),
                lambda total, c: total + F.pow(F.size(F.filter(t["chars"], lambda x: x == c)), F.lit(2.0)),
            ).alias("squares"),
            F.transform(values, lambda v: v - (size + 1) / 2).alias("values"),
            t["changes"].alias("changes"),
        )

    def judge(t: Column) -> Column:
        n, size, values = t["n"], t["size"], t["values"]
        following = F.slice(values, F.lit(2), F.size(values))
        pairs = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0)))
        upper = F.size(F.filter(values, lambda v: v > 0)).cast("double")
        mixed = 2 * upper * (n - upper)
        runs = (changes + 1 - mixed / n - 1) / F.sqrt(F.greatest(mixed * (mixed - n) / (n * n * (n - 1)), F.lit(0.25)))
        product = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + p["a"] * p["b"])
        spread = F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v)
        serial = product / F.greatest(spread, F.lit(1.0)) * F.sqrt(n)
        uniform = size * t["squares"] / n - n
        excess = n * (F.greatest(F.lit(TEXT_REPEAT), 2 / size) * size - 1)
        z = (uniform - (size - 1) - excess) / F.sqrt(2 * (size - 1) + 4 * excess)
        expected, found = TEXT_CHANGES * n, F.greatest(t["changes"].cast("double"), F.lit(1e-9))
        # Chernoff's bound on as many changes in ordinary text, then Fisher's
        # method for two tests.
        changing = F.when(found > expected, F.exp(found - expected - found * F.log(found / expected))).otherwise(1.0)
        both = F.greatest(_normal(z) * changing, F.lit(1e-300))
        ordinary = F.least(F.lit(1.0), 2 * F.least(_normal(z), both * (1 - F.log(both))))
        return F.when((F.abs(runs) < 3.3) & (F.abs(serial) < 3.3), ordinary).otherwise(1.0)

    return F.get(F.transform(F.transform(F.array(described), tests), judge), F.lit(0))


def findings(text: Column) -> Column:
    """``(start, kind, end, ordinary)`` of base spans and of every token that
    may be random, in order; ``kind`` is an index of :data:`KINDS`, and
    ``ordinary`` is 0 for base spans.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def spans(kind: int, pattern: str, keep=None, ordinary=lambda s: F.lit(0.0)) -> Column:
        found = _matches(text, pattern)
        found = F.filter(found, keep) if keep else found
        return F.transform(
            found,
            lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), ordinary(s).alias("ordinary")),
        )

    long_value = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12
    return F.array_sort(
        F.concat(
            spans(0, ASSIGN, long_value),
            spans(1, ACCESS),
            spans(2, HEX),
            spans(3, TOKEN, ordinary=lambda s: _ordinary(s["found"])),
        )
    )


def random_limit(found: DataFrame, column: str = "findings") -> float:
    """Largest ``ordinary`` at which a token is still reported, by the
    Benjamini-Hochberg procedure on probabilities rounded up to a twentieth of
    a decade; -1 if none is. A token between the last reported one and the
    limit would have been reported too. The driver gets one count for each step.
    """
    tokens = found.select(F.explode(column).alias("s")).where("s.kind = 3")
    step = F.least(F.floor(-F.log10(F.greatest("s.ordinary", F.lit(1e-300))) * _BINS_PER_DECADE), F.lit(300 * _BINS_PER_DECADE))
    counts = sorted(((r["bin"], r["count"]) for r in tokens.groupBy(step.alias("bin")).count().collect()), reverse=True)
    total, so_far, limit = sum(n for _, n in counts), 0, -1.0
    for step, n in counts:
        so_far += n
        if 10 ** (-step / _BINS_PER_DECADE) <= FALSE_SHARE * so_far / total:
            limit = FALSE_SHARE * so_far / total
    return limit


def secret_spans(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the array ``secrets`` of ``(start, kind, end, ordinary)``
    in place of the text. NULL and empty texts have none.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, spans)]
    found = stored(docs.select(*rest, findings(F.col(f"`{text}`")).alias(spans)), "secrets")
    limit = random_limit(found, spans)
    return found.withColumn(spans, F.filter(spans, lambda s: s["ordinary"] <= limit if limit >= 0 else s["kind"] < 3))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping
    secrets get one mask. Texts without a secret, and NULL, stay as they are.
    """
    searched = stored(docs.select(whole_row(docs), findings(F.col(f"`{text}`")).alias("findings")), "secrets")
    limit = random_limit(searched)
    value = F.col("row").getField(text)
    keep = lambda s: s["ordinary"] <= limit if limit >= 0 else s["kind"] < 3
    zero = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substr(value, state["end"] + 1, s["start"] - state["end"])
        out = F.when(s["start"] >= state["end"], F.concat(state["out"], gap, F.lit(mask))).otherwise(state["out"])
        return F.struct(F.greatest(state["end"], s["end"]).alias("end"), out.alias("out"))

    finish = lambda state: F.concat(state["out"], F.substr(value, state["end"] + 1))
    secrets = F.filter("findings", keep)
    clean = F.when(F.size(secrets) == 0, value).otherwise(F.aggregate(secrets, zero, add, finish))
    others = [F.col("row").getField(c).alias(c) if c != text else clean.alias(text) for c in docs.columns]
    return searched.select(*others)


def joined(spans: Column) -> Column:
    """``kind:start:end`` of the spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
