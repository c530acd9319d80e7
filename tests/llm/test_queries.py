"""The corpus queries' columns against plain versions. Texts, keys and lists
are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from llm.helpers import corpus, prose
from pyspark.sql import functions as F

from shopsentry.llm import fingerprints, queries, secret_scan, url_filters

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root, draw = str(tmp_path_factory.mktemp("tables")), random.Random(1)
    key = lambda n, letters="abcdef0123456789": "".join(draw.choices(letters, k=n))
    shared, tail = prose(71, 150), prose(72, 90)
    texts = [f"é {prose(i, 20)} token: '{key(11 + i % 3)}' AKIA{key(13 + i % 4, 'ABC123')} {key(14 + i % 5)} end" for i in range(12)]
    texts += [prose(80 + i, 60) + shared + prose(90 + i, 5) + tail for i in range(4)] + ["ab" * 500, "Password = secret=abcdefghijklmnop " * 3]
    texts += [prose(99, 9_000)] * 2
    docs = corpus(spark).select("doc_id", "text").union(spark.createDataFrame([(50 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string"))
    docs.write.parquet(f"{root}/documents.parquet")
    return root


@pytest.fixture(scope="module")
def texts(spark, tables):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def test_secrets(spark, tables, texts):
    found = {r.doc_id: r for r in queries.document_secrets(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for id, text in texts.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        kinds = Counter(s[2] for s in spans)
        row = found[id]
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == listed


def test_short_random_keys_are_found(spark):
    draw, rows = random.Random(2), []
    for letters in (secret_scan.ENCODINGS[1][1], secret_scan.ENCODINGS[3][1], secret_scan.ENCODINGS[4][1]):
        rows += [("".join(draw.choices(letters, k=20 + i % 13)),) for i in range(200)]
    ordinary = [("-".join(prose(i, 5).split()) + "-and-more-words",) for i in range(200)]
    found = secret_scan.secret_spans(spark.createDataFrame(rows + ordinary, "text string").select("text", (F.col("text").contains("words")).alias("ordinary")))
    shares = {r.ordinary: r.share for r in found.groupBy("ordinary").agg(F.avg((F.size("secrets") > 0).cast("int")).alias("share")).collect()}
    assert shares[False] > 0.9 and shares[True] < 0.1


def test_repeated_passages(spark, tables, texts):
    length, at = 400, defaultdict(int)
    data = {id: text.encode() for id, text in texts.items()}
    for text in data.values():
        for i in range(len(text) - length + 1):
            at[text[i : i + length]] += 1
    found = {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeats(spark, tables).collect()}
    for id, text in data.items():
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if at[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert found[id] == (len(text), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest(), kept.decode(errors="replace"))
    assert sum(r[1] > 0 for r in found.values()) > 6


def test_equal_texts_share_a_shard(spark, tmp_path):
    texts = [prose(i, 40 + i % 60) for i in range(1500)] + [prose(-1, 900)] * 3 + [prose(-2, 50)] * 40 + ["hot"] * 9000
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.sharded_documents(spark, str(tmp_path)).collect()
    sizes, slots, shards, copies = Counter(), defaultdict(list), defaultdict(set), Counter()
    for r in rows:
        assert r.size == len(texts[r.doc_id].encode()) + 8
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        shards[texts[r.doc_id]].add(r.shard)
        copies[texts[r.doc_id]] += r.size
    mean = sum(sizes.values()) / 24
    assert len(rows) == len(texts) and len(sizes) == 24 and max(abs(n / mean - 1) for n in sizes.values()) < 0.05
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert {t for t, own in shards.items() if len(own) > 1} == {t for t, n in copies.items() if n > mean} == {"hot"}


def test_short_texts_are_alike_only_if_equal():
    draw = random.Random(4)
    for n in (1, 2, 5, 7, 14):
        made = [" ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n)) for _ in range(200)]
        codes, full = fingerprints._codes(made)
        assert fingerprints.likeness(codes[:-1], codes[1:], full[:-1], full[1:]).mean() < 0.02
        assert fingerprints.likeness(codes, codes, full, full).min() == 1


@pytest.mark.parametrize("small_lists", [url_filters.SMALL_LISTS, 0])
def test_lists_hold_as_of_each_fetch(spark, monkeypatch, small_lists):
    monkeypatch.setattr(url_filters, "SMALL_LISTS", small_lists)
    draw, start = random.Random(5), datetime(2025, 1, 1)
    when = lambda: start + timedelta(days=draw.randint(0, 200))
    entries = ["a.example", "b.a.example", "a.example/x", "a.example/x/y", "c.example"]
    changes = [(draw.choice(["spam", "adult"]), draw.choice(entries), when(), draw.random() < 0.6) for _ in range(60)]
    urls = ["http://a.example/x/y?q", "https://B.a.example/", "http://www.a.example", "http://c.example/x", "http://d.example", "http://a.example/xy"]
    covers = [[0, 2, 3], [0, 1], [0], [4], [], [0]]
    captures = [(i, draw.randrange(6), when()) for i in range(200)]

    def active(name, entry, at):
        last = max((t for n, e, t, _ in changes if (n, e) == (name, entry) and t <= at), default=None)
        return any(added for n, e, t, added in changes if (n, e, t) == (name, entry, last))

    frame = spark.createDataFrame([(i, urls[u], t) for i, u, t in captures], "i int, url string, fetched_at timestamp")
    found = url_filters.filter_captures(frame, spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, added boolean"))
    want = {i: sorted(n for n in ("spam", "adult") if any(active(n, entries[e], t) for e in covers[u])) for i, u, t in captures}
    assert {r.i: r.lists for r in found.collect()} == want and any(want.values())
