"""Small made-up corpora with odd rows: NULLs, empty and long texts, copies."""

import random

SYLLABLES = "ba ke mi lo tu ra se no vi da pe go".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def corpus(spark):
    base = prose(1, 300)
    texts = [base, base, base.replace("ba", "BA", 1), prose(2, 120), None, "", " \t\n", "one", "été déjà vu", prose(3, 4000)]
    texts += [prose(10 + i, 80) + " " + prose(4, 90) + " " + prose(50 + i, 60) for i in range(6)]
    rows = [(i, t, "src", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, n_chars int").repartition(3)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}
