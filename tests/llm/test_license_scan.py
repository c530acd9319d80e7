"""Licence notices in made-up texts."""

import re

from llm.helpers import corpus, prose
from pyspark.sql import functions as F

from shopsentry.llm import license_scan
from shopsentry.llm.queries import document_licenses

WORD = re.compile(license_scan.WORD)
MENTIONS = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted."


def mentions(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), sorted((i, name) for name, phrase in MENTIONS.items() for i in range(len(words)) if words[i : i + len(phrase)] == phrase)


def texts(spark):
    made = [
        "The MIT License. " * 3 + prose(1, 50) + " Apache-License/General public LICENSE",
        "license mit licence general public é license MIT license",
        prose(2, 3000) + " " + BSD + " " + prose(3, 3000) + " Licensed under CC BY-NC 4.0.",
        BSD.replace("source and", "source or"),
        "mit", "MIT\nLicense", "général public license", "mit license" + " mit license" * 2000,
    ]
    return corpus(spark).select("doc_id", "text").union(spark.createDataFrame([(100 + i, t) for i, t in enumerate(made)] + [(None, None)], "doc_id bigint, text string"))


def test_mentions_equal_a_plain_search(spark, tmp_path):
    docs = texts(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    given = {r.doc_id: r.text for r in docs.collect()}
    found = {r.doc_id: r for r in document_licenses(spark, str(tmp_path)).collect()}
    assert found.keys() == given.keys()
    for id, text in given.items():
        n, places = mentions(text)
        starts = [i for i, _ in places] or [None]
        row = found[id]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (n, len(places), starts[0], starts[-1])
        assert row.base_labels == ",".join(sorted({name for _, name in places}))
        assert set(row.base_labels.split(",")) <= {*row.labels.split(","), ""} and 0 <= row.score <= 1
    assert found[102].labels == "bsd,cc-by-nc" and found[103].labels == ""


def test_every_notice_is_found_and_words_outside_its_phrase_may_differ(spark):
    known = license_scan.NOTICES
    docs = spark.createDataFrame([(i, f"{prose(i, 30)} {n.text.title()}. {prose(99, 9)}") for i, n in enumerate(known)], "doc_id int, text string")
    for r in license_scan.license_notices(docs).collect():
        assert any(n.label == known[r.doc_id].label and n.share == 1 for n in r.notices)
    changed = docs.limit(1).select("doc_id", F.lit("Permission is hereby granted, free of charge, to any human obtaining this software").alias("text"), F.lit(1).alias("words"))
    row = license_scan.license_notices(changed).first()
    assert row.notices[0].label == "mit" and row.notices[0].share < 1 and row.words == 1
    assert license_scan.license_notices(docs.limit(0)).count() == 0
