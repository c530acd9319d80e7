"""Licence notices in texts, by a positional index of rare words.

Every known notice is a template of words with a key phrase that must stand in
the text word for word. The words of all templates are weighed by how few
documents have them. For each text and template, the two rarest template words
that the text has are looked up. Where both stand as far apart as in the
template, the notice may begin, and the key phrase decides. So long texts are
searched at a few words only, and a notice still counts when words outside its
key phrase were changed.

Everything is a column expression; texts never leave the row they are in.
"""

from __future__ import annotations

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A template: what it shows, its words, and the phrase in it that must
    be present (all of it by default)."""

    label: str
    text: str
    phrase: str = ""


#: Names of licences as texts mention them.
MENTIONS = (
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
)

#: The wording by which each licence asks to be announced, or its first words.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license", "except in compliance with the license"),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "terms of the gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("epl", "under the terms of the eclipse public license", "eclipse public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Notice("cc0", "creative commons cc0", "cc0"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by", "licensed under cc by 3 0", "cc by 3"),
    Notice("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike"),
)

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: Column) -> Column:
    """Words of a text, with A to Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), *_LOWER)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def word_weights(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """Inverse document frequency of every template word over all rows of
    ``words`` (a column ``words``). The driver gets one count for each.
    """
    vocabulary = sorted({w for n in notices for w in n.text.split()})
    listed = F.array(*map(F.lit, vocabulary))
    counts = words.select(F.explode(F.concat(F.array_intersect("words", listed), F.array(F.lit("")))).alias("word")).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    rows = found.get("", 0)  # the empty word stands for the document itself
    return {w: log((rows + 1) / (found.get(w, 0) + 1)) for w in vocabulary}


def _notice(notice: Notice, weights: dict[str, float]) -> Column:
    """A template with its words in order and, apart, from rare to common."""
    words = notice.text.split()
    phrase = (notice.phrase or notice.text).split()
    starts = [i for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    listed = lambda values: F.array(*map(F.lit, values))
    return F.struct(
        F.lit(notice.label).alias("label"),
        listed(words).alias("words"),
        listed(sorted(set(words), key=lambda w: (-weights[w], w))).alias("rare"),
        listed(phrase).alias("phrase"),
        F.lit(starts[0]).alias("phrase_at"),
    )


def _places(words: Column, word: Column) -> Column:
    """Every place of a word, from 0."""
    return F.filter(F.transform(words, lambda w, i: F.when(w == word, i)), lambda i: i.isNotNull())


def _beginnings(words: Column, template: Column, word: Column) -> Column:
    """Where the template would begin, by each place of one of its words."""
    postings = _places(template["words"], word)
    return F.flatten(F.transform(_places(words, word), lambda p: F.transform(postings, lambda q: p - q)))


def _found(words: Column, present: Column, notices: tuple[Notice, ...], weights: dict[str, float]) -> Column:
    """``(label, start, share)`` of every notice: the place of its key phrase,
    and the share of the template's words that stand where they should.
    """

    def search(template: Column) -> Column:
        looked_up = F.slice(F.array_intersect(template["rare"], present), 1, 2)
        first, last = F.get(looked_up, F.lit(0)), F.element_at(looked_up, -1)
        at = F.array_intersect(_beginnings(words, template, first), _beginnings(words, template, last))
        kept = F.filter(
            at,
            lambda b: (b + template["phrase_at"] >= 0)
            & (F.slice(words, F.greatest(b + template["phrase_at"], F.lit(0)) + 1, F.size(template["phrase"])) == template["phrase"]),
        )
        right = lambda b: F.size(F.filter(F.transform(template["words"], lambda w, i: (b + i >= 0) & F.get(words, b + i).eqNullSafe(w)), lambda same: same))
        return F.transform(
            kept,
            lambda b: F.struct(
                template["label"].alias("label"), (b + template["phrase_at"]).cast("long").alias("start"), (right(b) / F.size(template["words"])).alias("share")
            ),
        )

    templates = F.array(*(_notice(n, weights) for n in notices))
    possible = F.filter(templates, lambda t: F.size(F.array_except(t["phrase"], present)) == 0)
    return F.array_sort(F.flatten(F.transform(possible, search)))


def license_notices(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES, mentions: tuple[Notice, ...] = MENTIONS) -> DataFrame:
    """``docs`` with ``n_words``, ``mentions`` and ``notices`` in place of the
    text: arrays of ``(label, start, share)`` with the word at which the key
    phrase starts. Columns of these names are replaced. NULL and empty texts
    have no words; texts and rows of any number or length are searched whole.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "n_words", "mentions", "notices")]
    row = F.struct(*rest).alias("row") if rest else F.lit(None).cast("boolean").alias("row")
    split = docs.select(row, words_of(F.col(f"`{text}`")).alias("words"))
    weights = word_weights(split.select("words"), notices + mentions)
    listed = F.array(*map(F.lit, sorted(weights)))
    present = split.select("row", "words", F.array_intersect("words", listed).alias("present"))
    search = lambda kinds: _found(F.col("words"), F.col("present"), kinds, weights)
    found = present.select("row", F.size("words").cast("long").alias("n_words"), search(mentions).alias("mentions"), search(notices).alias("notices"))
    return found.select("row.*", "n_words", "mentions", "notices") if rest else found.drop("row")
