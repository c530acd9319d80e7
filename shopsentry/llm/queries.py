"""Corpus queries over a folder of tables: ``query(spark, tables_dir)``.

``documents.parquet`` holds ``doc_id, text, lang, source, n_chars``, and
``benchmark.parquet`` the items ``item_id, text`` of evaluation sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.llm import decontamination, fingerprints, language_id, license_scan, packing, repeats, secret_scan, sharding, simhash, token_counts


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = _table(spark, tables_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, shingle=3, max_bits=2)
    bits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", bits.alias("fingerprint"), "component_id")


def _held_out(id: str) -> Column:
    return F.pmod(F.crc32(F.col(id).cast("string")), F.lit(4)) == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of
    the fit so that the accuracy can be measured.
    """
    docs = _table(spark, tables_dir, "documents")
    marked = docs.select("doc_id", "text", F.coalesce(_held_out("doc_id"), F.lit(False)).alias("held_out"), "lang")
    model = language_id.fit_on(marked.where(~F.col("held_out")))
    found = language_id.identify_languages(marked.drop("lang"), model, keep_text=False)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their place and edits."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document, counted by kind and listed by place."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = secret_scan.secret_spans(docs)
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.joined(base).cast("binary"), 256).alias("base_sha256"),
        secret_scan.joined(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), packing.tokenizer_file())


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in 24 shards of nearly equal size."""
    placed = sharding.shard_by_size(_table(spark, tables_dir, "documents"), 24)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more
    that also occur elsewhere. Where a passage ends inside a character,
    ``text`` has a replacement character.
    """
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents"), length=400, keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select(
        "doc_id",
        "n_bytes",
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with likenesses."""
    return fingerprints.compare_with_next(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.ranked_scores())


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document mentions or announces."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = license_scan.license_notices(docs)
    starts = F.transform("mentions", lambda m: m["start"])
    labels = lambda *of: F.array_join(F.array_sort(F.array_distinct(F.flatten(F.array(*(F.transform(c, lambda m: m["label"]) for c in of))))), ",")
    share = F.array_max(F.transform(F.concat("mentions", "notices"), lambda m: m["share"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("mentions").alias("base_labels"),
        labels("mentions", "notices").alias("labels"),
        F.coalesce(share, F.lit(0.0)).alias("score"),
    )
