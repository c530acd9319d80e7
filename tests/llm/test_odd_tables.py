"""Empty tables, NULLs in every column, repeated rows, very long texts, and
columns that carry the names the operators use for themselves.
"""

import pytest
from llm.helpers import prose
from pyspark.sql import functions as F

import corpus_pipeline
from shopsentry.llm import decontamination, fingerprints, language_id, packing, repeats, secret_scan, sharding, simhash, token_counts, url_filters

#: Names of columns that the operators add or join on.
TAKEN = "id k s n part row root rank simhash matches m place name score rejected lang_pred findings secrets key size range shard slot length piece twin spans kept a.b".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def docs(spark):
    """Rows made up for the test."""
    long_text = prose(1, 60_000) + " " + "x" * 100_000
    texts = [prose(2, 200), prose(2, 200), long_text, None, "", " \n", "é", prose(3, 50)]
    rows = [(i, t, "one", "src", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, None, None, None, None), (None, None, None, None, None), (None, prose(4, 90), None, None, None)]
    found = spark.createDataFrame(rows, SCHEMA)
    return found.select("*", *(F.concat(F.lit(f"{n}-"), F.col("doc_id").cast("string")).alias(n) for n in TAKEN)).repartition(3).cache()


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, prose(3, 50)), (None, None), (None, prose(9, 40)), (1, prose(3, 50))], "item_id bigint, text string")


def whole(rows):
    return sorted(map(repr, rows.collect()))


PER_ROW = {
    "sharding": lambda docs: sharding.shard_by_size(docs, 3),
    "token counts": lambda docs: token_counts.count_tokens(docs, {"▁": -3.0, "ba": -2.0}),
    "repeats": lambda docs: repeats.remove_repeats(docs, length=100),
    "secrets": secret_scan.secret_spans,
    "masks": secret_scan.mask_secrets,
    "fingerprint": fingerprints.fingerprint,
    "next": fingerprints.compare_with_next,
    "languages": lambda docs: language_id.identify_languages(docs, language_id.fit_on(docs)),
    "simhash": simhash.near_duplicate_groups,
}


@pytest.mark.parametrize("name", PER_ROW)
def test_every_row_gets_a_result(docs, name):
    assert PER_ROW[name](docs).count() == docs.count()
    assert PER_ROW[name](docs.limit(0)).count() == 0


def test_packing_takes_every_row(docs):
    assert packing.pack_documents(docs, packing.tokenizer_file()).where("piece = 0").count() == docs.count()
    assert packing.pack_documents(docs.limit(0), packing.tokenizer_file()).count() == 0


def test_benchmark_rows_are_dropped_and_others_unchanged(docs, items):
    kept = decontamination.without_benchmark(docs, items)
    assert kept.columns == docs.columns
    assert whole(kept) == whole(docs.where("doc_id is null or doc_id <> 7"))
    assert decontamination.benchmark_matches(docs, items).count() == 2
    assert decontamination.without_benchmark(docs.limit(0), items).count() == 0


def test_one_near_duplicate_stays_unchanged(docs):
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert whole(kept) == whole(docs.where("doc_id in (0, 2, 3, 6, 7) or doc_id is null and text is not null").dropDuplicates(["doc_id"]))
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_captures_without_lists_or_rows(spark, docs):
    captures = docs.select("*", F.lit("http://a.example/x").alias("url"), F.current_timestamp().alias("fetched_at"), *(F.lit(1).alias(c) for c in ("u", "t", "entry")))
    changes = spark.createDataFrame([("spam", "a.example", None, True)], "list string, entry string, changed_at timestamp, added boolean")
    assert url_filters.filter_captures(captures, changes).where("size(lists) = 0").count() == docs.count()
    assert url_filters.filter_captures(captures.limit(0), changes.limit(0)).count() == 0


def test_pipeline_stages_change_only_what_they_are_for(spark, docs, items, tmp_path):
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    others = [f"`{c}`" for c in docs.columns if c not in ("text", "lang", "n_chars")]
    given = set(whole(docs.select(*others)))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and set(whole(kept.select(*others))) <= given
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
