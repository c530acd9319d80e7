"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``, with the same columns; the last returns the packed pieces. ``run``
writes each result as Parquet and reads it again for the next stage, so a lost
executor never sets the pipeline back by more than one stage.

A NULL or empty text has no language, so its document goes in the first stage.
Repeated rows are near duplicates, of which one stays. Further columns travel
along unchanged, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.llm import decontamination, language_id, packing, secret_scan, simhash
from shopsentry.llm.text_columns import whole_row
from shopsentry.session import stored


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; a missing label is filled in."""
    rows = docs.select(whole_row(docs), "text")
    found = language_id.identify_languages(rows, language_id.fit_on(docs), keep_text=False).where(~F.col("rejected"))
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def deduplicated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    clean = secret_scan.mask_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs, packing.tokenizer_file())


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", deduplicated),
    ("benchmark decontamination", decontaminated),
    ("secret masking", masked),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
