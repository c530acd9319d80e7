"""The counter store: totals published by streaming queries.

Each micro-batch writes the totals it changed into a folder of its own,
overwriting that folder, so replaying a batch after a failure rewrites the
same rows instead of adding to them. The current value of a key is its value
in the newest batch that wrote it. Stored values are always totals, never
increments. A key-value service can be fed as well: every task opens its own
client and SETs the totals of its rows.

Every ``FOLD_EVERY`` batches, one writes the current value of every key, so
older folders are no longer needed and are used again: a store never holds
more than ``2 * FOLD_EVERY`` folders, however long a stream runs. A folder is
used again only a whole cycle after it was folded, so a reader that is still
listing it loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsentry.session import path_exists

FOLD_EVERY = 100
#: Folder of a compacted store; no micro-batch writes or reuses it.
COMPACTED = -1


def _stored(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """All stored totals with their ``batch_id`` and the ``slot`` they lie in."""
    places = [T.StructField("batch_id", T.LongType()), T.StructField("slot", T.IntegerType())]
    reader = spark.read.schema(T.StructType([*schema.fields, *places]))
    return reader.option("ignoreMissingFiles", "true").parquet(target)


def _newest(stored: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    newest = F.max_by(value, "batch_id").alias(value)
    return stored.groupBy(*keys).agg(newest, F.max("batch_id").alias("batch_id"))


def write_batch(batch: DataFrame, batch_id: int, target: str, fold_every: int = FOLD_EVERY) -> None:
    """Store one micro-batch's totals, replacing an earlier try of the batch.

    The last column of ``batch`` is the total, the others are its key. A
    store must always be written with the same ``fold_every``.
    """
    spark, slot = batch.sparkSession, int(batch_id) % (2 * fold_every)
    rows = batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
    if batch_id % fold_every == 0 and path_exists(spark, target):
        *keys, value = batch.columns
        earlier = _stored(spark, target, batch.schema).where(F.col("slot") != slot)
        rows = _newest(earlier.select(*rows.columns).union(rows), keys, value)
    rows.write.mode("overwrite").parquet(f"{target}/slot={slot}")


def read_latest(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    keys: Sequence[str],
    value: str,
) -> DataFrame:
    """The newest stored value per key (NULL keys form one group)."""
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return _newest(_stored(spark, target, schema), keys, value).select(*[f.name for f in schema.fields])


def compact_store(
    spark: SparkSession,
    target: str,
    into: str,
    schema: T.StructType,
    keys: Sequence[str],
    value: str,
) -> int:
    """Fold a store to its current value per key, written to a new store.

    The folded rows go to ``into`` under the newest batch id of ``target``,
    so the streaming query can switch to ``into`` and keep its checkpoint:
    its next batches carry higher ids and win as before. They lie in a folder
    of their own, so a replayed batch replaces none of them. Returns that id.
    ``target`` is left as it is.
    """
    latest_batch = _stored(spark, target, schema).agg(F.max("batch_id")).first()[0]
    if latest_batch is None:
        raise ValueError(f"{target} holds no batches")
    latest = read_latest(spark, target, schema, keys, value).withColumn("batch_id", F.lit(latest_batch).cast("long"))
    latest.write.mode("overwrite").parquet(f"{into}/slot={COMPACTED}")
    return int(latest_batch)


COUNTER_SCHEMA = T.StructType(
    [
        T.StructField("counter_key", T.StringType(), True),
        T.StructField("counter_value", T.LongType(), True),
    ]
)


def read_counters(spark: SparkSession, target: str) -> DataFrame:
    """Current ``counter_key, counter_value`` of the store."""
    return read_latest(spark, target, COUNTER_SCHEMA, ["counter_key"], "counter_value")


def publish_to_client(batch: DataFrame, client_factory: Callable[[], object]) -> None:
    """SET each ``counter_key`` to its ``counter_value`` through a client.

    ``client_factory`` builds a client with a ``set(key, value)`` method on
    the executor, once per task.
    """

    def publish(rows):
        client = client_factory()
        for row in rows:
            client.set(row["counter_key"], int(row["counter_value"]))

    batch.select("counter_key", "counter_value").foreachPartition(publish)
