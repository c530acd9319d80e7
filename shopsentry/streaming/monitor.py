"""The live traffic monitor: running counts of events per type.

Records are decoded with built-in expressions (UTF-8 repair, ``from_json``
with the three-field payload schema), then counted by a stateful streaming
aggregation on ``event_type``. Spark combines each micro-batch map-side
before the state update, so the state holds one row per type however hot a
type is. In update mode each micro-batch emits the new totals of the types
it touched; the sink stores those totals per batch (see
:mod:`shopsentry.sources.counters`), which keeps replays idempotent.
Progress and state live in the query's checkpoint, so a restart resumes
where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopsentry.functions.decode import counter_key, parse_object, utf8_text
from shopsentry.schemas import PAYLOAD_FIELDS, PAYLOAD_SCHEMA
from shopsentry.session import path_exists
from shopsentry.sources.counters import publish_to_client, read_latest, write_batch

TYPE_COUNT_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType(), True), T.StructField("count", T.LongType(), True)]
)


def decode_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload columns ``user_id, event_type, event_time`` of each record.

    A value that is not a complete JSON object gives NULL in all three.
    ``keep`` names record columns to carry along (such as partition and
    offset). Works on batch and streaming DataFrames alike.
    """
    parsed = records.select(
        *keep, parse_object(utf8_text("value"), PAYLOAD_SCHEMA).alias("_data")
    )
    return parsed.select(*keep, *[F.col(f"_data.{c}").alias(c) for c in PAYLOAD_FIELDS])


def count_by_type(events: DataFrame) -> DataFrame:
    """Running count of events per ``event_type`` (NULL and ``''`` included)."""
    return events.groupBy("event_type").count()


def check_store_pairs_with_checkpoint(spark, target: str, checkpoint: str) -> None:
    """Refuse a store that holds batches of another query.

    A store and its checkpoint belong together: a new checkpoint numbers its
    micro-batches from 0 again, so older batches with higher numbers would
    win every read of the store.
    """
    if path_exists(spark, target) and not path_exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{target} already holds batches of another query; start a new checkpoint "
            "with a new store, or resume with the checkpoint that wrote it"
        )


def start_stream(df: DataFrame, sink: Callable, checkpoint: str, trigger: dict | None = None,
                 output_mode: str = "update", name: str | None = None,
                 store: str | None = None) -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` sink and a checkpoint.

    ``store`` names the folder the sink writes, checked against the
    checkpoint first.
    """
    if store is not None:
        check_store_pairs_with_checkpoint(df.sparkSession, store, checkpoint)
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(sink).start()


def store_type_counts(records: DataFrame, target: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the running count per event type in a store at ``target``."""
    counts = count_by_type(decode_events(records))
    return start_stream(counts, lambda batch, batch_id: write_batch(batch, batch_id, target),
                        checkpoint, trigger, store=target)


def read_type_counts(spark: SparkSession, target: str) -> DataFrame:
    """``event_type, count`` as last emitted per type (NULL is a type)."""
    return read_latest(spark, target, TYPE_COUNT_SCHEMA, ["event_type"], "count")


def published_counters(counts: DataFrame) -> DataFrame:
    """``counter_key, counter_value`` of the types worth publishing: NULL and
    ``''`` types are left out."""
    return counts.where(F.col("event_type") != "").select(
        counter_key("event_type").alias("counter_key"), F.col("count").alias("counter_value")
    )


def write_counters(counts: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                   client_factory: Callable[[], object] | None = None) -> StreamingQuery:
    """Publish a running ``event_type, count`` stream as counters.

    After each micro-batch the changed counters are overwritten with their
    totals under ``realtime:count:<type>`` in the store at ``target`` and,
    when ``client_factory`` is given, SET in a key-value service too.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        published = published_counters(batch)
        write_batch(published, batch_id, target)
        if client_factory is not None:
            publish_to_client(published, client_factory)

    return start_stream(counts, sink, checkpoint, trigger, store=target)


def monitor(records: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
            client_factory: Callable[[], object] | None = None) -> StreamingQuery:
    """The live monitor: decode records, count per type, publish totals."""
    counts = count_by_type(decode_events(records))
    return write_counters(counts, target, checkpoint, trigger, client_factory)
