"""The event topic as a stream of records.

In production the records come from Kafka, one subscribed topic, starting
from the latest offsets; progress is kept in the query's checkpoint, so a
restart resumes after the last processed offset. A folder of Parquet files
with the same record schema (a mirror of the topic) can be streamed the same
way; the file source tracks processed files in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsentry.schemas import LOG_SCHEMA, RECORD_SCHEMA
from shopsentry.session import is_file


def kafka_options(servers: str, topic: str, starting: str = "latest", options: dict | None = None) -> dict[str, str]:
    """Settings of the Kafka source for one topic; ``options`` come on top."""
    own = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": starting}
    return own | {k: str(v) for k, v in (options or {}).items()}


def kafka_records(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    options: dict | None = None,
) -> DataFrame:
    """Streaming records of one Kafka topic (needs the Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, starting, options)).load()


def _stream_path(spark: SparkSession, path: str) -> str:
    # The file source lists folders or glob patterns; a single file becomes a
    # pattern that matches only itself.
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def file_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming records from Parquet files with the record schema."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(spark, path))


def log_stream(spark: SparkSession, path: str) -> DataFrame:
    """The landed event log as a stream of its Parquet files, oldest first."""
    return spark.readStream.schema(LOG_SCHEMA).parquet(_stream_path(spark, path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The same records as a batch DataFrame."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)
