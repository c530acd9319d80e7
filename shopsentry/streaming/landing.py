"""Landing the event stream as raw JSON text, one folder per arrival day.

Each record becomes one text record, its value decoded as UTF-8 with invalid
bytes replaced, under ``dt=<UTC day of the record's timestamp>``. The day comes
from arrival, never from the event time inside the payload. Spark's file
sink records committed files in ``_spark_metadata`` and the source's
progress in the checkpoint, so after a restart no record is lost or landed
twice, and readers of the landing root see committed files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopsentry.functions.decode import utf8_text
from shopsentry.functions.times import utc_day
from shopsentry.schemas import LANDED_SCHEMA


# A value may hold line breaks or start with a byte-order mark, which text
# readers split at or drop. So each value stands between two marks that JSON
# text cannot contain; a value on one line still fills exactly one line.
MARK = "\x1e"
RECORD_END = "\x1f\n"


def landing_lines(records: DataFrame) -> DataFrame:
    """``value, dt``: the text line and arrival day of each record."""
    return records.select(utf8_text("value").alias("value"), utc_day("timestamp").alias("dt"))


def land_records(records: DataFrame, path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write the stream as text files under ``path/dt=<day>/``."""
    writer = (
        landing_lines(records)
        .withColumn("value", F.concat(F.lit(MARK), "value"))
        .writeStream.format("text")
        .option("lineSep", RECORD_END)
        .partitionBy("dt")
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(path)


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``dt, line`` of every landed line, committed files only."""
    landed = spark.read.schema(LANDED_SCHEMA).format("text").option("lineSep", RECORD_END).load(path)
    return landed.select("dt", F.substring("value", 2, 2**31 - 1).alias("line"))
