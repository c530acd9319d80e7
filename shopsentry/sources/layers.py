"""Day-partitioned Parquet layers: clean log, profiles, blacklist.

Each layer has one root with a ``dt=<day>`` folder per day. Writes use
dynamic partition overwrite: new files are staged first and take the place of
exactly the days they hold once the job has succeeded, so a failed rerun
leaves the old day readable. A day without new rows is cleared. Reads
apply the layer's fixed schema, so ``dt`` stays text, and a filter on ``dt``
prunes every other day's folder.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsentry.session import full_path, listed_days, observed, path_exists, sql_string, validate_day


@dataclass(frozen=True)
class StoredLayer:
    """A table in ``dt=<day>`` folders under ``root``."""

    name: str
    root: str
    schema: T.StructType


def write_day(df: DataFrame, root: str, dt: str) -> None:
    """Replace day ``dt`` of the layer at ``root`` with the rows of ``df``
    whose ``dt`` is that day; no rows leaves the day empty.

    The old files stay until the new ones are complete.
    """
    validate_day(dt)
    written = Observation("written_rows")
    rows = df.where(F.col("dt") == F.lit(dt))
    write_days(rows.observe(written, F.count(F.lit(1)).alias("rows")), root)
    if not observed(written).get("rows"):
        clear_days(df, root, [dt])


def clear_days(df: DataFrame, root: str, days: Iterable[str]) -> None:
    """Leave ``days`` empty; days that were never written need no work."""
    held = set(listed_days(df.sparkSession, root))
    for day in sorted(held.intersection(days)):
        df.drop("dt").limit(0).write.mode("overwrite").parquet(f"{root}/dt={day}")


def write_days(df: DataFrame, root: str, rebalance: bool = False) -> None:
    """Write ``df`` partitioned by ``dt``, replacing only the days it holds.

    ``rebalance`` first regroups rows by day, letting adaptive execution
    split large days and merge small ones, so each day is written as a few
    files of the advisory size instead of one per task. Use it for outputs
    that are small next to their input (profiles, alerts).
    """
    if rebalance:
        df = df.hint("rebalance", "dt")
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(root)
    )


def _observed_days(obs: Observation) -> set[str]:
    return set(observed(obs).get("days") or [])


def replace_days(
    source: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    root: str,
    rebalance: bool = False,
    days: set[str] | None = None,
) -> set[str]:
    """Write ``derive(source)`` by day, replacing each day the run covers.

    The run covers ``days``, or by default every day of ``source``. Days
    for which ``derive`` yields nothing are cleared, exactly as running the
    day alone would. Day sets are observed during the write itself (one
    entry per day), so nothing is scanned twice. Returns the covered days.
    """
    source_obs = Observation("source_days")
    if days is None:
        source = source.observe(source_obs, F.collect_set("dt").alias("days"))
    output_obs = Observation("output_days")
    derived = derive(source)
    write_days(derived.observe(output_obs, F.collect_set("dt").alias("days")), root, rebalance)
    covered = set(days) if days is not None else _observed_days(source_obs)
    clear_days(derived, root, covered - _observed_days(output_obs))
    return covered


def write_layer(df: DataFrame, root: str, dt: str | None = None, rebalance: bool = False) -> None:
    """Store a layer: replace day ``dt`` (see :func:`write_day`), or, without
    ``dt``, every day the rows hold (see :func:`write_days`)."""
    if dt is not None:
        write_day(df, root, dt)
    else:
        write_days(df, root, rebalance=rebalance)


def read_layer(spark: SparkSession, root: str, schema: T.StructType, dt: str | None = None) -> DataFrame:
    """A layer with its fixed schema, optionally only day ``dt``.

    A layer that has never been written reads as empty.
    """
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(root)
    if dt is not None:
        df = df.where(F.col("dt") == F.lit(validate_day(dt)))
    return df.select(*[f.name for f in schema.fields])


def register_layer(spark: SparkSession, table: str, root: str, schema: T.StructType) -> None:
    """Expose a layer as a catalog table and register its current days."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{table.split('.', 1)[0]}`")
    cols = ",\n  ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (\n  {cols}\n) USING parquet PARTITIONED BY (dt) "
        f"LOCATION {sql_string(full_path(spark, root))}"
    )
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
