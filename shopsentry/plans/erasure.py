"""Erase accounts from stored layers, as a deletion request demands.

Only days that hold rows of the accounts are written again. Their other rows
are first kept in a journal beside the layers, then take the day's place. If a
run is stopped while it exchanges folders, a day can be missing; the next run
finds it in the journal and puts it back. The journal never holds a row of the
erased accounts, and is emptied at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.session import listed_days, path_exists, stored
from shopsentry.sources.layers import StoredLayer, clear_days, write_days

#: A request of up to this many accounts is sent to every task.
SMALL_REQUEST = 1_000_000
REPORT_SCHEMA = "layer string, dt string, removed bigint, remaining bigint"


def account_name(user_id: str) -> Column:
    """An account as requests name it: without case, and without the spaces,
    tabs and line breaks around it."""
    return F.lower(F.regexp_replace(F.col(user_id), r"^[ \t\r\n]+|[ \t\r\n]+\z", ""))


def erase_accounts(spark: SparkSession, layers: list[StoredLayer], accounts: DataFrame, journal: str) -> DataFrame:
    """Remove all rows of ``accounts`` (a column ``user_id``) from ``layers``.

    Returns ``layer, dt, removed, remaining`` for each day that a layer held,
    the last counted in the files as they are afterwards. ``journal`` is a
    folder for this warehouse's erasures; give the same one to every run.
    """
    names = stored(accounts.select(account_name("user_id").alias("name")).where("name is not null").distinct(), "erasure-request")
    small = names.count() <= SMALL_REQUEST
    if small:
        names = F.broadcast(names)
    report = spark.createDataFrame([], REPORT_SCHEMA)
    for layer in layers:
        report = report.union(_erase(spark, layer, names, f"{journal}/{layer.name}", regroup=not small))
    return report


def _read(spark: SparkSession, layer: StoredLayer, path: str | None = None) -> DataFrame:
    return spark.read.schema(layer.schema).parquet(path or layer.root)


def _erase(spark: SparkSession, layer: StoredLayer, names: DataFrame, journal: str, regroup: bool) -> DataFrame:
    """Erase ``names`` from one layer. ``regroup`` shuffles the rows by day
    before they go back: a shuffled join with a large request leaves a piece
    of every day in every task. Otherwise the journal's files are as well
    grouped as the layer's were, and are copied as they are.
    """
    if path_exists(spark, f"{journal}/_SUCCESS"):
        lost = set(listed_days(spark, journal)) - set(listed_days(spark, layer.root))
        if lost:
            write_days(_read(spark, layer, journal).where(F.col("dt").isin(sorted(lost))), layer.root)
    if not path_exists(spark, layer.root):
        return spark.createDataFrame([], REPORT_SCHEMA)

    name = account_name("user_id")
    counts = _read(spark, layer).select("dt", name.alias("name")).join(names.withColumn("hit", F.lit(1)), "name", "left").groupBy("dt").agg(F.count("*").alias("rows"), F.count("hit").alias("removed"))
    held = {r["dt"]: (r["rows"], r["removed"]) for r in counts.collect()}  # a row a day
    days = sorted(dt for dt, (_, removed) in held.items() if removed)
    if days:
        rows = _read(spark, layer).where(F.col("dt").isin(days)).withColumn("name", name)
        # A row without a user belongs to no account and stays.
        rows.join(names, "name", "left_anti").select(*layer.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("dt").parquet(journal)
        write_days(_read(spark, layer, journal), layer.root, rebalance=regroup)
        clear_days(_read(spark, layer, journal), layer.root, [dt for dt in days if held[dt][0] == held[dt][1]])
        # Done: an old journal must not bring back days that expire later.
        names.limit(0).write.mode("overwrite").parquet(journal)
    found = _read(spark, layer).groupBy("dt").agg(F.count("*").alias("remaining"))
    before = spark.createDataFrame([(layer.name, dt, removed) for dt, (_, removed) in held.items()], "layer string, dt string, removed bigint")
    return stored(before.join(found, "dt", "left").select("layer", "dt", "removed", F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining")), "erasure-report")
