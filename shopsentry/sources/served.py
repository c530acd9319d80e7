"""The served alert table that the dashboard reads.

Alerts are exported with the detection time as text. The table lives either
in a relational database reached over JDBC, or as Parquet partitioned by
``dt`` on shared storage; both go through Spark's own writers. An export
first materializes the rows it will append (a reliable checkpoint), then
appends them in one write, and any failure raises and leaves the table as it
was: Parquet files appear when the write is complete, and a database gets all
rows in one transaction. The skip-existing export
reads only the days it exports, which the ``dt`` filter prunes or pushes
down to the database.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.functions.times import timestamp_text
from shopsentry.schemas import DASHBOARD_LIMIT, SERVED_SCHEMA
from shopsentry.session import ensure_checkpoint_dir, path_exists, validate_day

ALERT_KEY = ("dt", "user_id", "risk_type")
#: Rows that one database transaction may append.
TRANSACTION_ROWS = 5_000_000


@dataclass(frozen=True)
class ServedTable:
    """Where the served alerts live: a Parquet ``path`` or a JDBC table.

    ``splits`` are SQL conditions that together cover every row once; a read
    of the whole JDBC table opens one connection for each, and a single one
    without them.
    """

    path: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    properties: dict = field(default_factory=dict)
    splits: tuple[str, ...] = ()

    def __post_init__(self):
        if (self.path is None) == (self.jdbc_url is None):
            raise ValueError("give either a path or a JDBC url and table")
        if self.jdbc_url is not None and not self.jdbc_table:
            raise ValueError("a JDBC served table needs jdbc_table")


def day_conditions(days: Sequence[str]) -> list[str]:
    """One SQL condition per day, each read over a connection of its own."""
    return [f"dt = '{validate_day(day)}'" for day in sorted(set(days))]


def newest_query(table: str, limit: int = DASHBOARD_LIMIT) -> str:
    """SQL for the newest served rows in the order of the dashboard's list, so
    that a database sorts and cuts them itself. NULLs come last."""
    return (
        f"SELECT user_id, risk_type, check_time, dt FROM {table} "
        "ORDER BY CASE WHEN check_time IS NULL THEN 1 ELSE 0 END, check_time DESC, "
        "CASE WHEN dt IS NULL THEN 1 ELSE 0 END, dt DESC, "
        "CASE WHEN user_id IS NULL THEN 1 ELSE 0 END, user_id, "
        f"CASE WHEN risk_type IS NULL THEN 1 ELSE 0 END, risk_type LIMIT {int(limit)}"
    )


def read_newest(spark: SparkSession, served: ServedTable, limit: int = DASHBOARD_LIMIT) -> DataFrame:
    """What the dashboard's list needs of the served table: from a database
    only its ``limit`` newest rows, from Parquet the table, whose top rows
    Spark finds in each task."""
    if served.path is not None:
        return read_served(spark, served)
    query = f"({newest_query(served.jdbc_table, limit)}) newest"
    return spark.read.jdbc(served.jdbc_url, query, properties=dict(served.properties))


def read_served(spark: SparkSession, served: ServedTable, days: Sequence[str] | None = None) -> DataFrame:
    """The served rows (all days, or only ``days``), repeats included."""
    cols = [f.name for f in SERVED_SCHEMA.fields]
    if served.path is not None:
        if not path_exists(spark, served.path):
            return spark.createDataFrame([], SERVED_SCHEMA)
        df = spark.read.schema(SERVED_SCHEMA).parquet(served.path)
    else:
        splits = list(served.splits) if days is None else day_conditions(days)
        df = spark.read.jdbc(
            served.jdbc_url, served.jdbc_table, predicates=splits or None, properties=dict(served.properties)
        )
    df = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    if days is not None:
        df = df.where(F.col("dt").isin(list(days)))
    return df


def export_view(alerts: DataFrame) -> DataFrame:
    """Alerts as served rows: ``user_id, risk_type, check_time`` as text, ``dt``."""
    return alerts.select(
        "user_id", "risk_type", timestamp_text("check_time").alias("check_time"), "dt"
    )


def one_transaction(rows: DataFrame, limit: int = TRANSACTION_ROWS) -> DataFrame:
    """``rows`` in a single partition: Spark opens a connection for each and
    commits at its end. Alerts are few, but their number is checked first."""
    n = rows.count()
    if n > limit:
        raise ValueError(f"{n} rows are too many for one transaction of {limit}; export fewer days at a time")
    return rows.coalesce(1)


def append_served(rows: DataFrame, served: ServedTable) -> None:
    """Append served rows, all or none; raises on any failure."""
    rows = rows.select(*[f.name for f in SERVED_SCHEMA.fields])
    if served.path is not None:
        rows.write.mode("append").partitionBy("dt").parquet(served.path)
    else:
        # A new table gets the database's unbounded text type, unless the
        # caller's properties name others in createTableColumnTypes.
        one_transaction(rows).write.jdbc(served.jdbc_url, served.jdbc_table, mode="append", properties=dict(served.properties))


def export_alerts(
    alerts: DataFrame,
    served: ServedTable,
    skip_existing: bool = False,
    days: Sequence[str] | None = None,
) -> DataFrame:
    """Append alerts to the served table and return the appended rows.

    With ``skip_existing``, an alert whose ``(dt, user_id, risk_type)`` the
    table already holds is left out (a NULL type matches nothing), so a
    rerun appends nothing. ``days`` limits the lookup to the days exported.
    """
    spark = alerts.sparkSession
    rows = export_view(alerts)
    if skip_existing:
        held = read_served(spark, served, days).select(*ALERT_KEY).distinct()
        rows = rows.join(held, on=[rows[k] == held[k] for k in ALERT_KEY], how="left_anti")
    ensure_checkpoint_dir(spark)
    staged = rows.checkpoint(eager=True)
    append_served(staged, served)
    return staged


def export_jdbc(alerts: DataFrame, url: str, table: str, properties: dict,
                skip_existing: bool = False, days: Sequence[str] | None = None) -> DataFrame:
    """Append alerts to a database table over JDBC; returns the appended rows.

    The table takes the four served columns as text. Errors raise.
    """
    served = ServedTable(jdbc_url=url, jdbc_table=table, properties=dict(properties))
    return export_alerts(alerts, served, skip_existing=skip_existing, days=days)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
              days: Sequence[str] | None = None) -> DataFrame:
    """The served rows of a database table over JDBC; ``days`` are looked up
    by the database, each over a connection of its own."""
    served = ServedTable(jdbc_url=url, jdbc_table=table, properties=dict(properties))
    return read_served(spark, served, days)
