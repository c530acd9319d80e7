"""The raw event log: landed JSON lines, partitioned by arrival day.

Landed files sit in ``<root>/dt=<day>/`` folders, one JSON value per line.
Lines are read as text and parsed with ``from_json`` and the fixed six-field
string schema, so nothing is inferred: strings come out as written, numbers
as their digits, missing or null fields as NULL. After an optional byte-order
mark and white space, a line holding a JSON object gives one row; an array
gives one row per object in it (``[]`` gives none); an empty or blank line
gives no row; anything else (truncated text, ``null``, a bare value) gives
one all-NULL row, which cleaning drops and the stage counts reveal. ``dt`` is
the folder's day as text, and filters on it prune folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsentry.functions.decode import STRICT_JSON
from shopsentry.schemas import EVENT_FIELDS, EVENT_SCHEMA, LANDED_SCHEMA, LOG_SCHEMA
from shopsentry.session import full_path, path_exists, sql_string, validate_day

# What may come before a line's value: the marks around a record landed
# from a stream, a byte-order mark, and JSON white space.
_LEAD = "^\x1e?\ufeff?[ \t\r\n\x1f]*"


def line_events(line: Column) -> Column:
    """The events of a JSON line as an array of the six fields."""
    # Most lines start with their value; only the others need the regex.
    body = F.when(
        F.substring(line, 1, 1).isin("\x1e", "\ufeff", " ", "\t", "\r", "\n"), F.regexp_replace(line, _LEAD, "")
    ).otherwise(line)
    elements = F.from_json(body, "array<string>", STRICT_JSON)
    # A string element may hold the text of an object; only its type tells.
    kinds = F.transform(F.try_parse_json(body).cast("array<variant>"), F.schema_of_variant)
    objects = F.filter(
        elements,
        lambda e, i: F.startswith(e, F.lit("{")) & F.coalesce(F.startswith(F.get(kinds, i), F.lit("OBJECT")), F.lit(True)),
    )
    parsed_objects = F.transform(objects, lambda e: F.from_json(e, EVENT_SCHEMA, STRICT_JSON))
    nothing = F.struct(*[F.lit(None).cast("string").alias(c) for c in EVENT_FIELDS])
    return (
        F.when(body == "", F.array().cast(f"array<{EVENT_SCHEMA.simpleString()}>"))
        .when(F.startswith(body, F.lit("[")) & elements.isNotNull(), parsed_objects)
        .when(F.startswith(body, F.lit("[")), F.array(nothing))
        .otherwise(F.array(F.coalesce(F.from_json(body, EVENT_SCHEMA, STRICT_JSON), nothing)))
    )


def names_user(line: Column) -> Column:
    """Whether any event of a JSON line has a user."""
    return F.exists(line_events(line), lambda e: e["user_id"].isNotNull())


def parse_json_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """The six event fields of each JSON line, other columns carried along.

    Built from ``from_json`` and higher-order functions only: one explode per
    line, so the work stays in the scan's stage.
    """
    others = [c for c in lines.columns if c != value]
    exploded = lines.select(*others, F.explode(line_events(F.col(value))).alias("_event"))
    return exploded.select(*[F.col(f"_event.{c}").alias(c) for c in EVENT_FIELDS], *others)


def define_raw_table(
    spark: SparkSession,
    table: str,
    location: str,
    comment: str = "Raw event log: landed JSON lines, one partition per arrival day",
) -> DataFrame:
    """Create the raw table over a landing location.

    The database is created if absent; the table is dropped and recreated as
    an external, ``dt``-partitioned table of JSON lines (one text column,
    parsed on read by :func:`read_raw`). Dropping an external table leaves
    its files in place. No day is visible until it is attached.
    """
    if "." in table:
        database = table.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"""CREATE TABLE {table} (
  `value` STRING,
  `dt` STRING
)
USING text
PARTITIONED BY (dt)
LOCATION {sql_string(full_path(spark, location))}
COMMENT {sql_string(comment)}"""
    )
    return spark.table(table)


def attach_day(spark: SparkSession, table: str, dt: str, location: str) -> None:
    """Register the folder ``location`` as day ``dt`` of the raw table.

    Fails, registering nothing, when the folder does not exist. Attaching a
    day again changes nothing.
    """
    validate_day(dt)
    if not path_exists(spark, location):
        raise FileNotFoundError(f"landed folder for day {dt} does not exist: {location}")
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (dt = '{dt}') "
        f"LOCATION {sql_string(full_path(spark, location))}"
    )


def recover_days(spark: SparkSession, table: str) -> None:
    """Register every ``dt=<day>`` folder under the table's location."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """All landed days under ``root`` with the fixed schema."""
    return parse_json_lines(spark.read.schema(LANDED_SCHEMA).text(root))


def read_raw(spark: SparkSession, source: str, dt: str | None = None, fmt: str = "json") -> DataFrame:
    """The raw log, optionally of one day.

    ``fmt`` is ``"json"`` for a landing root, ``"parquet"`` for a stored copy
    of the log, or ``"table"`` for the raw table (JSON lines by day).
    """
    if fmt == "json":
        df = read_landed(spark, source)
    elif fmt == "parquet":
        df = spark.read.schema(LOG_SCHEMA).parquet(source)
    elif fmt == "table":
        df = parse_json_lines(spark.table(source).select("value", "dt"))
    else:
        raise ValueError(f"unknown raw log format {fmt!r}")
    if dt is not None:
        df = df.where(F.col("dt") == F.lit(validate_day(dt)))
    return df
