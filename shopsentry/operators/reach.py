"""How many accounts used an address, over any range of days.

Each day and address gets a sketch of its accounts. Sketches merge, so those
stored answer any range of days without another look at the log. They are
exact for up to ``2**SKETCH_BITS`` accounts and within about 2% beyond.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SKETCH_BITS = 12
SKETCH_SCHEMA = T.StructType([T.StructField("ip_address", T.StringType()), T.StructField("accounts", T.BinaryType()), T.StructField("dt", T.StringType())])


def real_day(dt: str) -> F.Column:
    """The date that a ``yyyy-MM-dd`` text names, else NULL."""
    return F.when(F.col(dt).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(F.col(dt), "yyyy-MM-dd"))


def address_sketches(log: DataFrame) -> DataFrame:
    """``ip_address, accounts, dt``: the accounts of each day and address.
    Rows without an account, an address or a real day are left out."""
    known = log.where(F.col("user_id").isNotNull() & (F.col("ip_address") != "") & real_day("dt").isNotNull())
    return known.groupBy("ip_address", "dt").agg(F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("accounts")).select("ip_address", "accounts", "dt")


def accounts_between(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """``ip_address, accounts`` over the days from ``first`` to ``last``."""
    days = sketches.where(F.col("dt").between(first, last))
    return days.groupBy("ip_address").agg(F.theta_sketch_estimate(F.theta_union_agg("accounts", SKETCH_BITS)).alias("accounts"))


def address_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """``dt, ip_address, accounts`` over the ``days`` days that end with each
    day on which the address was used.

    Each sketch is sent to the days that it counts for; merging is partial on
    the map side.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    sent = sketches.select("ip_address", "accounts", real_day("dt").alias("day"), F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later"))
    merged = sent.groupBy("ip_address", F.date_add("day", F.col("later")).alias("day")).agg(
        F.min("later").alias("since"), F.theta_sketch_estimate(F.theta_union_agg("accounts", SKETCH_BITS)).alias("accounts")
    )
    return merged.where("since = 0").select(F.date_format("day", "yyyy-MM-dd").alias("dt"), "ip_address", "accounts")
