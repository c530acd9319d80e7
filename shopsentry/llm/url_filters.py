"""URL lists as they stood when a page was fetched.

A list is a history of dated changes: an entry is added or removed. The
changes become validity intervals, and every capture is held against the
entries that were active at its own time, so a later addition never reaches
back. An entry is a domain, which covers its subdomains, or a domain with the
start of a path, which covers the pages below it.

The join is by entry and period: intervals are cut at period bounds, so a
capture meets only the few pieces of an entry's history around its own time.
Captures are judged once for each distinct URL and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsentry.session import stored

PERIOD_SECONDS = 30 * 86_400
FOREVER = "9999-12-31 00:00:00"
#: Lists of up to this many entries are sent to every task.
SMALL_LISTS = 1_000_000


def _host_and_steps(url: Column) -> tuple[Column, Column]:
    address = F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^?#]*)", 1)
    host = F.regexp_replace(F.lower(F.regexp_extract(address, r"^([^/:]*)", 1)), r"^www\.(?=[^.]+\.[^.])|\.$", "")
    return host, F.filter(F.split(F.regexp_extract(address, r"^[^/]*(.*)$", 1), "/"), lambda s: s != "")


def normal_entry(entry: Column) -> Column:
    """A list entry in the form of :func:`covering_entries`, NULL if it has no
    host. One with a query stays as it is and covers nothing: without the query
    it would cover other pages too.
    """
    entry = F.trim(entry)
    host, steps = _host_and_steps(F.when(entry.rlike("^([A-Za-z][A-Za-z0-9+.-]*:)?//"), entry).otherwise(F.concat(F.lit("//"), entry)))
    return F.when(entry.contains("?"), entry).when(host != "", F.concat_ws("/", host, steps))


def covering_entries(url: Column) -> Column:
    """Every entry that would cover ``url``: its host and the domains above it,
    and the host with each leading part of the path. Case of the host, ``www.``,
    port, query and fragment don't count.
    """
    host, steps = _host_and_steps(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(steps, lambda s, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``(list, entry, valid_from, valid_until)`` from ``changes`` ``(list,
    entry, changed_at, added)``; ``valid_until`` is exclusive.

    Repeated changes count once; of an addition and a removal at the same time
    the addition holds. Changes with a NULL are ignored. Entries are compared by
    the same rules as URLs, so ``www.Bad.com/`` is ``bad.com``.
    """
    columns = ["list", "entry", "changed_at", "added"]
    states = changes.select(*columns).withColumn("entry", normal_entry(F.col("entry"))).dropna().groupBy("list", "entry", "changed_at").agg(F.max("added").alias("added"))
    order = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = states.withColumn("was", F.lag("added").over(order)).where(F.col("was").isNull() | (F.col("was") != F.col("added")))
    until = F.coalesce(F.lead("changed_at").over(order), F.to_timestamp(F.lit(FOREVER)))
    return turns.withColumn("valid_until", until).where("added").select("list", "entry", F.col("changed_at").alias("valid_from"), "valid_until")


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", time: str = "fetched_at") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists that covered
    the URL at its time; empty if none did, also for a NULL URL or time. A
    column named ``lists`` is replaced.
    """
    seconds = lambda c: F.unix_seconds(c.cast("timestamp"))
    period = lambda c: F.floor(seconds(c) / PERIOD_SECONDS)
    page = captures.select(F.col(url).alias("u"), F.col(time).cast("timestamp").alias("t")).dropna().distinct()
    asked = page.select("u", "t", F.explode(covering_entries(F.col("u"))).alias("entry"), period(F.col("t")).alias("period"))

    # An interval without an end is cut only up to the last capture.
    last = F.lit(page.agg(F.max("t")).first()[0]).cast("timestamp")
    intervals = stored(validity_intervals(changes).where(F.col("valid_from") <= last), "intervals")
    entries = intervals.select("entry").distinct()
    if entries.count() <= SMALL_LISTS:  # what is on no list then stays where it is
        asked = asked.join(F.broadcast(entries), "entry", "left_semi")
    periods = F.sequence(period(F.col("valid_from")), period(F.least("valid_until", last)))
    pieces = intervals.withColumn("period", F.explode(periods))
    active = (F.col("t") >= F.col("valid_from")) & (F.col("t") < F.col("valid_until"))
    hits = asked.join(pieces, ["entry", "period"]).where(active).groupBy("u", "t").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    rows = captures.drop("lists")
    same = (rows[url] == hits["u"]) & (rows[time].cast("timestamp") == hits["t"])
    return rows.join(hits, same, "left").select(*(rows[f"`{c}`"] for c in rows.columns), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
