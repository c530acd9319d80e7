"""Connected components of a graph given as pairs of nodes.

Every round lets each node point to the neighbour (or itself) with the
smallest hashed label, follows the pointers one step further, and replaces
both ends of every link by what they point to. Links inside a component
vanish, so the graph shrinks by a constant factor a round whatever the order
of the node values; a star of any size takes two rounds. Nothing is collected
to the driver and no group is gathered: each step is a partially aggregated
``groupBy`` or a join against a table with one row per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.session import stored


def _rank(node: str) -> F.Column:
    return F.struct(F.xxhash64(node).alias("h"), F.col(node).alias("v"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every node of ``links``: nodes have the same root
    exactly if a path of links joins them. The root is an arbitrary node of
    the component. NULL ends and links of a node to itself join nothing and
    are ignored; an empty input gives an empty result.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    left = stored(_proper(ends), "links")
    labels = None
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min(_rank("b")).alias("to"))
        step = stored(
            least.select("node", F.least("to", _rank("node"))["v"].alias("parent")), "parents"
        )
        # A parent is itself a node, so following its own pointer never misses.
        onward = step.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        jump = stored(step.join(onward, "parent").select("node", "root"), "pointers")
        if labels is None:
            labels = jump
        else:
            moved = jump.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = stored(
                labels.join(moved, "root", "left").select(
                    "node", F.coalesce("next", "root").alias("root")
                ),
                "labels",
            )
        to_a = jump.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        to_b = jump.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        moved_links = left.join(to_a, "a").join(to_b, "b")
        left = stored(_proper(moved_links.select(F.col("ra").alias("a"), F.col("rb").alias("b"))), "links")
    if labels is None:
        return ends.select(F.col("a").alias("node"), F.col("a").alias("root")).where(F.lit(False))
    return labels


def _proper(ends: DataFrame) -> DataFrame:
    """Each link once, smaller end first, without loops."""
    return (
        ends.where(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
