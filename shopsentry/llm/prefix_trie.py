"""Shared beginnings of conversations, as a trie of turns.

Conversations that start with the same turns share a path from the root, so a
model that caches what it has read processes each node once. A conversation
becomes rows of ``WIDTH`` turn columns. One ``ROLLUP`` over these columns
groups by every prefix of a row at once, and ``grouping_id`` tells the prefixes
apart. A longer conversation goes on in further rows, which are keyed by the
node that their predecessor ended in.

A node is named by the smallest conversation that passes through it. A second
``ROLLUP``, over one conversation for each different sequence of turns, adds up
what lies below every node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.turns import carried, numbered, turn_hashes
from shopsentry.session import stored

WIDTH = 8
#: A node with more than this share of all nodes as its children is looked up
#: by broadcast; there are at most ``1 / BUSY`` of them.
BUSY = 1e-4
WORD = r"[^\x20\x09-\x0D]+"
#: Conversation ids written into one piece of text before a digest is taken.
IDS = 1024

_TURNS = range(1, WIDTH + 1)
_ROLLUP = f"GROUP BY block, from_a, from_b, ROLLUP({', '.join(f'(a{i}, b{i}, w{i})' for i in _TURNS)})"


def _pick(level: Column, values: list) -> Column:
    """The value for a level from 0 on."""
    return F.get(F.array(*values), level)


def _node(upto: Column) -> list[Column]:
    """The node after ``upto`` turns of a row, as two hashes."""
    found = []
    for side, start in enumerate(("from_a", "from_b")):
        at = F.col(start)
        for i in _TURNS:
            step = _step(F.col("block") * WIDTH + (i - 1), F.col(f"a{i}"), F.col(f"b{i}"))[side]
            at = at.bitwiseXOR(F.when(upto >= i, step).otherwise(F.lit(0).cast("long")))
        found.append(at)
    return found


def _step(place: Column, a: Column, b: Column) -> tuple[Column, Column]:
    """What a turn at a place adds to the hashes of the node before it."""
    return F.xxhash64(place, a, b), F.xxhash64(b, place, a)


def _rolled_up(rows: DataFrame, values: str) -> DataFrame:
    """``values`` for every prefix of every row, with its ``level`` (turns)."""
    columns = ", ".join(f"a{i}, b{i}, w{i}" for i in _TURNS)
    found = rows.sparkSession.sql(f"SELECT block, from_a, from_b, {columns}, grouping_id() AS left_out, {values} FROM {{rows}} {_ROLLUP}", rows=rows)
    level = (F.lit(WIDTH) - F.bit_count("left_out") / 3).cast("int")
    there = _pick(F.col("level") - 1, [F.col(f"a{i}").isNotNull() for i in _TURNS])
    return found.withColumn("level", level).where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(there))


def prefix_trie(
    turns: DataFrame, members: DataFrame | None = None, id: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node in which each conversation ends.

    Nodes have ``node`` (a key), ``conv_id`` (the smallest conversation through
    it), ``depth`` in turns, ``parent_conv_id``, ``n_convs`` through it,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` of its subtree: the words
    that need no second reading. Ends have ``conv_id, node``.

    ``members`` holds the ids of all conversations if some have no turn; these
    end in the root. ``order`` may be of any type that sorts; turns that are
    equal in it are ordered by a hash. NULL roles and texts count as empty,
    repeated rows as further turns, and turns without an id are left out. An
    empty table has no node.
    """
    says = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    a, b = turn_hashes(*says)
    brief = turns.select(
        F.col(f"`{id}`").alias("conv"), F.col(f"`{order}`").alias("turn"), a.alias("a"), b.alias("b"), F.regexp_count(says[1], F.lit(WORD)).cast("long").alias("w")
    ).where("conv is not null")
    placed = numbered(brief, "conv", ["turn", "a", "b"])
    step_a, step_b = _step(F.col("place"), F.col("a"), F.col("b"))
    steps = placed.select("conv", "place", "a", "b", "w", step_a.alias("sa"), step_b.alias("sb"))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    if members is not None:
        known = members.select(F.col(f"`{id}`").alias("conv")).where("conv is not null").distinct()
        steps = steps.union(known.select("conv", zero, none, none, none, zero, zero))
    steps = stored(steps, "steps")
    ends = steps.groupBy("conv").agg(F.bit_xor("sa").alias("na"), F.bit_xor("sb").alias("nb"))

    cell = lambda c, i: F.max(F.when(F.col("place") % WIDTH == i - 1, F.col(c))).alias(f"{c}{i}")
    rows = steps.groupBy("conv", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        *(cell(c, i) for i in _TURNS for c in "abw"), F.bit_xor("sa").alias("sa"), F.bit_xor("sb").alias("sb")
    )
    rows = stored(carried(rows, "conv", "block", {"sa": "from_a", "sb": "from_b"}, F.bit_xor, lambda x, y: x.bitwiseXOR(y)), "rows")

    level = F.col("level")
    (na, nb), (pa_, pb) = _node(level), _node(level - 1)
    nodes = _rolled_up(rows, "min(conv) AS conv, count(*) AS n_convs").select(
        na.alias("na"), nb.alias("nb"), pa_.alias("pa"), pb.alias("pb"), "conv", (F.col("block") * WIDTH + level).alias("depth"), "n_convs",
        F.coalesce(_pick(level - 1, [F.col(f"w{i}") for i in _TURNS]), zero).alias("words"),
    )
    nodes = stored(nodes, "nodes")
    children = nodes.where("depth > 0").groupBy(F.col("pa").alias("na"), F.col("pb").alias("nb")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, ["na", "nb"], "left").withColumn("n_children", F.coalesce("n_children", zero)), "family")
    found = _with_parents(nodes).join(_below(rows, nodes), ["conv", "depth"], "left")
    key = lambda: F.concat(F.hex("na"), F.lit("-"), F.hex("nb")).alias("node")
    return (
        found.select(
            key(), F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children",
            F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves")).cast("long").alias("n_leaves"), F.coalesce("saved", zero).alias("saved_tokens"),
        ),
        ends.select(F.col("conv").alias("conv_id"), key()),
    )


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``; NULL for the root. Parents of very
    many nodes go to every task instead of drawing all children into one.
    """
    parents = nodes.where("n_children > 0").select(F.col("na").alias("pa"), F.col("nb").alias("pb"), F.col("conv").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") > BUSY * nodes.count()
    below = nodes.where("depth > 0").join(F.broadcast(parents.where(busy).drop("n_children")), ["pa", "pb"], "left")
    rest = below.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(~busy).drop("n_children"), ["pa", "pb"])
    return below.where("parent_conv_id is not null").unionByName(rest).unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv"].dataType)))


def _below(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``conv, depth, leaves, saved`` of the subtree of every node.

    Every node is counted with the conversation that names it; summing these
    over the conversations through a node gives its subtree.
    """
    spared = (F.col("n_convs") - 1) * F.col("words")
    place = F.greatest(F.col("depth") - 1, F.lit(0))
    own = nodes.groupBy("conv", F.floor(place / WIDTH).alias("block")).agg(
        *(F.sum(F.when(place % WIDTH == i - 1, spared)).alias(f"v{i}") for i in _TURNS), F.sum((F.col("n_children") == 0).cast("long")).alias("leaf"), F.sum(spared).alias("spared")
    )
    named = rows.join(nodes.select("conv").distinct(), "conv", "left_semi").join(own, ["conv", "block"], "left").na.fill(0, [*(f"v{i}" for i in _TURNS), "leaf", "spared"])
    summed = carried(named, "conv", "block", {"leaf": "later_leaf", "spared": "later"}, F.sum, lambda x, y: x + y, backwards=True)
    onwards = [sum((F.col(f"v{j}") for j in _TURNS if j >= i), F.col("later")).alias(f"s{i}") for i in _TURNS]
    weights = summed.select("*", *onwards, (F.col("leaf") + F.col("later_leaf")).alias("leaves"))
    sums = ", ".join(f"sum(s{i}) AS s{i}" for i in _TURNS)
    level = F.col("level")
    return _rolled_up(weights, f"min(conv) AS conv, sum(leaves) AS leaves, {sums}").select(
        "conv", (F.col("block") * WIDTH + level).alias("depth"), "leaves", _pick(F.greatest(level - 1, F.lit(0)), [F.col(f"s{i}") for i in _TURNS]).alias("saved")
    )


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end in a node, ascending
    and joined by commas. Ids are put into order and text piece by piece, so
    the last step only reads finished text, one piece at a time.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / IDS).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = own, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([d[0] for d in done], pa.string()), "ends_sha256": pa.array([d[1] for d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids")
    return ordered.mapInArrow(run, "node string, ends_sha256 string")


def trie_report(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The nodes of :func:`prefix_trie` with a digest of the conversations that
    end in each; an empty text's digest where none does.
    """
    nodes, ends = prefix_trie(turns, members)
    ended = F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")
    return nodes.join(digests_of_ends(ends), "node", "left").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ended)
