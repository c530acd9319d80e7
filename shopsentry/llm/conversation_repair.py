"""Cheapest repair of damaged conversations.

A conversation should open with an optional system turn, then alternate
between user and assistant, and end with the assistant. Blank and repeated
turns must go; other turns can be kept, given another role or deleted, and
empty turns inserted. ``cheapest_edits`` looks for the edits by depth-first
branch and bound.

Only a letter for each turn goes to the task that repairs a conversation.
Texts are looked up afterwards, by conversation and content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsentry.llm.turns import numbered, turn_hashes
from shopsentry.session import stored

VISIBLE = r"[^\x20\x09-\x0D]"
#: One letter a turn: its role's initial (x: any other), by what is wrong.
SOUND, CUT_OFF, UNUSABLE = "suax", "SUAX", "0123"
REROLE, INSERT, DELETE, NO_STOP = 2, 2, 3, 1
LEGAL = ("su", "ua", "au")
PIECE = 4096

#: What a conversation is, after the turns so far: empty, a system turn only,
#: complete, or waiting for the assistant.
EMPTY, OPENED, COMPLETE, WAITING = range(4)
_COMPLETION = (0, 2 * INSERT, 0, INSERT)
_SPEAKER = ("u", "u", "u", "a")
_AFTER = (WAITING, WAITING, WAITING, COMPLETE)


def _kept(state: int, role: str) -> int | None:
    """The state after keeping a turn with this role, if it fits there."""
    if role == _SPEAKER[state]:
        return _AFTER[state]
    return OPENED if state == EMPTY and role == "s" else None


def _edits(state: int, letter: str) -> list[tuple[str, int, int, int]]:
    """``(edit, cost, turns used, next state)`` of all edits, by letter."""
    found = [("D", DELETE, 1, state), ("I", INSERT, 0, _AFTER[state])]
    if letter not in UNUSABLE:
        extra = NO_STOP if letter in CUT_OFF else 0
        after = _kept(state, letter.lower())
        if after is not None:
            found.append(("K", extra, 1, after))
        found.append(("R", REROLE + extra, 1, _AFTER[state]))
    return found


EDITS = {letter: [_edits(state, letter) for state in range(4)] for letter in SOUND + CUT_OFF + UNUSABLE}


def suffix_bounds(letters: str) -> list[tuple[int, ...]]:
    """For every turn and state, a lower bound on the cost of what is left."""
    bounds = [_COMPLETION]
    for letter in reversed(letters):
        later, here = bounds[-1], []
        for edits in EDITS[letter]:
            here.append(min(cost + later[after] for _, cost, used, after in edits if used))
        waiting = min(here[WAITING], INSERT + here[COMPLETE])
        bounds.append((min(here[0], INSERT + waiting), min(here[1], INSERT + waiting), min(here[2], INSERT + waiting), waiting))
    return bounds[::-1]


def cheapest_edits(letters: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits (Delete, Insert, Keep, Rerole);
    of equally cheap ones the first in the order of the alphabet.

    The stack holds prefixes, with the alphabetically first on top. A prefix is
    given up if its bound doesn't beat the best complete repair so far, or if
    an earlier prefix got to the same turn and state as cheaply: whatever comes
    later is later in the alphabet. When the stack is empty, the best repair is
    proved to be optimal.
    """
    n, bounds = len(letters), suffix_bounds(letters)
    best, audit = bounds[0][EMPTY] + 1, ""
    cheapest: dict[tuple[int, int], int] = {}
    path: list[str] = []
    stack = [(0, EMPTY, 0, 0, "")]
    while stack:
        at, state, cost, depth, edit = stack.pop()
        if cost + bounds[at][state] >= best or cheapest.get((at, state), best) <= cost:
            continue
        cheapest[at, state] = cost
        path[max(depth - 1, 0) :] = [edit]
        if at == n:
            if state in (EMPTY, COMPLETE):
                best, audit = cost, "".join(path)
                continue
            following = [("I", INSERT, 0, _AFTER[state])]
        else:
            following = EDITS[letters[at]][state]
        for edit, price, used, after in reversed(following):
            stack.append((at + used, after, cost + price, depth + 1, edit))
    return best, audit


def _replayed(letters: str, audit: str) -> tuple[list[int | None], list[str | None]]:
    """For every turn of the repaired conversation the turn it was, if any,
    and its new role, if any."""
    places, roles, state, at = [], [], EMPTY, 0
    for edit in audit:
        if edit != "D":
            places.append(None if edit == "I" else at)
            roles.append(None if edit == "K" else "user" if _SPEAKER[state] == "u" else "assistant")
            state = _kept(state, letters[at].lower()) if edit == "K" else _AFTER[state]
        at += edit != "I"
    return places, roles


def _searched(conversations: DataFrame) -> DataFrame:
    """``conv, letters`` with the repair of each conversation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for letters in batch.column(1).to_pylist():
                initials = letters.translate(str.maketrans(CUT_OFF + UNUSABLE, SOUND + SOUND))
                illegal = sum(initials[i : i + 2] not in LEGAL for i in range(len(initials) - 1))
                cost, audit = cheapest_edits(letters)
                found.append((illegal, cost, audit, *_replayed(letters, audit)))
            columns = zip(*found) if found else [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=names)

    names = ["conv", "illegal", "cost", "audit", "places", "roles"]
    kind = conversations.schema["conv"].dataType.simpleString()
    return conversations.select("conv", "letters").mapInArrow(
        run, f"conv {kind}, illegal bigint, cost bigint, audit string, places array<bigint>, roles array<string>"
    )


def repair_conversations(turns: DataFrame, id: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and its turns after the repair.

    The first has one row a conversation: ``gaps`` in whole-number turns, the
    numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of
    ``illegal`` neighbours, the ``cost`` of the repair and its ``audit``. The
    second has ``conv_id, place, role, text``.

    Turns of equal order are sorted by role and text (by hash where the first
    64 characters agree). NULL roles and texts count as empty. Rows without an
    id are left out; an empty table gives two empty results.
    """
    says = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text)]
    a, b = turn_hashes(*says)
    rows = turns.select(F.col(f"`{id}`").alias("conv"), F.col(f"`{order}`").alias("turn"), says[0].alias("role"), says[1].alias("text"), a.alias("a"), b.alias("b"))
    rows = rows.where("conv is not null")
    last = F.regexp_extract("text", f"({VISIBLE})[\\x20\\x09-\\x0D]*\\z", 1)
    brief = rows.select("conv", "turn", F.left("role", F.lit(64)).alias("speaker"), F.left("text", F.lit(64)).alias("opening"), "a", "b", last.alias("last"))
    placed = stored(numbered(brief, "conv", ["turn", "speaker", "opening", "a", "b"]).drop("opening"), "turns-in-order")

    firsts = placed.groupBy("conv", "a", "b").agg(F.min("place").alias("place")).select("conv", "place", F.lit(True).alias("new"))
    judged = placed.join(firsts, ["conv", "place"], "left").withColumn(
        "fault", F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated").otherwise("")
    )
    initial = F.left("speaker", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("x")
    letter = F.when(F.col("fault") == "", initial).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(F.translate(initial, SOUND, UNUSABLE))
    judged = stored(judged.select("conv", "place", "turn", "fault", letter.alias("letter")), "faults")

    in_order = lambda at, value: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, value))), lambda s: s[value]), "")
    pieces = judged.groupBy("conv", F.floor(F.col("place") / PIECE).alias("piece")).agg(in_order("place", "letter").alias("letters"))
    repairs = stored(_searched(pieces.groupBy("conv").agg(in_order("piece", "letters").alias("letters"))), "repairs")

    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    turn = F.col("turn")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0)).cast("long").alias("gaps")
    report = judged.groupBy("conv").agg(gaps, count("blank"), count("duplicate"), count("truncated")).join(repairs.drop("places", "roles"), "conv")

    edits = repairs.select("conv", F.posexplode(F.arrays_zip("places", "roles")).alias("place", "edit")).select("conv", "place", "edit.places", "edit.roles")
    sources = placed.select("conv", F.col("place").alias("places"), "a", "b")
    # Repeated turns were deleted, so a conversation has each content once.
    contents = rows.groupBy("conv", "a", "b").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    kept = edits.where("places is not null").join(sources, ["conv", "places"]).join(contents, ["conv", "a", "b"])
    kept = kept.select("conv", "place", F.coalesce("roles", "role").alias("role"), "text")
    repaired = kept.union(edits.where("places is null").select("conv", "place", "roles", F.lit("")))
    return report.withColumnRenamed("conv", id), repaired.withColumnRenamed("conv", id)


def conversation_digests(turns: DataFrame, id: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text``, joined by line breaks.
    A digest has to read its text in order; turns pass through one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and conv == current:
                    digest.update(b"\n")
                else:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256()
                digest.update(line.encode())
            yield made(done)
        if digest is not None:
            yield made([(current, digest.hexdigest())])

    made = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], names=[id, "sha256"])
    lines = turns.select(F.col(f"`{id}`"), "place", F.concat_ws(":", "role", "text").alias("line")).repartition(id).sortWithinPartitions(id, "place").select(id, "line")
    kind = lines.limit(0).toArrow().schema.field(0).type
    return lines.mapInArrow(run, f"`{id}` {lines.schema[id].dataType.simpleString()}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of :func:`repair_conversations` with a digest of the repaired
    turns, for every ``conv_id`` of ``conversations``; zeros for those without
    a turn.
    """
    report, repaired = repair_conversations(turns)
    found = conversations.select("conv_id").distinct().join(report, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    digest = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest)
