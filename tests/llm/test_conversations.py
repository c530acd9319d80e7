"""The conversation trie and repair against plain versions. All turns are made
up for the tests."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopsentry.llm import conversation_repair, prefix_trie, turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", "system", "tool", "", None]


@pytest.fixture(scope="module")
def talks(spark):
    """Few different turns, so that conversations share beginnings; copies, a
    long one, ties, NULLs and rows without an id."""
    draw = random.Random(5)
    rows = []
    for conv in range(60):
        n = draw.choice([1, 2, 3, 5, 8, 9, 17])
        rows += [(conv, i, draw.choice(ROLES[:2]), draw.choice(["Yes.", "a b"])) for i in range(n)]
    rows += [(100 + c, i, "user", f"turn {i}.") for c in range(30) for i in range(20)]
    rows += [(200, i // 2 if i % 7 else None, draw.choice(ROLES), draw.choice(["Hm.", "", None, " \t", "x"])) for i in range(90)]
    rows += [(201, 3, "user", "the same")] * 50 + [(None, 1, "user", "nobody's"), (None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def sorted_turns(df):
    found = defaultdict(list)
    for r in df.where("conv_id is not null").collect():
        found[r.conv_id].append((r.turn, r.role or "", r.text or ""))
    return {c: sorted(t, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2])) for c, t in found.items()}


def digest(lines, by):
    return hashlib.sha256(by.join(lines).encode()).hexdigest()


def test_places_are_gapless_however_rows_lie(spark, talks):
    rows = turns.numbered(talks, "conv_id", ["turn", "role", "text"]).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.conv_id].append(r)
    assert len(rows) == talks.count()
    for own in found.values():
        own.sort(key=lambda r: r.place)
        assert [r.place for r in own] == list(range(len(own)))
        keys = [(r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or "") for r in own]
        assert keys == sorted(keys)


def test_values_are_carried_over_stretches(spark, monkeypatch):
    monkeypatch.setattr(turns, "STRETCH", 4)
    rows = spark.range(50).select((F.col("id") % 2).alias("k"), F.floor(F.col("id") / 2).alias("at"), F.col("id").alias("v"))
    for backwards in (False, True):
        for r in turns.carried(rows, "k", "at", {"v": "sum"}, F.sum, lambda a, b: a + b, backwards).collect():
            others = range(r["at"] + 1, 25) if backwards else range(r["at"])
            assert r["sum"] == sum(2 * i + r["k"] for i in others)


def test_trie_equals_a_plain_one(spark, talks):
    # Ties are ordered by a hash, so every turn gets a place of its own first.
    talks = turns.numbered(talks, "conv_id", ["turn", "role", "text"]).select("conv_id", F.col("place").alias("turn"), "role", "text")
    given = {c: [t[1:] for t in own] for c, own in sorted_turns(talks).items()}
    given[999] = []
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(given):
        ends[tuple(given[c])].append(str(c))
        for d in range(len(given[c]) + 1):
            members[tuple(given[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[k] for k in children[node])
    expected = sorted(
        (own[0], len(n), members[n[:-1]][0] if n else -1, len(own), len(children[n]), leaves[n], saved[n], digest(ends[n], ","))
        for n, own in members.items()
    )
    ids = talks.select("conv_id").union(spark.createDataFrame([(999,), (None,)], "conv_id bigint"))
    found = prefix_trie.trie_report(talks, ids).na.fill(-1, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, found)) == expected


def test_empty_trie(talks):
    assert prefix_trie.trie_report(talks.limit(0)).count() == 0
    only_ids = prefix_trie.trie_report(talks.limit(0), talks).collect()
    assert [(r.conv_id, r.depth, r.n_convs, r.n_leaves) for r in only_ids] == [(0, 0, 92, 1)]


def plain_search(letters):
    """Cheapest and then alphabetically first edits, by trying every prefix in
    order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(letters) and last in ("", "a"):
            return cost, audit
        speaker = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", at, speaker))
        if at < len(letters):
            letter = letters[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, last))
            if not letter.isdigit():
                extra = int(letter.isupper())
                heapq.heappush(heap, (cost + 2 + extra, audit + "R", at + 1, speaker))
                if letter.lower() == speaker or (letter.lower() == "s" and last == ""):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, letter.lower()))


@settings(max_examples=400, deadline=None)
@given(st.text("suaxSUAX0123", max_size=14))
def test_branch_and_bound_finds_the_cheapest_edits(letters):
    assert conversation_repair.cheapest_edits(letters) == plain_search(letters)


def test_long_conversations_are_searched_in_proportion():
    cost, audit = conversation_repair.cheapest_edits("suaUx" * 20_000)
    assert len(audit) >= 100_000 and cost > 0


def test_repairs_equal_plain_ones(spark, talks):
    expected = {}
    for conv, own in sorted_turns(talks).items():
        numbers, seen, letters, faults = [t for t, _, _ in own if t is not None], set(), "", []
        for _, role, text in own:
            visible = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
            seen.add((role, text))
            faults.append(fault)
            initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
            letters += {"": initial, "truncated": initial.upper()}.get(fault, str("suax".index(initial)))
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        cost, audit = plain_search(letters)
        lines, at = [], 0
        for edit in audit:
            if edit != "D":
                role = own[at][1] if edit == "K" else "assistant" if lines and lines[-1][0] == "u" else "user"
                lines.append(f"{role}:{'' if edit == 'I' else own[at][2]}")
            at += edit != "I"
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        expected[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest(lines, "\n"))
    expected[999] = (0, 0, 0, 0, 0, 0, "", digest([], ""))
    ids = talks.where("conv_id is not null").select("conv_id").union(spark.createDataFrame([(999,)], "conv_id bigint"))
    found = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(talks, ids).collect()}
    assert found == expected


def test_nothing_to_repair(talks):
    report, repaired = conversation_repair.repair_conversations(talks.limit(0))
    assert report.count() == 0 and repaired.count() == 0
