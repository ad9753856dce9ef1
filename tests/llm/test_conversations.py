"""Conversation operators against plain computations on small tables that the tests make up."""

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from rentscope.llm.digests import joined_digests
from rentscope.llm.prefixes import end_digests, prefix_tree
from rentscope.llm.repair import cheapest_repair, repair_reports, repaired_turns

SCHEMA = "node string, conv_id long, turn int, role string, text string"


def invented(seed):
    """Made-up chat turns with shared starts, a crowd of equal conversations, gaps, nulls, repeated rows and a long one."""
    draw, rows = random.Random(seed), []
    for c in range(120):
        texts = ["same start", "same second"] if c % 3 == 0 else []
        texts += [] if c < 40 else draw.choices(["yes.", "no. ", "why?", "cut off", "", " ", "a b  c."], k=draw.randint(1, 6))
        rows += [("x", c * 7 - 50, t + (t > 2), "user" if t % 2 == 0 else draw.choice(["assistant", "system"]), x) for t, x in enumerate(texts)]
    rows += [("x", 5000, t, "assistant" if t % 2 else "user", f"turn {t}.") for t in range(900)]
    return rows + [rows[0], ("x", 9000, None, None, None), ("x", 9001, 4, "", None), ("x", None, 0, "user", "no conversation")]


def listed(rows):
    found = defaultdict(list)
    for _, c, t, role, text in rows:
        if c is not None:
            found[c].append((t is not None, t, role or "", text or ""))
    return {c: [(t, role, text) for _, t, role, text in sorted(turns)] for c, turns in found.items()}


@pytest.mark.parametrize("block_bytes", [1 << 24, 900])
def test_prefix_tree(spark, block_bytes):
    rows = invented(1)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    extra = spark.createDataFrame([(7777,), (7777,), (5000,), (None,)], "conv_id long")
    nodes, ends = prefix_tree(turns, extra, block_bytes)
    whole = {c: tuple(t[1:] for t in turns) for c, turns in listed(rows).items()} | {7777: ()}
    members = defaultdict(list)
    for c, path in whole.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = (defaultdict(int) for _ in range(3))
    for path in members:
        children[path[:-1]] += bool(path)
    for path, own in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += children[path] == 0
            saved[path[:d]] += (len(own) - 1) * len(path[-1][1].split()) if path else 0
    want = [(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()]
    got = [tuple(r) for r in nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens").collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    at_end = defaultdict(list)
    for c, path in whole.items():
        at_end[path].append(c)
    want = sorted(hashlib.sha256(",".join(map(str, sorted(m))).encode()).hexdigest() for m in at_end.values())
    assert sorted(r.sha256 for r in end_digests(ends).collect()) == want


def test_prefix_tree_of_nothing(spark):
    nodes, ends = prefix_tree(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0
    nodes, _ = prefix_tree(spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1,), (2,)], "conv_id long"))
    assert [(r.depth, r.n_convs, r.n_leaves) for r in nodes.collect()] == [(0, 2, 1)]


def plain_repair(initials, faults):
    """Least (cost, edits) by trying whole edit strings in order of cost, then letters."""
    after = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
    heap, seen = [(0, "", 0, 0)], set()
    while heap:
        cost, edits, i, q = heapq.heappop(heap)
        if i == len(initials) and q in (0, 3):
            return cost, edits
        if (i, q) in seen:
            continue
        seen.add((i, q))
        steps = [(5, "I", i, after[q][x]) for x in "ua" if x in after[q]]
        if i < len(initials):
            steps.append((2, "D", i + 1, q))
            if faults[i] not in "bd":
                price = 5 * (faults[i] == "t")
                steps += [(price + 1, "R", i + 1, after[q][x]) for x in "ua" if x in after[q]]
                steps += [(price, "K", i + 1, after[q][initials[i]])] if initials[i] in after[q] else []
        for c, edit, *place in steps:
            heapq.heappush(heap, (cost + c, edits + edit, *place))


def test_repairs_are_cheapest_and_first():
    draw = random.Random(2)
    for n in [*range(10)] * 150 + [300]:
        initials, faults = "".join(draw.choices("suuaa?", k=n)), "".join(draw.choices("....tbd", k=n))
        assert tuple(cheapest_repair(initials, faults)) == plain_repair(initials, faults), (initials, faults)
    assert len(cheapest_repair("sua" * 20_000, "." * 60_000).audit) >= 60_000


def test_reports_and_repaired_turns(spark):
    rows = [
        # Made-up chats: a sound one, one with each fault, one that only insertion saves, nulls in every column.
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
        (2, 3, "user", "Hi!"), (2, 5, "user", "Hi!"), (2, 6, "assistant", " \t"), (2, 9, "assistant", "and then"), (2, 10, "tool", "Done."),
        (3, None, None, None), (3, None, "user", "Only one."), (None, 1, "user", "left out"),
    ]
    turns = spark.createDataFrame([("x", *r) for r in rows], SCHEMA)
    reports = repair_reports(turns)
    got = {r.conv_id: tuple(r)[1:8] for r in reports.collect()}
    assert got == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 3, 7, "KDDDR"), 3: (0, 1, 0, 0, 1, 4, "DD")}
    fixed = sorted(map(tuple, repaired_turns(turns, reports).collect()))
    assert fixed == [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"),
                     (2, 0, "user", "Hi!"), (2, 1, "assistant", "Done.")]
    assert repair_reports(turns.limit(0)).count() == 0


def test_repair_of_invented_chats(spark):
    rows = invented(4)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    reports = repair_reports(turns)
    got = {r.conv_id: (r.cost, r.audit) for r in reports.collect()}
    assert got.keys() == listed(rows).keys()
    fixed = defaultdict(list)
    for r in sorted(repaired_turns(turns, reports).collect()):
        fixed[r.conv_id].append(r.role[0])
    for c, (cost, audit) in got.items():
        roles = "".join(fixed[c])
        assert len(roles) == len(audit) - audit.count("D") and roles.removeprefix("s") == "ua" * (len(roles) // 2)


def test_joined_digests_span_batches(spark):
    rows = [(k % 3, -k, None if k % 7 == 0 else f"t{k}") for k in range(30_000)]
    want = {k: hashlib.sha256("|".join(t for j, _, t in reversed(rows) if j == k and t is not None).encode()).hexdigest() for k in range(3)}
    frame = spark.createDataFrame(rows, "k int, at int, t string").repartition(6)
    assert {r.k: r.sha256 for r in joined_digests(frame, "k", "at", "t", "|").collect()} == want
