"""Cheapest repairs of damaged conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Faulty turns can be deleted, given another role or kept at a
price, and empty turns inserted. The repair is found by iterative-deepening A*: a
depth-first search tries edits in alphabetical order and gives up beyond a cost bound,
which rises until a path is accepted. Steps from which nothing was accepted are
remembered with the cost that was left, over all bounds. So the first accepted path is
the cheapest one and, of equally cheap ones, the alphabetically least.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, REROLE: 1}
#: Price of leaving a turn in that breaks off.
TRUNCATED_COST = 5
SPACES = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

#: What a conversation can be after some turns, and the state behind each role's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: The role that an inserted or changed turn gets in each state; no other one fits.
FITTING = "uuau"
SOUND = (START, ASSISTANT)

_REPORT = pa.schema([("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()),
                     ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                     ("turns", pa.list_(pa.struct([("print", pa.int64()), ("role", pa.string())])))])


class Repair(NamedTuple):
    cost: int
    audit: str


def _edits(initial: str, fault: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, state after it) of a turn's edits in alphabetical order. Blank and duplicate turns can only go."""
    found = [(DELETE, COSTS[DELETE], state)]
    if fault not in "bd":
        price, fitting = TRUNCATED_COST if fault == "t" else 0, FITTING[state]
        if initial in NEXT[state]:
            found.append((KEEP, price, NEXT[state][initial]))
        found.append((REROLE, price + COSTS[REROLE], NEXT[state][fitting]))
    return found


EDITS = {(i, f): [_edits(i, f, q) for q in range(4)] for i in "sua?" for f in "bdt."}


def least_costs(initials: str, faults: str) -> list[list[int]]:
    """A lower bound of the cost from each turn on, by state.

    It is the cost under a looser rule, by which a system turn may also stand alone.
    """
    ahead = [0, 0, COSTS[INSERT], 0]
    bounds = [ahead]
    for turn in zip(reversed(initials), reversed(faults)):
        here = [min(cost + ahead[after] for _, cost, after in edits) for edits in EDITS[turn]]
        for _ in range(2):  # an inserted turn leads to another state at the same place
            here = [min(here[q], COSTS[INSERT] + here[NEXT[q][FITTING[q]]]) for q in range(4)]
        bounds.append(here)
        ahead = here
    return bounds[::-1]


def cheapest_repair(initials: str, faults: str) -> Repair:
    """The cheapest edits of a conversation, as the initials of their names.

    ``initials`` has each turn's role as s, u, a or ?, ``faults`` b (blank), d (duplicate), t (truncated) or a dot.
    """
    bounds, failed, n = least_costs(initials, faults), {}, len(initials)
    insert = [(INSERT, COSTS[INSERT], NEXT[q][FITTING[q]]) for q in range(4)]
    choices = {turn: [[e[0], insert[q], *e[1:]] for q, e in enumerate(edits)] for turn, edits in EDITS.items()}
    limit = bounds[0][START]
    while True:
        # Each entry: place, state, cost left, edits not yet tried. The path holds the edits that led there.
        path, stack = [], [(0, START, limit, None)]
        while stack:
            at, state, left, edits = stack.pop()
            if edits is None:
                if at == n and state in SOUND:
                    return Repair(limit - left, "".join(path))
                edits = iter(choices[initials[at], faults[at]][state] if at < n else [insert[state]])
            for edit, cost, after in edits:
                to, rest = at + (edit != INSERT), left - cost
                if rest >= bounds[to][after] and rest > failed.get((to, after), -1):
                    stack += [(at, state, left, edits), (to, after, rest, None)]
                    path.append(edit)
                    break
            else:
                failed[at, state] = left
                if path:
                    path.pop()
        limit += 1


def _report(conv_id: int, turns: list[int | None], initials: str, faults: str, prints: np.ndarray) -> tuple:
    """A conversation's row of the report, from its turns' codes in order."""
    first = np.zeros(len(prints), bool)
    first[np.unique(prints, return_index=True)[1]] = True
    faults = "".join("d" if f != "b" and not new else f for f, new in zip(faults, first.tolist()))
    cost, audit = cheapest_repair(initials, faults)
    repaired, at, state = [], 0, START
    for edit in audit:
        role = FITTING[state] if edit in (INSERT, REROLE) else initials[at] if edit == KEEP else None
        if role:
            repaired.append({"print": None if edit == INSERT else int(prints[at]), "role": None if edit == KEEP else ROLES[role]})
            state = NEXT[state][role]
        at += edit != INSERT
    known = {t for t in turns if t is not None}
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return conv_id, gaps, *(faults.count(f) for f in "bdt"), illegal, cost, audit, repaired


def _with_print(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    return (turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
            .withColumn("print", F.xxhash64("role", "text")))


def repair_reports(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in a table of conv_id, turn, role and text.

    Turns are taken by number, null first, and by content where numbers are equal. A
    turn's fault is the first that holds: blank (white space only), duplicate (role and
    text seen earlier) or truncated (its last character doesn't end a sentence).
    Nulls in role and text are empty; a role is known by its initial s, u or a. Rows
    without conv_id are left out, and so are other columns.

    Columns: conv_id, gaps (numbers missing between the least and the greatest),
    blank, duplicate, truncated, illegal (neighbours whose roles can't follow each
    other), cost, audit (initials of the edits) and turns (the repaired conversation:
    print of the source turn, null if inserted, and its new role, null if kept).
    A conversation is held as some 20 bytes a turn; its texts aren't gathered.
    """
    end = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(*".!?"), ".").otherwise("t")
    initial = F.left("role", F.lit(1))
    codes = _with_print(turns).select("conv_id", F.struct(
        "turn", "print", F.when(initial.isin(*"sua"), initial).otherwise("?").alias("initial"), fault.alias("fault")).alias("code"))
    listed = codes.groupBy("conv_id").agg(F.sort_array(F.collect_list("code")).alias("codes")).select(
        "conv_id", F.col("codes.turn"), F.array_join("codes.initial", "").alias("initials"),
        F.array_join("codes.fault", "").alias("faults"), F.col("codes.print"))

    def solve(batches):
        for b in batches:
            for i in range(0, b.num_rows, 1000):
                part = b.slice(i, 1000)
                rows = [_report(c, t, r, f, np.array(p)) for c, t, r, f, p in zip(*(x.to_pylist() for x in part.columns))]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k.type) for x, k in zip(zip(*rows), _REPORT)], schema=_REPORT)

    return listed.mapInArrow(solve, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                                    "audit string, turns array<struct<print: long, role: string>>")


def repaired_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text) of the repaired conversations, numbered from 0. Inserted turns have an empty text.

    No two turns of a repaired conversation are equal unless inserted, so a turn's
    print finds its text.
    """
    texts = _with_print(turns).dropDuplicates(["conv_id", "print"]).select("conv_id", "print", F.col("role").alias("own"), "text")
    wanted = reports.select("conv_id", F.posexplode("turns").alias("turn", "edit")).select("conv_id", "turn", "edit.*")
    return wanted.join(texts, ["conv_id", "print"], "left").select(
        "conv_id", "turn", F.coalesce("role", "own").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
