"""Similar sets found by their rarest shingles.

Documents of one template can be alike by half or more without one being a copy of
another, so neither sketches nor shared groups tell which pairs to compare. Their
rarest shingles do: when all sets are put in one order, rarest first, two sets of a
given similarity must share one of their first few. What a template gives to all its
documents comes last and brings no pairs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import cut
from rentscope.llm.components import components

#: Bits of the counters that shingles are counted in. Shingles that share a counter are only taken for more common.
COUNTER_BITS = 20


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _counts(sets: DataFrame) -> np.ndarray:
    """How many shingles of all sets fall on each counter."""
    def count(batches):
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for b in batches:
            for s in b.column(0).to_pylist():
                total[_counters(np.frombuffer(s, np.uint64))] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    found = sets.select("shingles").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    total[found["counter"].to_numpy()] = found["n"].to_numpy()
    return total


def _ordered(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, shingles, first): each set, and as many of its rarest shingles as a similar set can lack, and one more."""
    counts = sets.sparkSession.sparkContext.broadcast(_counts(sets))

    def order(batches):
        for b in batches:
            for i in range(0, b.num_rows, 500):
                part = b.slice(i, 500)
                whole = [np.frombuffer(s, np.uint64) for s in part.column("shingles").to_pylist()]
                first = [s[np.argsort(counts.value[_counters(s)], kind="stable")[:len(s) * (100 - percent) // 100 + 1]] for s in whole]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array([s.view(np.int64) for s in x], pa.list_(pa.int64())) for x in (whole, first))],
                    names=["doc_id", "shingles", "first"])

    return cut(sets.select("doc_id", "shingles").mapInArrow(order, "doc_id long, shingles array<long>, first array<long>"))


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have at least this Jaccard similarity."""
    pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
            .select("a", "b", F.size("x").alias("m"), F.size("y").alias("n"), F.size(F.array_intersect("x", "y")).alias("both")))
    return cut(both.where(100 * F.col("both") >= percent * (F.col("m") + F.col("n") - F.col("both"))).select("a", "b"))


def links_by_rarest(sets: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that, with the known ones, connect the sets as all links of this similarity do.

    ``sets`` has each doc_id once, with its ascending shingles as bytes. All documents
    that share a rare shingle are compared with one of them first, which connects
    groups of copies; then only documents that aren't connected yet are paired.
    """
    sets = _ordered(sets, percent)
    # "rest" counts the shingles from this one on. Two sets that share no rarer one have at most that many in common.
    entries = cut(sets.select("doc_id", F.size("shingles").alias("n"), F.posexplode("first").alias("at", "shingle"))
                  .select("shingle", "doc_id", "n", (F.col("n") - F.col("at")).alias("rest")))
    shared = entries.groupBy("shingle").agg(F.count("*").alias("size"), F.min(F.struct("doc_id", "n", "rest")).alias("p")).where("size > 1")
    enough = f"least({{0}}rest, {{1}}rest) * {100 + percent} >= {percent} * ({{0}}n + {{1}}n)"

    def labelled(rows: DataFrame, links: DataFrame) -> DataFrame:
        roots = components(links).withColumnRenamed("node", "doc_id")
        return rows.join(roots, "doc_id", "left").withColumn("label", F.coalesce("root", "doc_id")).drop("root")

    stars = entries.join(shared, "shingle").where("doc_id != p.doc_id").where(enough.format("", "p."))
    stars = _similar(stars.select(F.col("doc_id").alias("a"), F.col("p.doc_id").alias("b")), sets, percent)

    # Of two sets, the smaller shares one of fewer first shingles ("near"); one of the two isn't in the shingle's main group.
    entries = cut(labelled(entries.join(shared.select("shingle"), "shingle"), known.union(stars))
                  .withColumn("near", F.col("rest") * (100 + percent) >= 2 * percent * F.col("n")))
    mixed = (entries.groupBy("shingle", "label").agg(F.count("*").alias("size"), F.max("near").alias("near"))
             .groupBy("shingle").agg(F.max(F.struct("size", "label")).alias("m"), F.count("*").alias("labels"), F.max("near").alias("near"))
             .where("labels > 1 AND near").select("shingle", F.col("m.label").alias("main")))
    entries = cut(entries.join(mixed, "shingle"))
    others = entries.where("label != main")
    pairs = [x.alias("x").join(y.alias("y"), "shingle").where("x.label != y.label").where(enough.format("x.", "y."))
             .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
             for x, y in ((others.where("near"), entries), (others, entries.where("near")))]
    return stars.union(_similar(pairs[0].union(pairs[1]), sets, percent))
