"""Near duplicates by a chosen-path search over minwise tokens.

Every distinct shingle set is sketched by 64 minwise tokens. In each of several
independent trees, documents branch by the tokens at chosen coordinates. Documents
in a small node are compared exhaustively. In a large one, all are compared with
one of them, the pivot; those nearly equal to it go no further, since whatever
resembles them resembles the pivot too, and the rest branch again by two more
tokens. A large group of copies thus shrinks around a few pivots instead of being
paired off.

This comparison uses sketches and a low threshold, and joins documents into rough
groups only. Links are then confirmed on the full shingle sets inside each group;
in a large group of documents that are merely alike, rare shingles tell which to compare.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.columns import buffers, cut, slices, texts_of, tidy
from rentscope.llm.components import components
from rentscope.llm.membership import likely_rows
from rentscope.llm.rarest import links_by_rarest
from rentscope.llm.shingles import COORDINATES, minwise, whole_sets

#: Independent trees, each rooted at two tokens. A pair at the threshold shares a root with a chance of 0.64, so
#: sixteen trees miss about one in ten million.
TREES = 16
#: Documents of a node that are compared exhaustively.
SMALL = 2048
#: Share of equal tokens from which documents of a small node are grouped.
GROUPED = 0.5
#: Shares from which a document is grouped with a pivot, and from which it needs no further branching. What is
#: linked with an absorbed document differs from the pivot by a fifth more at most, and so is grouped too. Pages of
#: one template are absorbed as well: branching hardly parts them, and would double their entries at each level.
NEAR_PIVOT, ABSORBED = 0.2, 0.5
#: Documents of a group whose full sets meet in one task.
CELL = 4096

_SKETCH = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key", pa.binary()), ("sketch", pa.binary())])
_LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_NODE = pa.schema([("node", pa.int64()), ("doc_id", pa.int64())])


def _sketches(words: int):
    @tidy
    def sketch(batches):
        for part in slices(batches):
            sets = whole_sets(buffers(part.column("text")), words)
            tokens = iter(minwise(filled)) if (filled := [s for s in sets if len(s)]) else iter(())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([next(tokens).astype(np.uint16).tobytes() if len(s) else b"" for s in sets], pa.binary())], schema=_SKETCH)
    return sketch


def _tokens(column) -> np.ndarray:
    data = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.frombuffer(b"".join(data.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def _child(parent, coordinate, tokens: np.ndarray) -> np.ndarray:
    """Node numbers made of the parent's, the coordinate and the token there."""
    x = (parent.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (tokens.astype(np.uint64) << np.uint64(7)) ^ coordinate.astype(np.uint64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(30))).view(np.int64)


def _roots(trees: int):
    @tidy
    def roots(batches):
        for b in batches:
            if b.num_rows:
                tokens, ids = _tokens(b.column("sketch")), b.column("doc_id")
                for t in range(trees):
                    node = np.full(len(ids), t + 1)
                    for c in (2 * t, 2 * t + 1):
                        node = _child(node, np.full(len(ids), c), tokens[:, c])
                    yield pa.RecordBatch.from_arrays([pa.array(node), ids], schema=_NODE)
    return roots


def equal_tokens(tokens: np.ndarray) -> np.ndarray:
    """How many tokens each two rows have in common."""
    if len(tokens) < 32:
        return np.count_nonzero(tokens[:, None] == tokens, axis=2)
    equal = np.zeros((len(tokens), len(tokens)), np.uint8)
    for column in np.ascontiguousarray(tokens.T):
        equal += (column[:, None] == column).view(np.uint8)
    return equal


def same_labels(near: np.ndarray) -> np.ndarray:
    """The smallest index each row is connected with, for a symmetric matrix of links."""
    labels = np.arange(len(near))
    while True:
        new = np.where(near, labels, len(near)).min(axis=1)
        if (new == labels).all():
            return labels
        labels = new


def _compare_small(table: pa.Table) -> pa.Table:
    """Links between similar documents of each small node, a star for each group."""
    table = table.sort_by([("node", "ascending"), ("doc_id", "ascending")])
    nodes, ids, tokens = table["node"].to_numpy(), table["doc_id"].to_numpy(), _tokens(table["sketch"])
    bounds = np.flatnonzero(np.diff(nodes)) + 1
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for lo, hi in zip([0, *bounds.tolist()], [*bounds.tolist(), len(nodes)]):
        near = equal_tokens(tokens[lo:hi]) >= GROUPED * COORDINATES
        linked = np.flatnonzero(near.sum(axis=1) > 1)
        if len(linked):
            members, labels = ids[lo:hi][linked], same_labels(near[np.ix_(linked, linked)])
            rest = np.flatnonzero(labels != np.arange(len(labels)))
            a.append(members[rest])
            b.append(members[labels[rest]])
    return pa.table([np.concatenate(a), np.concatenate(b)], schema=_LINK)


@tidy
def _with_pivot(batches):
    """Share of tokens that each document has in common with its node's pivot, and its two child nodes.

    The coordinates to branch by are chosen by the node's number.
    """
    for b in batches:
        if b.num_rows:
            nodes, tokens = b.column("node").to_numpy(), _tokens(b.column("sketch"))
            share = (tokens == _tokens(b.column("pivot_sketch"))).mean(axis=1)
            first = (nodes.view(np.uint64) % np.uint64(COORDINATES)).astype(np.int64)
            step = 1 + (nodes.view(np.uint64) >> np.uint64(40)).astype(np.int64) % (COORDINATES - 1)
            left, right = (_child(nodes, at, tokens[np.arange(len(nodes)), at]) for at in (first, (first + step) % COORDINATES))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("pivot"), pa.array(share), pa.array(left), pa.array(right)],
                                             names=["doc_id", "pivot", "share", "left", "right"])


def rough_groups(sketches: DataFrame, trees: int = TREES, small: int = SMALL) -> DataFrame:
    """(node, root) of groups that hold all similar pairs, found by the trees.

    Only numbers of nodes and documents are counted and joined over all trees;
    sketches travel with the documents that share a node.
    """
    links, parts = [], int(sketches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sketches = sketches.select("doc_id", "sketch")
    nodes = sketches.mapInArrow(_roots(trees), "node long, doc_id long")
    while True:
        shared = cut(nodes.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("pivot")).where("size > 1"))
        few, most = shared.agg(F.sum(F.when(F.col("size") <= small, F.col("size"))), F.max("size")).first()
        if few:
            links.append(nodes.join(shared.where(F.col("size") <= small).select("node"), "node").join(sketches, "doc_id")
                         .withColumn("part", F.pmod("node", F.lit(few // 50_000 + parts)))
                         .groupBy("part").applyInArrow(_compare_small, "a long, b long"))
        if (most or 0) <= small:
            break
        pivots = shared.where(F.col("size") > small).join(sketches.toDF("pivot", "pivot_sketch"), "pivot")
        compared = cut(nodes.join(pivots, "node").join(sketches, "doc_id").select("node", "doc_id", "pivot", "sketch", "pivot_sketch")
                       .mapInArrow(_with_pivot, "doc_id long, pivot long, share double, left long, right long"))
        links.append(compared.where(F.col("share") >= NEAR_PIVOT).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")))
        nodes = compared.where(F.col("share") < ABSORBED).select(F.explode(F.array("left", "right")).alias("node"), "doc_id")
    found = sketches.sparkSession.createDataFrame([], "a long, b long")
    for part in links:
        found = found.union(part)
    return components(found)


def confirmed(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Labels of the sets connected by links of at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    at, labels = np.cumsum(sizes) - sizes, np.arange(len(sets))
    mark = np.zeros(flat.max() + 1, np.int32)
    for i in range(len(sets)):
        if (labels == labels[i]).all():
            break
        own = flat[at[i]:at[i] + sizes[i]]
        mark[own] = 1
        both = np.add.reduceat(mark[flat], at)
        mark[own] = 0
        near = np.unique(labels[100 * both >= percent * (sizes + sizes[i] - both)])
        if len(near) > 1:
            labels[np.isin(labels, near)] = near[0]
    return labels


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in column.to_pylist()]


def exact_links(texts: DataFrame, groups: DataFrame, words: int, percent: int, cell: int = CELL) -> DataFrame:
    """Links (a, b) that connect the documents of each group as their full sets do.

    A group is dealt into cells of bounded size, each with the group's root. Where
    that doesn't connect the whole group, its documents are searched by their rarest
    shingles, so that only likely pairs meet across cells.
    """
    members = groups.union(groups.select("root", "root").distinct()).toDF("doc_id", "root")
    sizes = groups.groupBy("root").agg(F.ceil((F.count("*") + 1) / cell).alias("cells"))
    members = cut(members.join(sizes, "root"))

    @tidy
    def read(batches):
        for b in slices(batches):
            sets = whole_sets(buffers(b.column("text")), words)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["doc_id", "shingles"])

    sets = likely_rows(texts, members.select("doc_id"), work=read, schema="doc_id long, shingles binary").dropDuplicates(["doc_id"])
    dealt = members.join(sets, "doc_id").withColumn("cell", F.explode(
        F.when(F.col("doc_id") == F.col("root"), F.sequence(F.lit(0).cast("long"), F.col("cells") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("doc_id"), F.col("cells"))))))

    def connect(table: pa.Table) -> pa.Table:
        ids, root = table["doc_id"].to_numpy(), table["root"][0].as_py()
        labels = confirmed(_sets(table["shingles"]), percent)
        return pa.table({"a": ids, "b": ids[labels], "root": table["root"], "cell": table["cell"], "cells": table["cells"],
                         "stray": labels != labels[np.flatnonzero(ids == root)[0]]})

    inside = cut(dealt.groupBy("root", "cell").applyInArrow(connect, "a long, b long, root long, cell long, cells long, stray boolean"))
    mixed = inside.where("stray AND cells > 1").select("root").distinct()
    if mixed.isEmpty():
        return inside.select("a", "b")
    spread = dealt.where("cells > 1 AND (doc_id != root OR cell = 0)").join(mixed, "root", "left_semi")
    return inside.select("a", "b").union(links_by_rarest(spread, inside.select("a", "b"), percent))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, trees: int = TREES, cell: int = CELL,
                    small: int = SMALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked where the Jaccard similarity of their sets of word shingles
    is at least ``percent``; letters A-Z count as lower case. component_id is the
    smallest doc_id reachable by links, and that document is kept. A text of fewer
    words than a shingle is one shingle; documents without words, or with a null
    text, are linked with nothing. Rows without an id are left out; rows that repeat
    an id must repeat the text too, and share their result.
    """
    texts = texts_of(docs, id_col, text_col)
    sketches = cut(texts.mapInArrow(_sketches(words), "doc_id long, n_shingles long, key binary, sketch binary"))
    filled = sketches.where("n_shingles > 0")
    distinct = cut(filled.groupBy("key").agg(F.min(F.struct("doc_id", "sketch")).alias("d")).select("key", "d.doc_id", "d.sketch"))
    groups = rough_groups(distinct, trees, small)
    roots = components(exact_links(texts, groups, words, percent, cell))
    classes = (distinct.select("key", F.col("doc_id").alias("node")).join(roots, "node", "left")
               .select("key", F.coalesce("root", "node").alias("component")))
    return (sketches.join(classes, (sketches["key"] == classes["key"]) & (sketches["n_shingles"] > 0), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
                    (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept")))


def near_duplicates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, with the one that is kept."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=2)
