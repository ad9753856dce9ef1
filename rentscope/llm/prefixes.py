"""The tree of shared beginnings of conversations, from their sorted order.

A node is a distinct sequence of first turns; its members are the conversations that
start with it. Training code can encode each node once instead of once a member.

Conversations are sorted by their turns' fingerprints and cut into blocks. In a block
the members of a prefix are neighbours: those around any member whose common
beginnings are long enough. A sparse table gives the least of any range of common
lengths at once, so each candidate prefix finds its left and right end by two binary
searches of its own. Figures of a prefix that reaches over a block's edge are sums
over blocks, since every node, leaf and child is counted at its last member only.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.columns import cut
from rentscope.llm.digests import joined_digests

#: Bytes of a turn on a conversation's path: a 16-byte fingerprint of role and text, then the number of words.
TURN = 20
#: Bytes of paths in a block. A task needs a small multiple of it.
BLOCK_BYTES = 1 << 24
WORDS = r"[^\x20\x09-\x0D]+"

_PARTS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("shared", pa.bool_()), ("conv_id", pa.int64()),
                    ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
                    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())])


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of each conversation: its turns in order, TURN bytes each.

    ``conversations`` names those that may have no turns. Null turn numbers come
    first; turns of equal number follow a fixed order of their content.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turn = F.concat(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)),
                    F.lpad(F.hex(F.regexp_count(text, F.lit(WORDS))), 8, "0"))
    rows = turns.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long"), F.struct("turn", turn.alias("code")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), True)
    codes = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["code"])
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(codes, "")).alias("path"))


def _blocks(found: DataFrame, block_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Two tables of (block, conv_id, path): the sorted blocks, and the same with the first path of
    the next block added to each, whose conv_id is null."""
    size = found.agg(F.sum(F.octet_length("path") + 16)).first()[0] or 0
    ranged = cut(found.repartitionByRange(max(1, math.ceil(size / block_bytes)), "path", "conv_id")
                 .withColumn("block", F.spark_partition_id()))
    firsts = ranged.groupBy("block").agg(F.min("path").alias("path"))
    filled = sorted(r["block"] for r in firsts.select("block").collect())
    before = found.sparkSession.createDataFrame(list(zip(filled[1:], filled)), "block int, before int")
    edges = firsts.join(before, "block").select(F.col("before").alias("block"), F.lit(None).cast("long").alias("conv_id"), "path")
    ranged = ranged.select("block", "conv_id", "path")
    return ranged, ranged.union(edges)


class RangeMinimum:
    """Least value of any range of an array, by a table of the minima of all ranges of 1, 2, 4, 8, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) >= 2 << len(self.levels) - 1:
            last, half = self.levels[-1], 1 << len(self.levels) - 1
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value from each first place to its last one."""
        out, sizes = np.empty(len(first), self.levels[0].dtype), last - first + 1
        for level, minima in enumerate(self.levels):
            rows = np.flatnonzero(sizes >> level == 1)
            out[rows] = np.minimum(minima[first[rows]], minima[last[rows] + 1 - (1 << level)])
        return out

    def reach(self, at: np.ndarray, least: np.ndarray, step: int) -> np.ndarray:
        """The first place from each place on, in the direction of step (1 or -1), whose value is below ``least``."""
        at = at.copy()
        for level in range(len(self.levels) - 1, -1, -1):
            minima, width = self.levels[level], 1 << level
            begin = at if step > 0 else at - width + 1
            inside = (begin >= 0) & (begin < len(minima))
            if len(minima):
                at += np.where(inside & (minima[np.clip(begin, 0, len(minima) - 1)] >= least), step * width, 0)
        return at


def common_turns(prints: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Number of first turns that each conversation shares with the next."""
    shared = np.zeros(len(starts) - 1, np.int64)
    alive, depth = np.arange(len(shared)), 0
    while len(alive):
        alive = alive[(sizes[alive] > depth) & (sizes[alive + 1] > depth)]
        alive = alive[(prints[starts[alive] + depth] == prints[starts[alive + 1] + depth]).all(1)]
        depth += 1
        shared[alive] = depth
    return shared


def _prefix_names(rows: list[bytes], owners: np.ndarray, depths: np.ndarray) -> list[bytes]:
    """Fingerprint of the first turns of each owner, for ascending depths of ascending owners; one pass over each path."""
    names, current, running, at = [], -1, None, 0
    for i, d in zip(owners.tolist(), depths.tolist()):
        if i != current:
            current, running, at = i, hashlib.md5(usedforsecurity=False), 0
        running.update(rows[i][at:d * TURN])
        at = d * TURN
        names.append(running.digest())
    return names


def block_nodes(ids: np.ndarray, rows: list[bytes], following: bytes | None) -> pa.Table:
    """What a block of sorted paths knows of its nodes. ``following`` is the next block's first path."""
    n, chain = len(rows), rows if following is None else [*rows, following]
    sizes = np.fromiter(map(len, chain), np.int64, len(chain)) // TURN
    starts, turns = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(chain), np.uint8).reshape(-1, TURN)
    words = np.concatenate([[0], np.cumsum(np.ascontiguousarray(turns[:, 16:]).view(">u4").astype(np.int64))])
    after = common_turns(np.ascontiguousarray(turns[:, :16]).view("<u8"), starts, sizes)
    within = after[:n - 1]
    if following is None:  # behind the last conversation of all nothing is shared, not even the root
        after = np.append(after, -1)
    sizes, starts = sizes[:n], starts[:n]

    # A candidate for each turn that the conversation before doesn't share, and one for the root.
    first_new = np.append(-1, within) + 1
    counts = sizes - first_new + 1
    owner = np.repeat(np.arange(n), counts)
    depth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - first_new, counts)
    common = RangeMinimum(within)
    left, right = common.reach(owner - 1, depth, -1) + 1, common.reach(owner, depth, 1)
    complete = after[right] < depth

    # Each member but the last saves the words of all turns that it shares with the next one.
    saved = np.concatenate([[0], np.cumsum(words[starts + np.maximum(after, 0)] - words[starts])])
    above = words[starts[owner] + np.maximum(depth - 1, 0)] - words[starts[owner]]
    end = right + ~complete
    leaves = np.concatenate([[0], np.cumsum(after < sizes)])

    # The parent is the candidate of one turn less that begins last before the child, or with it.
    order, child = np.lexsort((owner, depth)), np.flatnonzero(depth > 0)
    places = depth[order] * n + left[order]
    parent = order[np.searchsorted(places, (depth[child] - 1) * n + left[child], "right") - 1]
    shared, smallest = (left == 0) | ~complete, RangeMinimum(ids).over(left, right)
    names = np.array(_prefix_names(rows, owner, depth), object)
    parents, parent_ids = np.full(len(owner), None, object), np.full(len(owner), None, object)
    parents[child], parent_ids[child] = names[parent], np.where(shared[parent], None, smallest[parent])
    found = (names, parents, shared, smallest, depth, parent_ids, right - left + 1,
             np.bincount(parent[complete[child]], minlength=len(owner)), leaves[right + 1] - leaves[left],
             saved[end] - saved[left] - (end - left) * above)
    return pa.table([pa.array(c, f.type) for c, f in zip(found, _PARTS)], schema=_PARTS)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, block_bytes: int = BLOCK_BYTES
                ) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; nulls in role and text are empty.
    ``conversations`` names conversations in a column conv_id, once or more, that may
    have no turns; they end at the root. Rows without conv_id are left out, and so
    are other columns. Without conversations there is no node, not even a root.

    Nodes: node (fingerprint), parent, conv_id (smallest member), depth,
    parent_conv_id (the parent's conv_id), n_convs, n_children, n_leaves (childless
    nodes in the subtree, which includes the node) and saved_tokens (words that needn't
    be read again when each node of the subtree is read once). Ends: conv_id, node.
    A conversation is held as TURN bytes a turn; its texts aren't gathered.
    """
    sorted_paths, blocks = _blocks(paths(turns, conversations), block_bytes)

    def find(table: pa.Table) -> pa.Table:
        own = table.filter(table["conv_id"].is_valid()).sort_by([("path", "ascending"), ("conv_id", "ascending")])
        following = table.filter(table["conv_id"].is_null())["path"].to_pylist()
        return block_nodes(own["conv_id"].to_numpy(), own["path"].to_pylist(), following[0] if following else None)

    parts = cut(blocks.groupBy("block").applyInArrow(
        find, "node binary, parent binary, shared boolean, conv_id long, depth long, parent_conv_id long, n_convs long, "
              "n_children long, n_leaves long, saved_tokens long"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    across = (parts.where("shared").groupBy("node", "parent", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"), *sums))
    above = across.select(F.col("node").alias("parent"), F.col("conv_id").alias("__above"))
    nodes = (parts.where("NOT shared").drop("shared").unionByName(across).join(above, "parent", "left")
             .select("node", "parent", "conv_id", "depth", F.coalesce("parent_conv_id", "__above").alias("parent_conv_id"),
                     "n_convs", "n_children", "n_leaves", "saved_tokens"))
    return nodes, sorted_paths.select("conv_id", F.unhex(F.md5("path")).alias("node"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the conversations that end at each node: their ids ascending, joined by commas.

    Ids are first joined in the ranges of 4,096 that they fall into.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / 4096).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return joined_digests(ranges, "node", "range", "ids", ",")
