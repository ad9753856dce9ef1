"""Removing passages that occur more than once, found by difference-cover anchors.

{0, 1, 4, 14, 16} is a perfect difference set modulo 21: any two places in two
documents have a common shift below 21 that takes both to places in the set. So
fingerprints are taken only of 15-word runs that start at such places. Any two
equal windows of 35 words then contain an equal run at the same distance from
their start. Runs that occur once are dropped; around the others the match is
extended to whole windows, which are compared in the same way.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import exchange
from rentscope.llm.blocks import BLOCK_BYTES, block_count, hashed_blocks
from rentscope.llm.columns import buffers, texts_of
from rentscope.llm.hashing import Sums, word_prints

WINDOW = 35
PERIOD = 21
COVER = (0, 1, 4, 14, 16)

_RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string"
_RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
                           ("kept_sha256", pa.string())])


def spread(starts: np.ndarray, length: int) -> np.ndarray:
    """Flags of the places covered by a run of this length from any flagged start."""
    total = np.concatenate([np.zeros(1, np.int64), np.cumsum(starts)])
    return total[1:] > total[np.maximum(np.arange(len(starts)) + 1 - length, 0)]


class Block:
    """The windows of a block's documents, which are laid end to end."""

    def __init__(self, table: pa.Table, window: int):
        self.texts, self.window = buffers(table["text"].combine_chunks()), window
        prints, self.sizes = word_prints(self.texts)
        self.sums, n = Sums(prints), len(prints)
        place = np.arange(n) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        left = np.repeat(self.sizes, self.sizes) - place
        self.run = window - PERIOD + 1
        self.anchors = np.flatnonzero(np.isin(place % PERIOD, COVER) & (left >= self.run))
        self.whole = left >= window

    def runs(self) -> np.ndarray:
        """Fingerprints of the runs at cover places."""
        return self.sums.spans(self.anchors, self.anchors + self.run)

    def candidates(self, repeated: np.ndarray) -> np.ndarray:
        """Starts of the windows that contain a repeated run."""
        found = np.zeros(len(self.whole), bool)
        found[self.anchors[repeated]] = True
        return np.flatnonzero(spread(found[::-1], PERIOD)[::-1] & self.whole)

    def windows(self, starts: np.ndarray) -> np.ndarray:
        return self.sums.spans(starts, starts + self.window)


def repeated(prints: np.ndarray, elsewhere: np.ndarray) -> np.ndarray:
    """Which fingerprints occur twice here, or in another block as its answer says."""
    _, at, times = np.unique(prints, return_inverse=True, return_counts=True)
    return (elsewhere | (times > 1))[at]


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
                             id_col: str = "doc_id", text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Take out each word covered by a window of words that also starts anywhere else.

    One row per document: doc_id, n_words, n_removed, kept_sha256 of the words left,
    joined by one space, and with keep_text those words as kept_text. Windows are
    judged on the input. A null text has no words; documents shorter than the window
    keep all. Rows without an id are left out; rows that repeat an id are documents
    of their own.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs {PERIOD} words at least")
    texts = texts_of(docs, id_col, text_col)
    count = block_count(texts, block_bytes)
    blocks = hashed_blocks(texts, count)

    def send_runs(table: pa.Table) -> pa.Table:
        number = table["block"][0].as_py()
        return pa.Table.from_batches([exchange.messages(number, np.unique(Block(table, window).runs()), count)])

    def send_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.MESSAGE_ARROW.empty_table()
        block = Block(table, window)
        starts = block.candidates(repeated(block.runs(), exchange.joined_bits(answers)))
        return pa.Table.from_batches([exchange.messages(table["block"][0].as_py(), np.unique(block.windows(starts)), count)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(table, window)
        first, second = (exchange.joined_bits(answers.filter(pa.compute.equal(answers["pass"], i))) for i in (1, 2))
        starts = block.candidates(repeated(block.runs(), first))
        found = np.zeros(len(block.whole), bool)
        found[starts[repeated(block.windows(starts), second)]] = True
        kept, at, rows = ~spread(found, window), 0, []
        for doc_id, text, n in zip(table["doc_id"].to_pylist(), block.texts, block.sizes.tolist()):
            left = kept[at:at + n]
            words = b" ".join(compress(text.split(), left.tolist()))
            rows.append((doc_id, n, n - int(left.sum()), hashlib.sha256(words).hexdigest(), words.decode()))
            at += n
        columns = list(zip(*rows)) or [()] * 5
        out = pa.table([pa.array(c, f.type) for c, f in zip(columns, _RESULT_ARROW)], schema=_RESULT_ARROW)
        return out.append_column("kept_text", pa.array(columns[4], pa.string())) if keep_text else out

    first = exchange.answer(blocks.groupBy("block").applyInArrow(send_runs, exchange.MESSAGE))
    second = exchange.answer(blocks.groupBy("block").cogroup(first.groupBy("block"))
                             .applyInArrow(send_windows, exchange.MESSAGE))
    answers = first.selectExpr("*", "1 AS pass").unionByName(second.selectExpr("*", "2 AS pass"))
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(remove, _RESULT + ", kept_text string" * keep_text))


def repeated_passages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 35 or more words that occur elsewhere."""
    return remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
