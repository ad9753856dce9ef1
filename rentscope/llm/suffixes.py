"""Removing repeated byte strings by the fingerprints of all windows of the threshold's length.

Windows are grouped by two keys in turn; they aren't sorted as text. The first key is
the smallest fingerprint of the 50-byte strings inside the 100 bytes: equal windows
share it, and since neighbouring ones mostly have the same one, few are exchanged. A
window alone with its first key can't repeat and is dropped. The second key is the
fingerprint of all 100 bytes; each owner of a range sorts what it gets, and groups
of equal windows are the repeated strings. Blocks are numbered in the
order of their documents, so an owner also knows which block has a string first.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import exchange
from rentscope.llm.blocks import BLOCK_BYTES, block_count, ordered_blocks
from rentscope.llm.columns import buffers, texts_of
from rentscope.llm.hashing import BYTES, Sums
from rentscope.llm.passages import spread

LENGTH = 100
#: Bytes of documents whose suffixes are computed together.
CHUNK = 1 << 19

_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
_RESULT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                           ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of each run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values


class Suffixes:
    """Digits of the suffixes of documents laid end to end, and where a string may start."""

    def __init__(self, texts: list[bytes], length: int):
        self.length, self.gram = length, length // 2
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.sums = Sums(BYTES[data])
        ends = np.cumsum([len(t) for t in texts])
        left = np.repeat(ends, [len(t) for t in texts]) - np.arange(len(data))
        self.whole = left >= length
        self.grams = self.sums.windows(self.gram)
        self.grams[left[:len(self.grams)] < self.gram] = np.uint64(2 ** 64 - 1)  # they cross two documents
        self.lead = sliding(self.grams, length - self.gram + 1, np.minimum)

    def leading_digits(self) -> np.ndarray:
        """The 50-byte strings that lead a suffix, once for each place they stand at."""
        width = self.length - self.gram + 1
        lead = np.where(self.whole[:len(self.lead)], self.lead, np.uint64(0))
        reach = sliding(np.concatenate([np.zeros(width - 1, np.uint64), lead, np.zeros(width - 1, np.uint64)]), width, np.maximum)
        return self.grams[reach[:len(self.grams)] == self.grams]


def chunks(texts: list[bytes]):
    """Neighbouring texts of about CHUNK bytes; a longer one is alone."""
    a = 0
    while a < len(texts):
        z, held = a + 1, len(texts[a])
        while z < len(texts) and held + len(texts[z]) <= CHUNK:
            held += len(texts[z])
            z += 1
        yield a, texts[a:z]
        a = z


def leading(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct leading digits of a block, how often each stands in it)."""
    found = [Suffixes(part, length).leading_digits() for _, part in chunks(texts) if sum(map(len, part)) >= length]
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)


def survivors(texts: list[bytes], length: int, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(place in the block, second digit) of the suffixes whose leading digit occurs elsewhere too."""
    places, digits, before = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    for _, part in chunks(texts):
        size = sum(map(len, part))
        if size >= length and len(shared):
            s = Suffixes(part, length)
            heads = np.flatnonzero(np.diff(s.lead, prepend=~s.lead[:1]))  # neighbours mostly share the digit
            at = np.searchsorted(shared, s.lead[heads])
            known = shared[np.minimum(at, len(shared) - 1)] == s.lead[heads]
            found = np.flatnonzero(np.repeat(known, np.diff(heads, append=len(s.lead))) & s.whole[:len(s.lead)])
            places.append(found + before)
            digits.append(s.sums.spans(found, found + length))
        before += size
    return np.concatenate(places), np.concatenate(digits)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out each byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller id, or before in the same one. One row per
    document: doc_id, n_bytes, n_removed, n_spans (runs taken out), kept_sha256 of the
    rest. Strings are judged on the input and never cross documents. A null text is
    empty; texts shorter than ``length`` stay whole. Rows without an id are left out;
    rows that repeat an id follow each other in any order.
    """
    texts = texts_of(docs, id_col, text_col)
    count = block_count(texts, block_bytes)
    blocks = ordered_blocks(texts, count)

    def shared_digits(contents: list[bytes], answers: pa.Table) -> np.ndarray:
        digits, times = leading(contents, length)
        return digits[exchange.joined_bits(answers) | (times > 1)]

    def send_leading(table: pa.Table) -> pa.Table:
        digits, _ = leading(buffers(table["text"].combine_chunks()), length)
        return pa.Table.from_batches([exchange.messages(table["block"][0].as_py(), digits, count)])

    def send_survivors(table: pa.Table, answers: pa.Table) -> pa.Table:
        contents = buffers(table["text"].combine_chunks())
        digits = survivors(contents, length, shared_digits(contents, answers))[1]
        return pa.Table.from_batches([exchange.messages(table["block"][0].as_py(), np.unique(digits), count)])

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        contents = buffers(table["text"].combine_chunks())
        first, second = (answers.filter(pa.compute.equal(answers["pass"], i)) for i in (1, 2))
        places, digits = survivors(contents, length, shared_digits(contents, first))
        _, heads, at = np.unique(digits, return_index=True, return_inverse=True)
        again = exchange.joined_bits(second)[at]
        again |= heads[at] != np.arange(len(digits))
        starts = np.zeros(sum(map(len, contents)), bool)
        starts[places[again]] = True
        gone, a, rows = spread(starts, length), 0, []
        for doc_id, text in zip(table["doc_id"].to_pylist(), contents):
            out = gone[a:a + len(text)]
            n = int(np.count_nonzero(out))
            spans = int(np.count_nonzero(np.diff(out.view(np.int8), prepend=0) == 1)) if n else 0
            kept = np.frombuffer(text, np.uint8)[~out].tobytes() if n else text
            rows.append((doc_id, len(text), n, spans, hashlib.sha256(kept).hexdigest()))
            a += len(text)
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT_ARROW)], schema=_RESULT_ARROW)

    first = exchange.answer(blocks.groupBy("block").applyInArrow(send_leading, exchange.MESSAGE))
    second = exchange.answer(blocks.groupBy("block").cogroup(first.groupBy("block"))
                             .applyInArrow(send_survivors, exchange.MESSAGE), earlier=True)
    answers = first.selectExpr("*", "1 AS pass").unionByName(second.selectExpr("*", "2 AS pass"))
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(remove, _RESULT)


def repeated_strings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the strings of 100 or more bytes that stand earlier in the corpus."""
    return remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
