"""Byte-pair encoding by an automaton over tokens, and decoding by its labels.

The automaton's arcs are labelled with tokens, and it accepts exactly the token
sequences that byte-pair merging produces. It starts as one state with an arc for
each byte. Each merge (a, b), in order of rank, then puts in a gadget: the state
behind the a-arcs becomes one of its own that lacks the b-arc, and wherever a could
be followed by b there is now an arc labelled ab, which leads where that b led.

A word has one accepted path. The last arc of each of its prefixes is found from the
last arcs of shorter ones by table look-ups, for many words at a time.
"""

from __future__ import annotations

import json
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.columns import batch, slices, texts_of
from rentscope.llm.tokens import Parts, vocabulary_path

#: How byte-level vocabularies split text before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                     r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Words from this many bytes on are walked one by one, not side by side.
LONG_WORD = 200

_IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
_DECODED = pa.schema([*_IDS, ("text", pa.string())])


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class _Sharers:
    """Which states (or columns) the tokens share, and the copies made when one leaves."""

    def __init__(self, tokens: int, others: int):
        self.of, self.sizes = np.zeros(tokens, np.int32), [others]

    def join(self, token: int, place: int) -> None:
        self.of[token] = place
        self.sizes[place] += 1

    def part(self, token: int) -> tuple[int, int]:
        """(old place, place that the token now has to itself)."""
        old = int(self.of[token])
        if self.sizes[old] == 1:
            return old, old
        self.sizes[old] -= 1
        self.sizes.append(1)
        self.of[token] = len(self.sizes) - 1
        return old, len(self.sizes) - 1


class Automaton:
    """The compiled tables of a vocabulary, some 30 MB for 50,000 tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], added: dict[str, int] | None = None):
        """vocabulary and merges are written in byte letters; added tokens are plain text, matched before splitting."""
        letters = _byte_letters()
        self.added = added or {}
        self.labels = [b""] * (max([*vocabulary.values(), *self.added.values()]) + 1)
        for token, i in vocabulary.items():
            self.labels[i] = bytes(letters[c] for c in token)
        for token, i in self.added.items():
            self.labels[i] = token.encode()
        self._compile([vocabulary[c] for c in letters], [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges])
        self._index(sorted({i for i in vocabulary.values() if self.known[i]}))

    @classmethod
    def from_file(cls, path: str) -> Automaton:
        """Compile a vocabulary file of the tokenizers library: byte-level BPE without normaliser."""
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        model, split = file["model"], file["pre_tokenizer"] or {}
        fixed = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (model["type"] != "BPE" or file["normalizer"] or any(split.get(k) != v for k, v in fixed.items())
                or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
                or any(t[k] for t in file["added_tokens"] for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError(f"not a plain byte-level BPE vocabulary: {path}")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        return cls(model["vocab"], merges, {t["content"]: t["id"] for t in file["added_tokens"]})

    def _compile(self, singles: list[int], merges: list[tuple[int, int, int]]) -> None:
        """Put in the gadget of each merge. Tokens that lead to the same state share a row of ``arcs``;
        tokens that leave the same states share a column."""
        self.known = np.zeros(len(self.labels), bool)
        self.known[singles] = True
        # The start state counts as a sharer of row 0, so that no arc is ever taken from it.
        rows, columns, copies = _Sharers(len(self.labels), len(singles) + 1), _Sharers(len(self.labels), len(singles)), []
        for a, b, ab in merges:
            if not (self.known[a] and self.known[b]) or self.known[ab]:
                raise ValueError("merges must join tokens made before, and make each token once")
            self.known[ab] = True
            rows.join(ab, int(rows.of[b]))
            if a != b:
                columns.join(ab, int(columns.of[a]))
            copies.append((a, b, ab, *rows.part(a), *columns.part(b)))
            if a == b:  # a run of a's is paired from the left, so aa never follows a
                columns.join(ab, int(columns.of[a]))
        arcs = np.ones((len(rows.sizes), len(columns.sizes)), bool)
        for a, b, ab, old_row, row, old_column, column in copies:
            if old_row != row:
                arcs[row] = arcs[old_row]
            if old_column != column:
                arcs[:, column] = arcs[:, old_column]
            # Where b can't follow a any more, the merge never happens and its token never appears.
            self.known[ab] = self.known[a] and self.known[b] and arcs[row, column]
            arcs[row, column] = False
        self.state, self.column, self.arcs = rows.of, columns.of, np.packbits(arcs, axis=1)

    def _index(self, tokens: list[int]) -> None:
        """A trie of the tokens read from their ends, as one hash table from (node, byte) to the next node."""
        nodes, ends = {}, [-1]
        for i in tokens:
            node = 0
            for byte in reversed(self.labels[i]):
                key = node << 8 | byte
                node = nodes.get(key, 0)
                if not node:
                    nodes[key] = node = len(ends)
                    ends.append(-1)
            ends[node] = i
        self.ends, self.sizes = np.array(ends, np.int32), np.array([len(x) for x in self.labels], np.int32)
        bits = (2 * len(nodes)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys, self.nodes = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int32)
        keys, values = np.array([*nodes], np.int64), np.array([*nodes.values()], np.int32)
        at = self._slots(keys)
        while len(keys):
            free = self.keys[at] < 0
            self.keys[at[free]], self.nodes[at[free]] = keys[free], values[free]  # of several, the last one gets the slot
            left = self.keys[at] != keys
            keys, values, at = keys[left], values[left], (at[left] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def _next(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The node behind each node by each byte, 0 if there is none."""
        keys = nodes.astype(np.int64) << 8 | data
        at, out = self._slots(keys), np.zeros(len(keys), np.int32)
        todo = np.arange(len(keys))
        while len(todo):
            found = self.keys[at]
            hit = found == keys[todo]
            out[todo[hit]] = self.nodes[at[hit]]
            go = ~hit & (found >= 0)
            todo, at = todo[go], (at[go] + 1) & (len(self.keys) - 1)
        return out

    def _follows(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether each state has an arc with the token."""
        columns = self.column[tokens]
        return (self.arcs[states, columns >> 3] >> (7 - (columns & 7)) & 1).astype(bool)

    def _last_arcs(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each byte, the last token on the path of its word up to there."""
        last, order = np.full(len(data), -1, np.int32), np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        for p in range(int(sizes[0]) if len(sizes) else 0):
            first = starts[:np.searchsorted(-sizes, -p, "left")]
            end, nodes, begin = first + p, np.zeros(len(first), np.int32), p
            while len(end):
                nodes = self._next(nodes, data[end - p + begin])
                tokens = self.ends[nodes]
                before = self.state[last[end - p + begin - 1]] if begin else np.zeros(len(end), np.int32)
                good = (tokens >= 0) & self._follows(before, tokens)
                last[end[good]] = tokens[good]
                end, nodes, begin = end[~good], nodes[~good], begin - 1
        return last

    def _last_arcs_of_one(self, word: bytes) -> list[int]:
        """The same for a single long word, without numpy's cost for each step."""
        last, nodes = [], {}
        for p in range(len(word)):
            node, begin = 0, p
            while True:
                key = node << 8 | word[begin]
                if key not in nodes:
                    nodes[key] = int(self._next(np.array([node]), np.array([word[begin]], np.uint8))[0])
                node = nodes[key]
                token = int(self.ends[node])
                if token >= 0:
                    column = self.column[token]
                    state = self.state[last[begin - 1]] if begin else 0
                    if self.arcs[state, column >> 3] >> (7 - (column & 7)) & 1:
                        last.append(token)
                        break
                begin -= 1
        return last

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each word). A word is merged on its own."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes)
        short = (sizes < LONG_WORD) & (sizes > 0)
        last = self._last_arcs(data, (ends - sizes)[short], sizes[short])
        for i in np.flatnonzero(sizes >= LONG_WORD):
            last[ends[i] - sizes[i]:ends[i]] = self._last_arcs_of_one(words[i])
        on_path, at, starts = np.zeros(len(data), bool), (ends - 1)[sizes > 0], (ends - sizes)[sizes > 0]
        while len(at):
            on_path[at] = True
            at = at - self.sizes[last[at]]
            left = at >= starts
            at, starts = at[left], starts[left]
        counts = np.concatenate([[0], np.cumsum(on_path)])
        return last[on_path], counts[ends] - counts[ends - sizes]

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """The ids of each part of text, as little-endian unsigned 32-bit numbers."""
        words, counts, fixed = [], [], {}
        added = self._added_in(parts)
        for part in parts:
            n = len(words)
            if added is None:
                words += WORD.findall(part)
            else:
                for piece in added.split(part):
                    if piece in self.added:
                        fixed[len(words)] = self.added[piece]
                        words.append("")
                    else:
                        words += WORD.findall(piece)
            counts.append(len(words) - n)
        ids, sizes = self.encode_words([w.encode() for w in words])
        if fixed:
            ids = np.insert(ids, np.cumsum(sizes)[list(fixed)], list(fixed.values()))
            sizes[list(fixed)] = 1
        data, ends = ids.astype("<u4").tobytes(), np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])] * 4
        return [data[a:z] for a, z in pairwise(ends.tolist())]

    def _added_in(self, parts: list[str]) -> re.Pattern | None:
        """What cuts out added tokens, if any part holds one."""
        if any(t in part for t in self.added for part in parts):
            return re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")
        return None

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the ids in a row. Bytes that aren't UTF-8 become replacement characters."""
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encode_documents(docs: DataFrame, automaton: Automaton, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) of every row with an id; ids are little-endian unsigned 32-bit numbers in one binary value.

    Texts are encoded whole. A null text is an empty one and has no ids; rows that
    repeat an id are encoded each. Other columns are left behind. The automaton is
    broadcast; its size depends on the vocabulary alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def encode(batches):
        parts = Parts(shared.value.encode_parts, shared.value.added)
        for b in slices(batches):
            yield batch(_IDS, b.column("doc_id"), list(parts.encode_column(b.column("text"))))

    return texts_of(docs, id_col, text_col).mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, automaton: Automaton) -> DataFrame:
    """The rows of encode_documents with their text, read from the ids alone."""
    shared = encoded.sparkSession.sparkContext.broadcast(automaton)

    def decode(batches):
        for b in slices(batches):
            texts = [shared.value.decode(np.frombuffer(x, "<u4")) for x in b.column("ids").to_pylist()]
            yield batch(_DECODED, b.column("doc_id"), b.column("ids"), texts)

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, text string")


def round_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the whole corpus and decode the ids; list sizes and digests of both."""
    automaton = Automaton.from_file(vocabulary_path())
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), automaton)
    return decode_documents(encoded, automaton).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
