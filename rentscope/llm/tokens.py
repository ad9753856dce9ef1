"""Token ids of text by a stored byte-level BPE vocabulary, with repeated words encoded once.

A byte-level vocabulary splits text before it merges anything, and never across a
single space between two other characters. Each part between such spaces is
encoded the first time a task meets it and looked up afterwards; the ids are those
of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentscope.llm.columns import give_back

VOCABULARY = "byte_bpe_50k.json"

#: Characters of distinct parts that a task remembers. It starts anew beyond them; frequent parts are soon back.
MOST_HELD = 1 << 23
#: Bytes of text encoded at a time; a longer text is encoded alone.
PORTION = 1 << 21
#: New parts handed to the library at a time. Its results take far more memory than the ids taken from them.
NEW_PARTS = 4096

#: Marks taken off the end of a word. Brackets and bars often end added tokens.
MARKS = "!\"#$%&'()*+,-./:;=?@^`~"

_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: The same white space as \s above, in the syntax of Arrow's expressions.
_GAP = (r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]{2}")


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary file in a folder, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Known:
    """Distinct parts and their ids in two columns. As Python objects they would take several times the memory."""

    def __init__(self):
        self.parts, self.ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def places(self, parts: pa.Array) -> np.ndarray:
        """The row of each of some distinct parts, -1 for new ones."""
        found, rows = pc.index_in(self.parts, value_set=parts), np.full(len(parts), -1, np.int64)
        rows[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
        return rows

    def add(self, learnt: dict[str, bytes]) -> dict[str, int]:
        """Append new parts; the row of each."""
        rows = {part: row for row, part in enumerate(learnt, len(self.parts))}
        self.parts = pa.concat_arrays([self.parts, pa.array(learnt.keys(), pa.large_string())])
        self.ids = pa.concat_arrays([self.ids, pa.array(learnt.values(), pa.large_binary())])
        return rows


class Parts:
    """Encodes texts part by part. ``learn`` gives the ids of parts that are new, as bytes."""

    def __init__(self, learn: Callable[[list[str]], list[bytes]], added: Iterable[str] = ()):
        """added: tokens that are found before text is split. Marks that end one are never taken off a word."""
        self.learn = learn
        self.marks = MARKS.translate({ord(token[-1]): None for token in added})
        self._forget()

    def _forget(self) -> None:
        self.first, self.rest, self.held = Known(), Known(), 0
        self.tails: dict[str, bytes] = {}

    def _know(self, known: Known, parts: pa.Array, lead: str) -> pa.Array:
        """The ids of distinct parts. New ones are learnt; marks at the end, behind a letter, are a word of their own."""
        parts = parts.cast(pa.large_string())
        asked = pa.concat_arrays([parts, pc.utf8_rtrim(parts, self.marks)]).unique()  # looked up at once, the parts first
        found = known.places(asked)
        rows = found[:len(parts)]
        new, ends = parts.filter(pa.array(rows < 0)).to_pylist(), frozenset(self.marks)
        if new:
            whole, marked = {part for part in new if part[-1:] not in ends}, []
            for part in new:
                if part[-1:] in ends:
                    stem = part.rstrip(self.marks)
                    if stem[-1:].isalpha():
                        marked.append((part, stem, part[len(stem):]))
                    else:
                        whole.add(part)
            stems = list({stem for _, stem, _ in marked}.difference(whole))
            at = found[pc.index_in(pa.array(stems, pa.large_string()), value_set=asked).to_numpy()]
            ids = dict(zip(compress(stems, at >= 0), known.ids.take(pa.array(at[at >= 0])).to_pylist()))
            learnt: dict[str, bytes] = {}
            self._learn(learnt, [*whole, *compress(stems, at < 0)], lead)
            self._learn(self.tails, list({tail for _, _, tail in marked}.difference(self.tails)), "")
            ids |= learnt
            learnt.update([(part, ids[stem] + self.tails[tail]) for part, stem, tail in marked])
            rows[rows < 0] = [*map(known.add(learnt).__getitem__, new)]
            self.held += sum(map(len, learnt))
        return known.ids.take(pa.array(rows))

    def _learn(self, known: dict[str, bytes], parts: list[str], lead: str) -> None:
        known.update(zip(parts, self.learn([lead + part for part in parts])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        return list(self.encode_column(pa.array(texts, pa.string())))

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """The same for a column of texts without nulls, however long it is."""
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        a = 0
        while a < len(texts):
            z = max(a + 1, int(np.searchsorted(ends, (ends[a - 1] if a else 0) + PORTION, "right")))
            yield from self._encode(texts.slice(a, z - a))
            give_back()
            a = z

    def _encode(self, texts: pa.Array) -> list[bytes]:
        if self.held > MOST_HELD:
            self._forget()
        if pc.any(pc.match_substring_regex(texts, _GAP)).as_py():
            split = pa.array([_SINGLE_SPACE.split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            split = pc.split_pattern(texts, " ")
        parts, starts = split.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        is_rest = np.ones(len(parts), bool)
        is_rest[starts[:-1]] = False
        heads, rest = parts.filter(pa.array(~is_rest)).dictionary_encode(), parts.filter(pa.array(is_rest)).dictionary_encode()
        # The ids of each distinct part once, from which those of all parts are picked in order of the text.
        found = pa.concat_arrays([self._know(self.rest, rest.dictionary, " "), self._know(self.first, heads.dictionary, "")])
        which = np.empty(len(parts), np.int64)
        which[is_rest], which[~is_rest] = rest.indices.to_numpy(), heads.indices.to_numpy() + len(rest.dictionary)
        _, ends, data = found.take(pa.array(which)).buffers()
        return [data[a:z].to_pybytes() for a, z in pairwise(np.frombuffer(ends, np.int64)[starts].tolist())]


class Encoder(Parts):
    """Encodes texts by the tokenizers library."""

    def __init__(self, path: str):
        # Spark runs as many tasks as there are cores; threads of the library's own would only add memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        added = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        # Byte-level vocabularies write each byte of a token as one letter.
        widths = {i: len(token) for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        widths |= {i: len(token.encode()) for i, token in added.items()}
        self.widths = np.zeros(max(widths) + 1, np.int64)
        self.widths[[*widths]] = [*widths.values()]
        super().__init__(self._by_library, added.values())

    def _by_library(self, parts: list[str]) -> list[bytes]:
        out = []
        for a in range(0, len(parts), NEW_PARTS):
            out += [np.array(ids, "<u4").tobytes() for ids in self._ids(parts[a:a + NEW_PARTS])]
        return out

    def _learn(self, known: dict[str, bytes], parts: list[str], lead: str) -> None:
        """Parts behind a space are encoded in a row, like the words of a text, and told apart by the bytes they cover."""
        row = [part for part in parts if part and part.strip() == part] if lead == " " else []
        for a in range(0, len(row), NEW_PARTS):
            some = row[a:a + NEW_PARTS]
            ids = np.array(self._ids([lead + lead.join(some)])[0], "<u4")
            covered = np.cumsum(pc.binary_length(pa.array(some)).to_numpy().astype(np.int64) + 1)
            ends, data = 4 * np.searchsorted(np.cumsum(self.widths[ids]), covered) + 4, ids.tobytes()
            known.update(zip(some, [data[i:j] for i, j in pairwise([0, *ends.tolist()])]))
        if len(row) < len(parts):
            super()._learn(known, [part for part in parts if part not in known], lead)

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encoded(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids with the end id) of each row of (doc_id, text) batches."""
    encoder, end = Encoder(path), np.array([end_id], "<u4").tobytes()
    for b in batches:
        for name, ids in zip(b.column("doc_id").to_pylist(), encoder.encode_column(b.column("text"))):
            yield name, np.frombuffer(ids + end, "<u4")
