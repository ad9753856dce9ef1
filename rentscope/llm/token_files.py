"""Token ids of a corpus in bit-packed files that can be read from any place.

A file holds the ids of consecutive documents, each id in as many bits as the
vocabulary needs. Ids lie in blocks of equal count; the file's index lists where
each block starts, so a reader computes the block of any id and unpacks it with
numpy. The index also lists the documents and their places:

    magic | block | block | ... | index arrays | index header (JSON) | its length | magic

A table in the folder ``files`` names the finished files in order. Files that a
lost or repeated task left behind are not in it and are never read.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.columns import open_store, shared_folder, texts_of
from rentscope.llm.tokens import encoded, vocabulary_path

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of a fixed width, most significant bit first."""
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits:]).tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def write_file(stream, documents: Iterator[tuple[int, np.ndarray]], bits: int) -> tuple[int, int]:
    """Write one file; (documents, ids) written."""
    names, sizes, offsets, waiting, held, at = [], [], [], [], 0, len(MAGIC)
    stream.write(MAGIC)

    def flush(everything: bool) -> None:
        nonlocal waiting, held, at
        ids = np.concatenate(waiting) if waiting else np.empty(0, np.uint32)
        whole = len(ids) if everything else len(ids) - len(ids) % BLOCK_IDS
        for a in range(0, whole, BLOCK_IDS):
            data = pack(ids[a:min(a + BLOCK_IDS, whole)], bits)
            offsets.append(at)
            at += stream.write(data) or len(data)
        waiting, held = [ids[whole:]], len(ids) - whole

    for name, ids in documents:
        names.append(name)
        sizes.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        if held >= 16 * BLOCK_IDS:
            flush(False)
    flush(True)
    arrays = [np.array(x, "<i8").tobytes() for x in (offsets, names, sizes)]
    header = json.dumps({"bits": bits, "block_ids": BLOCK_IDS, "ids": int(sum(sizes)), "index": at,
                         "blocks": len(offsets), "documents": len(names)}).encode()
    stream.write(b"".join(arrays) + header + struct.pack("<I", len(header)) + MAGIC)
    return len(names), int(sum(sizes))


class TokenFile:
    """Reads a file's index once and its ids from any place."""

    def __init__(self, source):
        self.source, size = source, source.size()
        tail = struct.calcsize("<I") + len(MAGIC)
        length, magic = struct.unpack(f"<I{len(MAGIC)}s", source.read_at(tail, size - tail))
        if magic != MAGIC:
            raise ValueError("not a packed token file, or cut short")
        self.header = json.loads(source.read_at(length, size - tail - length))
        at = self.header["index"]
        index = np.frombuffer(source.read_at(size - tail - length - at, at), "<i8")
        blocks, documents = self.header["blocks"], self.header["documents"]
        self.offsets, self.names, self.sizes = np.split(index, [blocks, blocks + documents])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids from start to before stop, counted over the file."""
        if stop <= start:
            return np.empty(0, np.uint32)
        count, first = self.header["block_ids"], start // self.header["block_ids"]
        last, bits = (stop - 1) // count, self.header["bits"]
        n = min((last + 1) * count, self.header["ids"]) - first * count
        data = self.source.read_at((n * bits + 7) // 8, int(self.offsets[first]))
        return unpack(data, n, bits)[start - first * count:stop - first * count]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of every document, unpacking about a million ids at a time."""
        a = 0
        while a < len(self.names):
            z = max(a + 1, int(np.searchsorted(self.starts, self.starts[a] + 16 * BLOCK_IDS)))
            low = int(self.starts[a])
            ids = self.ids(low, int(self.starts[z - 1] + self.sizes[z - 1]))
            for i in range(a, z):
                at = int(self.starts[i]) - low
                yield int(self.names[i]), int(self.starts[i]), ids[at:at + int(self.sizes[i])]
            a = z


def write_token_files(docs: DataFrame, folder: str, end_id: int = 2, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all documents in ascending doc_id order to a new folder.

    Each text is followed by end_id; a null text has that id alone. Rows without
    an id are left out; rows that repeat an id follow each other. The folder is an
    address that pyarrow and Spark both read, and that all executors share.
    """
    path = tokenizer or vocabulary_path()

    def write(batches):
        from tokenizers import Tokenizer
        size = max(Tokenizer.from_file(path).get_vocab_size(), end_id + 1)
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}-{task.taskAttemptId()}.ids"
        with store.open_output_stream(f"{base}/{name}") as stream:
            written = write_file(stream, encoded(batches, path, end_id), (size - 1).bit_length())
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "name": [name],
                                          "documents": [written[0]], "ids": [written[1]]})

    (texts_of(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "part long, name string, documents long, ids long")
     .write.parquet(f"{folder}/files"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in a folder of token files.

    start counts the ids of all documents before it; ids are little-endian
    unsigned 32-bit numbers in one binary value.
    """
    files = spark.read.parquet(f"{folder}/files")
    placed = files.withColumn("before", F.sum("ids").over(Window.orderBy("part")) - F.col("ids"))

    def read(batches):
        store, base = open_store(folder)
        for b in batches:
            for name, before in zip(b.column("name").to_pylist(), b.column("before").to_pylist()):
                with store.open_input_file(f"{base}/{name}") as source:
                    rows, held = [], 0
                    for doc_id, start, ids in TokenFile(source).documents():
                        rows.append((doc_id, before + start, len(ids), ids.astype("<u4").tobytes()))
                        held += len(ids)
                        if held > 16 * BLOCK_IDS:
                            yield _rows(rows)
                            rows, held = [], 0
                    if rows:
                        yield _rows(rows)

    return (placed.select("name", "before").repartition(spark.sparkContext.defaultParallelism * 4, "name")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def token_files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and list each document's place and checksum."""
    folder = shared_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
