"""Small helpers that the operators share."""

from __future__ import annotations

import ctypes
import gc
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def texts_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id long, text string) of every row that has an id; a null text is empty.

    Other columns are left behind, whatever they are called.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("doc_id IS NOT NULL")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below the session's checkpoint folder, which all executors share.

    A checkpoint folder without a scheme lies in the cluster's default file system. Only
    a session on one machine gets a fresh folder if none is set.
    """
    context = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        base = tempfile.mkdtemp(prefix="llm-")
        context.setCheckpointDir(base)
    path = context._jvm.org.apache.hadoop.fs.Path(base)
    whole = path.getFileSystem(context._jsc.hadoopConfiguration()).makeQualified(path).toString()
    return f"{re.sub('^file:/+', 'file:///', whole).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's address, for tasks that write files of their own, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def cut(df: DataFrame) -> DataFrame:
    """The same rows, stored in the shared checkpoint folder, without their lineage."""
    shared_folder(df.sparkSession, "")
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in parts of some hundred rows, so that what a task derives from texts stays small."""
    for b in batches:
        for i in range(0, b.num_rows, rows):
            yield b.slice(i, rows)


def give_back() -> None:
    """Give freed memory back to the system; allocators otherwise keep most of it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it, other C libraries don't
    if trim:
        trim(0)


def release() -> None:
    """The same, with what this process no longer uses but hasn't freed."""
    gc.collect()  # an encoder refers to itself, so it isn't freed before
    give_back()


def tidy(work: Callable) -> Callable:
    """The same work on batches, without the memory that its process would keep.

    Spark's Python workers outlive their tasks and wait for others, several to a core,
    so what each of them keeps adds up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from work(batches)
        finally:
            release()
    return run


def buffers(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def each_text(texts: pa.Array) -> Iterator[bytes]:
    """The same one after another, with few of a long column's in memory at a time. A null text is an empty one."""
    for i in range(0, len(texts), 100):
        yield from (text or b"" for text in buffers(texts.slice(i, 100)))


def batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
