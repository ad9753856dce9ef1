"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. The result is
stored as Parquet and read again as the next stage's documents. All stages but the
last return rows of ``documents`` unchanged, with all their columns. Rows without a
doc_id are scored and searched like others, but can't be named as duplicates, so
those two stages keep them; the last stage leaves them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.columns import cut, shared_folder
from rentscope.llm.exact import exact_duplicates
from rentscope.llm.leaks import without_leaks
from rentscope.llm.membership import rows_without_ids
from rentscope.llm.near import near_duplicates
from rentscope.llm.packing import pack_documents
from rentscope.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network, trained on the labelled ones, doesn't reject."""
    return without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return rows_without_ids(docs, cut(exact_duplicates(docs).where("NOT kept").select("doc_id")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return rows_without_ids(docs, cut(near_duplicates(docs).where("NOT kept").select("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of the remaining documents, packed into sequences of at most 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in data_dir; each stage's result stays in the shared folder."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), shared_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
