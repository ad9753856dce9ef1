"""Structured Streaming jobs over stored pages and snapshot rows.

Rows may arrive in any order and late (a retried page hours after its run,
a run loaded after later runs). Each job checkpoints its source offsets and
state in the output folder, so a stopped job resumes where it stopped. Every
micro-batch writes to a folder named by its batch id with overwrite, so a
batch replayed after a failure replaces its own output instead of adding to
it; readers take, per key, the value of the latest batch.

* ``stream_snapshot_counts``: a stateful count per run, emitted in update
  mode.
* ``stream_page_manifest``: stateful attempt counts and usable flags per
  page; the manifest (expected pages per run) is derived from that table.
* ``stream_pages_to_snapshot``: pages are parsed as they arrive; each batch
  stores its parsed rows by run and rebuilds the snapshot of only the runs
  it touched, from all parsed rows of those runs, so attempts are chosen and
  repeats cut in page order, not arrival order. A per-run row count is kept
  alongside, so a run left without rows is hidden from the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from rentscope import schemas as S
from rentscope.operators import cards as K
from rentscope.plans.outputs import job_output
from rentscope.sources import pages as Pg
from rentscope.sources import snapshots as Sn
from rentscope.sources import tables as Tb
from rentscope.sources.sinks import current_version, publish

RUN = ["region", "run_id"]
BATCH = "batch_id"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    A landing folder is watched as is. A single file is written as a glob
    that matches only that file, since the source lists folders.
    """
    p, fs = _fs_path(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path(spark, path))


def run_until_caught_up(query_df: DataFrame, out: str, batch_fn, mode: str) -> None:
    q = (query_df.writeStream.outputMode(mode)
         .option("checkpointLocation", os.path.join(out, "_checkpoint"))
         .foreachBatch(batch_fn)
         .trigger(availableNow=True)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
    return write


def _latest_updates(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Per key, the row of the latest batch that updated it, with the batch."""
    stored = StructType([*schema, StructField(BATCH, LongType())])
    updates = spark.read.schema(stored).parquet(path)
    if path_exists(spark, f"{path}-merged/versions"):
        merged = spark.read.schema(stored).parquet(current_version(spark, f"{path}-merged"))
        # The folders of merged batches are neither listed for their rows nor read.
        updates = updates.where(F.col(BATCH) > merged.agg(F.max(BATCH)).first()[0]).unionByName(merged)
    w = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc())
    return updates.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_per_key(spark: SparkSession, path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Per key, the row of the latest batch that updated it."""
    return _latest_updates(spark, path, keys, schema).drop(BATCH)


def merge_updates(spark: SparkSession, path: str, keys: list[str], schema: StructType, every: int = 10) -> None:
    """Store the latest row per key as one table once ``every`` batches have come since the last time.

    Readers then start from that table. The merged batches' folders stay for their owner to remove.
    """
    merged, last = f"{path}-merged", spark.read.parquet(path).agg(F.max(BATCH)).first()[0]
    before = -1
    if path_exists(spark, f"{merged}/versions"):
        before = spark.read.parquet(current_version(spark, merged)).agg(F.max(BATCH)).first()[0]
    if last is not None and last - before >= every:
        publish(spark, merged, _latest_updates(spark, path, keys, schema).write.parquet)


# Per-run snapshot counts.

def stream_snapshot_counts(spark: SparkSession, snapshots_path: str, out: str,
                           max_files: int | None = None) -> DataFrame:
    rows = read_stream(spark, snapshots_path, S.LISTING_SNAPSHOTS, max_files)
    counts = rows.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"))
    updates = os.path.join(out, "updates")
    run_until_caught_up(counts, out, write_updates(updates), "update")
    merge_updates(spark, updates, RUN, counts.schema)
    return latest_per_key(spark, updates, RUN, counts.schema).select(*RUN, "n")


def stream_snapshot_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run listing counts kept current as snapshot rows arrive."""
    return stream_snapshot_counts(spark, Tb.table_path(data_dir, "listing_snapshots"),
                                  job_output(spark, "stream_snapshot_counts", data_dir))


# Page coverage.

def stream_page_manifest(spark: SparkSession, pages_path: str, regions: DataFrame, out: str,
                         max_files: int | None = None) -> DataFrame:
    pages = read_stream(spark, pages_path, S.LISTING_PAGES, max_files)
    stats = Pg.page_stats(pages, regions)
    updates = os.path.join(out, "page_stats")
    run_until_caught_up(stats, out, write_updates(updates), "update")
    merge_updates(spark, updates, Pg.PAGE, stats.schema)
    current = latest_per_key(spark, updates, Pg.PAGE, stats.schema)
    return Pg.manifest_from_stats(current)


def stream_page_manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page coverage of each run, kept current as stored pages arrive."""
    return stream_page_manifest(spark, Tb.table_path(data_dir, "listing_pages"),
                                Tb.read_search_regions(spark, data_dir),
                                job_output(spark, "stream_page_manifest", data_dir))


# Snapshot rows.

#: Runs that a batch brought pages of, and the rows that each one's snapshot has after it.
TOUCHED = StructType([*(StructField(c, StringType()) for c in RUN), StructField(BATCH, LongType())])
RUN_ROWS = StructType([*(StructField(c, StringType()) for c in RUN), StructField("n_rows", LongType())])


def parsed_rows_of(spark: SparkSession, parsed_dir: str, touched: DataFrame) -> DataFrame:
    """Stored parsed rows of the touched runs.

    ``touched`` is read from a table with a filter on it, by which Spark knows that it
    is worth finding the runs first and reading only their folders.
    """
    return (spark.read.schema(S.PARSED_CARDS).option("basePath", parsed_dir).parquet(parsed_dir)
            .join(touched, RUN, "left_semi"))


def stream_pages_to_snapshot(spark: SparkSession, pages_path: str, regions: DataFrame, out: str,
                             max_files: int | None = None) -> DataFrame:
    pages = read_stream(spark, pages_path, S.LISTING_PAGES, max_files)
    parsed = K.parse_pages(Pg.usable_pages(pages, regions))
    parsed_dir = os.path.join(out, "parsed")
    snap_dir = os.path.join(out, "snapshot")
    counts_dir, touched_dir = os.path.join(out, "run_rows"), os.path.join(out, "touched_runs")

    def rebuild(batch: DataFrame, batch_id: int) -> None:
        # The batch is used three times (stored, its runs listed, joined), so
        # it is kept for the batch instead of parsing its pages again.
        batch = batch.persist()
        snapshot = None
        try:
            (batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*RUN, BATCH).parquet(parsed_dir))
            write_updates(touched_dir)(batch.select(*RUN).distinct(), batch_id)
            touched = spark.read.schema(TOUCHED).parquet(touched_dir).where(F.col(BATCH) == batch_id).select(*RUN)
            all_parsed = parsed_rows_of(spark, parsed_dir, touched)
            snapshot = K.snapshot_from_parsed(all_parsed, regions).persist()
            Sn.write_snapshot(snapshot, snap_dir)
            # Row counts of every touched run, 0 included, so that a run whose
            # rows all disappeared is hidden from readers of the result.
            counts = snapshot.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n_rows"))
            write_updates(counts_dir)(
                touched.join(counts, RUN, "left")
                .select(*RUN, F.coalesce("n_rows", F.lit(0)).alias("n_rows")), batch_id)
        finally:
            if snapshot is not None:
                snapshot.unpersist()
            batch.unpersist()

    run_until_caught_up(parsed, out, rebuild, "append")
    if not path_exists(spark, snap_dir):
        return spark.createDataFrame([], S.LISTING_SNAPSHOTS)
    merge_updates(spark, counts_dir, RUN, RUN_ROWS)
    live = latest_per_key(spark, counts_dir, RUN, RUN_ROWS).where(F.col("n_rows") > 0).select(*RUN)
    return (Sn.read_snapshots(spark, snap_dir).join(live, RUN, "left_semi")
            .select(*K.SNAPSHOT_ORDER))


def stream_pages_to_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot rows extracted continuously as stored pages arrive."""
    return stream_pages_to_snapshot(spark, Tb.table_path(data_dir, "listing_pages"),
                                    Tb.read_search_regions(spark, data_dir),
                                    job_output(spark, "stream_pages_to_snapshot", data_dir))
