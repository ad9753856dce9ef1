"""Sinks: snapshot files read back equal, reruns replace, the clean table is whole."""

import os
import tempfile

import pytest
from pagefixtures import page, pages_df, pages_rows, regions_df
from pyspark.sql import functions as F

from rentscope.plans import cleaning, extraction
from rentscope.sources import snapshots as Sn
from rentscope.sources.sinks import current_version, publish_table


def test_snapshot_files_round_trip(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    snap = extraction.snapshot_view(spark, data_dir).cache()
    out = tempfile.mkdtemp(prefix="snapshots-")
    Sn.write_snapshot(snap, out)
    back = Sn.read_snapshots(spark, out)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, snap.collect()), key=repr)
    files = Sn.written_files(spark, out).collect()
    runs = snap.select("region", "run_id").distinct().count()
    assert len(files) == runs
    for f in files:
        assert f["region"] in f["file_name"] and f["run_id"] in f["file_name"]
    # Rewriting one run replaces only that run.
    one = snap.where(F.col("run_id") == files[0]["run_id"]).limit(1)
    Sn.write_snapshot(one, out)
    again = Sn.written_files(spark, out).collect()
    assert len(again) == runs
    assert {f["n_rows"] for f in again if f["run_id"] == files[0]["run_id"]} == {1}


def test_publish_replaces_whole_table(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="clean-"), "clean")
    clean = cleaning.clean_listings_view(spark, data_dir)
    publish_table(clean.limit(3), out)
    first = publish_table(clean, out).count()
    second = publish_table(clean, out)
    assert first == second.count() == clean.count()
    assert sorted(map(tuple, second.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def test_failed_publish_keeps_the_old_table(spark):
    out = tempfile.mkdtemp(prefix="table-")
    publish_table(spark.range(3), out)
    failing = spark.range(100).withColumn("id", F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")))
    with pytest.raises(Exception, match="stop"):
        publish_table(failing, out)
    assert spark.read.parquet(current_version(spark, out)).count() == 3


def test_rerun_with_an_emptied_run(spark):
    """A later attempt without cards takes a run's rows and file out of the next version."""
    def write(rows):
        data = tempfile.mkdtemp(prefix="pages-")
        pages_df(spark, rows).write.parquet(os.path.join(data, "listing_pages.parquet"))
        regions_df(spark).write.parquet(os.path.join(data, "search_regions.parquet"))
        return data

    rows = [r for r in pages_rows() if r[2] == "a1" and r[3] == 1]
    full, emptied = write(rows), write(rows + [(11, *rows[0][1:6], rows[0][6].replace(year=2026), page([]))])
    for job, n in ((extraction.pages_to_snapshot_job, 2), (extraction.write_snapshot_job, 1)):
        out = tempfile.mkdtemp(prefix="snapshots-")
        assert job(spark, full, out).count() == n
        assert job(spark, emptied, out).count() == 0
