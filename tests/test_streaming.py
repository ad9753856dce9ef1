"""Streaming jobs end equal to their batch forms, whatever the arrival order,
and resume after a stop without losing or double counting rows."""

import os
import tempfile

from pagefixtures import pages_df, pages_rows, regions_df

from rentscope import schemas as S
from rentscope.operators import cards as K
from rentscope.sources import pages as Pg
from rentscope.sources import snapshots as Sn
from rentscope.streaming import jobs


def _land(spark, folder, rows, schema, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def _landing(spark, batches, schema):
    """A landing folder with one Parquet file per arrival."""
    root = tempfile.mkdtemp(prefix="landing-")
    files = tempfile.mkdtemp(prefix="arrivals-")
    for i, rows in enumerate(batches):
        _land(spark, files, rows, schema, f"a{i}")
    return root, files


def _arrive(files, root, i):
    src = os.path.join(files, f"a{i}")
    part = next(f for f in os.listdir(src) if f.endswith(".parquet"))
    os.link(os.path.join(src, part), os.path.join(root, f"arrival-{i:03d}.parquet"))


def test_snapshot_stream_matches_batch_across_restarts(spark):
    rows = pages_rows()
    # Late retries arrive last, after the failed attempts and other runs.
    order = [rows[5:8], rows[0:3], rows[3:5], rows[8:]]
    root, files = _landing(spark, order, S.LISTING_PAGES)
    out = tempfile.mkdtemp(prefix="stream-snapshot-")
    for i in range(2):
        _arrive(files, root, i)
    jobs.stream_pages_to_snapshot(spark, root, regions_df(spark), out, max_files=1)
    for i in range(2, len(order)):
        _arrive(files, root, i)
    got = jobs.stream_pages_to_snapshot(spark, root, regions_df(spark), out, max_files=1)
    want = K.pages_to_snapshot(pages_df(spark), regions_df(spark))
    cols = [c for c in K.SNAPSHOT_ORDER if c != "fecha_scrape"]
    assert _as_set(got.select(*cols)) == _as_set(want.select(*cols))


def test_manifest_stream_matches_batch(spark):
    rows = pages_rows()
    order = [rows[:2], rows[2:6], rows[6:]]
    root, files = _landing(spark, order, S.LISTING_PAGES)
    out = tempfile.mkdtemp(prefix="stream-manifest-")
    _arrive(files, root, 0)
    jobs.stream_page_manifest(spark, root, regions_df(spark), out, max_files=1)
    _arrive(files, root, 1)
    _arrive(files, root, 2)
    got = jobs.stream_page_manifest(spark, root, regions_df(spark), out, max_files=1)
    want = Pg.page_manifest(pages_df(spark), regions_df(spark))
    assert _as_set(got) == _as_set(want)
    retried = got.where("region = 'caba' AND page_no = 2").collect()[0]
    assert (retried["attempts"], retried["is_missing"]) == (2, False)


def test_count_stream_accepts_late_runs_without_double_counting(spark, data_root):
    src = spark.read.schema(S.LISTING_SNAPSHOTS).parquet(
        os.path.join(data_root, "sf0.01", "listing_snapshots.parquet"))
    runs = sorted({(r["region"], r["run_id"]) for r in src.select("region", "run_id").collect()})
    rows = src.collect()
    late = set(runs[:2])
    order = [[r for r in rows if (r["region"], r["run_id"]) not in late],
             [r for r in rows if (r["region"], r["run_id"]) in late]]
    root, files = _landing(spark, order, S.LISTING_SNAPSHOTS)
    out = tempfile.mkdtemp(prefix="stream-counts-")
    _arrive(files, root, 0)
    jobs.stream_snapshot_counts(spark, root, out, max_files=1)
    _arrive(files, root, 1)
    got = jobs.stream_snapshot_counts(spark, root, out, max_files=1)
    again = jobs.stream_snapshot_counts(spark, root, out, max_files=1)
    want = Sn.snapshot_counts(src)
    assert _as_set(got) == _as_set(want) == _as_set(again)


def test_run_emptied_by_a_later_attempt_disappears(spark):
    import datetime

    from pagefixtures import URL, page
    t0 = datetime.datetime(2025, 9, 1, 8, 0, 0)
    url = URL.format(slug="avellaneda", n=1)
    first = [(1, "avellaneda", "z1", 1, url, 200, t0, page(["5", "6"]))]
    # A newer usable attempt of the same page without cards replaces it.
    later = [(2, "avellaneda", "z1", 1, url, 200, t0 + datetime.timedelta(hours=3),
              "<html><body></body></html>")]
    root, files = _landing(spark, [first, later], S.LISTING_PAGES)
    out = tempfile.mkdtemp(prefix="stream-empty-")
    _arrive(files, root, 0)
    assert jobs.stream_pages_to_snapshot(spark, root, regions_df(spark), out).count() == 2
    _arrive(files, root, 1)
    assert jobs.stream_pages_to_snapshot(spark, root, regions_df(spark), out).count() == 0
    assert K.pages_to_snapshot(pages_df(spark, first + later), regions_df(spark)).count() == 0


def test_snapshot_stream_equals_batch_on_stored_pages(spark, data_root):
    from rentscope.plans import extraction
    data_dir = os.path.join(data_root, "sf0.01")
    out = tempfile.mkdtemp(prefix="stream-stored-")
    got = jobs.stream_pages_to_snapshot(
        spark, os.path.join(data_dir, "listing_pages.parquet"),
        spark.read.parquet(os.path.join(data_dir, "search_regions.parquet")), out)
    want = extraction.snapshot_view(spark, data_dir)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()),
                                                                 key=repr)
