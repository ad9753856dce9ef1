"""Repricing across runs against a plain Python statement of the rule."""

import os

import pyarrow.parquet as pq
import pytest

from rentscope.operators import history
from rentscope.plans import extraction


def _model(rows):
    captures = {}
    for r in rows:
        if r["id"] is None or r["precio"] is None:
            continue
        k = (r["id"], r["moneda"], r["region"], r["run_id"], r["fecha_scrape"])
        captures[k] = min(captures.get(k, r["precio"]), r["precio"])
    by_listing = {}
    for (i, m, region, run, ts), p in captures.items():
        by_listing.setdefault((i, m), []).append((ts, run, region, p))
    out = []
    for (i, m), caps in by_listing.items():
        caps.sort(key=lambda c: (c[0], c[1], c[2]))
        for prev, cur in zip(caps, caps[1:]):
            if cur[3] != prev[3]:
                out.append((i, m, cur[2], cur[1], prev[2], prev[1], prev[3], cur[3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_changes_match_model(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = pq.read_table(os.path.join(data_dir, "listing_snapshots.parquet")).to_pylist()
    got = sorted((tuple(r) for r in extraction.price_changes_table(spark, data_dir).select(
        "id", "moneda", "region", "run_id", "previous_region", "previous_run_id",
        "previous_precio", "precio").collect()), key=repr)
    assert got == _model(rows)
    assert len(got) > 0


def test_listing_lifetime(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        ('7', 'a', 'r1', TIMESTAMP_NTZ'2025-01-01 00:00:00'), ('7', 'a', 'r1', TIMESTAMP_NTZ'2025-01-01 00:00:00'),
        ('7', 'b', 'r1', TIMESTAMP_NTZ'2025-01-02 12:00:00'), ('8', 'a', 'r1', TIMESTAMP_NTZ'2025-01-01 00:00:00'),
        ('', 'a', 'r1', TIMESTAMP_NTZ'2025-01-01 00:00:00'), (NULL, 'a', 'r1', TIMESTAMP_NTZ'2025-01-01 00:00:00')
        AS t(id, region, run_id, fecha_scrape)""")
    got = {r.id: (r.n_runs, r.days_published) for r in history.listing_lifetime(rows).collect()}
    assert got == {"7": (2, 1.5), "8": (1, 0.0)}
