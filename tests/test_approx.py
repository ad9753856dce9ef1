"""Approximate queries return observed values whose rank is close to the middle."""

import bisect
import os

import pytest
from pyspark.sql import functions as F

from rentscope.operators import analytics as A
from rentscope.plans import cleaning, extraction, reports
from rentscope.sources import tables


def _rank_ok(value, values, frac=0.01):
    """value is one of values, ranked within max(1, frac * n) of a middle rank."""
    if not values:
        return value is None
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
    if lo == hi:
        return False
    tol = max(1, frac * n)
    middle = ((n - 1) // 2, n // 2)
    return any(lo - tol <= m <= hi - 1 + tol for m in middle)


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return reports.clean_listings_job(spark, os.path.join(data_root, "sf0.01")).cache()


def test_approx_market_kpis(spark, data_root, clean):
    got = {r["state"]: r for r in A.approx_market_kpis(clean).collect()}
    exact = {r["state"]: r for r in A.market_kpis_by_state(clean).collect()}
    rows = A.dollar_rows(clean).collect()
    assert set(got) == set(exact)
    for state, r in got.items():
        mine = [x for x in rows if x["state"] == state]
        assert r["n_listings"] == exact[state]["n_listings"]
        assert _rank_ok(r["median_rent"], [float(x["price"]) for x in mine if x["price"] is not None])
        assert _rank_ok(r["median_area"], [float(x["area_m2"]) for x in mine
                                           if x["area_m2"] is not None])
        ratios = [float(x["price"]) / float(x["area_m2"]) for x in mine
                  if x["price"] is not None and x["area_m2"] is not None and x["area_m2"] > 0]
        assert _rank_ok(r["median_price_m2"], ratios)


def test_approx_zone_medians(spark, clean):
    got = A.zone_summary(clean, approx=True).collect()
    exact = {(r["state"], r["zone"]): r for r in A.zone_summary(clean).collect()}
    ppm = A.price_per_m2(clean).withColumn(
        "zone", F.when(F.col("state") == "Capital Federal", F.col("comuna")).otherwise(F.col("city")))
    ratios = {}
    for r in ppm.collect():
        ratios.setdefault((r["state"], r["zone"]), []).append(r["price_m2"])
    assert {(r["state"], r["zone"]) for r in got} == set(exact)
    for r in got:
        key = (r["state"], r["zone"])
        assert (r["n_listings"], r["share"]) == (exact[key]["n_listings"], exact[key]["share"])
        assert _rank_ok(r["median_price_m2"], ratios.get(key, []))


def test_approx_geo_medians(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    deduped = cleaning.dedup_listings_table(spark, data_dir).withColumns({
        "ck": F.lower(F.rtrim("city")), "nk": F.lower(F.rtrim("neighborhood"))}).collect()
    got = cleaning.approx_geo_medians_table(spark, data_dir).collect()
    exact = cleaning.geo_medians_table(spark, data_dir).collect()
    assert {(r["city_key"], r["neighborhood_key"]) for r in got} == {
        (r["city_key"], r["neighborhood_key"]) for r in exact}
    for r in got:
        group = [x for x in deduped if x["ck"] == r["city_key"] and x["nk"] == r["neighborhood_key"]]
        city = [x for x in deduped if x["ck"] == r["city_key"]]
        for col, rows in (("m_area_neigh", group), ("m_area_city", city)):
            vals = [float(x["area_m2"]) for x in rows if x["area_m2"] is not None]
            v = None if r[col] is None else float(r[col])
            assert _rank_ok(v, vals), (col, r)
        for col, rows in (("m_exp_neigh", group), ("m_exp_city", city)):
            vals = [float(x["expenses"]) for x in rows if x["expenses"] is not None]
            v = None if r[col] is None else float(r[col])
            assert _rank_ok(v, vals), (col, r)


def test_approx_distinct_listings(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = {r["region"]: r for r in extraction.approx_distinct_listings_table(spark, data_dir)
           .collect()}
    rows = tables.read_listing_snapshots(spark, data_dir)
    exact = {r["region"]: (r["n"], r["d"]) for r in rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("d")).collect()}
    assert set(got) == set(exact)
    for region, r in got.items():
        n, d = exact[region]
        assert r["n_rows"] == n
        assert abs(r["n_ids"] - d) <= 0.05 * d
