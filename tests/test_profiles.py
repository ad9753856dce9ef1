"""Cleaning under other settings, and within the values of a key."""

import dataclasses
import os

from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope import schemas as S
from rentscope.operators import analytics as A
from rentscope.plans import cleaning, reports
from rentscope.sources import snapshots as Sn
from rentscope.sources import tables as Tb


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_setting_reaches_its_step(spark):
    # Made-up listings: (id, district, neighborhood, price, currency, expenses, surface).
    rows = [(1, "Capital Federal", "Nuñez", 141000, "$", 14100, 50.0), (2, "Capital Federal", "Monserrat", 500, "USD", None, 18.0),
            (3, "Partido de La Matanza", "Centro", 300, "USD", None, 40.0), (4, "Capital Federal", "Barrio Norte ", 400, "USD", None, 30.0)]
    staging = spark.createDataFrame(
        [(i, f"l{i}", f"Calle {i}", "Alquiler", d, n, p, c, e, m, 1, 2) for i, d, n, p, c, e, m in rows], S.STAGING_LISTINGS)
    clean = cleaning.clean_by_profile(staging, reports.PROFILES).collect()
    got = {(r.profile, r.id): r for r in clean}
    assert len(got) == len(clean) == 20
    assert (got["reference", 1].price, got["reference", 1].expenses) == (100, 10)
    assert (got["rate_1551", 1].price, float(got["rate_1551", 1].expenses)) == (91, 9.09)
    # An area below the limit is filled from the city's median of 30 and 50.
    assert (got["reference", 2].area_m2, got["min_area_20", 2].area_m2) == (18, 40)
    assert [got["more_comunas", i].comuna for i in (1, 2, 4)] == ["Comuna 13", "Comuna 1", "Comuna 2"]
    assert all(got["reference", i].comuna is None for i in (1, 2, 4))
    assert (got["reference", 3].city, got["one_matanza", 3].city) == ("La Matanza", "Ramos Mejia")
    assert got["one_matanza", 3].neighborhood == got["reference", 3].neighborhood == "Centro"


def test_profiles_together_equal_each_alone(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    profiles = {"a": P.Profile(exchange_rate=900, min_area_m2=30), "b": dataclasses.replace(P.DEFAULT, address_overrides=(), max_usd_rent=900)}
    together = reports.compare_profiles_table(spark, data_dir, profiles)
    for name, profile in profiles.items():
        alone = A.market_kpis_by_zone(cleaning.clean_listings(Tb.read_staging_listings(spark, data_dir), profile))
        assert rows_of(together.where(F.col("profile") == name).drop("profile")) == rows_of(alone)


def test_profiles_share_the_steps_that_none_of_them_changes(spark, data_root, monkeypatch):
    staging = Tb.read_staging_listings(spark, os.path.join(data_root, "sf0.001"))
    read, dedup = [], cleaning.dedup.dedup_listings
    monkeypatch.setattr(cleaning.dedup, "dedup_listings", lambda df, within=(): read.append(df.count()) or dedup(df, within))
    late = {"a": P.DEFAULT, "b": P.Profile(exchange_rate=900), "c": P.Profile(comunas=()), "d": P.Profile(address_overrides=())}
    cleaning.clean_by_profile(staging, late)
    cleaning.clean_by_profile(staging, late | {"e": P.Profile(min_area_m2=30)})
    once = cleaning.repaired_listings(staging).count()
    assert read == [once, 2 * once]


def test_a_run_changes_only_its_own_date(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    trend = reports.rent_trend_by_run_table(spark, data_dir)
    assert trend.columns == ["crawl_date", "state", "n_listings", "median_rent", "median_price_m2"]
    captures = Tb.read_listing_snapshots(spark, data_dir)
    days = sorted(r[0] for r in captures.select(F.to_date("fecha_scrape")).distinct().collect())
    for day in {days[0], days[-1]}:
        own = Sn.snapshots_to_staging(captures.where(F.to_date("fecha_scrape") == F.lit(day)))
        alone = A.market_kpis_by_state(cleaning.clean_listings(own)).drop("median_area")
        assert rows_of(trend.where(F.col("crawl_date") == F.lit(day)).drop("crawl_date")) == rows_of(alone)


def test_cleaning_shuffles_no_listing_to_reach_a_median(spark, data_root):
    from test_plans import _plan
    plan = _plan(cleaning.clean_listings_view(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
