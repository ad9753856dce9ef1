"""Stored pages to snapshot rows on built pages with retries, failures and repeats."""

from pagefixtures import pages_df, regions_df

from rentscope.operators import cards as K
from rentscope.plans.extraction import crawl_run_report
from rentscope.sources import pages as Pg


def test_scan_pages_picks_latest_usable_attempt(spark):
    got = {(r["region"], r["page_no"]): r["page_id"]
           for r in Pg.scan_pages(pages_df(spark), regions_df(spark)).collect()}
    assert got == {("caba", 1): 1, ("caba", 2): 9, ("caba", 3): 3,
                   ("avellaneda", 1): 6, ("avellaneda", 2): 10}


def test_page_manifest(spark):
    m = {(r["region"], r["page_no"]): (r["attempts"], r["is_missing"], r["url"])
         for r in Pg.page_manifest(pages_df(spark), regions_df(spark)).collect()}
    assert sorted(m) == [("avellaneda", 1), ("avellaneda", 2)] + [("caba", n) for n in range(1, 51)]
    assert m[("caba", 2)][:2] == (2, False)
    assert m[("caba", 4)][:2] == (0, True)
    assert m[("caba", 5)][:2] == (1, True)
    assert m[("caba", 7)][2].endswith("capital-federal-orden-masnuevos-pagina-7")


def test_latest_attempt_without_cards_wins(spark):
    cards = K.extract_cards(pages_df(spark), regions_df(spark))
    ave = sorted((r["page_no"], r["id"]) for r in cards.where("region = 'avellaneda'").collect())
    assert ave == [(1, "7"), (1, "7")]


def test_snapshot_rows(spark):
    snap = K.pages_to_snapshot(pages_df(spark), regions_df(spark))
    rows = snap.collect()
    caba = sorted(r["id"] for r in rows if r["region"] == "caba")
    # Page 3 repeats 1, 2, 3, 1, 2 (five in a row) and stops before 9.
    assert caba == ["1", "2", "3", "4", "5"]
    ave = [r["id"] for r in rows if r["region"] == "avellaneda"]
    assert ave == ["7", "7"]
    r = next(r for r in rows if r["id"] == "4")
    assert r["link"] == "portal.example/listing--4"
    assert (r["barrio"], r["sub_barrio"], r["precio"], r["moneda"], r["expensas"]) == (
        "Palermo", "Palermo Soho", 650000, "$", 90000)
    assert (r["superficie"], r["dormitorios"], r["ambientes"]) == (43.5, 1, 2)
    stamps = {(x["region"], x["run_id"]): set() for x in rows}
    for x in rows:
        stamps[(x["region"], x["run_id"])].add(x["fecha_scrape"])
    assert all(len(v) == 1 for v in stamps.values())


def test_crawl_run_report(spark):
    rep = {r["region"]: r for r in crawl_run_report(pages_df(spark), regions_df(spark)).collect()}
    assert set(rep) == {"caba", "avellaneda"}
    c = rep["caba"]
    assert (c["pages_stored"], c["pages_usable"], c["pages_failed"]) == (6, 3, 47)
    assert (c["cards"], c["cards_kept"], c["stopped_early"]) == (11, 5, True)
    a = rep["avellaneda"]
    assert (a["cards"], a["cards_kept"], a["stopped_early"]) == (2, 2, False)


def test_cardless_pages_give_no_rows(spark, data_root):
    import os
    from pyspark.sql import functions as F
    # The shared pages table holds web pages without listing cards.
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet"))
    pages = raw.select(F.col("page_id").cast("bigint"), F.lit("caba").alias("region"),
                       F.lit("r").alias("run_id"), F.lit(1).alias("page_no"), "url",
                       F.lit(200).alias("status"),
                       F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("fetched_at"),
                       "html")
    assert K.extract_cards(pages, regions_df(spark)).count() == 0


def test_profile_regions_match_the_region_table(spark, data_root):
    import os

    from rentscope.sources import tables
    stored = tables.read_search_regions(spark, os.path.join(data_root, "sf0.001"))
    built = tables.profile_regions(spark)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, built.collect()))
