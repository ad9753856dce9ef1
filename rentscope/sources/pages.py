"""Stored search-result pages: usable attempts and page coverage of each run.

A crawl run is (region, run_id). A stored row is usable when its region is
configured, its page number is within the region's page cap and its HTTP
status is 2xx or 3xx. Failed fetches may be retried hours later and stored
as extra rows; the latest usable attempt of each page wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import profile as P

RUN = ["region", "run_id"]
PAGE = ["region", "run_id", "page_no"]
PAGE_META = ["page_id", "region", "run_id", "page_no", "url", "status", "fetched_at"]


def is_usable() -> F.Column:
    return (F.col("page_no").between(F.lit(1), F.col("max_pages"))
            & F.col("status").between(200, 399))


def with_region_config(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Pages of configured regions, with the region's settings attached."""
    config = regions.select("region", "slug", "dedup_ids", "max_pages")
    return pages.join(config, "region")


def usable_pages(pages: DataFrame, regions: DataFrame) -> DataFrame:
    # The status range is also a plain column filter, so it reaches the scan.
    pages = pages.where(F.col("status").between(200, 399) & (F.col("page_no") >= 1))
    return with_region_config(pages, regions).where(is_usable())


def latest_attempt_first() -> Window:
    return Window.partitionBy(*PAGE).orderBy(F.col("fetched_at").desc_nulls_last(),
                                             F.col("page_id").desc_nulls_last())


def scan_pages(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """The latest usable stored attempt of each (region, run_id, page_no)."""
    u = usable_pages(pages, regions)
    return (u.withColumn("_rn", F.row_number().over(latest_attempt_first()))
            .where(F.col("_rn") == 1)
            .select("page_id", "region", "run_id", "page_no", "url", "status", "fetched_at",
                    "html"))


def page_url(slug: F.Column, page_no: F.Column) -> F.Column:
    return F.concat(F.lit(P.PORTAL_URL_PREFIX), slug, F.lit(P.PORTAL_URL_SUFFIX),
                    page_no.cast("string"))


def page_stats(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Attempts and usable attempts per stored page, from page metadata only."""
    meta = with_region_config(pages.select(*PAGE_META), regions)
    return (meta.groupBy(*PAGE, "slug", "max_pages")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.max(F.coalesce(is_usable(), F.lit(False))).alias("has_usable")))


def manifest_from_stats(stats: DataFrame) -> DataFrame:
    """Expected pages 1..min(cap, largest stored page) per run, with coverage."""
    runs = (stats.groupBy(*RUN, "slug", "max_pages")
            .agg(F.max("page_no").alias("_last")))
    upper = F.least(F.col("max_pages"), F.col("_last"))
    expected = runs.select(
        *RUN, "slug",
        F.explode(F.when(upper >= 1, F.sequence(F.lit(1), upper))
                  .otherwise(F.array().cast("array<int>"))).alias("page_no"))
    s = stats.select(*PAGE, "attempts", "has_usable")
    return (expected.join(s, PAGE, "left")
            .select(*PAGE, page_url(F.col("slug"), F.col("page_no")).alias("url"),
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
                    (~F.coalesce(F.col("has_usable"), F.lit(False))).alias("is_missing")))


def page_manifest(pages: DataFrame, regions: DataFrame) -> DataFrame:
    """Every page number each run should have, how often it was stored and
    whether a usable copy is missing."""
    return manifest_from_stats(page_stats(pages, regions))
