"""Readers of the input tables with fixed schemas.

Every reader names its schema, so a file with extra or reordered columns
reads the same and nothing is inferred. Column pruning and filters of later
steps reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentscope import schemas as S

TABLES = {
    "search_regions": S.SEARCH_REGIONS,
    "listing_pages": S.LISTING_PAGES,
    "listing_snapshots": S.LISTING_SNAPSHOTS,
    "staging_listings": S.STAGING_LISTINGS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_search_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_regions")


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_pages")


def read_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def read_staging_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_listings")


def profile_regions(spark: SparkSession, regions=None, max_pages: int = 50) -> DataFrame:
    """A search_regions table from a profile's region list, for crawls that
    keep their region settings in code rather than in a table."""
    from rentscope import profile
    rows = [(tag, slug, dedup, max_pages) for tag, slug, dedup in (regions or profile.REGIONS)]
    return spark.createDataFrame(rows, TABLES["search_regions"])
