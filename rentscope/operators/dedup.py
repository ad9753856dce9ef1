"""Removal of reposted listings.

Rows that share headline, address, city and bedroom count are one listing.
The survivor is the lowest (id, link, address, ...) tuple of the group, so
the choice is deterministic. It is computed as ``min(struct(...))`` per
group: an aggregation with a map-side partial step, so a group holding a
large share of all rows is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import ci
from rentscope.schemas import LISTING_COLUMNS

GROUP_KEYS = ("title_key", "address_key", "city_key", "bedrooms")


def _keyed(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    return df.select(
        *within, ci("title").alias("title_key"), ci("address").alias("address_key"),
        ci("city").alias("city_key"), F.col("bedrooms").alias("_bedrooms_key"),
        F.struct(*LISTING_COLUMNS).alias("_row"))


def dedup_listings(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per duplicate group: the one with the lowest id, NULL ids first.

    Rows that differ in a column of ``within`` are never duplicates. Spark sorts the rows
    by these keys, so a hash stands before the texts: it tells most groups apart, where
    many titles begin alike.
    """
    keys = ["title_key", "address_key", "city_key", "_bedrooms_key"]
    return (_keyed(df, within)
            .groupBy(*within, F.xxhash64(*keys).alias("_hash"), *keys)
            .agg(F.min("_row").alias("_row"))
            .select(*within, "_row.*"))


def duplicate_listing_groups(df: DataFrame) -> DataFrame:
    """Every group that deduplication collapses, with its size and survivor id."""
    return (_keyed(df)
            .groupBy("title_key", "address_key", "city_key", "_bedrooms_key")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.min("_row").alias("_row"))
            .where(F.col("n_rows") > 1)
            .select("title_key", "address_key", "city_key",
                    F.col("_bedrooms_key").alias("bedrooms"), "n_rows",
                    F.col("_row.id").alias("kept_id")))
