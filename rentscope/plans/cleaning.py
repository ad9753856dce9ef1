"""The cleaning job: staging listings to one analysis table.

Steps, in order: load, fold accents, standardise places, repair prices,
deduplicate, fill gaps by place medians, fill rooms by area-bin medians,
convert to dollars, add state and comuna with address corrections. Medians
are taken after deduplication and before conversion, and address
corrections reach neither medians nor comunas.

The ``*_table`` functions take a Spark session and the folder holding the
input tables; they are the runnable entry points of each step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.operators import dedup, enrich, impute, listings, money
from rentscope.schemas import LISTING_COLUMNS
from rentscope.sources import tables
from rentscope.sources.sinks import materialize


def standardized_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    return listings.standardize_geography(listings.fold_accents(listings.load_listings(staging, within)), profile)


def repaired_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    return listings.repair_prices(standardized_listings(staging, profile, within), profile, within)


def deduplicated_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    """Stored, since gap filling reads the deduplicated listings several times."""
    return materialize(dedup.dedup_listings(repaired_listings(staging, profile, within), within))


def imputed_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    return impute.impute_listings(deduplicated_listings(staging, profile, within), within)


def converted_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    return money.convert_to_usd(imputed_listings(staging, profile, within), profile)


def clean_listings(staging: DataFrame, profile: P.Profile = P.DEFAULT, within: Sequence[str] = ()) -> DataFrame:
    """The whole cleaning chain. With ``within``, the rows of each value of those columns
    are cleaned on their own: neither duplicates nor medians reach over to others."""
    return enrich.enrich_listings(converted_listings(staging, profile, within), profile)


#: Settings that only steps after gap filling read.
LATE_SETTINGS = ("exchange_rate", "comunas", "address_overrides")


def clean_by_profile(staging: DataFrame, profiles: Mapping[str, P.Profile]) -> DataFrame:
    """The clean listings under each profile, named in a column ``profile``.

    Staging rows are loaded and folded once. Place and price rules are a projection of
    them, and one run of deduplication and gap filling serves all profiles. Profiles that
    differ only in ``LATE_SETTINGS`` have the same rows up to there and share them.
    """
    folded, key = materialize(listings.fold_accents(listings.load_listings(staging))), ["_rules"]
    early = {name: replace(p, **{s: getattr(P.DEFAULT, s) for s in LATE_SETTINGS}) for name, p in profiles.items()}
    rules = [p for i, p in enumerate(early.values()) if p not in list(early.values())[:i]]
    ruled = [listings.repair_prices(listings.standardize_geography(folded, p).withColumn("_rules", F.lit(i)), p, key)
             for i, p in enumerate(rules)]
    filled = impute.impute_listings(materialize(dedup.dedup_listings(reduce(DataFrame.unionByName, ruled), key)), key)
    return reduce(DataFrame.unionByName, [
        enrich.enrich_listings(money.convert_to_usd(
            filled.where(F.col("_rules") == rules.index(early[name])).select(F.lit(name).alias("profile"), *LISTING_COLUMNS), p), p)
        for name, p in profiles.items()])


# Runnable steps over the folder of input tables.

def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_staging_listings(spark, data_dir)


def load_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.load_listings(_staging(spark, data_dir))


def fold_accents_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.fold_accents(listings.load_listings(_staging(spark, data_dir)))


def standardize_neighborhood_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.standardize_neighborhood(fold_accents_table(spark, data_dir))


def standardize_city_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.standardize_city(fold_accents_table(spark, data_dir))


def standardize_geography_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized_listings(_staging(spark, data_dir))


def repair_prices_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return repaired_listings(_staging(spark, data_dir))


def rejected_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.rejected_listings(standardized_listings(_staging(spark, data_dir)))


def dedup_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.dedup_listings(repaired_listings(_staging(spark, data_dir)))


def duplicate_listing_groups_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.duplicate_listing_groups(repaired_listings(_staging(spark, data_dir)))


def geo_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.geo_medians(dedup_listings_table(spark, data_dir))


def approx_geo_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.approx_geo_medians(dedup_listings_table(spark, data_dir))


def impute_by_geography_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_by_geography(deduplicated_listings(_staging(spark, data_dir)))


def area_bin_medians_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.area_bin_medians(impute_by_geography_table(spark, data_dir))


def impute_by_area_bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.impute_by_area_bin(impute_by_geography_table(spark, data_dir))


def impute_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputed_listings(_staging(spark, data_dir))


def imputation_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return impute.imputation_summary(deduplicated_listings(_staging(spark, data_dir)))


def convert_to_usd_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return converted_listings(_staging(spark, data_dir))


def assign_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.assign_state(converted_listings(_staging(spark, data_dir)))


def assign_comuna_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.assign_comuna(enrich.assign_state(converted_listings(_staging(spark, data_dir))))


def override_by_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_listings(converted_listings(_staging(spark, data_dir)))


def enrich_listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.enrich_listings(converted_listings(_staging(spark, data_dir)))


def clean_listings_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table as a lazy plan, without writing it."""
    return clean_listings(_staging(spark, data_dir))


# DuckDB statement of the imputation summary, as the tail of the cleaning
# chain in clean_listings.sql.
IMPUTATION_SUMMARY_SQL = """
, geo_joined AS (
    SELECT d.area_m2, d.expenses, m.m_area_neigh, m.m_area_city, m.m_exp_neigh, m.m_exp_city
    FROM geo_keyed d LEFT JOIN geo_medians m
        ON d.city_key = m.city_key AND d.neighborhood_key IS NOT DISTINCT FROM m.neighborhood_key
),
bin_joined AS (
    SELECT g.rooms, g.bedrooms, b.m_rooms, b.m_bedrooms
    FROM area_binned g LEFT JOIN area_bin_medians b ON g.area_bin = b.area_bin
)
SELECT 'area_m2' AS column_name,
       count(*) FILTER (WHERE area_m2 IS NOT NULL) AS n_observed,
       count(*) FILTER (WHERE area_m2 IS NULL AND m_area_neigh IS NOT NULL) AS n_neighborhood,
       count(*) FILTER (WHERE area_m2 IS NULL AND m_area_neigh IS NULL
                        AND m_area_city IS NOT NULL) AS n_city,
       0 AS n_area_bin,
       count(*) FILTER (WHERE coalesce(area_m2, m_area_neigh, m_area_city) IS NULL) AS n_missing
FROM geo_joined
UNION ALL
SELECT 'expenses',
       count(*) FILTER (WHERE expenses IS NOT NULL),
       count(*) FILTER (WHERE expenses IS NULL AND m_exp_neigh IS NOT NULL),
       count(*) FILTER (WHERE expenses IS NULL AND m_exp_neigh IS NULL AND m_exp_city IS NOT NULL),
       0,
       count(*) FILTER (WHERE coalesce(expenses, m_exp_neigh, m_exp_city) IS NULL)
FROM geo_joined
UNION ALL
SELECT 'rooms', count(*) FILTER (WHERE rooms IS NOT NULL), 0, 0,
       count(*) FILTER (WHERE rooms IS NULL AND m_rooms IS NOT NULL),
       count(*) FILTER (WHERE rooms IS NULL AND m_rooms IS NULL)
FROM bin_joined
UNION ALL
SELECT 'bedrooms', count(*) FILTER (WHERE bedrooms IS NOT NULL), 0, 0,
       count(*) FILTER (WHERE bedrooms IS NULL AND m_bedrooms IS NOT NULL),
       count(*) FILTER (WHERE bedrooms IS NULL AND m_bedrooms IS NULL)
FROM bin_joined
"""
