"""Laws of the cleaning chain on the tables with nulls, repeats and repeated keys."""

import os

import pytest
from pyspark.sql import functions as F

from rentscope.operators import dedup, impute
from rentscope.plans import cleaning
from rentscope.sources import tables


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_clean_table_laws(spark, odd):
    staging = tables.read_staging_listings(spark, odd)
    clean = cleaning.clean_listings(staging).cache()
    assert clean.count() <= staging.count()
    assert clean.where(F.col("state").isNull()).count() == 0
    assert clean.where((F.col("state") == "Gran Buenos Aires") & F.col("comuna").isNotNull()).count() == 0
    # Rows whose input currency was pesos or dollars all end in dollars.
    assert clean.where(F.lower(F.rtrim("currency")).isin("$", "usd")
                       & (F.col("currency") != "USD")).count() == 0
    # Address and link text is never changed.
    inputs = staging.select("link", "address").distinct()
    assert clean.select("link", "address").distinct().join(
        inputs, [clean["link"].eqNullSafe(inputs["link"]),
                 clean["address"].eqNullSafe(inputs["address"])], "left_anti").count() == 0


def test_imputation_keeps_rows_and_observed_values(spark, odd):
    deduped = cleaning.deduplicated_listings(tables.read_staging_listings(spark, odd)).cache()
    filled = impute.impute_listings(deduped).cache()
    assert filled.count() == deduped.count()
    keys = ["id", "link", "address", "title", "city", "neighborhood", "price", "currency"]
    for c in ["area_m2", "expenses", "rooms", "bedrooms"]:
        # Every observed (row, value) pair is still there after filling.
        def bag(df):
            return (df.where(F.col(c).isNotNull()).groupBy(*keys, c)
                    .agg(F.count(F.lit(1)).alias("n")))
        before, after = bag(deduped), bag(filled).withColumnRenamed("n", "m")
        cond = [before[k].eqNullSafe(after[k]) for k in [*keys, c]]
        lost = before.join(after, cond, "left").where(
            F.col("m").isNull() | (F.col("m") < F.col("n")))
        assert lost.count() == 0, c


def test_dedup_is_idempotent_on_odd_rows(spark, odd):
    repaired = cleaning.repaired_listings(tables.read_staging_listings(spark, odd))
    once = dedup.dedup_listings(repaired).cache()
    twice = dedup.dedup_listings(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()),
                                                                   key=repr)


def test_results_do_not_depend_on_partitioning(spark, odd):
    staging = tables.read_staging_listings(spark, odd)
    a = cleaning.clean_listings(staging.repartition(3))
    b = cleaning.clean_listings(staging.repartition(11, "title").sortWithinPartitions("id"))
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
