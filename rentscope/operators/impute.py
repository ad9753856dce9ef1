"""Filling gaps in area, expenses, rooms and bedrooms with grouped medians.

Area and expenses take the median of the listing's (city, neighbourhood)
group, else of its city; rooms and bedrooms then take the median of the
listing's ten-square-metre area bin, truncated to a whole number.

The median tables have one row per place or bin. They are stored before they are
joined back, so Spark knows their size: it broadcasts a small one, and no listing is
shuffled to reach it, and keeps a shuffle join otherwise. Callers pass stored
listings, since each step reads them once for the medians and once to fill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.text import ci
from rentscope.operators import medians as M
from rentscope.schemas import LISTING_COLUMNS, MONEY
from rentscope.sources.sinks import materialize

GEO_KEYS = ["city_key", "neighborhood_key"]
GEO_MEASURES = {"area": "area_m2", "exp": "expenses"}


def _with_geo_keys(df: DataFrame) -> DataFrame:
    return df.withColumns({"city_key": ci("city"), "neighborhood_key": ci("neighborhood")})


def geo_medians(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Median area and expenses per (city, neighbourhood) and per city.

    One row per (city, neighbourhood) group present; city medians pool the
    city's rows. NULL and '' neighbourhoods are separate groups. Medians are
    rounded half up to cents. A constant measure gives every group a
    histogram row, so groups without any value still get a (NULL) row.
    """
    keyed, keys, city_keys = _with_geo_keys(df), [*within, *GEO_KEYS], [*within, "city_key"]
    measures = M.with_every_group({name: F.col(c) for name, c in GEO_MEASURES.items()})
    hist = M.value_histogram(keyed, keys, measures, MONEY)
    neigh = M.widen(M.medians_from_histogram(hist, keys, 2), keys, list(GEO_MEASURES), MONEY)
    city_hist = M.rollup_histogram(hist.where(F.col(M.MEASURE) != F.lit("_rows")), city_keys)
    city = M.widen(M.medians_from_histogram(city_hist, city_keys, 2), city_keys, list(GEO_MEASURES), MONEY)
    city = city.withColumnsRenamed({"area": "m_area_city", "exp": "m_exp_city"})
    return (M.join_groups(neigh, city, city_keys)
            .select(*keys, F.col("area").alias("m_area_neigh"),
                    "m_area_city", F.col("exp").alias("m_exp_neigh"), "m_exp_city"))


def approx_geo_medians(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """geo_medians with sketch medians, for cities too large to sort."""
    keyed = _with_geo_keys(df)
    neigh = M.approx_grouped_medians(
        keyed, GEO_KEYS, {"m_area_neigh": F.col("area_m2"), "m_exp_neigh": F.col("expenses")},
        accuracy)
    city = M.approx_grouped_medians(
        keyed, ["city_key"], {"m_area_city": F.col("area_m2"), "m_exp_city": F.col("expenses")},
        accuracy).withColumnRenamed("city_key", "_ck")
    return (neigh.join(city, F.col("city_key").eqNullSafe(F.col("_ck")), "left")
            .select("city_key", "neighborhood_key",
                    *[F.col(c).cast(MONEY).alias(c)
                      for c in ("m_area_neigh", "m_area_city", "m_exp_neigh", "m_exp_city")]))


def _fill_source(value: str, neigh: str, city: str):
    v, n, c = F.col(value), F.col(neigh), F.col(city)
    return (F.when(v.isNotNull(), F.lit("observed"))
            .when(n.isNotNull(), F.lit("neighborhood"))
            .when(c.isNotNull(), F.lit("city"))
            .otherwise(F.lit("missing")))


def impute_by_geography(df: DataFrame, medians: DataFrame | None = None,
                        with_sources: bool = False, within: Sequence[str] = ()) -> DataFrame:
    """Fill area and expenses from the neighbourhood, else the city median.

    Rows without a city keep their gaps: there is no overall fallback. Rows are filled
    from those equal in all columns of ``within``. ``with_sources`` adds where each
    value came from.
    """
    medians = materialize(geo_medians(df, within)) if medians is None else medians
    joined = M.join_groups(_with_geo_keys(df), medians.where("city_key IS NOT NULL"), [*within, *GEO_KEYS])
    sources = [
        _fill_source("area_m2", "m_area_neigh", "m_area_city").alias("_src_area_m2"),
        _fill_source("expenses", "m_exp_neigh", "m_exp_city").alias("_src_expenses")] if with_sources else []
    filled = {"area_m2": F.coalesce("area_m2", "m_area_neigh", "m_area_city").alias("area_m2"),
              "expenses": F.coalesce("expenses", "m_exp_neigh", "m_exp_city").alias("expenses")}
    return joined.select(*within, *[filled.get(c, c) for c in LISTING_COLUMNS], *sources)


def area_bin(area: str = "area_m2"):
    """Area rounded to the nearest ten, halves away from zero (45 gives 50)."""
    return F.round(F.col(area), -1).cast(MONEY)


def area_bin_medians(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Median rooms and bedrooms per area bin, over rows with an area."""
    binned = df.where(F.col("area_m2").isNotNull()).withColumn("area_bin", area_bin())
    return M.grouped_medians(
        binned, [*within, "area_bin"],
        M.with_every_group({"m_rooms": F.col("rooms"), "m_bedrooms": F.col("bedrooms")}),
        T.DoubleType()).select(*within, "area_bin", "m_rooms", "m_bedrooms")


def impute_by_area_bin(df: DataFrame, medians: DataFrame | None = None,
                       carry: tuple = (), within: Sequence[str] = ()) -> DataFrame:
    """Fill rooms and bedrooms from the bin median, truncated (1.5 gives 1)."""
    medians = materialize(area_bin_medians(df, within)) if medians is None else medians
    joined = M.join_groups(df.withColumn("area_bin", area_bin()), medians, [*within, "area_bin"])
    filled = joined.withColumns({
        "_src_rooms": (F.when(F.col("rooms").isNotNull(), F.lit("observed"))
                       .when(F.col("m_rooms").isNotNull(), F.lit("area_bin"))
                       .otherwise(F.lit("missing"))),
        "_src_bedrooms": (F.when(F.col("bedrooms").isNotNull(), F.lit("observed"))
                          .when(F.col("m_bedrooms").isNotNull(), F.lit("area_bin"))
                          .otherwise(F.lit("missing"))),
        "rooms": F.coalesce(F.col("rooms"), F.col("m_rooms").cast("int")),
        "bedrooms": F.coalesce(F.col("bedrooms"), F.col("m_bedrooms").cast("int")),
    })
    extra = ["_src_rooms", "_src_bedrooms", *carry] if carry else []
    return filled.select(*within, *LISTING_COLUMNS, *extra)


def impute_listings(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Place medians first, then area-bin medians on the filled areas."""
    return impute_by_area_bin(impute_by_geography(df, within=within), within=within)


def imputation_summary(df: DataFrame) -> DataFrame:
    """How many values of each filled column were observed, filled or left empty."""
    geo = impute_by_geography(df, with_sources=True)
    full = impute_by_area_bin(geo, carry=("_src_area_m2", "_src_expenses"))
    sources = {"area_m2": "_src_area_m2", "expenses": "_src_expenses",
               "rooms": "_src_rooms", "bedrooms": "_src_bedrooms"}
    long = full.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(src).alias("source"))
        for name, src in sources.items()])))
    counts = long.groupBy("column_name").agg(*[
        F.count_if(F.col("source") == F.lit(s)).alias(out)
        for s, out in (("observed", "n_observed"), ("neighborhood", "n_neighborhood"),
                       ("city", "n_city"), ("area_bin", "n_area_bin"), ("missing", "n_missing"))
    ])
    names = df.sparkSession.createDataFrame([(n,) for n in sources], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("n_observed", "n_neighborhood", "n_city",
                                               "n_area_bin", "n_missing")]))
