"""Market tables behind the dashboard, computed from the clean listings.

Only dollar rows (currency 'USD') enter the figures. Price per square metre
is the per-listing ratio of rent to area, and its median is a median of
ratios. Every table accepts any filtered clean DataFrame, so a dashboard
slice is the same call on a filtered input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.operators import medians as M
from rentscope.sources.sinks import materialize


def dollar_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("currency") == F.lit("USD"))


def zone() -> Column:
    """Comuna in the capital, city (partido) elsewhere."""
    return F.when(F.col("state") == F.lit(P.CAPITAL), F.col("comuna")).otherwise(F.col("city"))


def price_per_m2(clean: DataFrame) -> DataFrame:
    """Rent per square metre of every dollar listing with a positive area."""
    return (dollar_rows(clean)
            .where(F.col("price").isNotNull() & (F.col("area_m2") > 0))
            .select("id", "state", "city", "neighborhood", "comuna",
                    F.col("price").cast("double").alias("price"),
                    F.col("area_m2").cast("double").alias("area_m2"))
            .withColumn("price_m2", F.col("price") / F.col("area_m2")))


def _kpi_measures() -> dict:
    ratio = F.when(F.col("price").isNotNull() & (F.col("area_m2") > 0),
                   F.col("price").cast("double") / F.col("area_m2").cast("double"))
    return {"median_rent": F.col("price"), "median_price_m2": ratio,
            "median_area": F.col("area_m2")}


def market_kpis_by(clean: DataFrame, keys: Sequence[str], approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Listing count and median rent, price per m² and area per group."""
    rows = dollar_rows(clean)
    if "zone" in keys:
        rows = rows.withColumn("zone", zone())
    measures = _kpi_measures()
    if approx:
        return M.approx_grouped_medians(rows, keys, {n: c.cast("double") for n, c in measures.items()},
                                        accuracy, count="n_listings")
    return M.bracketed_medians(rows, keys, measures, count="n_listings")


def market_kpis(clean: DataFrame) -> DataFrame:
    return market_kpis_by(clean, [])


def market_kpis_by_state(clean: DataFrame) -> DataFrame:
    return market_kpis_by(clean, ["state"])


def market_kpis_by_zone(clean: DataFrame) -> DataFrame:
    return market_kpis_by(clean, ["state", "zone"])


def approx_market_kpis(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    return market_kpis_by(clean, ["state"], approx=True, accuracy=accuracy)


def median_price_m2_by_state(clean: DataFrame) -> DataFrame:
    return M.bracketed_medians(price_per_m2(clean), ["state"], {"median_price_m2": F.col("price_m2")}, count="n")


def state_premium(by_state: DataFrame) -> DataFrame:
    """CABA's median price per m² over GBA's, minus one; one row."""
    caba = F.max(F.when(F.col("state") == F.lit(P.CAPITAL), F.col("median_price_m2")))
    gba = F.max(F.when(F.col("state") == F.lit(P.SUBURBS), F.col("median_price_m2")))
    return (by_state.agg(caba.alias("caba_median"), gba.alias("gba_median"))
            .withColumn("premium", F.try_divide(F.col("caba_median"), F.col("gba_median"))
                        - F.lit(1.0)))


def zone_summary(clean: DataFrame, approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Listing count, share and median price per m² per comuna or partido."""
    zones = market_kpis_by(clean, ["state", "zone"], approx, accuracy)
    total = zones.select(F.sum("n_listings")).scalar()
    return zones.select("state", "zone", "n_listings", (F.col("n_listings") / total).alias("share"), "median_price_m2")


def _fit_rows(clean: DataFrame) -> DataFrame:
    return (dollar_rows(clean)
            .where(F.col("price").isNotNull() & F.col("area_m2").isNotNull())
            .select("id", "state", "city", "comuna",
                    F.col("area_m2").cast("double").alias("x"),
                    F.col("price").cast("double").alias("y")))


def _varies(c: str) -> Column:
    """Whether a group holds different values. Merged moments of equal values may differ from zero by rounding."""
    return F.min(c) < F.max(c)


def _corr_aggs():
    r = F.when(_varies("x") & _varies("y"),
               F.try_divide(F.covar_samp("y", "x"), F.stddev_samp("x") * F.stddev_samp("y")))
    # least/greatest skip NULLs, so the clip to [-1, 1] applies only to a value.
    clipped = F.when(r.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    return [F.count(F.lit(1)).alias("n"), clipped.alias("r")]


def _with_r2(df: DataFrame) -> DataFrame:
    return df.withColumn("r2", F.col("r") * F.col("r"))


def price_size_correlation(clean: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pearson R of rent against area, and R², overall or per group."""
    rows = _fit_rows(clean)
    if "zone" in keys:
        rows = rows.withColumn("zone", zone())
    return _with_r2(rows.groupBy(*keys).agg(*_corr_aggs()))


def price_size_regression(clean: DataFrame, keys: Sequence[str] = ("state",)) -> DataFrame:
    """Least-squares line of rent on area per group."""
    return (_fit_rows(clean).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"),
                 F.when(_varies("x"), F.regr_slope("y", "x")).alias("slope"),
                 F.when(_varies("x"), F.regr_intercept("y", "x")).alias("intercept")))


def scatter_with_fit(clean: DataFrame) -> DataFrame:
    """Every dollar listing's point with the fitted rent of its state's line."""
    lines = materialize(price_size_regression(clean).select("state", "slope", "intercept"))
    return M.join_groups(_fit_rows(clean), lines, ["state"]).select(
        "id", "state", F.col("x").alias("area_m2"), F.col("y").alias("price"),
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"))


def preview(df: DataFrame, order: Sequence[str], n: int = 100, last: bool = False) -> DataFrame:
    """The first (or, with ``last``, the final) ``n`` rows in a fixed order,
    NULLs first in every column. Spark plans it as a top-k per task merged
    on one task, which holds only ``n`` rows."""
    if last:
        return df.orderBy(*[F.col(c).desc_nulls_last() for c in order]).limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
