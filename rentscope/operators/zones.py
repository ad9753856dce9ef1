"""Zone reports on the clean listings: rent at equal size, bargains, monthly costs and unplaced neighbourhoods.

A zone is a comuna of the capital or a partido elsewhere; a NULL zone is a group
of its own. Each report reads its input several times, so callers pass a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope import profile as P
from rentscope.functions.text import ci
from rentscope.operators import medians as M
from rentscope.operators.analytics import dollar_rows, zone
from rentscope.operators.enrich import comuna_lookup
from rentscope.sources.sinks import materialize

ZONE = ["state", "zone"]


def _points(clean: DataFrame) -> DataFrame:
    return (dollar_rows(clean).where("price IS NOT NULL AND area_m2 IS NOT NULL")
            .select("state", zone().alias("zone"), "id", "link", "address",
                    F.col("price").cast("double").alias("price"), F.col("area_m2").cast("double").alias("area_m2")))


def _zone_lines(points: DataFrame) -> DataFrame:
    """n, mean_price, slope and level of each zone, for lines that share one slope within a state.

    The slope pools the zones' own spreads around their means, which is least squares
    with a level for each zone. It is NULL where no zone of a state has two areas.
    """
    varies = F.min("area_m2") < F.max("area_m2")
    zones = points.groupBy(*ZONE).agg(
        F.count("*").alias("n"), F.avg("price").alias("mean_price"), F.avg("area_m2").alias("mean_area"),
        F.when(varies, F.covar_pop("price", "area_m2") * F.count("*")).alias("_xy"),
        F.when(varies, F.var_pop("area_m2") * F.count("*")).alias("_xx"))
    state = Window.partitionBy("state")
    return (zones.withColumn("slope", F.sum("_xy").over(state) / F.sum("_xx").over(state))
            .withColumn("level", F.col("mean_price") - F.col("slope") * F.col("mean_area"))
            .select(*ZONE, "n", "mean_price", "slope", "level"))


def size_adjusted_rent_by_zone(clean: DataFrame) -> DataFrame:
    """Each zone's rent for a flat of the market's median size."""
    points = _points(clean)
    size = M.bracketed_medians(points, [], {"size": F.col("area_m2")}).select(F.max("size")).scalar()
    return _zone_lines(points).select(*ZONE, "n", "slope", (F.col("level") + F.col("slope") * size).alias("rent_at_size"))


def bargain_listings(clean: DataFrame, most: int = 10) -> DataFrame:
    """The listings of each zone whose rent lies furthest below what their size and zone suggest."""
    points = _points(clean)
    lines = materialize(_zone_lines(points))
    expected = F.coalesce(F.col("level") + F.col("slope") * F.col("area_m2"), F.col("mean_price"))
    order = Window.partitionBy(*ZONE).orderBy("gap", "id", "link", "address")
    return (M.join_groups(points, lines, ZONE)
            .withColumn("expected_rent", expected).withColumn("gap", F.col("price") - F.col("expected_rent"))
            .where("price > 0 AND gap < -0.01")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
            .select(*ZONE, "place", "id", "link", "address", "price", "area_m2", "expected_rent", "gap"))


def monthly_cost_report(clean: DataFrame) -> DataFrame:
    """Median rent plus expenses, and the expenses' share, by zone and rooms, zone, state and overall."""
    cost = (F.col("price") + F.col("expenses")).cast("double")
    rows = dollar_rows(clean).select("state", zone().alias("zone"), "rooms", cost.alias("cost"),
                                     F.when(cost > 0, F.col("expenses").cast("double") / cost).alias("share"))
    keys = ["state", "zone", "rooms"]
    levels = F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), *[(F.col(k) if k in keys[:n] else F.lit(None).cast(rows.schema[k].dataType)).alias(k)
                                                for k in keys])
        for level, n in (("rooms", 3), ("zone", 2), ("state", 1), ("all", 0))]))
    found = M.bracketed_medians(rows.select(levels, "cost", "share"), ["level", *keys],
                                {"median_cost": F.col("cost"), "median_expense_share": F.col("share")}, count="n_listings")
    # The overall row stands even without listings.
    overall = rows.sparkSession.createDataFrame([("all",)], "level string").join(found.where("level = 'all'"), "level", "left")
    return found.where("level <> 'all'").unionByName(overall.withColumn("n_listings", F.coalesce("n_listings", F.lit(0))))


def unmapped_neighborhoods(clean: DataFrame) -> DataFrame:
    """Neighbourhoods of the capital without a comuna, with their share of its listings.

    in_list tells names that the comuna list holds; an address correction gave them to
    listings after their comuna was looked up.
    """
    capital = clean.where(F.col("state") == P.CAPITAL)
    total = capital.select(F.count("*")).scalar()
    return (capital.where("comuna IS NULL").groupBy(ci("neighborhood").alias("neighborhood_key"))
            .agg(F.count("*").alias("n_listings"))
            .select("neighborhood_key", "n_listings", (F.col("n_listings") / total).alias("share"),
                    F.try_element_at(comuna_lookup(), F.coalesce("neighborhood_key", F.lit(""))).isNotNull().alias("in_list")))
