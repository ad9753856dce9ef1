"""Market tables on a small built clean table with known answers."""

import math
from decimal import Decimal

from rentscope.operators import analytics as A
from rentscope.schemas import CLEAN_LISTINGS

POINTS = [("Capital Federal", 20, 300), ("Capital Federal", 40, 500), ("Capital Federal", 60, 700),
          ("Gran Buenos Aires", 20, 140), ("Gran Buenos Aires", 40, 400),
          ("Gran Buenos Aires", 60, 660)]


def _clean(spark, points, extra=()):
    rows = []
    for i, (state, area, price) in enumerate(points):
        city = "Capital Federal" if state == "Capital Federal" else "Lanus"
        rows.append((i, None, None, None, city, None, Decimal(price), "USD", None,
                     Decimal(area), None, None, state, "Comuna 1" if city != "Lanus" else None))
    rows.extend(extra)
    return spark.createDataFrame(rows, CLEAN_LISTINGS)


def test_state_medians_and_premium(spark):
    df = _clean(spark, POINTS)
    by_state = {r["state"]: r["median_price_m2"]
                for r in A.median_price_m2_by_state(df).collect()}
    assert math.isclose(by_state["Capital Federal"], 12.5)
    assert math.isclose(by_state["Gran Buenos Aires"], 10.0)
    premium = A.state_premium(A.median_price_m2_by_state(df)).collect()[0]
    assert math.isclose(premium["premium"], 0.25)


def test_regression_lines(spark):
    lines = {r["state"]: r for r in A.price_size_regression(_clean(spark, POINTS)).collect()}
    assert math.isclose(lines["Capital Federal"]["slope"], 10)
    assert math.isclose(lines["Capital Federal"]["intercept"], 100)
    assert math.isclose(lines["Gran Buenos Aires"]["slope"], 13)
    assert math.isclose(lines["Gran Buenos Aires"]["intercept"], -120)
    corr = {r["state"]: r["r"] for r in A.price_size_correlation(_clean(spark, POINTS),
                                                                 ["state"]).collect()}
    assert all(math.isclose(v, 1.0) for v in corr.values())


def test_overall_kpis(spark):
    eur = (99, None, None, None, "Lanus", None, Decimal(5), "EUR", None, Decimal(5), None, None,
           "Gran Buenos Aires", None)
    k = A.market_kpis(_clean(spark, POINTS, [eur])).collect()[0]
    assert k["n_listings"] == 6
    assert math.isclose(k["median_rent"], 450) and math.isclose(k["median_area"], 40)


def test_single_row_and_constant_area_give_null(spark):
    one = [("Capital Federal", 20, 300)]
    flat = [("Gran Buenos Aires", 40, 100), ("Gran Buenos Aires", 40, 200)]
    df = _clean(spark, one + flat)
    corr = {r["state"]: (r["n"], r["r"], r["r2"])
            for r in A.price_size_correlation(df, ["state"]).collect()}
    assert corr == {"Capital Federal": (1, None, None), "Gran Buenos Aires": (2, None, None)}
    lines = {r["state"]: (r["slope"], r["intercept"])
             for r in A.price_size_regression(df).collect()}
    assert lines == {"Capital Federal": (None, None), "Gran Buenos Aires": (None, None)}
    fit = A.scatter_with_fit(df).collect()
    assert all(r["fitted"] is None for r in fit)


def test_empty_input_kpis(spark):
    df = spark.createDataFrame([], CLEAN_LISTINGS)
    k = A.market_kpis(df).collect()
    assert [tuple(r) for r in k] == [(0, None, None, None)]
    assert A.state_premium(A.median_price_m2_by_state(df)).collect()[0]["premium"] is None


def test_zone_shares_sum_to_one(spark):
    rows = A.zone_summary(_clean(spark, POINTS)).collect()
    assert math.isclose(sum(r["share"] for r in rows), 1.0)


def test_preview_first_and_last(spark):
    df = _clean(spark, POINTS)
    first = [r["id"] for r in A.preview(df, ["id"], 2).collect()]
    last = [r["id"] for r in A.preview(df, ["id"], 2, last=True).collect()]
    assert first == [0, 1] and sorted(last) == [4, 5]


def test_constant_area_has_no_correlation_or_line(spark):
    rows = [("USD", 300.0 + 7.1 * i, 15.0, "GBA") for i in range(22)]
    clean = (spark.createDataFrame(rows, "currency string, price double, area_m2 double, state string")
             .selectExpr("*", "1L AS id", "'x' AS city", "CAST(NULL AS string) AS comuna").repartition(2))
    assert A.price_size_correlation(clean).select("n", "r", "r2").first() == (22, None, None)
    assert A.price_size_regression(clean).select("slope", "intercept").first() == (None, None)
    assert {r.fitted for r in A.scatter_with_fit(clean).collect()} == {None}
