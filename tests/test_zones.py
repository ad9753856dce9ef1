"""Zone and run reports on small built tables with known answers, and on the stored tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentscope.operators import history, zones
from rentscope.plans import extraction, reports
from rentscope.schemas import CLEAN_LISTINGS


def _clean(spark, rows):
    """Clean rows of (comuna, neighbourhood, area, price, expenses, rooms) in the capital."""
    return spark.createDataFrame([
        (i, None, None, None, "Capital Federal", nb, Decimal(price), "USD", None if exp is None else Decimal(exp),
         Decimal(area), None, rooms, "Capital Federal", comuna)
        for i, (comuna, nb, area, price, exp, rooms) in enumerate(rows)], CLEAN_LISTINGS)


LINES = [("X", "a", 20, 300, 100, 1), ("X", "a", 40, 500, None, 1), ("Y", "b", 40, 700, 100, 2), ("Y", "b", 60, 900, 100, None)]


def test_rent_at_equal_size(spark):
    got = {r["zone"]: (r["n"], round(r["slope"], 6), round(r["rent_at_size"], 6))
           for r in zones.size_adjusted_rent_by_zone(_clean(spark, LINES)).collect()}
    assert got == {"X": (2, 10, 500), "Y": (2, 10, 700)}
    flat = zones.size_adjusted_rent_by_zone(_clean(spark, [LINES[0], LINES[2]])).collect()
    assert [(r["slope"], r["rent_at_size"]) for r in flat] == [(None, None)] * 2


def test_bargains(spark):
    rows = [("X", "a", 30, 500, None, 1)] * 3 + [("X", "a", 30, 100, None, 1), (None, "c", 30, 90, None, 1), (None, "c", 30, 110, None, 1)]
    got = [(r["zone"], r["place"], r["id"], r["expected_rent"], r["gap"]) for r in zones.bargain_listings(_clean(spark, rows)).collect()]
    assert sorted(got, key=str) == [("X", 1, 3, 400.0, -300.0), (None, 1, 4, 100.0, -10.0)]


def test_monthly_costs(spark):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in zones.monthly_cost_report(_clean(spark, LINES)).collect()}
    c = "Capital Federal"
    assert got == {("rooms", c, "X", 1): (2, 400, 0.25), ("rooms", c, "Y", 2): (1, 800, 0.125), ("rooms", c, "Y", None): (1, 1000, 0.1),
                   ("zone", c, "X", None): (2, 400, 0.25), ("zone", c, "Y", None): (2, 900, 0.1125),
                   ("state", c, None, None): (4, 800, 0.125), ("all", None, None, None): (4, 800, 0.125)}
    assert [tuple(r) for r in zones.monthly_cost_report(_clean(spark, [])).collect()] == [("all", None, None, None, 0, None, None)]


def test_unmapped_neighborhoods(spark):
    rows = [(None, nb, 30, 500, None, 1) for nb in ("Once ", "once", "", None, "Recoleta")] + [("X", "a", 30, 500, None, 1)] * 3
    got = {r[0]: tuple(r)[1:] for r in zones.unmapped_neighborhoods(_clean(spark, rows)).collect()}
    assert got == {"once": (2, 0.25, False), "": (1, 0.125, False), None: (1, 0.125, False), "recoleta": (1, 0.125, True)}


def _snapshot(spark, rows):
    return (spark.createDataFrame(rows, "region string, run_id string, day int, id string, superficie double")
            .withColumn("fecha_scrape", F.make_timestamp_ntz(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0))).drop("day"))


def test_turnover(spark):
    rows = [("r", "1", 1, i, None) for i in "aabc"] + [("r", "2", 2, "b", None), ("r", "3", 3, "a", None), ("r", "3", 3, "d", None),
                                                      ("r", "4", 4, None, None), ("s", "9", 9, "a", None)]
    got = {r["run_id"]: tuple(r)[3:] for r in history.run_turnover(_snapshot(spark, rows)).collect()}
    assert got == {"1": (3, 3, 0, 0), "2": (1, 0, 0, 2), "3": (2, 1, 1, 1), "4": (0, 0, 0, 2), "9": (1, 1, 0, 0)}


def test_drift(spark):
    rows = [("r", "1", 1, "a", 0.0), ("r", "1", 1, " ", float("nan")), ("r", "2", 2, "", None)]
    got = {(r["run_id"], r["field"]): tuple(r)[3:] for r in history.extraction_drift(_snapshot(spark, rows)).collect()}
    assert got == {("1", "id"): (2, 2, 1.0, None), ("2", "id"): (1, 0, 0.0, -1.0),
                   ("1", "superficie"): (2, 1, 0.5, None), ("2", "superficie"): (1, 0, 0.0, -0.5)}


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_previews_hold_both_ends_of_each_run(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    runs = extraction.dedupe_run_cards_table(spark, data_dir).groupBy("region", "run_id").count().collect()
    expected = {(r[0], r[1], part): min(r[2], n) for r in runs for part, n in (("first", 10), ("last", 5))}
    got = extraction.preview_snapshots_table(spark, data_dir).groupBy("region", "run_id", "part").count().collect()
    assert {tuple(r)[:3]: r[3] for r in got} == expected


def test_levels_add_up_on_stored_listings(spark, data_root):
    found = reports.monthly_cost_report_table(spark, os.path.join(data_root, "sf0.001"))
    assert len({r[1] for r in found.groupBy("level").agg(F.sum("n_listings")).collect()}) == 1
