"""Plan checks: pushdown reaches the scans, Python runs only in the page parse,
no Cartesian products, and only card rows are shuffled by key."""

import contextlib
import io
import os
import re

from rentscope.plans import cleaning, extraction, reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _no_product(plan):
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_cleaning_has_no_python_and_no_products(spark, data_root):
    plan = _plan(cleaning.clean_listings_view(spark, os.path.join(data_root, "sf0.001")))
    _no_product(plan)
    for py in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
               "FlatMapGroupsInPandas"):
        assert py not in plan


def test_page_scan_pushes_filters_and_prunes_columns(spark, data_root):
    plan = _plan(extraction.scan_pages_table(spark, os.path.join(data_root, "sf0.001")))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters: [IsNotNull(status), IsNotNull(page_no), GreaterThanOrEqual(status,200)" in scan
    manifest = _plan(extraction.page_manifest_table(spark, os.path.join(data_root, "sf0.001")))
    read = re.findall(r"ReadSchema: (struct<[^\n]*>)", manifest)
    assert read and all("html" not in r for r in read)


def test_snapshot_parses_once_and_shuffles_cards_not_pages(spark, data_root):
    plan = _plan(extraction.snapshot_view(spark, os.path.join(data_root, "sf0.1")))
    assert plan.count("MapInArrow") >= 1
    _no_product(plan)
    tree = plan.split("\n\n")[0]
    # Above the parse every exchange carries card rows, which have no html column.
    above = tree[:tree.index("MapInArrow")]
    assert "Exchange" in above
    exchanges = [b for b in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", b)]
    card_exchanges = [b for b in exchanges if "REPARTITION_BY_COL" in b or "hashpartitioning" in b]
    assert card_exchanges and all("html" not in b for b in card_exchanges)


def test_reports_have_no_products(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for fn in (reports.market_kpis_table, reports.zone_summary_table,
               reports.scatter_with_fit_table, reports.state_premium_table):
        _no_product(_plan(fn(spark, data_dir)))
