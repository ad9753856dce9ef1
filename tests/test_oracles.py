"""Every query with a DuckDB statement agrees with it, row for row."""

import os

import pytest

from compare import assert_same_rows
from rentscope.plans import cleaning, extraction, reports
from rentscope.plans.oracles import oracle_queries

QUERIES = {
    "load_listings": cleaning.load_listings_table,
    "fold_accents": cleaning.fold_accents_table,
    "standardize_neighborhood": cleaning.standardize_neighborhood_table,
    "standardize_city": cleaning.standardize_city_table,
    "standardize_geography": cleaning.standardize_geography_table,
    "repair_prices": cleaning.repair_prices_table,
    "rejected_listings": cleaning.rejected_listings_table,
    "dedup_listings": cleaning.dedup_listings_table,
    "duplicate_listing_groups": cleaning.duplicate_listing_groups_table,
    "geo_medians": cleaning.geo_medians_table,
    "impute_by_geography": cleaning.impute_by_geography_table,
    "area_bin_medians": cleaning.area_bin_medians_table,
    "impute_by_area_bin": cleaning.impute_by_area_bin_table,
    "impute_listings": cleaning.impute_listings_table,
    "imputation_summary": cleaning.imputation_summary_table,
    "convert_to_usd": cleaning.convert_to_usd_table,
    "assign_state": cleaning.assign_state_table,
    "assign_comuna": cleaning.assign_comuna_table,
    "override_by_address": cleaning.override_by_address_table,
    "enrich_listings": cleaning.enrich_listings_table,
    "clean_listings": reports.clean_listings_job,
    "publish_listings": reports.publish_listings_job,
    "snapshots_to_clean": reports.snapshots_to_clean_job,
    "staging_market_report": reports.staging_market_report_job,
    "price_per_m2": reports.price_per_m2_table,
    "market_kpis": reports.market_kpis_table,
    "market_kpis_by_state": reports.market_kpis_by_state_table,
    "market_kpis_by_zone": reports.market_kpis_by_zone_table,
    "median_price_m2_by_state": reports.median_price_m2_by_state_table,
    "state_premium": reports.state_premium_table,
    "zone_summary": reports.zone_summary_table,
    "price_size_correlation": reports.price_size_correlation_table,
    "price_size_correlation_by_state": reports.price_size_correlation_by_state_table,
    "price_size_correlation_by_zone": reports.price_size_correlation_by_zone_table,
    "price_size_regression": reports.price_size_regression_table,
    "scatter_with_fit": reports.scatter_with_fit_table,
    "preview_listings": reports.preview_listings_table,
    "scan_pages": extraction.scan_pages_table,
    "page_manifest": extraction.page_manifest_table,
    "snapshot_counts": extraction.snapshot_counts_table,
    "snapshots_to_staging": extraction.snapshots_to_staging_table,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_duckdb(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    sql = oracle_queries()[name]
    assert_same_rows(QUERIES[name](spark, data_dir), data_dir, sql, tol=1e-7)


def test_every_statement_is_tested():
    assert set(oracle_queries()) - set(QUERIES) <= {"stream_page_manifest",
                                                   "stream_snapshot_counts"}
