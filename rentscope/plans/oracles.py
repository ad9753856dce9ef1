"""DuckDB statements of what each query returns, used as independent tests.

The cleaning chain lives in ``clean_listings.sql``; each step's statement is
the chain followed by a select of that step. Report statements continue the
same chain. Queries whose result is approximate or depends on parsing HTML
have no statement here; their tests use built inputs instead.
"""

from __future__ import annotations

from pathlib import Path

from rentscope.plans import cleaning, extraction, reports

CLEAN_CHAIN_SQL = (Path(__file__).with_name("clean_listings.sql")).read_text()

CLEANING_STEPS = (
    "load_listings", "fold_accents", "standardize_neighborhood", "standardize_city",
    "standardize_geography", "repair_prices", "rejected_listings", "dedup_listings",
    "duplicate_listing_groups", "geo_medians", "impute_by_geography", "area_bin_medians",
    "impute_by_area_bin", "convert_to_usd", "assign_state", "assign_comuna",
    "override_by_address",
)
STEP_ALIASES = {"impute_listings": "impute_by_area_bin", "enrich_listings": "override_by_address"}


def chain_query(tail: str, staging_from_snapshots: bool = False) -> str:
    chain = CLEAN_CHAIN_SQL
    if staging_from_snapshots:
        chain = chain.replace("WITH\n", "WITH" + extraction.SNAPSHOT_STAGING_CTE + ",\n", 1)
        chain = chain.replace("FROM staging_listings", "FROM snapshot_staging")
    return chain + "\n" + tail


def oracle_queries() -> dict[str, str]:
    out = {name: chain_query(f"SELECT * FROM {name}") for name in CLEANING_STEPS}
    out.update({name: chain_query(f"SELECT * FROM {step}") for name, step in STEP_ALIASES.items()})
    out.update({name: chain_query(tail) for name, tail in reports.REPORT_TAILS_SQL.items()})
    out["snapshots_to_clean"] = chain_query("SELECT * FROM clean_listings", True)
    # The summary continues the chain's WITH list before its own select.
    out["imputation_summary"] = CLEAN_CHAIN_SQL.rstrip() + cleaning.IMPUTATION_SUMMARY_SQL
    out["scan_pages"] = extraction.SCAN_PAGES_SQL
    out["page_manifest"] = extraction.PAGE_MANIFEST_SQL
    out["stream_page_manifest"] = extraction.PAGE_MANIFEST_SQL
    out["snapshot_counts"] = extraction.SNAPSHOT_COUNTS_SQL
    out["stream_snapshot_counts"] = extraction.SNAPSHOT_COUNTS_SQL
    out["snapshots_to_staging"] = extraction.SNAPSHOTS_TO_STAGING_SQL
    return out
