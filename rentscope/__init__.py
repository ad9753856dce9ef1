"""rentscope: a PySpark engine for rental-listing market analysis.

The package turns stored search-result pages of a listing portal into typed
listing snapshots, cleans them into one analysis table (standardised places,
repaired prices, no duplicates, gaps filled by medians, amounts in dollars)
and computes the market tables behind a dashboard.

Every step is a plain ``DataFrame -> DataFrame`` function, so jobs are chains
of ``DataFrame.transform`` calls that Catalyst plans as one query.
"""

__all__ = ["profile", "schemas"]
