"""DataFrame-to-DataFrame steps: cleaning, deduplication, medians, imputation,
conversion, enrichment, card repeat handling and market analytics."""
