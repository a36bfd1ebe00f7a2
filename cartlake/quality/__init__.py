"""Data quality audits for source data and derived tables."""
