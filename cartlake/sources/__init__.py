"""Raw data sources: landed CSV files, the order topic, manual uploads and the Parquet archive."""
