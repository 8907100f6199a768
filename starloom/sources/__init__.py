"""Data ingestion from Parquet tables, text exports and remote databases."""
