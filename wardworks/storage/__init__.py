"""Storage layer: Parquet tables, scratch space and the session catalog."""
