"""Service request ingestion: the paginated API, JSON records, CSV exports, Parquet uploads and extraction cursors."""
