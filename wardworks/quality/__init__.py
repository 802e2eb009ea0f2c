"""Data quality: the ingestion gate, declarative checks, profiling, audits and reconciliations."""
