"""Warehouse models: staging, dimensions, history tables, the request fact table and its aggregates."""
