"""A Spark warehouse for municipal service requests: ingestion, star schema, history, checks and analyses."""

__version__ = "0.1.0"
