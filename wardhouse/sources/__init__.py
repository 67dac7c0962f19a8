"""Data ingestion and storage: extracts, the change feed, SQL dumps and stored tables."""
