"""Data quality checks that replace database constraints, and audits of loaded data."""
