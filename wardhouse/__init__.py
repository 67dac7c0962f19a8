"""Wardhouse: a hospital encounter warehouse on Spark.

It loads normalised production tables into a star schema, refreshes it incrementally from a daily change feed,
runs data quality checks, and reports on volumes, codes, readmissions and revenue.
"""

__version__ = "0.1.0"
