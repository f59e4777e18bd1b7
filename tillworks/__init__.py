"""Retail sales analytics on Spark: from POS feeds to a star schema, reports and live summaries."""

__version__ = "0.1.0"
