"""Spark jobs for data lake analytics, warehouse loading and zone enrichment."""

__version__ = "0.1.0"
