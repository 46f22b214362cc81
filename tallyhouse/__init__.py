"""Warehouse, brokerage and cost analytics as PySpark jobs."""

__version__ = "0.3.0"
