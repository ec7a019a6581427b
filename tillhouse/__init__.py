"""Retail analytics on Spark: build validated data marts, reports and models from raw exports."""

__version__ = "0.2.0"
