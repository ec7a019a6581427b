"""Declarative data quality rules and dataset validation."""
