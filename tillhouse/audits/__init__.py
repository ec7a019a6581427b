"""Audits that show data owners a delivery's data quality issues and their impact on the marts."""
