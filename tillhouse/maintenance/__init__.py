"""Maintenance jobs that correct stored layers in place, reprocessing only the affected data."""
