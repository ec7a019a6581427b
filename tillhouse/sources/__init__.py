"""Data sources: raw shop exports, deliveries with schema drift and synthetic sample data."""
