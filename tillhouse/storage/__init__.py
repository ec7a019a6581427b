"""Storage layer: data lake Parquet tables, serving tables and shared scratch space."""
