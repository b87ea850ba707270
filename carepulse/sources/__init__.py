"""Feeds in (declared schemas, parquet loading, validation) and tables out (loads, CSV files)."""
