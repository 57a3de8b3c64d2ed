"""Parquet and CSV report readers, and table writers for shared storage."""
