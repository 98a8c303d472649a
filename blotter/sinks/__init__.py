"""Sinks that write atomically to Parquet or relational database tables."""
