"""Readers and writers: Parquet tables, CSV deliveries, JSON summaries and catalog tables."""
