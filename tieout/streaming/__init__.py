"""Structured Streaming jobs that process the feeds incrementally.

``operators`` defines the transformations, ``sinks`` starts queries with exactly-once output, ``replay``
backfills them from historical data, and ``plans`` combines the three into jobs.
"""
