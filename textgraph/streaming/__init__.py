"""Structured Streaming jobs: running word counts, run-record upserts and hourly run-time windows.

Results go to versioned Parquet tables (see ``tables``): micro-batch ``b`` reads the
newest committed version at or below ``b`` and writes version ``b + 1``, so a batch
replayed after a restart rewrites the same version from the same input, and progress
lives in the query's checkpoint folder.
"""
