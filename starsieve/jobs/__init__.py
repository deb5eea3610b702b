"""Batch jobs that write tables: ingestion, table maintenance and dashboard refresh."""
