"""Structured Streaming jobs: topic and file ingestion, and real-time review analytics."""
