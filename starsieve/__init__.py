"""Schema-driven JSON ingestion and review analytics on Apache Spark."""

from starsieve.jobs.launches import run_configured_loads
from starsieve.jobs.load import ingest_batch
from starsieve.operators.validation import route_valid_errors, validate
from starsieve.rules import BATCH_RULES, STREAM_RULES, Rules
from starsieve.schema import Schema, SchemaError
from starsieve.sources.files import read_schema
from starsieve.sources.tables import TableError, open_table
from starsieve.streaming.load import (
    ingest_arriving_files,
    ingest_stream,
    replay_and_ingest,
)
from starsieve.streaming.runner import StreamRun

__all__ = [
    "BATCH_RULES",
    "STREAM_RULES",
    "Rules",
    "Schema",
    "SchemaError",
    "StreamRun",
    "TableError",
    "ingest_arriving_files",
    "ingest_stream",
    "open_table",
    "read_schema",
    "replay_and_ingest",
    "route_valid_errors",
    "run_configured_loads",
    "validate",
]
