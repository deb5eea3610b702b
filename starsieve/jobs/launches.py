"""Run multiple load jobs from one configuration file.

The file is JSON. ``defaults`` apply to every job, and each entry in ``launches`` accepts the
attributes of :class:`LoadJob`::

    {"defaults": {"error_table": "/lake/errors"},
     "launches": {"listings": {"input_path": "...", "schema_path": "...", "table": "..."}}}
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from starsieve.jobs.load import ingest_batch
from starsieve.operators.stacking import stack
from starsieve.rules import RULE_SETS
from starsieve.schema import SchemaError
from starsieve.sources.files import read_schema
from starsieve.sources.storage import Location
from starsieve.sources.tables import open_table
from starsieve.streaming.load import ingest_arriving_files, replay_and_ingest
from starsieve.streaming.runner import StreamRun

log = logging.getLogger(__name__)


class LoadConfigError(ValueError):
    """Raised when a load job's configuration is incomplete or has conflicting settings."""


@dataclass(frozen=True)
class LoadJob:
    """A single load job. Runs as a batch load unless a topic or watch folder is set.

    Attributes:
        schema_path: Path to the schema document, which is read when the job starts.
        table: The typed output table: a path, or ``catalog:`` followed by a table name.
        error_table: The error table, in the same format as ``table``.
        input_path: The JSON-lines files to load or publish.
        publish_topic: The topic to publish ``input_path`` to.
        read_topic: The topic to load as a stream.
        watch_folder: The folder to stream new files from. Mutually exclusive with other inputs.
        checkpoint: The stream's checkpoint directory on shared storage.
        interval: The trigger interval. If set, the stream keeps running after it catches up.
        rules: A key of ``RULE_SETS``. Defaults to ``batch`` for files and ``stream`` for topics.
        error_detail: Also store the error code, field and raw input of each rejected row.
        load_id: An identifier that makes a batch load idempotent.
    """

    schema_path: str
    table: str
    error_table: str
    input_path: str | None = None
    publish_topic: str | None = None
    read_topic: str | None = None
    watch_folder: str | None = None
    checkpoint: str | None = None
    interval: str | None = None
    rules: str | None = None
    error_detail: bool = False
    load_id: str | None = None

    def __post_init__(self) -> None:
        if bool(self.input_path or self.read_topic) == bool(self.watch_folder):
            raise LoadConfigError(
                "a launch needs an input_path or a read_topic, or else a watch_folder"
            )
        if (self.read_topic or self.watch_folder) and not self.checkpoint:
            raise LoadConfigError("a launch that reads a stream needs a checkpoint")
        if self.load_id and (
            self.publish_topic or self.read_topic or self.watch_folder
        ):
            raise LoadConfigError(
                "only a batch load takes a load_id; a topic would get the lines again"
            )
        if self.rules is not None and self.rules not in RULE_SETS:
            raise LoadConfigError(f"rules must be one of {', '.join(RULE_SETS)}")

    def run(self, spark: SparkSession) -> None:
        """Run the job to completion. Any :class:`SchemaError` is raised before data is accessed."""
        query = self.start(spark)
        if query is not None:
            query.awaitTermination()

    def start(self, spark: SparkSession) -> StreamingQuery | None:
        """Load or publish the input files and return the active streaming query, if any."""
        schema = read_schema(spark, self.schema_path)
        stream_run = StreamRun(self.checkpoint, self.interval)
        uses_topic = bool(self.publish_topic or self.read_topic)
        common_kwargs = {
            "schema_document": schema,
            "table": self.table,
            "error_table": self.error_table,
            "rules": RULE_SETS[self.rules or ("stream" if uses_topic else "batch")],
            "error_detail": self.error_detail,
        }
        if self.watch_folder:
            return ingest_arriving_files(
                spark, self.watch_folder, run=stream_run, **common_kwargs
            )
        if not uses_topic:
            ingest_batch(spark, self.input_path, load_id=self.load_id, **common_kwargs)
            return None
        return replay_and_ingest(
            spark,
            run=stream_run,
            input_path=self.input_path,
            publish_topic=self.publish_topic,
            read_topic=self.read_topic,
            **common_kwargs,
        )


def read_load_jobs(spark: SparkSession, config_path: str) -> dict[str, LoadJob]:
    """Return the configured load jobs, keyed by name. All are validated before any can run."""
    config_file = Location(spark, config_path)
    if not config_file.exists():
        raise LoadConfigError(f"there is no configuration at {config_path}")
    try:
        config = json.loads(config_file.read_text())
        defaults = config.get("defaults", {})
        jobs = {
            name: LoadJob(**(defaults | overrides))
            for name, overrides in config["launches"].items()
        }
    except (AttributeError, KeyError, TypeError, ValueError) as error:
        raise LoadConfigError(
            f"the configuration at {config_path} is unusable: {error!r}"
        ) from error
    if not jobs:
        raise LoadConfigError(f"the configuration at {config_path} names no launches")
    return jobs


def run_configured_loads(spark: SparkSession, config_path: str) -> DataFrame:
    """Run all configured jobs and return one row per job with its ``status`` and table row counts.

    Files are loaded in configuration order, and topics are consumed concurrently. A job with an
    invalid schema document is marked ``refused`` and does not stop the other jobs.
    """
    jobs = read_load_jobs(spark, config_path)
    started_queries = {}
    for name, job in jobs.items():
        try:
            started_queries[name] = job.start(spark)
        except SchemaError as error:
            log.error("launch %s refused: %s", name, error)
    for query in filter(None, started_queries.values()):
        query.awaitTermination()
    summaries = {
        name: _build_load_summary(spark, job, name in started_queries)
        for name, job in jobs.items()
    }
    return stack("launch", summaries)


def _build_load_summary(
    spark: SparkSession, job: LoadJob, is_loaded: bool
) -> DataFrame:
    def count_rows(table_name: str) -> Column:
        table = open_table(spark, table_name)
        if is_loaded and table.exists():
            return table.read().select(count("*")).scalar()
        return lit(0).cast("bigint")

    return spark.range(1).select(
        lit("loaded" if is_loaded else "refused").alias("status"),
        count_rows(job.table).alias("n_typed"),
        count_rows(job.error_table).alias("n_errors"),
    )
