"""Batch ingestion of JSON-lines files into a typed table and an error table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from starsieve.operators.validation import (
    ERROR,
    RAW,
    build_error_rows,
    required_columns,
    validate,
)
from starsieve.rules import BATCH_RULES, Rules
from starsieve.schema import Schema, SchemaDocument
from starsieve.sources.files import scan_json_lines
from starsieve.sources.storage import shared_folder, unique_name
from starsieve.sources.tables import AppendTable, LoadTable, TableName, open_table

log = logging.getLogger(__name__)

# Partition column for staged rows. The random suffix avoids collisions with schema fields.
_IS_VALID_COLUMN = f"valid_{unique_name()}"


@dataclass(frozen=True)
class LoadDestination:
    """The output table and error table of a load.

    Attributes:
        table: Stores the valid rows.
        error_table: Stores the ``id``, ``error_message`` and ``timestamp`` of each rejected row.
        error_detail: Also store each rejected row's error code, field, raw input and ``keep``
            columns, so the error table acts as a quarantine table that can be reprocessed.
        keep: Input columns, such as a message id, to pass through alongside the schema fields.
    """

    table: LoadTable
    error_table: LoadTable
    error_detail: bool = False
    keep: Sequence[str] = ()

    def create(self, validated_df: DataFrame) -> None:
        """Create missing tables and fail on a column mismatch, before any rows are read."""
        self.table.create(
            validated_df.drop(ERROR, RAW).schema, required_columns(validated_df)
        )
        create_error_table(self.error_table, self._error_rows(validated_df))

    def append(self, validated_df: DataFrame, load_id: str | None = None) -> None:
        """Append each row to the output or error table in a single pass. Both tables must exist.

        Rows are staged once, partitioned by validity. The valid partition is committed as the
        load, and only rejected rows are read again. Nothing is cached on the executors.
        """
        spark = validated_df.sparkSession
        table = self.table
        load_id = load_id or unique_name()
        covers_required_columns = set(table.required()) <= set(
            required_columns(validated_df)
        )
        can_move_files = covers_required_columns and isinstance(table, AppendTable)
        with (
            table.folder if can_move_files else shared_folder(spark)
        ).draft() as staging_dir:
            flagged_df = validated_df.withColumn(_IS_VALID_COLUMN, isnull(ERROR))
            flagged_df.write.parquet(staging_dir.path, partitionBy=_IS_VALID_COLUMN)
            valid_dir, rejected_dir = (
                (staging_dir / f"{_IS_VALID_COLUMN}={flag}").make_folder()
                for flag in ("true", "false")
            )
            valid_df, rejected_df = (
                spark.read.schema(validated_df.schema).parquet(d.path)
                for d in (valid_dir, rejected_dir)
            )
            if log.isEnabledFor(logging.INFO):
                log.info(
                    "load %s: %d valid, %d rejected",
                    load_id,
                    valid_df.count(),
                    rejected_df.count(),
                )
            if can_move_files:
                table.append(valid_df.drop(ERROR, RAW), load_id, written=valid_dir)
            else:
                table.append(valid_df.drop(ERROR, RAW), load_id)
            self.error_table.append(self._error_rows(rejected_df), load_id)

    def _error_rows(self, rejected_df: DataFrame) -> DataFrame:
        return build_error_rows(rejected_df, self.error_detail, self.keep)


def create_error_table(table: LoadTable, errors_df: DataFrame) -> None:
    """Create the error table, with a non-nullable ``id``, if it does not exist."""
    table.create(errors_df.schema, required=["id"])


def ingest_batch(
    spark: SparkSession,
    input_path: str,
    schema_document: SchemaDocument,
    table: TableName,
    error_table: TableName,
    *,
    rules: Rules = BATCH_RULES,
    error_detail: bool = False,
    load_id: str | None = None,
) -> LoadDestination:
    """Load the JSON-lines files at ``input_path``, routing each line to the output or error table.

    An invalid schema document fails the job before anything is read or created. Each run appends,
    so loading a file twice duplicates its rows. Pass ``load_id`` to make the load idempotent: a
    table that already contains that load is left unchanged.
    """
    schema = Schema.parse(schema_document)
    destination = LoadDestination(
        open_table(spark, table), open_table(spark, error_table), error_detail
    )
    load_lines(scan_json_lines(spark, input_path), schema, destination, rules, load_id)
    return destination


def load_lines(
    lines_df: DataFrame,
    schema: Schema,
    destination: LoadDestination,
    rules: Rules = BATCH_RULES,
    load_id: str | None = None,
) -> None:
    """Load the ``line`` column of a DataFrame, as :func:`ingest_batch` does with files."""
    validated_df = validate(lines_df, "line", schema, rules, destination.keep)
    destination.create(validated_df)
    destination.append(validated_df, load_id)
