"""SCD Type 2 history of listings, with validity ranges expressed as export line numbers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
)

from starsieve.jobs.load import create_error_table
from starsieve.operators.sequences import with_sequence_columns
from starsieve.operators.validation import (
    build_error_rows,
    route_valid_errors,
    validate,
)
from starsieve.operators.versions import get_latest_businesses, deduplicate_by_key
from starsieve.schema import Schema
from starsieve.sources.storage import materialize
from starsieve.sources.tables import MERGE_ORDER, KeyedTable, LoadTable

_MIN_LINE_NUMBER = -(2**63)


class ListingHistory(KeyedTable):
    """History table with one row per business and ``version``, numbered from 1.

    A version is valid from ``from_line`` until ``to_line``. ``from_line`` is null for listings
    seeded before any lines were ingested, and ``to_line`` is null for the current version.
    """

    keys = ("business_id", "version")

    def start_with_listings(self, businesses: DataFrame) -> None:
        """Seed version 1 from each business's latest row, unless the history already exists."""
        null_line = lit(None).cast("bigint")
        state = struct(*businesses.drop("business_id").columns)
        initial_states = get_latest_businesses(businesses).select(
            "business_id", state.alias("state")
        )
        self.start_with(
            _build_version_rows(initial_states, lit(1), null_line, null_line)
        )

    def add_delivery(
        self, delivery_id: str, lines: DataFrame, schema: Schema, error_table: LoadTable
    ) -> None:
        """Add a version for each valid line that differs from the business's previous state.

        Deliveries must arrive in ``line_id`` order. Writes to each table are idempotent per
        ``delivery_id``.
        """
        validated = materialize(
            validate(lines, "line", schema, keep=["line_id"]), "delivery"
        )
        valid, rejected = route_valid_errors(validated)
        create_error_table(error_table, build_error_rows(rejected))
        if not self.has_merge(delivery_id):
            self.merge(self._changes(valid), delivery_id)
        error_table.append(build_error_rows(rejected), delivery_id)

    def resolve(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, self.keys, [MERGE_ORDER])

    def _changes(self, updates: DataFrame) -> DataFrame:
        """Return the rows to upsert: new versions and the existing versions they supersede."""
        state = struct(*updates.drop("line_id", "business_id").columns).alias("state")
        affected_ids = updates.select("business_id").distinct()
        current = self.read().filter("is_current").join(affected_ids, "business_id")
        states = current.select(
            "business_id", "from_line", "version", state
        ).unionByName(
            updates.select("business_id", col("line_id").alias("from_line"), state),
            allowMissingColumns=True,
        )
        line_number = coalesce("from_line", lit(_MIN_LINE_NUMBER))
        increment = coalesce("version", lit(1))
        with_previous = with_sequence_columns(
            states, "business_id", line_number, col("state"), increment
        )
        changed_states = with_previous.filter(~equal_null("state", "previous")).select(
            *states.columns
        )
        numbered = with_sequence_columns(
            materialize(changed_states, "versions"),
            "business_id",
            line_number,
            line_number,
            increment,
        )
        upserts = numbered.filter(isnull("version") | isnotnull("following"))
        return _build_version_rows(
            upserts, col("position"), col("from_line"), col("following")
        )


def _build_version_rows(
    states: DataFrame, version: Column, from_line: Column, to_line: Column
) -> DataFrame:
    return states.select(
        "business_id",
        version.cast("bigint").alias("version"),
        from_line.alias("from_line"),
        to_line.alias("to_line"),
        isnull(to_line).alias("is_current"),
        "state.*",
    )
