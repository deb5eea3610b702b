"""A dataset is a directory with a review service's archived feeds, tables and configuration.

Each table is a file or directory named ``<name>.parquet``. Raw feeds are archived as tables of
lines and message deliveries, which :mod:`starsieve.sources.archives` extracts for ingestion.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsieve.schema import Schema, SchemaError
from starsieve.sources.storage import Location
from starsieve.sources.tables import TableError
from starsieve.sources.topics import DELIVERY_COLUMNS, FolderTopic

FEEDS = ("business", "review", "checkin")

_LINE_COLUMNS = "line_id bigint, source_file string, line string"

TABLE_COLUMNS = {
    "business_lines": _LINE_COLUMNS,
    "review_lines": _LINE_COLUMNS,
    "checkin_lines": _LINE_COLUMNS,
    "review_messages": DELIVERY_COLUMNS,
    "businesses": """
        business_id string, name string, address string, city string, state string,
        postal_code string, latitude double, longitude double, stars double, review_count bigint,
        is_open bigint,
        attributes struct<
            RestaurantsTakeOut: boolean,
            BusinessParking: struct<
                garage: boolean, street: boolean, validated: boolean, lot: boolean, valet: boolean
            >
        >,
        categories array<string>,
        hours struct<
            Monday: string, Tuesday: string, Wednesday: string, Thursday: string, Friday: string,
            Saturday: string, Sunday: string
        >""",
    "reviews": """
        review_id string, user_id string, business_id string, stars bigint, date timestamp_ntz,
        text string, useful bigint, funny bigint, cool bigint""",
    "load_errors": "id bigint, error_message string, timestamp timestamp",
    "schema_docs": "schema_name string, document string",
    "report_filters": """
        filter_id bigint, cities array<string>, states array<string>, categories array<string>,
        ratings array<bigint>, start_date date, end_date date""",
}

# Minimum Parquet bytes that justify a separate task when per-row processing is expensive.
_COSTLY_TASK_BYTES = 2**17
# Typical row group size. Parquet files can only be split at row group boundaries.
_ROW_GROUP_BYTES = 2**27


class Dataset:
    """Read access to the dataset in ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_COLUMNS[name]).parquet(
            self._location(name).path
        )

    def spread_table(
        self, name: str, bytes_per_split: int = _ROW_GROUP_BYTES
    ) -> DataFrame:
        """Read a table with enough parallelism for expensive per-row work, such as parsing.

        The table is repartitioned if its files and input splits would leave half the cores idle.
        Otherwise it is read without a shuffle.
        """
        return _maybe_repartition(
            self.table(name), self._tasks_needed(name, bytes_per_split)
        )

    @property
    def businesses(self) -> DataFrame:
        return self.table("businesses")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    def lines(self, feed: str) -> DataFrame:
        """Read the archived lines of the ``business``, ``review`` or ``checkin`` feed."""
        return self.spread_table(f"{feed}_lines")

    def schema_document(self, name: str) -> str:
        row = self.table("schema_docs").filter(col("schema_name") == name).first()
        if row is None:
            raise SchemaError(f"the dataset has no schema document named {name}")
        return row["document"]

    def schema(self, name: str) -> Schema:
        return Schema.parse(self.schema_document(name))

    def review_topic(self) -> FolderTopic:
        """Expose the archived review messages as a readable topic without copying them."""
        name = "review_messages"
        return _ArchivedTopic(
            self.spark, self._location(name), self._tasks_needed(name)
        )

    def _location(self, name: str) -> Location:
        location = self.folder / f"{name}.parquet"
        if not location.exists():
            raise TableError(f"there is no table at {location}")
        return location

    def _tasks_needed(self, name: str, bytes_per_split: int = _ROW_GROUP_BYTES) -> int:
        """Return a table's target partition count, or 0 if its input splits are sufficient."""
        location = self._location(name)
        cores = self.spark.sparkContext.defaultParallelism
        size_bytes = location.size()
        num_splits = max(1, len(location.children()), size_bytes // bytes_per_split)
        num_partitions = min(cores, size_bytes // _COSTLY_TASK_BYTES)
        return num_partitions if num_partitions >= 2 * num_splits else 0


class _ArchivedTopic(FolderTopic):
    def __init__(self, spark: SparkSession, path: Location, num_partitions: int):
        super().__init__(spark, path)
        self._tasks = num_partitions

    def read_stream(self) -> DataFrame:
        return _maybe_repartition(super().read_stream(), self._tasks)


def _maybe_repartition(df: DataFrame, num_partitions: int) -> DataFrame:
    return df.repartition(num_partitions) if num_partitions else df
