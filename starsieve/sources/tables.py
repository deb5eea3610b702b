"""Output tables, backed by Parquet directories or by the session catalog.

Directory writes go to a hidden staging path and are committed with a single rename, so readers
never see a partial write and a failed job leaves the table unchanged. Data is never deleted.
This relies on atomic directory renames; on a plain object store, use catalog tables.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import compress
from urllib.parse import quote, unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    count,
    count_if,
    isnull,
    lit,
    raise_error,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from starsieve.functions.binding import named
from starsieve.operators.skew import broadcast_if_small
from starsieve.sources.storage import Location, unique_name

CATALOG_PREFIX = "catalog:"

# Merge sequence number column passed to KeyedTable.resolve; base snapshot rows have 0.
MERGE_ORDER = "_merge_order"

_COLUMNS_FILE = "_columns.json"
_SIZE_FILE = "_bytes"
_ROLLBACK_MARKER = "_withdrawn"
_LOAD_PREFIX = "load_id="
_NULL_VIOLATION_MESSAGE = "a required column was offered a null"


class TableError(ValueError):
    """A table does not exist or is incompatible with the requested write."""


class NullConstraintError(TableError):
    """An append contained a null in a required column, so no rows were written."""

    def __init__(self, n_offered: int, n_violating: int, columns: list[str]):
        super().__init__(
            f"{n_violating} of {n_offered} rows lack {' or '.join(columns)}"
        )
        self.n_offered = n_offered
        self.n_violating = n_violating
        self.columns = columns


class AppendTable:
    """An append-only Parquet table with one ``load_id=<id>`` directory per load."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)

    def exists(self) -> bool:
        return (self.folder / _COLUMNS_FILE).exists()

    def create(self, schema: StructType, required: Sequence[str] = ()) -> None:
        """Create the table if it does not exist, with NOT NULL on the ``required`` columns.

        An existing table must have the same columns and retains its own constraints.
        """
        if self.exists():
            _require_matching_schema(self.folder, _read_schema(self.folder), schema)
        elif self.folder.children():
            raise TableError(
                f"{self.folder} holds other data; register it as a catalog table"
            )
        else:
            fields = [
                StructField(c.name, c.dataType, c.name not in required) for c in schema
            ]
            with self.folder.draft() as staging:
                staging.write_text(StructType(fields).json())
                staging.move_to(self.folder / _COLUMNS_FILE)

    def required(self) -> list[str]:
        return [
            column.name for column in _read_schema(self.folder) if not column.nullable
        ]

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        written: Location | None = None,
    ) -> None:
        """Append rows, creating the table if needed. Idempotent for a given ``load_id``.

        Raises :class:`NullConstraintError` if a required column contains a null. If the rows are
        already validated and staged in the table directory, pass the staging path as ``written``
        to commit it without rewriting the data.
        """
        if load_id and self.has_load(load_id):
            if not written:
                _force_evaluation(rows)
            return
        self.create(rows.schema)
        target = self.folder / _load_name(load_id or unique_name())
        if written:
            written.move_to(target)
            return
        with self.folder.draft() as staging, _enforce_not_null(
            rows, self.required()
        ) as checked_df:
            checked_df.write.parquet(staging.path)
            staging.move_to(target)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load was committed, even if it was later rolled back."""
        name = _load_name(load_id)
        return (self.folder / name).exists() or (
            self.folder / _ROLLBACK_MARKER / name
        ).exists()

    def load_ids(self) -> list[str]:
        return [
            unquote(load.name.removeprefix(_LOAD_PREFIX))
            for load in self.folder.children()
        ]

    def withdraw(self, predicate: Callable[[str], bool]) -> None:
        """Roll back loads whose ids match ``predicate`` by moving them under ``_withdrawn``."""
        rollback_dir = (self.folder / _ROLLBACK_MARKER).make_folder()
        for name in map(_load_name, filter(predicate, self.load_ids())):
            (self.folder / name).move_to(rollback_dir / name)

    def read(self) -> DataFrame:
        """Read the currently committed rows; later loads do not appear in the result.

        Uses a glob pattern because Spark treats two reads of the same directory as identical.
        """
        paths = [f"{self.folder}/{_LOAD_PREFIX}*"] if self.folder.children() else []
        return self.spark.read.schema(_read_schema(self.folder)).parquet(*paths)


class CatalogTable:
    """An append-only table in the session catalog, in any format the catalog supports.

    Load ids are not tracked, so a stream that fails between writes may duplicate a batch.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType, required: Sequence[str] = ()) -> None:
        """See :meth:`AppendTable.create`. Built-in formats drop NOT NULL but preserve metadata."""
        if self.exists():
            _require_matching_schema(
                self.name, self.spark.table(self.name).schema, schema
            )
        else:
            fields = [
                StructField(
                    c.name, c.dataType, metadata={"required": c.name in required}
                )
                for c in schema
            ]
            self.spark.catalog.createTable(self.name, schema=StructType(fields))

    def required(self) -> list[str]:
        return [
            c.name
            for c in self.spark.table(self.name).schema
            if c.metadata.get("required")
        ]

    def append(self, rows: DataFrame, load_id: str | None = None) -> None:
        self.create(rows.schema)
        with _enforce_not_null(rows, self.required()) as checked_df:
            checked_df.to(self.spark.table(self.name).schema).write.insertInto(
                self.name
            )

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)


class SnapshotTable:
    """A table written as full snapshots. Readers get the latest ``version=<n>`` directory."""

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)
        self._last_seen = 0

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist.

        A stream writes one version per batch, so versions are listed only once and newer ones are
        found by probing forward from the cached version.
        """
        if not _version_folder(self.folder, self._last_seen).exists():
            self._last_seen = max(
                map(_version_number, _version_folders(self.folder)), default=0
            )
        while _version_folder(self.folder, self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def exists(self) -> bool:
        return self.version() > 0

    def current_folder(self) -> Location:
        """Return the current snapshot's plain Parquet directory, for external readers."""
        return _version_folder(self.folder, self.version())

    def replace(
        self, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> SnapshotTable:
        """Write ``rows`` as a new snapshot. They may be derived from the table itself."""
        next_version_dir = _version_folder(self.folder, self.version() + 1)
        with self.folder.draft() as staging:
            rows.write.parquet(staging.path, partitionBy=list(partition_by))
            (staging / _COLUMNS_FILE).write_text(rows.schema.json())
            (staging / _SIZE_FILE).write_text(str(staging.size()))
            staging.move_to(next_version_dir)
        return self

    def size(self) -> int:
        """Return the current snapshot's size in bytes, as recorded at write time."""
        size_file = self.current_folder() / _SIZE_FILE
        return int(size_file.read_text()) if size_file.exists() else 0

    def columns(self) -> StructType:
        return _read_schema(self.current_folder())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given snapshot version, defaulting to the latest."""
        folder = _version_folder(
            self.folder, self.version() if version is None else version
        )
        return self.spark.read.schema(_read_schema(folder)).parquet(folder.path)

    def superseded(self) -> list[Location]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        return _version_folders(self.folder)[:-1]


class KeyedTable(ABC):
    """A merge-on-read table that supports upserts from one writer at a time.

    Keys such as review ids are spread across all files, so copy-on-write would rewrite the whole
    table on every merge. Instead, each merge writes a delta that readers resolve against the base
    snapshot, and the table is compacted once the deltas reach ``rewrite_share`` of its size.
    Only base rows whose ``keys`` appear in a delta are resolved; the rest are simply scanned.
    """

    keys: tuple[str, ...]
    rewrite_share = 0.2

    def __init__(self, spark: SparkSession, path: str | Location):
        self.spark = spark
        self.folder = Location(spark, path)
        self._stored = SnapshotTable(spark, self.folder)

    @abstractmethod
    def resolve(self, rows: DataFrame) -> DataFrame:
        """Reduce base and delta rows to the table's current rows, preserving the schema.

        Rows may affect each other only if their ``keys`` are equal, and the result must not depend
        on whether deltas are resolved incrementally or all at once. The ``MERGE_ORDER`` column
        holds the merge sequence number and need not be returned.
        """

    def exists(self) -> bool:
        return self._stored.exists() or self._pending().exists()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self._stored.exists():
            _require_matching_schema(self.folder, self._stored.columns(), schema)
        else:
            self._pending().create(
                StructType([*schema, StructField(MERGE_ORDER, IntegerType())])
            )

    def start_with(self, rows: DataFrame) -> None:
        """Initialize the table from ``rows`` if it does not exist."""
        if not self.exists():
            self._stored.replace(self._resolved(rows.withColumn(MERGE_ORDER, lit(0))))

    def merge(self, rows: DataFrame, merge_id: str | None = None) -> None:
        """Upsert ``rows``. Idempotent for a given ``merge_id``."""
        if merge_id and self.has_merge(merge_id):
            _force_evaluation(rows)
            return
        self.create(rows.schema)
        pending = self._pending()
        merge_order = len(pending.folder.children()) + 1
        pending.append(rows.withColumn(MERGE_ORDER, lit(merge_order)), merge_id)
        if pending.folder.size() >= self.rewrite_share * self._stored.size():
            self.rewrite()

    def has_merge(self, merge_id: str) -> bool:
        compaction_marker = self.folder / "folded" / _load_name(merge_id)
        return self._pending().has_load(merge_id) or compaction_marker.exists()

    def rewrite(self) -> None:
        """Compact pending deltas into a new base snapshot, so that reads become a plain scan."""
        pending = self._pending()
        if pending.exists():
            for delta_dir in pending.folder.children():
                (self.folder / "folded" / delta_dir.name).make_folder()
            self._stored.replace(self._current_rows())

    def superseded(self) -> list[Location]:
        """List the directories that new readers no longer need, for a retention job to expire."""
        version = self._stored.version()
        delta_dirs = _version_folders(self.folder / "merges")
        return self._stored.superseded() + [
            d for d in delta_dirs if _version_number(d) < version
        ]

    def read(self) -> DataFrame:
        return self._current_rows()

    def _current_rows(self) -> DataFrame:
        version = self._stored.version()
        pending = self._merges_after(version)
        if not pending.exists():
            return self._stored.read(version)
        deltas = pending.read()
        if not version:
            return self._resolved(deltas)
        base = self._stored.read(version)
        delta_keys = broadcast_if_small(
            deltas.select(*self.keys).distinct(), deltas.count()
        )
        join_cond = [base[key].eqNullSafe(delta_keys[key]) for key in self.keys]
        matched = base.join(delta_keys, join_cond, "left_semi").withColumn(
            MERGE_ORDER, lit(0)
        )
        resolved = self._resolved(matched.unionByName(deltas))
        return base.join(delta_keys, join_cond, "left_anti").unionByName(resolved)

    def _pending(self) -> AppendTable:
        return self._merges_after(self._stored.version())

    def _merges_after(self, version: int) -> AppendTable:
        return AppendTable(self.spark, _version_folder(self.folder / "merges", version))

    def _resolved(self, rows: DataFrame) -> DataFrame:
        return self.resolve(rows).drop(MERGE_ORDER)


LoadTable = AppendTable | CatalogTable
TableName = str | Location | LoadTable


def open_table(spark: SparkSession, table: TableName) -> LoadTable:
    """Open a table by path or by catalog name, such as ``catalog:shop.reviews``."""
    if isinstance(table, LoadTable):
        return table
    if str(table).startswith(CATALOG_PREFIX):
        return CatalogTable(spark, str(table).removeprefix(CATALOG_PREFIX))
    return AppendTable(spark, table)


@contextmanager
def _enforce_not_null(rows: DataFrame, required: list[str]) -> Iterator[DataFrame]:
    """Yield a DataFrame that fails on write if a required column contains a null.

    Violations are counted only after a failure.
    """
    null_error = raise_error(_NULL_VIOLATION_MESSAGE)
    try:
        yield rows.withColumns(
            {name: coalesce(named(name), null_error) for name in required}
        )
    except (PySparkException, Py4JJavaError) as error:
        if _NULL_VIOLATION_MESSAGE not in str(error):
            raise
        is_null = [isnull(named(name)) for name in required]
        is_violation = array_contains(array(*is_null), True)
        agg_exprs = count("*"), count_if(is_violation), *map(bool_or, is_null)
        n_rows, n_invalid, *has_null = rows.agg(*agg_exprs).first()
        if not n_invalid:
            raise
        raise NullConstraintError(
            n_rows, n_invalid, list(compress(required, has_null))
        ) from None


def _force_evaluation(rows: DataFrame) -> None:
    """Write ``rows`` to the noop sink so that a replayed micro-batch rebuilds its state."""
    rows.write.format("noop").mode("append").save()


def _read_schema(folder: Location) -> StructType:
    schema_file = folder / _COLUMNS_FILE
    if not schema_file.exists():
        raise TableError(f"there is no table at {folder}")
    return StructType.fromJson(json.loads(schema_file.read_text()))


def _require_matching_schema(
    table: object, actual: StructType, expected: StructType
) -> None:
    if {field.simpleString() for field in actual} != {
        field.simpleString() for field in expected
    }:
        raise TableError(
            f"{table} holds {actual.simpleString()}, not {expected.simpleString()}"
        )


def _load_name(load_id: str) -> str:
    return f"{_LOAD_PREFIX}{quote(load_id, safe='')}"


def _version_folder(parent: Location, version: int) -> Location:
    return parent / f"version={version:08d}"


def _version_folders(parent: Location) -> list[Location]:
    return [child for child in parent.children() if child.name.startswith("version=")]


def _version_number(folder: Location) -> int:
    return int(folder.name.removeprefix("version="))
