"""Joins and group aggregates that stay balanced under heavy key skew."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

SALT = "_salt"

# A key with fewer rows than this does not cause a straggler task, regardless of its share of rows.
MIN_HOT_ROWS = 10_000

# Broadcast limit for narrow rows (ids and counts), equivalent to a few tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 200


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that would each fill at least half a shuffle partition.

    They only affect how rows are distributed across tasks, never the results.
    """

    key: str
    values: tuple
    n_salts: int

    @classmethod
    def find(cls, df: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
        """Eagerly estimate hot keys by sampling, finding at most about two per shuffle partition."""
        num_partitions = get_shuffle_partitions(df)
        row_count = df.count() if row_count is None else row_count
        threshold = _hot_key_threshold(row_count, num_partitions)
        if row_count < threshold:
            return cls(key, (), num_partitions)
        sample_df = (
            df.select(key).dropna().sample(_SAMPLES_PER_HOT_KEY / threshold, seed=0)
        )
        hot = (
            sample_df.groupBy(key)
            .count()
            .filter(col("count") >= _SAMPLES_PER_HOT_KEY)
            .collect()
        )
        return cls(key, tuple(row[key] for row in hot), 2 * num_partitions)

    @classmethod
    def from_counts(cls, counts_df: DataFrame, key: str, count: Column) -> HotKeys:
        """Find hot keys from precomputed counts. ``counts_df`` must have one row per key."""
        num_partitions = get_shuffle_partitions(counts_df)
        row_count, max_count = counts_df.agg(F.sum(count), F.max(count)).first()
        threshold = _hot_key_threshold(row_count or 0, num_partitions)
        if (max_count or 0) < threshold:
            return cls(key, (), num_partitions)
        hot = counts_df.filter(count >= threshold).select(key).dropna().collect()
        return cls(key, tuple(row[key] for row in hot), 2 * num_partitions)

    @property
    def join_keys(self) -> list[str]:
        """The keys for joining salted rows to a replicated lookup table."""
        return [self.key, SALT] if self.values else [self.key]

    def contain_row(self) -> Column:
        """Return a non-null boolean column indicating whether the row's key is hot."""
        return coalesce(col(self.key).isin(*self.values), lit(False))

    def scatter(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Add a salt column that distributes each hot key's rows by the hash of ``salt_by``."""
        if not self.values:
            return df
        salt = pmod(F.hash(salt_by), lit(self.n_salts))
        return df.withColumn(SALT, when(self.contain_row(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate hot-key rows once per salt value of :meth:`scatter`. Other rows get salt 0."""
        if not self.values:
            return lookup_df
        max_salt = when(self.contain_row(), self.n_salts - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(row_count: int, num_partitions: int) -> float:
    return max(MIN_HOT_ROWS, row_count / (2 * num_partitions))


def broadcast_if_small(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle if the row count is small. Assumes narrow rows."""
    row_count = df.count() if row_count is None else row_count
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner or left join a fact table to a lookup table with few rows per key, salting hot keys.

    The salt is based on the input partition id, so even exact duplicates are distributed. No
    broadcast hint is added; Spark broadcasts ``lookup_df`` automatically if it is small enough.
    """
    hot = hot or HotKeys.find(fact_df, key)
    salted_df = hot.scatter(fact_df, spark_partition_id())
    return salted_df.join(hot.replicate(lookup_df), hot.join_keys, how).drop(SALT)


def with_group_aggregate(
    df: DataFrame, hot: HotKeys, agg_expr: Column, name: str
) -> DataFrame:
    """Add a column with ``agg_expr`` evaluated over all rows that share the row's key.

    Non-hot keys use a window. A window would move all rows of a hot key into one task, so hot
    keys are aggregated separately and the small result is joined back with a broadcast join.
    """
    non_hot_df = df.filter(~hot.contain_row())
    result_df = non_hot_df.withColumn(name, agg_expr.over(Window.partitionBy(hot.key)))
    if not hot.values:
        return result_df
    hot_df = df.filter(hot.contain_row())
    hot_agg_df = hot_df.groupBy(hot.key).agg(agg_expr.alias(name))
    return result_df.unionByName(hot_df.join(broadcast(hot_agg_df), hot.key))
