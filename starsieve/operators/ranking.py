"""Full rankings within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    xxhash64,
)

# Rows with equal scores are split into 2**8 buckets by the top bits of their tie-breaking hash.
_TIEBREAK_BITS = 8

_RANKS_PER_CHUNK = 10_000


def rank_order(score_col: str, item_col: str) -> list[Column]:
    """Return the sort order for :func:`rank_in_groups`: score descending, then item hash and item."""
    return [desc(score_col), xxhash64(item_col), col(item_col)]


def rank_in_groups(
    df: DataFrame, group_col: str, score_col: str, item_col: str
) -> DataFrame:
    """Add a 1-based ``rank`` within each group without sorting the group in a single task.

    Rows are numbered within buckets of equal score, then offset by the cumulative size of the
    group's preceding buckets. This suits low-cardinality scores, such as those derived from
    counts. The group and score columns must not contain nulls.
    """
    bucket_keys = [group_col, score_col, "_ties"]
    bucketed_df = df.withColumn(
        "_ties", shiftright(xxhash64(item_col), 64 - _TIEBREAK_BITS)
    )
    group_window = Window.partitionBy(group_col).orderBy(desc(score_col), "_ties")
    offset = F.sum(count("*")).over(group_window) - count("*")
    offsets_df = bucketed_df.groupBy(*bucket_keys).agg(offset.alias("_ahead"))
    rank_in_bucket = row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(*rank_order(score_col, item_col))
    )
    ranked_df = bucketed_df.join(offsets_df, bucket_keys).withColumn(
        "rank", col("_ahead") + rank_in_bucket
    )
    return ranked_df.drop("_ties", "_ahead")


def explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row into one row per ``rank`` from 1 to ``max_rank``.

    Long ranges are split into chunks and distributed across tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_start = explode(sequence(lit(1), max_rank, lit(_RANKS_PER_CHUNK)))
    chunks_df = df.withColumn("rank", chunk_start).repartition(num_partitions)
    chunk_end = least(col("rank") + _RANKS_PER_CHUNK - 1, max_rank)
    return chunks_df.withColumn("rank", explode(sequence("rank", chunk_end)))
