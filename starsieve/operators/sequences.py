"""Running totals and lag/lead values within arbitrarily large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lag,
    lead,
    max_by,
    min_by,
    shiftright,
    zeroifnull,
)

from starsieve.sources.storage import materialize

_BLOCK_BITS = 18


def with_sequence_columns(
    df: DataFrame, key: str, order: Column, value: Column, step: Column
) -> DataFrame:
    """Add ``previous`` and ``following`` (the lag and lead of ``value``) and ``position`` per key.

    ``position`` is the running total of ``step``. ``order`` must be a non-null integer that is
    unique within a key, and ``value`` must not be null. Each row-level window covers only one
    block of consecutive ``order`` values; values from other blocks come from a summary with one
    row per block.
    """
    blocked_df = df.withColumn("_block", shiftright(order, _BLOCK_BITS))
    key_window = Window.partitionBy(key).orderBy("_block")
    block_summary_df = blocked_df.groupBy(key, "_block").agg(
        lag(max_by(value, order)).over(key_window).alias("_previous"),
        lead(min_by(value, order)).over(key_window).alias("_following"),
        (F.sum(F.sum(step)).over(key_window) - F.sum(step)).alias("_position"),
    )
    boundaries_df = materialize(
        block_summary_df.dropna("all", subset=["_previous", "_following"]), "blocks"
    )
    block_window = Window.partitionBy(key, "_block").orderBy(order)
    result_df = blocked_df.join(boundaries_df, [key, "_block"], "left").withColumns(
        {
            "previous": coalesce(lag(value).over(block_window), "_previous"),
            "following": coalesce(lead(value).over(block_window), "_following"),
            "position": F.sum(step).over(block_window) + zeroifnull("_position"),
        }
    )
    return result_df.drop("_block", "_previous", "_following", "_position")
