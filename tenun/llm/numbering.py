"""Gapless row numbers and neighbours without sorting all rows, or one hot group, in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenun.session import checkpoint_dir

ROWS_PER_BLOCK = 1 << 14


def number_within(df: DataFrame, group: str, key: Sequence[str], name: str, block_rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, in an order that a hash of ``key`` shuffles.

    A group is dealt into blocks by the hash; rows are numbered within a block
    and moved up by the sizes of the blocks before it, so a group that holds
    most rows is spread too. ``group`` must not be null, and ``key`` should
    identify a row: equal keys are numbered in any order.
    """
    blocks = max(1, -(-df.count() // block_rows))
    dealt = df.withColumn("_block", F.pmod(F.xxhash64(*key), F.lit(blocks)))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, "_block")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(group, "_block", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_block").orderBy(*key))
    return (
        dealt.withColumn("_place", place)
        .join(offsets, [group, "_block"])
        .select(*df.columns, (F.col("_offset") + F.col("_place") - 1).alias(name))
    )


def next_lower(ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``key`` and ``next_key``: the next lower value, and after the lowest the highest.

    ``key`` holds each value once and no null. The values are sorted in ranges,
    one task for each; only the highest value of every range meets in one task.
    """
    checkpoint_dir(ids.sparkSession)
    ranged = (
        ids.select(key)
        .repartitionByRange(F.col(key).desc())
        .select(key, F.spark_partition_id().alias("_range"))
        .checkpoint()
    )
    tops = ranged.groupBy("_range").agg(F.max(key).alias("_top"))
    ranges = Window.orderBy("_range")
    everything = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = tops.select(
        "_range", F.coalesce(F.lead("_top").over(ranges), F.first("_top").over(everything)).alias("_following")
    )
    inside = F.lead(key).over(Window.partitionBy("_range").orderBy(F.col(key).desc()))
    # One row for each range, however many values there are.
    return (
        ranged.withColumn("_inside", inside)
        .join(F.broadcast(following), "_range")
        .select(key, F.coalesce("_inside", "_following").alias("next_key"))
    )
