"""Positions in an ordered list, without sending a whole list to one task.

A ``row_number()`` window over all rows (or over one hot key) runs on a single
task. :func:`with_ordinal` instead range-partitions on ``(within, order)``,
numbers rows inside each partition and shifts them by the row counts of the
earlier partitions holding the same key. A hot key is thereby split over many
partitions; the bookkeeping table has one row per (partition, key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenun.session import checkpoint_dir


def _sort_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def range_partitions(df: DataFrame) -> int:
    """How many ranges to cut ``df`` into: its estimated size over the advisory
    partition size (from the optimizer's statistics, without running anything),
    at least 1 and at most ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    jvm = spark.sparkContext._jvm
    advisory = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    target = int(jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(advisory))
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        # No size estimate available: fall back to the session's shuffle width.
        return cap
    return max(1, min(cap, -(-size // max(1, target))))


def with_ordinal(
    df: DataFrame,
    order: Sequence[str | Column],
    within: Sequence[str] = (),
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row by ``order``, restarting per ``within``.

    ``within + order`` must identify a row (end the order with a unique id):
    the ranged data is checkpointed once, so the numbering is stable across
    task retries and both uses below read the same partitions.
    """
    spark = df.sparkSession
    within = list(within)
    keys = [F.col(k) for k in within]
    order_cols = [_sort_col(c) for c in order]
    n = partitions or range_partitions(df)
    checkpoint_dir(spark)
    ranged = (
        df.repartitionByRange(n, *keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    renamed = {k: f"_key{i}" for i, k in enumerate(within)}
    spans = ranged.groupBy("_pid", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    spans = spans.select("_pid", "_n", "_first", *[F.col(k).alias(v) for k, v in renamed.items()])
    earlier = (
        Window.partitionBy(*[F.col(v) for v in renamed.values()])
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    condition = [ranged["_pid"] == spans["_pid"]] + [
        ranged[k].eqNullSafe(spans[v]) for k, v in renamed.items()
    ]
    if not within:
        # One row per partition: a size bounded by the partition count.
        spans = F.broadcast(spans)
    joined = ranged.join(spans, condition, "inner")
    ordinal = (spans["_before"] + (ranged["_mid"] - spans["_first"]) + F.lit(1)).cast("long")
    return joined.select(*[ranged[c] for c in df.columns], ordinal.alias(name))
