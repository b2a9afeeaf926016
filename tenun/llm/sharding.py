"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone. No table of
the ring is kept, and a further shard takes its even part of the rows without
moving any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.llm.numbering import number_within

#: A key jumps about ln(shards) times; nearly all are done after so many.
_USUAL_JUMPS = 32


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (0 to shards - 1) and ``next``, the first later shard the key would jump to.

    With ``next`` + 1 shards or more, the key leaves ``shard``. Null is a key like any other.
    """

    def jump(state: Column, number: Column) -> Column:
        # The draw lies above 0 and up to 1; the jump is longer the smaller it is.
        draw = (F.shiftrightunsigned(F.xxhash64(key, number), 33) + 1) / F.lit(float(1 << 31))
        target = F.floor((state["next"] + 1) / draw)
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), target.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    usual = F.aggregate(F.sequence(F.lit(1), F.lit(min(shards, _USUAL_JUMPS))), start, jump)
    if shards <= _USUAL_JUMPS:
        return usual
    # Each jump goes up by one shard at least, so this many more always suffice.
    more = F.sequence(F.lit(_USUAL_JUMPS + 1), F.lit(shards))
    return F.transform(
        F.array(usual), lambda at: F.when(at["next"] < shards, F.aggregate(more, at, jump)).otherwise(at)
    )[0]


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, 2, ... within the shard) and ``grown_shard`` (the shard if there were one more)."""
    placed = df.withColumn("_jump", jump_shard(F.col(key), shards))
    placed = placed.select(
        *df.columns,
        F.col("_jump.shard").cast("int").alias("shard"),
        F.when(F.col("_jump.next") == shards, shards).otherwise(F.col("_jump.shard")).cast("int").alias("grown_shard"),
    )
    return number_within(placed, "shard", [key], "slot")
