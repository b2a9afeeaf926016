"""Connected components of a graph given as pairs, spread over tasks whatever their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenun.session import checkpoint_dir


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its lowest node) for every node of the pairs ``a``, ``b``.

    Every round links each node's higher, then its lower neighbours to its
    lowest one, until each component is a star around its lowest node. Rounds
    grow with the logarithm of the longest path. Neighbours are never gathered.
    """
    checkpoint_dir(pairs.sparkSession)
    edges = pairs.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        edges = _linked(both, "low > high").transform(lambda e: _linked(e, "true")).checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return stars.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _linked(edges: DataFrame, moved: str) -> DataFrame:
    """Each ``high`` node's ``moved`` neighbours ``low``, and itself, linked to the lowest of all its neighbours."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("_lowest"))
    links = edges.where(moved).join(lowest, "high").select(F.col("low").alias("high"), F.least("_lowest", "high").alias("low"))
    own = lowest.select("high", F.col("_lowest").alias("low"))
    return links.unionByName(own).where("high > low").distinct()
