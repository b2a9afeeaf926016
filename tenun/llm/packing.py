"""Training batches of similar length, with bucket boundaries that waste the least padding."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.llm.numbering import number_within


def best_boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int) -> list[int]:
    """Upper bucket boundaries, ascending, for which padding each length up to its boundary costs least.

    ``lengths`` ascend and differ. Fewer lengths than ``buckets`` give one bucket each.
    """
    lengths, counts = np.asarray(lengths, dtype=np.float64), np.asarray(counts, dtype=np.float64)
    if len(lengths) <= buckets:
        return [int(x) for x in lengths]
    rows = np.concatenate([[0], np.cumsum(counts)])
    # The tokens themselves cost the same under any boundaries, so only padded lengths count.
    cost = np.append(0.0, np.full(len(lengths), np.inf))
    cuts = []
    for _ in range(buckets):
        best, cut = np.full(len(cost), np.inf), np.zeros(len(cost), dtype=int)
        best[0] = 0
        for end in range(1, len(cost)):
            padded = cost[:end] + lengths[end - 1] * (rows[end] - rows[:end])
            cut[end] = padded.argmin()
            best[end] = padded[cut[end]]
        cost = best
        cuts.append(cut)
    end, boundaries = len(lengths), []
    for cut in reversed(cuts):
        if end:
            boundaries.append(int(lengths[end - 1]))
            end = cut[end]
    return boundaries[::-1]


def pack_by_length(
    df: DataFrame,
    key: str,
    tokens: Column,
    max_length: int = 8192,
    buckets: int = 8,
    batch_tokens: int = 65536,
) -> DataFrame:
    """Put every token of ``df`` into a batch.

    ``tokens`` is the length of a row. Longer rows than ``max_length`` are cut
    into pieces; a row of null or no tokens has one piece of length 0. Returns
    one row for each piece: ``key``, ``piece`` (from 0), ``first_token``,
    ``n_tokens``, ``padded_length`` (the bucket's boundary), ``batch`` (from 0
    within the bucket) and ``place`` in the batch. A batch holds at most
    ``batch_tokens`` padded tokens, and one piece at least.
    """
    length = F.coalesce(tokens, F.lit(0)).cast("long")
    last = F.floor(F.greatest(length - 1, F.lit(0)) / max_length)
    pieces = df.select(F.col(key), length.alias("_length"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
    pieces = pieces.select(
        key,
        "piece",
        (F.col("piece") * max_length).alias("first_token"),
        F.least(F.col("_length") - F.col("piece") * max_length, F.lit(max_length)).alias("n_tokens"),
    )
    # At most max_length + 1 rows, for any number of documents.
    histogram = pieces.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    boundaries = best_boundaries(histogram["n_tokens"], histogram["count"], buckets)
    padded = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b).cast("long")) for b in boundaries], F.lit(0).cast("long"))
    numbered = number_within(pieces.withColumn("padded_length", padded), "padded_length", [key, "piece"], "_number")
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    return numbered.select(
        *pieces.columns,
        "padded_length",
        F.floor(F.col("_number") / per_batch).alias("batch"),
        (F.col("_number") % per_batch).alias("place"),
    )
