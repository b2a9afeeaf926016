"""Nearest vectors by randomly rotated one-bit codes, with exact cosines for what the codes can't rule out.

A vector is rotated into more dimensions than it has and keeps one sign bit for
each. Two correction scalars turn the signs into an estimate of any inner
product, with a bound on its error. The exact cosines of the k most promising
vectors set a limit, and only vectors whose upper bound reaches it are compared
exactly too.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sign bits for each dimension of a vector; the error falls with the root of it.
BITS_PER_DIMENSION = 4
#: The bound is so many standard errors wide; wrong about once in fifty thousand.
ERROR_WIDTH = 4.2
#: Most bytes of vectors, in doubles, that a tile takes of either side; larger tiles mean fewer copies of each vector.
TILE_BYTES = 8 << 20
#: Queries estimated at once, so that a task's memory doesn't depend on how many the tile has.
AT_ONCE = 64
FOUND = pa.schema({"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()})


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: it is not null or zero and all its components are finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dimensions: int) -> np.ndarray:
    """Orthonormal columns: lengths and inner products stay the same. The same for every caller."""
    wide = BITS_PER_DIMENSION * dimensions
    return np.linalg.qr(np.random.default_rng(7).standard_normal((wide, dimensions)))[0].astype(np.float32)


def _directions(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, as the squares of very large or small components leave the range of doubles.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _encode(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs of the rotated vectors, the factor that makes estimates of them, and the error of each."""
    turned = directions.astype(np.float32) @ rotation(directions.shape[1]).T
    wide = np.float32(turned.shape[1])
    # Cosine of a vector with its own code, which has all components equal but for the sign.
    own = np.abs(turned).sum(axis=1) / np.sqrt(wide)
    error = np.float32(ERROR_WIDTH) * np.sqrt(np.maximum(1 - own**2, 0) / (wide - 1)) / own
    # Estimates are in single precision, so even a perfect code has some error.
    return np.where(turned > 0, np.float32(1), np.float32(-1)), 1 / (own * np.sqrt(wide)), error + np.float32(1e-5)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    vectors = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return rows["id"].to_numpy(), _directions(vectors.reshape(len(rows), -1).astype(np.float64))


def _search(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of ``rows`` for each of ``queries``."""
    if not len(rows) or not len(queries):
        return FOUND.empty_table()
    (ids, directions), (query_ids, wanted) = _unpack(rows), _unpack(queries)
    codes, scale, error = _encode(directions)
    turned = wanted.astype(np.float32) @ rotation(wanted.shape[1]).T
    shared = np.flatnonzero(np.isin(ids, query_ids))
    found = []
    for first in range(0, len(wanted), AT_ONCE):
        some = slice(first, first + AT_ONCE)
        query, row = np.nonzero(query_ids[some, None] == ids[shared])
        itself = query, shared[row]
        estimates = (turned[some] @ codes.T) * scale
        estimates[itself] = -np.inf
        likely = np.argpartition(estimates, -k, axis=1)[:, -k:] if len(ids) > k else np.tile(np.arange(len(ids)), (len(estimates), 1))
        upper = estimates + error
        np.put_along_axis(upper, likely, np.inf, axis=1)
        upper[itself] = -np.inf
        for row, (bounds, best) in enumerate(zip(upper, likely, strict=True), first):
            full = len(best) == k and np.isfinite(estimates[row - first, best]).all()
            least = (directions[best] @ wanted[row]).min() if full else np.finfo(np.float32).min
            near = np.flatnonzero(bounds >= least)
            # Rounding makes equal vectors equally near, so that ties go by id.
            score = np.clip(np.round(directions[near] @ wanted[row], 14), -1, 1)
            reach = score >= least - 1e-13
            near, score = ids[near[reach]], score[reach]
            order = np.lexsort((near, -score))[:k]
            found.append((np.full(len(order), query_ids[row]), near[order], score[order]))
    return pa.table([np.concatenate(column) for column in zip(*found, strict=True)], schema=FOUND)


def nearest(df: DataFrame, key: str, vector: str, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest rows by cosine of each row for which ``is_query`` holds, without itself.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the cosine;
    ties go to the smaller id. Vectors that :func:`usable` rejects take no part,
    and vectors are only compared with those of the same length. ``key`` is a
    unique integer. Queries meet all rows, so the work is the product of both.
    It is cut into tiles, each some of the rows with some of the queries, that
    fit a task's memory; nothing but three counts reaches the driver.
    """
    # Single precision takes half the room on the way and loses nothing if the vectors come in it.
    kind = "array<float>" if dict(df.dtypes)[vector] == "array<float>" else "array<double>"
    rows = df.where(F.col(key).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast(kind).alias("vector"), F.size(vector).alias("size"), is_query.alias("query")
    )
    n_rows, n_queries, longest = rows.agg(F.count("*"), F.count_if("query"), F.max("size")).first()
    parts, query_parts = (max(1, -(-n * 8 * (longest or 0) // TILE_BYTES)) for n in (n_rows, n_queries))

    def tiles(side: DataFrame, own: str, count: int, other: str, others: int):
        dealt = side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
        # Each part meets every part of the other side.
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("part", "query_part", "size")

    left = tiles(rows.drop("query"), "part", parts, "query_part", query_parts)
    right = tiles(rows.where("query").drop("query"), "query_part", query_parts, "part", parts)
    best = left.cogroup(right).applyInArrow(lambda some, queries: _search(some, queries, k), "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
