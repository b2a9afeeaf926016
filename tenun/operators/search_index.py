"""An index of three-letter pieces, so that a search reads a few rows instead of every text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.operators.search import search

PIECE = 3
#: Stands behind the end of a text, so that its last letters begin a piece too.
END = "\u0000"


def build_index(df: DataFrame, columns: Sequence[str], key: str = "id") -> DataFrame:
    """``piece`` and ``key`` for every piece that begins anywhere in the texts, lower-cased and sorted by piece.

    Sorted, so that a reader of the written index skips all files but those of the pieces it needs.
    """
    def pieces(column: str) -> Column:
        padded = F.concat(F.lower(column), F.lit(END * (PIECE - 1)))
        starts = F.sequence(F.lit(1), F.char_length(F.lower(column)))
        return F.when(F.col(column) != "", F.transform(starts, lambda at: F.substring(padded, at, F.lit(PIECE))))

    found = F.array_distinct(F.flatten(F.array_compact(F.array(*map(pieces, columns)))))
    return df.select(F.explode(found).alias("piece"), key).repartitionByRange("piece", key).sortWithinPartitions("piece", key)


def search_with_index(df: DataFrame, index: DataFrame, columns: Sequence[str], q: str, key: str = "id") -> DataFrame:
    """The rows that :func:`tenun.operators.search.search` finds, by an index over the same columns.

    A text that holds ``q`` holds all its pieces; one shorter than a piece
    begins some piece of it. The rows left are compared with ``q`` itself.
    """
    text = q.lower()
    if not text:
        return search(df, columns, q)
    pieces = sorted({text[i : i + PIECE] for i in range(len(text) - PIECE + 1)})
    if pieces:
        held = index.filter(F.col("piece").isin(pieces)).groupBy(key).agg(F.count(F.lit(1)).alias("_pieces"))
        candidates = held.filter(F.col("_pieces") == len(pieces))
    else:
        candidates = index.filter(F.col("piece").startswith(text))
    return search(df.join(candidates.select(key), key, "left_semi").select(*df.columns), columns, q)
