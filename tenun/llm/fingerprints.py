"""I-Match fingerprints of texts, from terms that are neither very common nor very rare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Random lexicons, each giving one part of a fingerprint.
LEXICONS = 16
#: Most texts with copies whose hashes, 16 bytes each, go to every executor; more are joined by a shuffle.
MOST_BROADCAST = 1_000_000


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, lambda word: F.xxhash64(word)))


def middle_terms(docs: DataFrame, text: Column, rarest: float = 0.002, commonest: float = 0.2) -> list[int]:
    """Hashes of the terms that occur in between ``rarest`` and ``commonest`` of all different texts.

    These shares bound the inverse document frequency. They also bound the
    list: texts of n distinct terms have at most n / ``rarest`` terms that common.
    """
    # Copies are told by a hash, so that only hashes are shuffled.
    copies = docs.groupBy(F.xxhash64(text).alias("same")).agg(F.count("*").alias("copies"))
    repeated = copies.where("copies > 1")
    total, n_repeated = copies.agg(F.count("*"), F.count_if(F.col("copies") > 1)).first()
    if n_repeated <= MOST_BROADCAST:
        repeated = F.broadcast(repeated)
    # Every text counts at first, then all but one of its copies are taken off again.
    # So only the terms of texts with copies are shuffled before they are counted.
    surplus = (
        docs.select(F.xxhash64(text).alias("same"), text.alias("text"))
        .join(repeated, "same")
        .select("same", "copies", terms(F.col("text")).alias("terms"))
        .dropDuplicates(["same"])
        .select(F.explode("terms").alias("term"), (1 - F.col("copies")).alias("count"))
    )
    found = (
        docs.select(F.explode(terms(text)).alias("term"), F.lit(1).cast("long").alias("count"))
        .unionByName(surplus)
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
        .where(F.col("count").between(rarest * total, commonest * total))
    )
    return sorted(row["term"] for row in found.collect())


def with_fingerprint(df: DataFrame, text: str, name: str, lexicon: list[int]) -> DataFrame:
    """Add ``name``: ``LEXICONS`` hashes of the terms of column ``text`` that are in ``lexicon``.

    Every random lexicon is a nest of ever smaller ones, each half of the one
    before. The smallest that still holds a term of the text gives the hash of
    its sorted terms, so long and short texts are told apart equally well. A
    text without a term in ``lexicon`` uses all its terms; one without any term
    is hashed as it stands. Null counts as empty. All other columns stay.
    """
    free = "_" * (1 + max(map(len, df.columns)))  # longer than any column's name
    own, chosen, taken = f"{free}own", f"{free}chosen", f"{free}taken"
    known = ", ".join(map(str, lexicon)) or "null"
    used = (
        F.when(F.size(chosen) > 0, F.col(chosen))
        .when(F.size(own) > 0, F.col(own))
        .otherwise(F.array(F.xxhash64(F.coalesce(text, F.lit("")))))
    )
    numbers = F.array(*[F.lit(i) for i in range(LEXICONS)])
    ranks = F.transform(
        numbers, lambda i: F.transform(taken, lambda term: F.shiftrightunsigned(F.xxhash64(term, i), 2))
    )
    # The smallest lexicon ends at the power of two above the lowest rank.
    ended = F.transform(
        ranks,
        lambda ranked: F.struct(
            ranked.alias("ranks"), F.pow(F.lit(2.0), F.ceil(F.log2(F.array_min(ranked) + 1))).cast("long").alias("end")
        ),
    )
    smallest = F.transform(
        ended, lambda each: F.xxhash64(F.sort_array(F.filter(each["ranks"], lambda rank: rank < each["end"])))
    )
    return (
        df.withColumn(own, terms(F.coalesce(text, F.lit(""))))
        # One long list of numbers parses far faster than it builds as columns.
        .withColumn(chosen, F.expr(f"filter({own}, term -> term in ({known}))"))
        .withColumn(taken, used)
        .withColumn(name, smallest)
        .drop(own, chosen, taken)
    )


def likeness(left: Column, right: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    return F.size(F.filter(F.zip_with(left, right, lambda a, b: a == b), lambda same: same)) / F.lit(float(LEXICONS))


def as_text(parts: Column) -> Column:
    return F.concat_ws("", F.transform(parts, lambda part: F.lpad(F.lower(F.hex(part)), 16, "0")))
