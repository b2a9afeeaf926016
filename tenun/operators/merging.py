"""Merging companies that were keyed twice."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenun.functions.text import WHITESPACE, as_col, trimmed


def name_key(name: str | Column) -> Column:
    """What two spellings of a company name share: case and the amount of white space do not matter. Null if blank."""
    squeezed = F.regexp_replace(trimmed(as_col(name)), f"[{WHITESPACE}]+", " ")
    return F.when(squeezed != "", F.lower(squeezed))


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``id`` and ``kept_id`` of every customer whose company also has a lower id.

    The lowest id of each name is found first, so that the names, not the
    records, of a company keyed many times meet in one task.
    """
    named = customers.select("id", name_key("name").alias("_name")).filter("_name IS NOT NULL")
    kept = named.groupBy("_name").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_records"))
    return named.join(kept.filter("_records > 1").drop("_records"), "_name").filter("id > kept_id").select("id", "kept_id")


def point_to_kept(df: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """Replace merged customer ids in ``column`` by the kept ones.

    The column may hold the id as a number or as text with white space around;
    other references, unknown ones included, stay as they are.
    """
    kind = df.schema[column].dataType
    ids = merged.select(F.col("id").cast(kind).alias("_merged"), F.col("kept_id").cast(kind).alias("_kept"))
    reference = trimmed(column) if kind.typeName() == "string" else F.col(column)
    joined = df.join(ids, reference == F.col("_merged"), "left")
    return joined.select(*[F.coalesce("_kept", column).alias(column) if c == column else F.col(c) for c in df.columns])


def count_references(merged: DataFrame, tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Add to each merged customer how many rows of every table name it, as a column named after the table."""
    for name, (df, column) in tables.items():
        kind = df.schema[column].dataType
        reference = trimmed(column) if kind.typeName() == "string" else F.col(column)
        counts = df.groupBy(reference.alias("_reference")).agg(F.count(F.lit(1)).alias("_rows"))
        joined = merged.join(counts, F.col("id").cast(kind) == F.col("_reference"), "left")
        merged = joined.select(*merged.columns, F.coalesce("_rows", F.lit(0)).cast("long").alias(name))
    return merged
