"""Small hand-built tables with the declared schemas, for cases worked out by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenun.sources.schemas import SCHEMAS


def make(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table ``name`` from dicts; columns a dict leaves out are null."""
    schema = SCHEMAS[name]
    data = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
    return spark.createDataFrame(data, schema)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every table of the declared set to ``folder`` (absent ones empty)."""
    for name in SCHEMAS:
        make(spark, name, tables.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
