"""Loading the exports with their declared schemas (nothing is inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenun.sources.schemas import SCHEMAS


# Wall-clock timestamps in JSON exports: ISO date and time with up to six
# fraction digits (Spark's default keeps only milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Where an export lives: ``<folder>/<name>.<fmt>`` (a file or a folder of parts)."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one export with its declared schema.

    ``fmt`` is any batch source Spark knows; ``json`` reads JSON Lines, and
    ``json-array`` reads a file holding one JSON array of row objects, the way
    the ERP's list endpoints return a whole collection.
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt in ("json", "json-array"):
        reader = reader.option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
    if fmt == "json-array":
        return reader.option("multiLine", True).json(path)
    return reader.format(fmt).load(path)


class Tables:
    """Lazy access to every export in one folder: ``Tables(spark, folder).contracts``."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, name, table_path(self.folder, name, self.fmt), self.fmt
            )
        return self._cache[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name, self.fmt)
