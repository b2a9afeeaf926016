"""Reading the operational tables from a MySQL database in parallel slices.

Each table is read with Spark's JDBC source split on its ``id`` column: the
id range is fetched once, then ``partitions`` tasks each read one slice
(``WHERE id >= a AND id < b``) over their own connection. The declared schema
is applied on top, so the typed tables match those loaded from exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.sources.schemas import SCHEMAS, TABLES


def read_database(spark: SparkSession, name: str, url: str, options: dict | None = None,
                  partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """One table from the database, split into ``partitions`` slices of its id range."""
    opts = {"url": url, "dbtable": name, "fetchsize": str(fetch_size)}
    opts.update(options or {})
    bounds = (
        spark.read.format("jdbc")
        .options(**{**opts, "dbtable": f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b"})
        .load()
        .first()
    )
    reader = spark.read.format("jdbc").options(**opts)
    if bounds is not None and bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", "id")
            .option("lowerBound", str(bounds["lo"]))
            .option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions))
        )
    raw = reader.load()
    schema = SCHEMAS[name]
    return raw.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in raw.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_database_tables(spark: SparkSession, url: str, options: dict | None = None,
                         partitions: int = 64) -> dict[str, DataFrame]:
    """All twelve tables from the database, each split on its id range."""
    return {name: read_database(spark, name, url, options, partitions) for name in TABLES}
