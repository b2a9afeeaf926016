"""Stream sources and a restart-safe keyed table for ``foreachBatch``.

A running aggregate in ``update`` mode emits only the keys a micro-batch
changed. :func:`upsert_versions` keeps them as a keyed table made of

* deltas: ``version-<batch>``, the rows one micro-batch changed, and
* snapshots: ``snapshot-<batch>``, every key's newest row up to that batch,
  published every ``compact_every`` batches,

each written once and published by an atomic rename. A micro-batch therefore
writes only what it changed; :func:`read_latest` takes every key's newest row
from the last snapshot and the deltas after it. A micro-batch replayed after a
stop finds its delta already in place and writes nothing again, so the table
is the same whether or not the stream was restarted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenun.plans.output import publish_once
from tenun.session import hadoop_fs, path_exists
from tenun.sources.schemas import SCHEMAS

DELTA_PREFIX = "version-"
SNAPSHOT_PREFIX = "snapshot-"
VERSION_COLUMN = "_version"


def read_export_stream(spark: SparkSession, name: str, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """An export as a stream with its declared schema (a folder of files, or one file)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        # The file source lists folders or globs; a lone file is matched by a
        # one-character class so that the glob names exactly that file.
        parent = str(jpath.getParent())
        base = path.rstrip("/")
        reader = reader.option("basePath", parent)
        path = f"{base[:-1]}[{base[-1]}]"
    return reader.format("parquet").load(path)


def _published(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, str]]:
    """``(batch, path)`` of the published folders with ``prefix``, oldest first."""
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and ".staging-" not in name:
            found.append((int(name[len(prefix):]), f"{root.rstrip('/')}/{name}"))
    return sorted(found)


def _newest_per_key(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the highest version among ``parts``."""
    values = [c for c in parts.columns if c not in keys]
    best = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(VERSION_COLUMN)).alias("_row"))
    return best.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def latest_rows(spark: SparkSession, root: str, keys: Sequence[str], upto: int | None = None) -> DataFrame | None:
    """Every key's newest row (with its version) up to batch ``upto``; None when nothing is published."""
    snapshots = [s for s in _published(spark, root, SNAPSHOT_PREFIX) if upto is None or s[0] <= upto]
    base_batch, paths = -1, []
    if snapshots:
        base_batch, base_path = snapshots[-1]
        paths.append(base_path)
    paths += [p for b, p in _published(spark, root, DELTA_PREFIX)
              if b > base_batch and (upto is None or b <= upto)]
    if not paths:
        return None
    return _newest_per_key(spark.read.parquet(*paths), list(keys))


def read_latest(spark: SparkSession, root: str, keys: Sequence[str], schema=None) -> DataFrame:
    """The keyed table: each key's newest row (empty with ``schema`` when nothing is published)."""
    rows = latest_rows(spark, root, keys)
    if rows is None:
        if schema is None:
            raise FileNotFoundError(f"nothing published under {root}")
        return spark.createDataFrame([], schema)
    return rows.drop(VERSION_COLUMN)


def upsert_versions(root: str, keys: Sequence[str], compact_every: int = 16) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that records each micro-batch's changed rows under ``root``."""
    keys = list(keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = f"{root.rstrip('/')}/{DELTA_PREFIX}{batch_id:012d}"
        if not path_exists(spark, delta):
            publish_once(spark, batch.withColumn(VERSION_COLUMN, F.lit(batch_id).cast("long")), delta)
        if (batch_id + 1) % compact_every == 0:
            snapshot = f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{batch_id:012d}"
            if not path_exists(spark, snapshot):
                publish_once(spark, latest_rows(spark, root, keys, upto=batch_id), snapshot)

    return apply
