"""Where jobs write: fresh run folders and published, restartable outputs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tenun.session import hadoop_fs, path_exists, rename_path, run_id, work_dir


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new folder under the work folder for one run's output; never reused."""
    return work_dir(spark, *parts, run_id())


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` to a folder that must not exist yet (no overwrite of earlier output)."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def publish_once(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``target`` exactly once; return False when it was already published.

    The data goes to a fresh staging folder first and is then renamed into
    place, so a reader sees either no ``target`` or a complete one. A stop
    part-way leaves only an unused staging folder behind; the next run writes
    a new one.
    """
    if path_exists(spark, target):
        return False
    staging = f"{target.rstrip('/')}.staging-{run_id()}"
    df.write.mode("errorifexists").format(fmt).save(staging)
    if not rename_path(spark, staging, target):
        if path_exists(spark, target):
            return False
        raise RuntimeError(f"could not publish {staging} as {target}")
    return True


def publish_version(spark: SparkSession, df: DataFrame, target: str, version: str, fmt: str = "parquet") -> str:
    """Make ``df`` the current content of ``target`` and return the folder that holds it.

    For object stores, where renaming a folder is not atomic. The files go to a
    folder of their own; a small marker then names it. A marker is a single new
    file, so readers see the old state or the new one, also after a stop. If the
    current content has the same ``version``, it is kept.
    """
    number, marker = _current(spark, target)
    if marker and marker["version"] == version:
        return f"{target}/{marker['files']}"
    files = f"files-{run_id()}"
    write_new(df, f"{target}/{files}", fmt)
    fs, path = hadoop_fs(spark, f"{target}/_versions/{number + 1:09d}")
    stream = fs.create(path, False)
    stream.write(bytearray(json.dumps({"version": version, "files": files}).encode() + b"\n"))
    stream.close()
    return f"{target}/{files}"


def published_files(spark: SparkSession, target: str) -> str | None:
    """The folder with the current content of ``target``, or null if nothing has been published there."""
    marker = _current(spark, target)[1]
    return marker and f"{target}/{marker['files']}"


def _current(spark: SparkSession, target: str) -> tuple[int, dict | None]:
    """The highest marker number in use, and the last marker that was written to its end."""
    fs, folder = hadoop_fs(spark, f"{target}/_versions")
    if not fs.exists(folder):
        return 0, None
    names = sorted((status.getPath().getName() for status in fs.listStatus(folder)), reverse=True)
    for name in names:
        stream = fs.open(hadoop_fs(spark, f"{target}/_versions/{name}")[1])
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        if text.endswith("\n"):
            return int(names[0]), json.loads(text)
    return int(names[0]) if names else 0, None
