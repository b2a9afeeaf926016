"""Session settings and the shared work folder.

Jobs that write tables (snapshots, exports, quarantines, stream state) put
them under the folder the cluster names in ``spark.checkpoint.dir``; the same
folder backs ``DataFrame.checkpoint``. Only a local-mode session without that
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "tenun"


def build_session(master: str | None = "local[*]", app: str = "tenun", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UI off, UTC).

    ``master=None`` leaves the master to the launcher (``spark-submit`` on a cluster).
    Shuffles have 8 partitions in a local session; on a cluster the launcher's setting
    stays. ``shuffle_partitions`` overrides both.
    """
    if shuffle_partitions is None and master is not None and master.startswith("local"):
        shuffle_partitions = 8
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that lack one."""
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if named and not current:
        sc.setCheckpointDir(named)
    if named:
        return named.rstrip("/")
    if current:
        # Spark works in a subfolder with a new random name in each application.
        return current.rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="tenun-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder (``<checkpoint dir>/tenun/...``)."""
    # Beside Spark's own subfolders, so that a restarted application finds it again.
    base = checkpoint_dir(spark)
    return "/".join([base, WORK_SUBDIR, *parts])


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short name for an input, to key what is kept about it between runs.

    A folder keeps its name as files arrive. A single file that is replaced in
    place gets a new one, so that its new rows are not taken for known ones.
    """
    fs, jpath = hadoop_fs(spark, path)
    status = fs.getFileStatus(jpath)
    entry = str(status.getPath())
    if status.isFile():
        entry += f"|{status.getLen()}|{status.getModificationTime()}"
    return hashlib.sha1(entry.encode()).hexdigest()[:16]


def run_id() -> str:
    """A fresh name for the output of one run."""
    return uuid.uuid4().hex[:12]


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem and Path object for ``path`` (any scheme Spark can write)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Move a finished folder into place; atomic on HDFS and local file systems."""
    fs, src = hadoop_fs(spark, source)
    _, dst = hadoop_fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def settings_for_scale(input_bytes: int, executor_cores: int, target_partition_bytes: int = 256 << 20) -> dict:
    """Shuffle and scan settings sized for an input of ``input_bytes`` on ``executor_cores`` cores.

    Shuffles start with enough partitions that none exceeds the target size
    (AQE coalesces small ones and splits skewed ones at run time); scans split
    files at 128 MB; broadcast stays size-checked by the planner.
    """
    shuffle = max(executor_cores * 2, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(128 << 20),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
