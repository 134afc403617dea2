"""Session helpers: building a session, UTC time, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock semantics for all
# timestamp <-> text conversions, and adaptive execution for runtime
# re-planning (coalescing, skew splitting, broadcast conversion).  Partition
# overwrite behaviour is chosen per write, never session-wide.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    # Pages carry up to ~100 KB of HTML each.  A limit in bytes keeps batches of
    # them small and leaves those of narrow rows, also in the caller's jobs, large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Lakes are listed from their hour folders.  Spark would start a task for each of
    # them, which takes longer than the listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def build_session(master: str = "local[*]", app_name: str = "bestshelf",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh temporary folder (and the setting is recorded
    on the context); on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            path = None
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="bestshelf-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def make_folder(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the work folder for one run's outputs."""
    path = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    make_folder(spark, path)
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
