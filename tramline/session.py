"""Spark session settings and the shared storage location for derived tables.

Every job in the package is plain DataFrame code; the settings here only size
shuffles and switch on adaptive execution so that the same plans run on a
laptop and on a large cluster.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Time of day and timestamps are zone-free, so the
# session time zone is pinned to UTC; ANSI mode stays on so that overflow and
# bad casts fail loudly instead of producing NULLs.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoints go once no DataFrame reads them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tramline", extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings.

    ``shuffle_partitions`` defaults to a small multiple of the local cores when
    running locally; on a cluster the caller should size it to the data (about
    128-256 MB of shuffle data per partition) and AQE coalesces what is left.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored snapshots.

    It is ``spark.checkpoint.dir``, or else a folder in the warehouse, which a
    cluster shares as well. Sessions with the same settings share the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_shared"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several outputs (for example the
    judged requests of a bulk operation), so that it is neither recomputed per
    output nor lost with an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_dir(spark: SparkSession, job: str, source: str = "") -> str:
    """A folder for one job's outputs inside the shared folder.

    Runs over the same ``source`` (an input folder, or the id of a single run)
    share it, so that a rerun replaces its outputs; others don't touch them.
    """
    name = f"{job}-{hashlib.sha256(source.encode()).hexdigest()[:12]}" if source else job
    return f"{shared_dir(spark)}/tramline/{name}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder of intermediate results, on any file system that Spark writes to. For folders that the caller has made itself."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can read a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
