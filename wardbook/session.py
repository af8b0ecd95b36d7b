"""Spark session settings used by the jobs.

Every job works on zone-less timestamps, so the session is pinned to UTC.
Adaptive query execution stays on: it coalesces small shuffle partitions,
switches sort-merge joins to broadcast joins once a side is measured small,
and splits skewed join partitions at run time.
"""

from __future__ import annotations

import itertools
import os
import tempfile
import threading

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # tables with a partition a day have some hundred folders, which are listed sooner than a job for it starts
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def cluster_settings(total_cores: int, partition_bytes: str = "256m") -> dict[str, str]:
    """Settings for a large cluster run: scan splits and shuffle partitions sized so one task's
    data fits comfortably in executor memory, and skew handling that splits oversized partitions.

    Shuffle partitions start at three per core; adaptive execution then
    coalesces them towards ``partition_bytes`` and splits skewed join
    partitions larger than twice that.
    """
    return {
        **{k: v for k, v in SESSION_SETTINGS.items() if k.startswith("spark.sql.")},
        "spark.sql.shuffle.partitions": str(3 * total_cores),
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "wardbook") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and job state.

    The cluster names it in ``spark.checkpoint.dir``.  A local session without
    the setting gets a folder of its own, once; on a cluster the setting is
    required, as executors cannot see one another's local folders.
    """
    with _checkpoint_lock:
        return _checkpoint_dir(spark)


def _checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    current = context._jsc.sc().getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not configured and current.isDefined():
        return current.get()
    if not configured:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="wardbook-")
    if current.isEmpty():
        context.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}")


_checkpoint_lock = threading.Lock()
_counter = itertools.count(1)
