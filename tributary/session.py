"""Session helpers: a local session for tests and tools, and shared work folders.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and jobs that
write intermediate tables put them under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which must be a shared file system on a cluster.
Only a local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tributary") -> SparkSession:
    """A local session configured the way the tests and tools expect."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def scale_settings(shuffle_bytes: int, partition_bytes: int = 256 << 20, executors_cores: int = 0) -> dict[str, str]:
    """Settings that keep scan splits and shuffle partitions near ``partition_bytes``.

    ``shuffle_bytes`` is the largest expected shuffle of a job (after column
    pruning and map-side combining, often a tenth of the scanned bytes or
    less). The shuffle partition count is sized so each reduce task reads
    about ``partition_bytes``, never fewer than ``executors_cores`` tasks;
    adaptive execution then coalesces small partitions and splits skewed ones
    around the same target.
    """
    partitions = max(executors_cores, math.ceil(shuffle_bytes / partition_bytes), 1)
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def apply_unset(spark: SparkSession, settings: dict[str, str]) -> dict[str, str]:
    """Set each of ``settings`` that the session has not set explicitly; return those applied."""
    explicit = {row[0] for row in spark.sql("SET").collect()}
    applied = {key: value for key, value in settings.items() if key not in explicit}
    for key, value in applied.items():
        spark.conf.set(key, value)
    return applied


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that reliable checkpoints and work tables go to.

    Uses the folder already set on the context or named by
    ``spark.checkpoint.dir``. A local session without either gets a fresh
    temporary folder; any other session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-checkpoints-"))
    else:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for checkpoints and work tables")
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for a work table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
