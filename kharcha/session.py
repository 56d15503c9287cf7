"""Session helpers: a tuned session for running the jobs, and the shared
checkpoint folder used to cut lineage and to hold job scratch tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str | None = None,
    app_name: str = "kharcha",
    shuffle_partitions: int | None = None,
    partition_bytes: int = 256 * 1024 * 1024,
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``partition_bytes`` sizes both the Parquet splits of a scan and the
    shuffle partitions adaptive execution aims for.  On a cluster set
    ``shuffle_partitions`` to about the largest shuffled input divided by
    ``partition_bytes`` (for a 100 TB ledger whose de-duplication shuffles
    roughly a quarter of it, some 100,000); adaptive execution then merges
    partitions that turn out small and splits skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(partition_bytes))
        .config("spark.sql.files.maxPartitionBytes", str(partition_bytes))
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without
    it gets a private temporary folder; on a cluster the setting is required,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="kharcha-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-reused folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/kharcha/{purpose}-{uuid.uuid4().hex[:12]}"
