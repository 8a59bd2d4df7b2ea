"""Session helpers and the shared work folder.

Jobs that write tables, logs or models put them under the shared folder the cluster names in
``spark.checkpoint.dir``; the same folder receives DataFrame checkpoints that cut long lineages.
The setting is read from the session. Only a local session without it gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "tillcast", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  advisory_partition_size: str = "128m",
                  max_partition_bytes: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume: UTC, adaptive execution
    with partition coalescing and skew-join splitting, and shuffle partitions sized so each
    holds about ``advisory_partition_size`` (set ``shuffle_partitions`` to roughly the largest
    shuffle's bytes / that size, so adaptive execution only has to merge, never spill)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_size)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from the session setting ``spark.checkpoint.dir``. When it is unset and the
    session runs in local mode, a private folder is created; a cluster session without the setting
    is an error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="tillcast-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def training_partitions(spark: SparkSession, rows: int) -> int:
    """Partitions of a boosting input of so many rows: ``spark.tillcast.trainingPartitions``, or one for
    every 100,000 rows where it is unset, since more only add scheduling to each of many small steps.
    Boosting samples rows within partitions, so the same rows give the same model on any cluster."""
    return int(spark.conf.get("spark.tillcast.trainingPartitions", str(rows // 100_000 + 1)))


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``work_folder(spark, "models", "xgb_v1")``."""
    root = ensure_checkpoint_dir(spark)
    return "/".join([root, "tillcast", *parts])


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing earlier is ever overwritten."""
    return work_folder(spark, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
