"""Where jobs keep intermediate and stored data.

Jobs that cut lineage, keep versioned tables or run streams need a folder
every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; jobs read it from the session and never pick a
machine-local folder themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session settings suited to running the catalogue jobs over very large
# deliveries (tens of terabytes, hundreds of executors). Pass them to
# ``SparkSession.builder.config(map=...)`` together with a shared
# ``spark.checkpoint.dir``.
LARGE_CLUSTER_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Start with many shuffle partitions and let AQE merge them down.
    "spark.sql.shuffle.partitions": "20000",
    # Scan splits of about 256 MB.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Let runtime statistics broadcast small join sides (checked by Spark, not guessed).
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Streaming state in RocksDB keeps large keyed state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Clean up checkpoint files of DataFrames that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = _context_checkpoint_dir(spark)
        if sc_dir:
            return sc_dir
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for checkpoints and stored tables"
        )
    return root.rstrip("/")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Spark Connect sessions have no SparkContext; the server applies spark.checkpoint.dir itself.
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the configured shared folder."""
    try:
        context = spark.sparkContext
    except Exception:
        return
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(spark))


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/gamecat/{job}/{uuid.uuid4().hex}"
