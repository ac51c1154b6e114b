"""Session helpers: the shared storage folder and recommended settings."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a job of this library relies on.  They are applied only where the
# session leaves them unset, so a cluster's own tuning wins.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot join key even when the split costs an extra shuffle
    # downstream (a product can hold a tenth of all basket lines).
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Narrow order rows compress well, so a few megabytes hold millions of them.
    # Small partitions keep the memory of a task low.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Hash the smaller side of a join where its partitions are small, instead of sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
}

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Order lines that one shuffle partition holds at most; small partitions are merged when their size is known.
LINES_PER_PARTITION = 500_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, reliable checkpoints and streaming state live below it, so
    they survive the loss of any executor.  When the setting is missing and
    Spark runs in local mode (tests, a laptop), a fresh folder is created and
    registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that every "
            "executor can reach (HDFS, S3, ...)"
        )
    folder = tempfile.mkdtemp(prefix="basketmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set this library's recommended options where the session has none."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def partition_for(spark: SparkSession, lines: int) -> None:
    """Let shuffles start from enough partitions for so many order lines, so that a task's memory doesn't grow with them.

    The number is only ever raised above what the session sets.
    """
    needed = -(-lines // LINES_PER_PARTITION)
    current = spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if needed > int(current):
        spark.conf.set(INITIAL_PARTITIONS, str(needed))


def warehouse_for(spark: SparkSession, source_dir: str) -> str:
    """Stable warehouse folder for the mart built from ``source_dir``.

    The same sources always map to the same folder, so rerunning a build
    replaces its tables instead of creating a second copy.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/basketmart/warehouse-{digest}"


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder (one per run)."""
    return f"{shared_dir(spark)}/basketmart/{purpose}-{uuid.uuid4().hex[:12]}"


def read_parquet_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; any other failure to read is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
