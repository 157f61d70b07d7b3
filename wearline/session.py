"""Spark session setup, sizing helpers, and the shared directory for intermediate results."""

import math
import statistics
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SOURCE_BYTES_PER_TASK = 16 * 2**20

# These settings reduce overhead and clutter; they do not affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("wearline").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory only in local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wearline-"))
    return spark.sparkContext.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for directories and databases."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def generate_work_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{generate_unique_name(prefix)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(frame.sparkSession))
    return frame.checkpoint()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_storage_memory_bytes(spark: SparkSession) -> int:
    """Return the total on-heap storage memory for cached data across all executors, in bytes."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    memory_sizes = [executor.totalOnHeapStorageMemory() for executor in executors]
    # Assumes equally sized executors. The list includes the driver, which runs tasks only in local mode.
    return max(len(memory_sizes) - 1, 1) * statistics.median_low(memory_sizes or [0])


def _get_plan_leaves(frame: DataFrame) -> list:
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total input size of ``frame`` in bytes from query plan statistics."""
    return sum(int(leaf.stats().sizeInBytes()) for leaf in _get_plan_leaves(frame))


def estimate_num_partitions(frame: DataFrame) -> int:
    """Estimate a partition count from the input size, with the default parallelism as the minimum.

    Use this for stages whose cost scales with row count, since Spark otherwise coalesces by compressed size.
    File sources are sized in bytes. Checkpoints use their partition count, as their size statistics are unreliable.
    """
    n_input_partitions = sum(
        (
            leaf.rdd().getNumPartitions()
            if leaf.nodeName() == "LogicalRDD"
            else int(leaf.stats().sizeInBytes()) // SOURCE_BYTES_PER_TASK
        )
        for leaf in _get_plan_leaves(frame)
    )
    return max(n_input_partitions, frame.sparkSession.sparkContext.defaultParallelism)


def merge_group_sql(frame: DataFrame) -> str:
    """Return a SQL expression that buckets the n partitions of ``frame`` into about sqrt(n) groups.

    Merging partial aggregates per group first (tree aggregation) avoids sending all of them to the final task.
    """
    return f"spark_partition_id() % {math.isqrt(estimate_num_partitions(frame))}"


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of a ``with`` block. The DataFrame must be deterministic."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
