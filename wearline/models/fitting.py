"""Shared utilities for partitioning training data and fitting models concurrently."""

import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from wearline.operators.splits import split_by_unit
from wearline.schema import FEATURES, LABEL
from wearline.session import get_storage_memory_bytes, cached, checkpoint

SEED = 42

# Learners run one job per tree level, so each task needs enough work to amortise its start-up cost. A random forest
# trains all its trees in the same jobs, so it needs fewer rows per task than boosting.
BOOSTING_ROWS_PER_TASK = 40_000
FOREST_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 1_000_000


def build_assembler(inputs: Sequence[str]) -> VectorAssembler:
    """Build the first pipeline stage of every model. It keeps rows with nulls so that scoring can return null."""
    return VectorAssembler(
        inputCols=list(inputs), outputCol="features", handleInvalid="keep"
    )


def repartition_deterministically(
    examples: DataFrame,
    min_rows_per_task: int = BOOSTING_ROWS_PER_TASK,
    cache: bool = True,
) -> DataFrame:
    """Hash-partition the examples by value, sort within partitions and checkpoint the result.

    Tree learners sample rows and match them to residuals by position. A fixed order makes training reproducible for
    any input order and lets a lost partition be recomputed identically. The rows are counted first; disable ``cache``
    if rereading them is cheaper than caching them.
    """
    with cached(examples) if cache else nullcontext():
        n_rows = examples.count()
        if not n_rows:
            raise ValueError("There are no complete training rows to fit a model on")
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(
            min(n_cores, n_rows // min_rows_per_task),
            math.ceil(n_rows / MAX_ROWS_PER_TASK),
        )
        if n_tasks > n_cores:
            # Round up to full waves: a stage waits for its last task, so 14 tasks on 12 cores take as long as 24.
            n_tasks = n_cores * math.ceil(n_tasks / n_cores)
        partitioned = examples.repartition(n_tasks, LABEL, *FEATURES)
        return checkpoint(
            partitioned.sortWithinPartitions(
                *dict.fromkeys([LABEL, *FEATURES, *examples.columns])
            )
        )


def prepare_train_validation(
    examples: DataFrame,
    min_rows_per_task: int = BOOSTING_ROWS_PER_TASK,
    cache: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Return a deterministically partitioned training set and a validation set. Each row is checkpointed once."""
    train, validation = split_by_unit(examples)
    return repartition_deterministically(train, min_rows_per_task, cache), checkpoint(
        validation
    )


def max_concurrent_fits(
    df: DataFrame, cached_row_bytes: int, max_parallelism: int
) -> int:
    """Return how many concurrent fits on ``df`` executor storage memory allows, from 1 to ``max_parallelism``.

    Each fit caches its own copy of the rows. Data that spills to disk is reread at every tree level.
    """
    capacity = get_storage_memory_bytes(df.sparkSession) // max(
        df.count() * cached_row_bytes, 1
    )
    return max(min(capacity, max_parallelism), 1)


def run_concurrently(
    spark: SparkSession, work: Callable, items: Iterable, parallelism: int
) -> list:
    """Apply ``work`` to each item, with up to ``parallelism`` threads submitting Spark jobs concurrently."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
