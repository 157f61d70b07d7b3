"""Checkpoint the stage outputs of a long-running job so it can resume after an interruption.

Each attempt writes to a new subdirectory of the stage directory and adds a success marker on completion. Partial
output from failed attempts is neither read nor deleted.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from wearline.session import generate_unique_name
from wearline.sources import filesystem

_SUCCESS_MARKER = "_COMPLETE"


def find_completed_output(spark: SparkSession, stage_dir: str) -> str | None:
    """Return the path of the stage's successful attempt, or ``None`` if there is none."""
    attempt_paths = (
        f"{stage_dir}/{name}" for name in filesystem.list_names(spark, stage_dir)
    )
    return next(
        (
            path
            for path in attempt_paths
            if filesystem.exists(spark, f"{path}/{_SUCCESS_MARKER}")
        ),
        None,
    )


def write_once(
    spark: SparkSession, stage_dir: str, write_fn: Callable[[str], object]
) -> str:
    """Return the stage's output path, first calling ``write_fn`` with a new path if no attempt has completed."""
    path = find_completed_output(spark, stage_dir)
    if path is None:
        path = f"{stage_dir}/{generate_unique_name('attempt')}"
        write_fn(path)
        filesystem.write_text(spark, f"{path}/{_SUCCESS_MARKER}")
    return path
