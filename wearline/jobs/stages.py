"""Run the stages of a workflow in order, skipping completed stages on restart."""

import logging
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import SparkSession

from wearline.sources import filesystem

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    progress_dir: str,
    stages: Mapping[str, Callable[[], object]],
    redo: Collection[str] = (),
) -> None:
    """Run each stage that has not succeeded yet or is listed in ``redo``.

    A stage that raises aborts the run and is retried on the next run, so every stage must be idempotent.
    """
    for name, stage in stages.items():
        marker_path = f"{progress_dir}/{name}.done"
        if name not in redo and filesystem.exists(spark, marker_path):
            log.info("stage %s has already succeeded", name)
            continue
        log.info("stage %s starts", name)
        stage()
        filesystem.write_text(spark, marker_path)
