"""Start streaming queries with an available-now or processing-time trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wearline.sources import filesystem


def start(
    spark: SparkSession, writer: DataStreamWriter, path: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``path``.

    With a trigger interval such as ``"60 seconds"``, return the running query immediately. Without one,
    process all available data and block until the query terminates.
    """
    checkpoint_path = f"{path}/_checkpoint"
    if filesystem.has_data(spark, path) and not filesystem.exists(
        spark, checkpoint_path
    ):
        raise FileExistsError(
            f"{path} holds data that no stream accounts for; it would be hidden or counted twice"
        )
    writer = writer.option("checkpointLocation", checkpoint_path)
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """``start`` a query that passes each batch and its ID to ``handler``, replaying the last batch after a failure."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of a small cached batch. This only affects the query's cloned session.
        batch.sparkSession.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        handler(batch, batch_id)

    return start(
        stream.sparkSession, stream.writeStream.foreachBatch(handle_batch), path, every
    )
