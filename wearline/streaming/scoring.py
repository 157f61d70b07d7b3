"""Predict remaining life as readings arrive."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.models.scoring import serve
from wearline.schema import BIGINT, DOUBLE, TABLE_SCHEMAS, build_schema
from wearline.sources.partitioned import read_or_empty
from wearline.streaming.running import start

SCORE_LOG_SCHEMA = build_schema(
    TABLE_SCHEMAS["test_readings"], prediction=DOUBLE, served_cycles=BIGINT
)


def score_readings(
    model: PipelineModel, readings: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Log every reading with its prediction. The file sink's metadata log guarantees exactly-once output."""
    writer = serve(model, readings).writeStream.format("parquet").option("path", path)
    return start(readings.sparkSession, writer, path, every)


def read_score_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the log written by ``score_readings``."""
    return read_or_empty(spark, path, SCORE_LOG_SCHEMA)
