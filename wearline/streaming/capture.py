"""An append-only log of calls to scoring endpoints, partitioned by endpoint and inference hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.clock import hour_partition_columns
from wearline.functions.text import full_match
from wearline.operators.selection import sample_by_key
from wearline.schema import (
    HOUR_COLUMNS,
    HOUR_FIELDS,
    STRING,
    TABLE_SCHEMAS,
    build_schema,
)
from wearline.sources.partitioned import append_missing, read_or_empty
from wearline.sources.tables import file_stream
from wearline.streaming.running import for_each_batch

CAPTURE_SCHEMA = build_schema(
    field for field in TABLE_SCHEMAS["captures"] if field.name != "written_at"
)
CAPTURE_LOG_SCHEMA = build_schema(
    CAPTURE_SCHEMA, build_schema(endpoint=STRING), HOUR_FIELDS
)
ENDPOINT_PARTITION_COLUMNS = ("endpoint", *HOUR_COLUMNS)


def with_endpoint_partitions(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add the ``ENDPOINT_PARTITION_COLUMNS``, using the SHA-256 hash of any endpoint name that is not path-safe."""
    is_path_safe = full_match("endpoint_name", "[A-Za-z0-9_.-]{1,63}")
    endpoint_expr = (
        f"IF({is_path_safe}, endpoint_name, sha2(endpoint_name, 256)) AS endpoint"
    )
    return df.selectExpr("*", endpoint_expr, *hour_partition_columns(timestamp_column))


def capture_calls(
    captures: DataFrame,
    path: str,
    percent: float = 100,
    seed: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Sample ``percent`` of the calls and log each exactly once.

    Duplicates of a call land in the same partition, so they are deduplicated against the log itself with no
    time limit. The query is stateless, and replaying a batch is idempotent.
    """

    def append_batch(batch: DataFrame, _batch_id: int) -> None:
        calls = with_endpoint_partitions(batch.distinct(), "inference_time")
        append_missing(calls, path, ["capture_id"], ENDPOINT_PARTITION_COLUMNS)

    return for_each_batch(
        sample_by_key(captures, "capture_id", percent, seed).select(
            *CAPTURE_SCHEMA.names
        ),
        append_batch,
        path,
        every,
    )


def read_capture_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the logged calls with their hour partition columns."""
    return read_or_empty(spark, path, CAPTURE_LOG_SCHEMA).drop("endpoint")


def stream_capture_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the logged calls as a stream for the monitors."""
    return file_stream(spark, CAPTURE_LOG_SCHEMA).parquet(path).drop("endpoint")
