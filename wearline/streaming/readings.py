"""Deduplicate an at-least-once stream into a table with one reading per engine and cycle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.deliveries import first_deliveries
from wearline.schema import (
    BIGINT,
    FEATURE_FIELDS,
    MEASURES,
    READING_KEY,
    UNIT_FIELDS,
    build_schema,
)
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_upserted, upsert

UNIQUE_READINGS_SCHEMA = build_schema(
    UNIT_FIELDS,
    build_schema(cycle=BIGINT, record_id=BIGINT),
    FEATURE_FIELDS[1:],
    n_deliveries=BIGINT,
)

_MERGE_EXPRS = (
    *(
        f"min_by({column}, record_id) AS {column}"
        for column in ("record_id", *MEASURES)
    ),
    "sum(n_deliveries) AS n_deliveries",
)


def dedupe_readings(
    readings: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Keep the lowest ``record_id`` per unit and cycle, regardless of arrival order, and count the deliveries."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(
            first_deliveries(batch),
            path,
            READING_KEY,
            batch_id,
            _MERGE_EXPRS,
            group=["filename"],
        )

    return for_each_batch(
        readings.select("record_id", *READING_KEY, *MEASURES), upsert_batch, path, every
    )


def read_unique_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by ``dedupe_readings``."""
    return read_upserted(spark, path, UNIQUE_READINGS_SCHEMA)
