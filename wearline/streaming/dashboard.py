"""A dashboard table of cumulative feature statistics as of each arrival hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.sql import all_not_null
from wearline.operators.moments import (
    MERGE_MOMENTS_EXPRS,
    compute_cumulative_moments,
    compute_hourly_moments,
)
from wearline.schema import (
    BIGINT,
    DOUBLE,
    FEATURES,
    HOUR_COLUMNS,
    HOUR_FIELDS,
    STRING,
    UNIT_KEY,
    build_uniform_schema,
    build_schema,
)
from wearline.sources.partitioned import (
    create_partitioned_writer,
    read_or_empty,
    replacing,
)
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_upserted, upsert

DASHBOARD_SCHEMA = build_schema(
    HOUR_FIELDS,
    build_schema(feature=STRING, n_new=BIGINT, n=BIGINT),
    build_uniform_schema(DOUBLE, ("mean", "std", "min_value", "max_value")),
)


def refresh_dashboard(
    readings: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Merge each batch into the stored hourly moments and rebuild the dashboard from those aggregates alone."""
    moments_path = f"{folder}/moments"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        moments = compute_hourly_moments(batch)
        upsert(
            moments,
            moments_path,
            [*HOUR_COLUMNS, "feature"],
            batch_id,
            MERGE_MOMENTS_EXPRS,
            group=HOUR_COLUMNS,
        )
        dashboard = compute_cumulative_moments(
            read_upserted(batch.sparkSession, moments_path, moments.schema)
        )
        replacing(create_partitioned_writer(dashboard, ["year"])).parquet(
            f"{folder}/dashboard"
        )

    return for_each_batch(
        readings.filter(all_not_null(*UNIT_KEY)).select(*HOUR_COLUMNS, *FEATURES),
        process_batch,
        folder,
        every,
    )


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``refresh_dashboard``."""
    return read_or_empty(spark, f"{folder}/dashboard", DASHBOARD_SCHEMA).select(
        *DASHBOARD_SCHEMA.names
    )
