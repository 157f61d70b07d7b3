"""Feature engineering queries over engine trajectories."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.operators import per_unit
from wearline.operators.deliveries import first_deliveries
from wearline.operators.features import build_extended_features
from wearline.operators.ordering import number_rows
from wearline.operators.selection import find_matching_columns
from wearline.operators.smoothing import ewma, smoothed_name
from wearline.schema import (
    BIGINT,
    DOUBLE,
    READING_KEY,
    UNIT_KEY,
    UNIT_FIELDS,
    build_schema,
)
from wearline.sources.tables import read_table


def smooth_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of every sensor at each cycle of each engine."""
    readings_df = read_table(spark, data_dir, "readings")
    sensor_cols = find_matching_columns(readings_df, "sensor")
    return ewma(first_deliveries(readings_df, sensor_cols), sensor_cols).select(
        *READING_KEY, *map(smoothed_name, sensor_cols)
    )


def build_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the extended training matrix: raw and smoothed features, the feature cross, both targets and the split."""
    return build_extended_features(read_table(spark, data_dir, "readings"))


def _read_sensor_series(spark: SparkSession, data_dir: str, sensor: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "test_readings")
        .where(all_not_null(*READING_KEY))
        .select("record_id", *READING_KEY, sensor)
    )


def apply_per_unit(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "sensor_measurement_11",
    alpha: float = 0.01,
) -> DataFrame:
    """Compute a sensor's long-term EWMA trend per test trajectory using pandas, keeping duplicate cycles."""
    schema = build_schema(
        build_schema(record_id=BIGINT),
        UNIT_FIELDS,
        cycle=BIGINT,
        position=BIGINT,
        smoothed=DOUBLE,
    )

    def compute_trend(trajectory_pdf: pd.DataFrame) -> pd.DataFrame:
        trajectory_pdf["position"] = trajectory_pdf.index + 1
        trajectory_pdf["smoothed"] = trajectory_pdf.pop(sensor).ewm(alpha=alpha).mean()
        return trajectory_pdf

    return per_unit.apply_per_unit(
        _read_sensor_series(spark, data_dir, sensor),
        compute_trend,
        schema,
        ["cycle", "record_id"],
    )


def slow_sensor_trend(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "sensor_measurement_11",
    alpha: float = 0.01,
) -> DataFrame:
    """Compute the ``apply_per_unit`` trend with distributed operators, for trajectories too large for one task."""
    numbered_df = number_rows(
        _read_sensor_series(spark, data_dir, sensor),
        ["cycle", "record_id"],
        by=UNIT_KEY,
    )
    smoothed_df = ewma(numbered_df, [sensor], alpha, clock="position")
    return smoothed_df.selectExpr(
        "record_id", *READING_KEY, "position", f"{smoothed_name(sensor)} AS smoothed"
    )
