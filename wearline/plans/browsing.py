"""Queries that sort, preview, look up and sample readings."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.operators import ordering
from wearline.operators.deliveries import distinct_records
from wearline.operators.labeling import label_remaining_life, get_last_cycles
from wearline.operators.selection import (
    find_matching_columns,
    sample_records,
    select_first_unit,
    select_series,
)
from wearline.schema import FEATURES, LABEL, READING_KEY, SETTINGS, UNIT_KEY
from wearline.sources.tables import read_table

UNIT_ORDER = ("unit_number", "cycle", "filename", "record_id")
FILE_ORDER = (*READING_KEY, "record_id")


def _read_unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "readings")
        .filter(all_not_null(*UNIT_KEY))
        .select("record_id", *UNIT_KEY, *FEATURES)
    )


def sort_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading a global row number, ordered by unit number and cycle."""
    return ordering.number_rows(_read_unit_readings(spark, data_dir), UNIT_ORDER)


def head_readings(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """Return the first ``n`` readings by unit number and cycle, with labels computed from the full trajectories."""
    readings_df = _read_unit_readings(spark, data_dir)
    return label_remaining_life(
        ordering.head(readings_df, UNIT_ORDER, n), get_last_cycles(readings_df)
    )


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two readings and the last reading across all test files."""
    test_df = read_table(spark, data_dir, "test_readings").filter(
        all_not_null(*READING_KEY)
    )
    return ordering.get_head_and_tail(
        test_df.select("record_id", *READING_KEY), FILE_ORDER
    )


def file_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each record's filename as a dense integer code, assigned in order of first appearance."""
    readings_df = (
        read_table(spark, data_dir, "readings")
        .filter(all_not_null(*READING_KEY))
        .select("record_id", *READING_KEY)
    )
    encoded_df = ordering.factorize(
        readings_df, "filename", ["unit_number", "cycle"], "file_code"
    )
    return distinct_records(encoded_df.select("record_id", "filename", "file_code"))


def select_trajectory(
    spark: SparkSession,
    data_dir: str,
    filename: str = "train_K00000.txt",
    unit_number: int | None = None,
    pattern: str = "sensor",
) -> DataFrame:
    """Return one engine's readings with the columns matching ``pattern``. Defaults to the file's first engine."""
    readings_df = read_table(spark, data_dir, "readings")
    if unit_number is None:
        trajectory_df = select_first_unit(readings_df, filename)
    else:
        trajectory_df = select_series(readings_df, filename, unit_number)
    return trajectory_df.select(
        *dict.fromkeys(
            ["record_id", "cycle", *find_matching_columns(readings_df, pattern)]
        )
    )


def sample_readings(
    spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return a reproducible, uniform sample of labelled readings for plotting."""
    columns = ["record_id", *READING_KEY, *SETTINGS]
    readings_df = (
        read_table(spark, data_dir, "readings")
        .filter(all_not_null(*READING_KEY))
        .select(*columns)
    )
    return label_remaining_life(
        sample_records(readings_df, n, seed), get_last_cycles(readings_df)
    ).select(*columns, LABEL)
