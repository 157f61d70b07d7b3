"""Queries for exploratory analysis of the readings before model training."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.operators import profiles
from wearline.operators.clustering import cluster_modes
from wearline.operators.deliveries import first_deliveries
from wearline.operators.evaluation import TEST, get_evaluation_lifetimes
from wearline.operators.joins import join_lookup
from wearline.operators.labeling import label_remaining_life, get_last_cycles
from wearline.operators.quantiles import (
    describe,
    describe_columns,
    describe_columns_approx,
    quantile_edges,
)
from wearline.operators.relational import union_tagged
from wearline.operators.splits import VALIDATION, filter_validation_units
from wearline.schema import FEATURES, LABEL, READING_KEY, SENSORS, UNIT_KEY
from wearline.sources.tables import read_table


def _load_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_remaining_life(read_table(spark, data_dir, "readings"))


def _load_evaluation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the key columns of the validation and test readings, tagged with a ``dataset`` column."""
    datasets = {
        VALIDATION: filter_validation_units(
            read_table(spark, data_dir, "readings")
        ).select(*READING_KEY),
        TEST: read_table(spark, data_dir, "test_readings").select(*READING_KEY),
    }
    return union_tagged(datasets, "dataset").filter(all_not_null(*READING_KEY))


def describe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric column of the labelled readings."""
    return describe_columns(
        _load_labelled_readings(spark, data_dir), ["unit_number", LABEL, *FEATURES]
    )


def describe_readings_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range and approximate quartiles of each feature per file."""
    readings_df = read_table(spark, data_dir, "readings").filter(
        all_not_null(*UNIT_KEY)
    )
    return describe_columns_approx(readings_df, FEATURES, by=["filename"])


def feature_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range and histogram of each feature per file, using the same bins for all files."""
    readings_df = read_table(spark, data_dir, "readings").filter(
        all_not_null(*UNIT_KEY)
    )
    return profiles.compute_feature_distributions(readings_df, by=["filename"])


def cycle_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of cycles in each validation and test file."""
    return describe(
        _load_evaluation_cycles(spark, data_dir), "cycle", ["dataset", "filename"]
    )


def cycle_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deciles of the validation cycles and count the validation and test rows in each."""
    cycles_df = _load_evaluation_cycles(spark, data_dir)
    is_validation = f"dataset = '{VALIDATION}'"
    decile_edges = quantile_edges(cycles_df.filter(is_validation), "cycle")
    return profiles.count_by_bucket(
        cycles_df, "cycle", decile_edges, ["dataset"], include_lowest=is_validation
    )


def observed_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed lengths of the truncated test trajectories."""
    return describe(
        get_last_cycles(read_table(spark, data_dir, "test_readings"), "length"),
        "length",
    )


def total_life_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the total lifetimes of validation and test engines over their cycle 1 readings."""
    lifetimes_df = get_evaluation_lifetimes(
        *(
            read_table(spark, data_dir, name)
            for name in ("readings", "test_readings", "rul_labels")
        )
    )
    first_cycles_df = _load_evaluation_cycles(spark, data_dir).filter("cycle = 1")
    return describe(
        join_lookup(first_cycles_df, lifetimes_df, ["dataset", *UNIT_KEY]),
        "life",
        ["dataset"],
    )


def setting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of remaining life on each operating setting, overall and per file."""
    return profiles.fit_setting_trends(_load_labelled_readings(spark, data_dir))


def setting_life_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute joint and marginal histograms of each operating setting and remaining life."""
    return profiles.compute_setting_life_histogram(
        _load_labelled_readings(spark, data_dir)
    )


def pivot_sensor_trajectories(
    spark: SparkSession, data_dir: str, sensor: str = "sensor_measurement_11"
) -> DataFrame:
    """Pivot one sensor into a cycle-by-engine matrix for each file."""
    trajectories_df = first_deliveries(
        read_table(spark, data_dir, "readings"), [sensor]
    )
    return profiles.pivot_trajectories(trajectories_df, sensor).drop("page")


def pivot_sensor_pages(
    spark: SparkSession,
    data_dir: str,
    sensor: str = "sensor_measurement_11",
    units_per_page: int = 10,
) -> DataFrame:
    """Pivot one sensor into cycle-by-engine matrices, paginated by engine (one page per chart) to bound row size."""
    trajectories_df = first_deliveries(
        read_table(spark, data_dir, "readings"), [sensor]
    )
    return profiles.pivot_trajectories(trajectories_df, sensor, units_per_page)


def sensor_wear_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean, minimum and maximum across engines, per file and cycle."""
    return profiles.compute_wear_curves(
        first_deliveries(read_table(spark, data_dir, "readings"), SENSORS)
    )


def operating_mode_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor statistics per file and operating mode."""
    return profiles.profile_operating_modes(read_table(spark, data_dir, "readings"))


def cluster_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into six operating modes based on the three noisy settings."""
    return cluster_modes(read_table(spark, data_dir, "readings"))
