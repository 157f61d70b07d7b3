"""Queries that label readings with remaining useful life (RUL), split them, and audit the source data."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.operators import deliveries, labeling
from wearline.operators.splits import assign_split_by_cycle, summarize_splits
from wearline.schema import FEATURES, LABEL, READING_KEY, UNIT_KEY
from wearline.sources.tables import read_table


def label_remaining_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run-to-failure reading with its remaining life."""
    return labeling.label_remaining_life(read_table(spark, data_dir, "readings"))


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each engine's lifetime along with the fleet mean."""
    return labeling.compute_lifetimes_with_means(
        read_table(spark, data_dir, "readings")
    )


def true_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each test engine's total lifetime from its last observed cycle and its RUL label."""
    test_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("test_readings", "rul_labels")
    )
    return labeling.compute_true_lifetimes(
        test_df.filter(all_not_null("cycle")), labels_df
    )


def label_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of labelled test engines with their true remaining life."""
    test_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("test_readings", "rul_labels")
    )
    return labeling.label_truncated(
        test_df, labeling.compute_true_lifetimes(test_df, labels_df)
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts, unit counts and label statistics for the training and validation splits."""
    return summarize_splits(read_table(spark, data_dir, "readings"))


def split_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and label records, then assign early cycles to training and late cycles to validation."""
    readings_df = (
        read_table(spark, data_dir, "readings")
        .filter(all_not_null(*READING_KEY))
        .select("record_id", *UNIT_KEY, *FEATURES)
    )
    labelled_df = labeling.label_remaining_life(
        deliveries.distinct_records(readings_df), labeling.get_last_cycles(readings_df)
    )
    return assign_split_by_cycle(labelled_df).select(
        "record_id", *UNIT_KEY, "split", LABEL, *FEATURES
    )


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, records and units per file to reconcile the data lake with the source."""
    return deliveries.count_by_file(read_table(spark, data_dir, "readings"))


def audit_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each trajectory for missing or duplicate cycles."""
    return deliveries.audit_trajectories(read_table(spark, data_dir, "readings"))


def audit_hourly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the label error that would result from labelling each hourly ingestion batch independently."""
    return labeling.audit_hourly_labels(read_table(spark, data_dir, "readings"))
