"""Monitoring queries for inference traffic: payloads, the capture log, baselines, drift and alerts."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.jobs import baselining
from wearline.operators import drift, payloads, reports
from wearline.operators.baseline import profile_baseline
from wearline.operators.labeling import label_remaining_life
from wearline.operators.relational import aggregate
from wearline.operators.selection import select_series
from wearline.operators.splits import filter_training_units
from wearline.schema import FEATURES, HOUR_COLUMNS, UNIT_KEY
from wearline.session import generate_work_path
from wearline.sources.baseline_documents import load_baseline, save_baseline
from wearline.sources.partitioned import read_or_empty
from wearline.sources.tables import read_table, stream_table
from wearline.streaming.capture import capture_calls, read_capture_log
from wearline.streaming.monitor import ConstraintMonitor, DriftMonitor, HourlyMonitor


def _create_backfilled_monitor(
    spark: SparkSession, data_dir: str, kind: type[HourlyMonitor]
) -> HourlyMonitor:
    baseline_path = generate_work_path(spark, "baseline")
    readings_df = read_table(spark, data_dir, "readings").filter(
        all_not_null(*UNIT_KEY)
    )
    save_baseline(spark, profile_baseline(readings_df, FEATURES), baseline_path)
    monitor = kind(
        load_baseline(spark, baseline_path), generate_work_path(spark, "monitor")
    )
    monitor.start(stream_table(spark, data_dir, "captures"))
    return monitor


def encode_inference_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test readings as request payloads of 100 lines."""
    return payloads.encode_requests(read_table(spark, data_dir, "test_readings"))


def decode_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the captured calls into one typed row per scored line."""
    return payloads.decode_calls(read_table(spark, data_dir, "captures"))


def capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated calls to a capture log partitioned by endpoint and hour, and read it back."""
    path = generate_work_path(spark, "captures")
    capture_calls(stream_table(spark, data_dir, "captures"), path)
    return read_capture_log(spark, path)


def sample_captures(
    spark: SparkSession, data_dir: str, percent: float = 50, seed: int = 0
) -> DataFrame:
    """Write a sample of the calls to the capture log, and read it back."""
    path = generate_work_path(spark, "captures")
    capture_calls(stream_table(spark, data_dir, "captures"), path, percent, seed)
    return read_capture_log(spark, path).drop(*HOUR_COLUMNS)


def suggest_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the monitoring baseline: statistics and suggested constraints for the label and each feature."""
    baseline_path = generate_work_path(spark, "baseline")
    baselining.suggest_baseline(
        label_remaining_life(read_table(spark, data_dir, "readings")), baseline_path
    )
    return baselining.baseline_to_df(spark, load_baseline(spark, baseline_path))


def monitor_hourly_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline constraint violations in captured requests, per endpoint and hour."""
    return _create_backfilled_monitor(spark, data_dir, ConstraintMonitor).findings(
        spark
    )


def monitor_hourly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request feature's drift distance from the baseline, per endpoint and hour."""
    return _create_backfilled_monitor(spark, data_dir, DriftMonitor).findings(spark)


def monitor_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints and hours for which the drift monitor raised a retraining alert."""
    alerts_df = _create_backfilled_monitor(spark, data_dir, DriftMonitor).alerts(spark)
    return alerts_df.select(*reports.ENDPOINT_HOUR_KEY, "n_drift")


def detect_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact per-feature drift distance between each test file and the first training file."""
    readings_df = read_table(spark, data_dir, "readings")
    baseline_df = select_series(
        readings_df, aggregate(readings_df, [], "min(filename)").first()[0]
    )
    return drift.compute_exact_drift(
        baseline_df, read_table(spark, data_dir, "test_readings"), by=["filename"]
    )


def estimate_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-feature drift distance between the full test set and the training engines, to within 0.02."""
    training_df = filter_training_units(read_table(spark, data_dir, "readings"))
    return drift.estimate_drift(
        training_df, read_table(spark, data_dir, "test_readings")
    )


def flatten_baseline_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored statistics and constraints documents into one row per feature."""
    return reports.flatten_baselines(read_table(spark, data_dir, "monitor_docs"))


def list_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert details: every violation in each hour's latest parseable report."""
    return reports.flatten_violations(
        reports.latest_violation_reports(read_table(spark, data_dir, "monitor_docs"))
    )


def violation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of alert counts and retraining flags from stored violation reports, and read it back."""
    path = generate_work_path(spark, "alerts")
    alerts_df = reports.count_violations(
        reports.latest_violation_reports(read_table(spark, data_dir, "monitor_docs"))
    )
    alerts_df.write.parquet(path)
    return read_or_empty(spark, path, alerts_df.schema)
