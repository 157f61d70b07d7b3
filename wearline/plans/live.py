"""Streaming queries that incrementally update a table and return it once all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wearline.session import generate_work_path
from wearline.sources.tables import stream_table
from wearline.streaming.dashboard import read_dashboard, refresh_dashboard
from wearline.streaming.readings import dedupe_readings, read_unique_readings
from wearline.streaming.smoothing import read_smoothed, smooth_stream
from wearline.streaming.watchlist import read_watchlist, watch_predictions


def dedupe_reading_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one reading per engine and cycle."""
    path = generate_work_path(spark, "unique_readings")
    dedupe_readings(stream_table(spark, data_dir, "readings"), path)
    return read_unique_readings(spark, path)


def smooth_sensors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest smoothed sensor values for each running engine."""
    path = generate_work_path(spark, "smoothed")
    smooth_stream(stream_table(spark, data_dir, "test_readings"), path)
    return read_smoothed(spark, path)


def dashboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative summary statistics for each feature as of each arrival hour."""
    path = generate_work_path(spark, "dashboard")
    refresh_dashboard(stream_table(spark, data_dir, "readings"), path)
    return read_dashboard(spark, path)


def maintenance_watchlist_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each engine whose predicted remaining life was ever below 50 cycles."""
    path = generate_work_path(spark, "watchlist")
    watch_predictions(stream_table(spark, data_dir, "predictions"), path)
    return read_watchlist(spark, path)
