"""Test that streaming jobs match the batch result regardless of batch boundaries, restarts and replays."""

import random
from collections.abc import Callable
from typing import NamedTuple

import pytest

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    to_row_tuples,
)
from tests.failures import ingest_with_failures, unreadable
from tests.odd_tables import HOURS, append_part_file, generate_measurements
from wearline.functions.sql import all_not_null
from wearline.operators.baseline import profile_baseline
from wearline.plans import lake_sql, live_sql, monitoring_sql
from wearline.schema import FEATURES, UNIT_KEY
from wearline.sources.tables import read_table, stream_table
from wearline.sources.zones import read_curated, read_raw, stream_raw, write_raw
from wearline.streaming.capture import capture_calls, read_capture_log
from wearline.streaming.curation import curate_stream
from wearline.streaming.dashboard import read_dashboard, refresh_dashboard
from wearline.streaming.landing import land_records
from wearline.streaming.monitor import ConstraintMonitor, DriftMonitor
from wearline.streaming.readings import dedupe_readings, read_unique_readings
from wearline.streaming.smoothing import read_smoothed, smooth_stream
from wearline.streaming.upsert import upsert
from wearline.streaming.watchlist import read_watchlist, watch_predictions


class StreamingJobCase(NamedTuple):
    table: str
    start: Callable
    read: Callable
    sql: str


JOBS = {
    "landing": StreamingJobCase(
        "raw_records", land_records, read_raw, lake_sql.LANDED_LINES
    ),
    "capture": StreamingJobCase(
        "captures", capture_calls, read_capture_log, monitoring_sql.LOGGED_CALLS
    ),
    "dedupe": StreamingJobCase(
        "readings", dedupe_readings, read_unique_readings, live_sql.UNIQUE_READINGS
    ),
    "smoothing": StreamingJobCase(
        "test_readings", smooth_stream, read_smoothed, live_sql.CURRENT_SMOOTHED_SENSORS
    ),
    "dashboard": StreamingJobCase(
        "readings", refresh_dashboard, read_dashboard, live_sql.CUMULATIVE_DISTRIBUTIONS
    ),
    "watchlist": StreamingJobCase(
        "predictions", watch_predictions, read_watchlist, live_sql.WATCHLIST
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_stream_matches_batch_after_restarts_and_replays(spark, odd_dir, tmp_path, job):
    output_dir = tmp_path / "output"

    def process_available():
        job.start(
            stream_table(spark, str(tmp_path), job.table), str(output_dir), every=None
        )

    ingest_with_failures(tmp_path, job.table, output_dir, process_available)
    assert_matches_sql(job.read(spark, str(output_dir)), job.sql, odd_dir)


def test_incremental_curation_matches_batch_after_restarts_and_replays(
    spark, odd_dir, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    curated_dir = tmp_path / "curated"

    def process_available():
        land_records(
            stream_table(spark, str(tmp_path), "raw_records"), raw_dir, every=None
        )
        curate_stream(stream_raw(spark, raw_dir), str(curated_dir))

    ingest_with_failures(tmp_path, "raw_records", curated_dir, process_available)
    assert_matches_sql(
        read_curated(spark, str(curated_dir)), lake_sql.CURATED_FROM_RAW, odd_dir
    )


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (ConstraintMonitor, monitoring_sql.HOURLY_VIOLATIONS),
        (DriftMonitor, monitoring_sql.HOURLY_DRIFT),
    ],
    ids=["constraints", "drift"],
)
def test_monitor_matches_batch_after_restarts_and_replays(
    spark, odd_dir, tmp_path, kind, sql
):
    output_dir = tmp_path / "output"
    baseline = profile_baseline(
        read_table(spark, odd_dir, "readings").filter(all_not_null(*UNIT_KEY)), FEATURES
    )
    monitor = kind(baseline, str(output_dir))

    def process_available():
        monitor.start(stream_table(spark, str(tmp_path), "captures"))

    ingest_with_failures(tmp_path, "captures", output_dir, process_available)
    assert_matches_sql(monitor.findings(spark), sql, odd_dir)


def test_smoothing_in_order_readings_does_not_read_history(spark, tmp_path):
    rng = random.Random(2)
    output_dir = tmp_path / "output"
    for cycles in ([1, 2, 3], [4, 2000]):
        for path in output_dir.glob("history/*/part-*"):
            path.write_text("made unreadable for the test")
        rows = [
            {"record_id": c, "filename": "f", "unit_number": 1, "cycle": c}
            | generate_measurements(rng, c)
            for c in cycles
        ]
        append_part_file(tmp_path, "test_readings", rows)
        smooth_stream(
            stream_table(spark, str(tmp_path), "test_readings"), str(output_dir)
        )
    assert_matches_sql(
        read_smoothed(spark, str(output_dir)),
        live_sql.CURRENT_SMOOTHED_SENSORS,
        tmp_path,
    )


def test_upsert_rewrites_only_affected_shards(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wearline.streaming.upsert.UNSHARDED_ROWS", 7)
    monkeypatch.setattr("wearline.streaming.upsert.FULL_COHORT_BYTES", 1)

    def upsert_range(batch_id, first_id, last_id):
        updates_df = spark.range(first_id, last_id + 1).selectExpr("id", "1L AS n")
        upsert(
            updates_df, str(tmp_path), ["id"], batch_id, ["sum(n) AS n"], group=["id"]
        )

    upsert_range(0, 1, 100)
    upsert_range(1, 101, 200)
    files_before = list_data_files(tmp_path)
    with unreadable(tmp_path.glob("cohort=0/*/part-*")):
        upsert_range(2, 200, 201)
    assert (len(files_before), len(files_before - list_data_files(tmp_path))) == (8, 1)
    expected = [
        (key, 2 if key == 200 else 1, (key - 1) // 100) for key in range(1, 202)
    ]
    assert_same_rows(
        to_row_tuples(spark.read.parquet(str(tmp_path)).drop("shard")), expected
    )


def test_repeated_upserts_do_not_accumulate_small_files(spark, tmp_path):
    for batch_id in range(50):
        updates_df = spark.range(batch_id, batch_id + 2, numPartitions=1).selectExpr(
            "id", "1L AS n"
        )
        upsert(
            updates_df, str(tmp_path), ["id"], batch_id, ["sum(n) AS n"], group=["id"]
        )
    assert len(list(tmp_path.rglob("[!.]*"))) < 15
    assert dict(
        spark.read.parquet(str(tmp_path))["id", "n"].collect()
    ) == dict.fromkeys(range(50), 2) | {0: 1, 50: 1}


def test_curation_can_start_with_empty_raw_zone(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    curated_dir = str(tmp_path / "curated")
    raw_dir.mkdir()
    query = curate_stream(
        stream_raw(spark, str(raw_dir)), curated_dir, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        append_part_file(
            tmp_path,
            "raw_records",
            [{"arrived_at": HOURS[0], "line": f"f 1 {cycle}"} for cycle in (1, 4)],
        )
        land_records(
            stream_table(spark, str(tmp_path), "raw_records"), str(raw_dir), every=None
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        read_curated(spark, curated_dir), lake_sql.CURATED_FROM_RAW, tmp_path
    )


def test_streaming_and_batch_writes_cannot_share_directory(spark, odd_dir, tmp_path):
    batch_dir = str(tmp_path / "loaded")
    stream_dir = str(tmp_path / "streamed")
    batch_df = read_table(spark, odd_dir, "raw_records")
    stream_df = stream_table(spark, odd_dir, "raw_records")
    write_raw(batch_df, batch_dir)
    land_records(stream_df, stream_dir, every=None)
    with pytest.raises(FileExistsError):
        land_records(stream_df, batch_dir, every=None)
    with pytest.raises(FileExistsError):
        write_raw(batch_df, stream_dir)


def test_running_stream_flushes_by_time_and_size(spark, tmp_path):
    records = [
        {"record_id": n, "arrived_at": HOURS[0], "line": str(n) * 179} for n in range(5)
    ]
    append_part_file(tmp_path, "raw_records", records[:4])
    raw_dir = tmp_path / "raw"
    query = land_records(
        stream_table(spark, str(tmp_path), "raw_records"),
        str(raw_dir),
        "1 second",
        flush_bytes=360,
    )
    try:
        query.processAllAvailable()
        append_part_file(tmp_path, "raw_records", records[4:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        (raw_dir / path).stat().st_size for path in list_data_files(raw_dir)
    ) == [180, 360, 360]


def test_files_roll_by_encoded_size_and_preserve_leading_bom(spark, tmp_path):
    # Synthetic malformed lines.
    records = [
        {"arrived_at": HOURS[0], "line": "\ufeff" + "é" * (20_000 if n % 2 else n)}
        for n in range(600)
    ]
    append_part_file(tmp_path, "raw_records", records)
    raw_dir = tmp_path / "raw"
    land_records(
        stream_table(spark, str(tmp_path), "raw_records"), str(raw_dir), every=None
    )
    _, *full_file_sizes = sorted(
        (raw_dir / path).stat().st_size for path in list_data_files(raw_dir)
    )
    assert len(full_file_sizes) == 2 and all(
        4_950_000 < size <= 5_000_003 for size in full_file_sizes
    )
    assert_matches_sql(read_raw(spark, str(raw_dir)), lake_sql.LANDED_LINES, tmp_path)
