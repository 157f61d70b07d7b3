"""Test the command-line interface."""

import pytest

from tests.comparing import assert_matches_sql
from tests.test_queries_match_sql import REFERENCE_SQL
from wearline.cli import main, discover_queries
from wearline.plans import labels_sql, lake_sql
from wearline.sources.zones import read_curated

pytestmark = pytest.mark.usefixtures("spark")


def test_all_queries_are_discoverable_by_name():
    assert set(REFERENCE_SQL) < set(discover_queries().values())
    with pytest.raises(SystemExit, match="split_summary"):
        main(["query", "--name", "unknown", "--data", "nowhere"])


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["query", "--name", "split_summary", "--data", odd_dir, "--output", output_path]
    )
    assert_matches_sql(
        spark.read.parquet(output_path), labels_sql.SPLIT_TOTALS, odd_dir
    )


def test_commands_run_end_to_end_from_records_to_alerts(
    spark, odd_dir, tmp_path, capsys
):
    raw_path, curated_path, baseline_path, log_path, monitor_path = (
        str(tmp_path / name) for name in "abcde"
    )
    main(["land", "--data", odd_dir, "--raw", raw_path])
    main(["curate", "--raw", raw_path, "--curated", curated_path])
    assert_matches_sql(
        read_curated(spark, curated_path), lake_sql.CURATED_FROM_RAW, odd_dir
    )
    main(["baseline", "--curated", curated_path, "--output", baseline_path])
    main(["capture", "--data", odd_dir, "--log", log_path, "--percent", "90"])
    main(
        [
            "monitor",
            "--log",
            log_path,
            "--documents",
            baseline_path,
            "--output",
            monitor_path,
        ]
    )
    assert "main" in capsys.readouterr().out
