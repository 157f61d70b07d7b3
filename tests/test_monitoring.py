"""Tests for payloads, baselines, drift detection and alerts. The corrupted traffic is synthetic."""

import math
import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_row_tuples
from tests.odd_tables import (
    HOURS,
    append_part_file,
    generate_feature_line,
    make_table_df,
    generate_measurements,
)
from wearline.operators import reports
from wearline.operators.baseline import profile_baseline
from wearline.operators.drift import estimate_drift, compute_exact_drift
from wearline.operators.payloads import encode_requests
from wearline.plans import monitoring
from wearline.schema import FEATURES
from wearline.sources.baseline_documents import load_baseline, save_baseline
from wearline.sources.tables import read_table, stream_table
from wearline.streaming.capture import (
    capture_calls,
    read_capture_log,
    stream_capture_log,
)
from wearline.streaming.monitor import ConstraintMonitor, DriftMonitor


def make_capture(capture_id, lines, hour=0, endpoint_name="main"):
    metadata = {
        "capture_id": capture_id,
        "endpoint_name": endpoint_name,
        "inference_time": HOURS[hour],
    }
    return metadata | {"request": "\n".join(lines)}


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(4)
    rows = [
        {"cycle": cycle} | generate_measurements(rng, cycle) for cycle in range(1, 41)
    ]
    return [row | {"op_2": None} if row["cycle"] % 4 == 0 else row for row in rows]


@pytest.fixture(scope="module")
def baseline(spark, training_rows):
    return profile_baseline(make_table_df(spark, "readings", training_rows), FEATURES)


@pytest.mark.usefixtures("as_if_large")
def test_payload_values_round_trip(spark):
    rng = random.Random(6)
    edge_values = [0.1 + 0.2, -0.0, 1e-7, 123456789.125, 5e-324, None]
    rows = [
        {"record_id": n, "filename": "ab"[n % 9 == 0], "cycle": n}
        | generate_measurements(rng, n)
        | {"op_2": rng.choice(edge_values)}
        for n in range(330)
    ]
    batches = encode_requests(
        make_table_df(spark, "test_readings", rng.sample(rows, len(rows)))
    ).collect()
    expected = {
        name: [
            row for row in rows if row["filename"] == name and row["op_2"] is not None
        ]
        for name in "ab"
    }

    assert sum(batch.n_lines for batch in batches) == sum(map(len, expected.values()))
    for batch in batches:
        batch_rows = expected[batch.filename][
            100 * (batch.batch_no - 1) : 100 * batch.batch_no
        ]
        assert (batch.first_record_id, batch.last_record_id) == (
            batch_rows[0]["record_id"],
            batch_rows[-1]["record_id"],
        )
        for line, row in zip(batch.payload.split("\n"), batch_rows, strict=True):
            fields = zip(line.split(" "), FEATURES, strict=True)
            assert all(type(row[name])(field) == row[name] for field, name in fields)


def test_baseline_documents_round_trip_and_flatten(spark, baseline, tmp_path):
    save_baseline(spark, baseline, str(tmp_path))
    assert load_baseline(spark, str(tmp_path)) == baseline

    documents = [
        {"kind": path.stem, "body": path.read_text()}
        for path in tmp_path.glob("*.json")
    ]
    flattened_df = reports.flatten_baselines(
        make_table_df(spark, "monitor_docs", documents)
    ).where("feature = 'op_2'")
    assert_same_rows(
        to_row_tuples(
            flattened_df.select(
                "kind", "num_missing", "completeness", "is_non_negative"
            )
        ),
        [("statistics", 10, None, None), ("constraints", None, 0.75, True)],
    )


def test_monitors_alert_on_negated_sensor_but_not_on_baseline_traffic(
    spark, baseline, training_rows, tmp_path
):
    baseline_lines = [
        ",".join(str(row[name]).replace("None", "") for name in FEATURES)
        for row in training_rows
    ]
    negated_lines = [",-".join(line.rsplit(",", 1)) for line in baseline_lines]
    append_part_file(
        tmp_path,
        "captures",
        [
            make_capture(1, baseline_lines, hour=0),
            make_capture(2, negated_lines, hour=1),
        ],
    )
    log_path = str(tmp_path / "log")
    capture_calls(stream_table(spark, str(tmp_path), "captures"), log_path)

    for monitor_cls, check_type in [
        (ConstraintMonitor, "non_negative_check"),
        (DriftMonitor, "baseline_drift_check"),
    ]:
        monitor = monitor_cls(baseline, str(tmp_path / check_type))
        monitor.start(stream_capture_log(spark, log_path))
        alerts_df = monitor.alerts(spark).selectExpr(
            "unix_seconds(hour_start)", "n_violations"
        )
        assert alerts_df.collect() == [(HOURS[1].timestamp(), 1)]

        bodies = [
            path.read_text()
            for path in (tmp_path / check_type).glob(
                "reports/endpoint=main/*/*/*/*/*.json"
            )
        ]
        documents = [
            {"kind": "violations", "report_id": 1, "endpoint_name": body, "body": body}
            for body in bodies
        ]
        latest_df = reports.latest_violation_reports(
            make_table_df(spark, "monitor_docs", documents)
        )
        violations_df = reports.flatten_violations(latest_df).select(
            "feature_name", "constraint_check_type"
        )
        assert (len(bodies), violations_df.collect()) == (
            2,
            [("sensor_measurement_21", check_type)],
        )


def test_late_arriving_calls_can_clear_hourly_violation(spark, baseline, tmp_path):
    rng = random.Random(1)
    monitor = ConstraintMonitor(baseline, str(tmp_path / "monitor"))
    append_part_file(
        tmp_path,
        "captures",
        [make_capture(1, [generate_feature_line(rng, 1, ",", op_2="")])],
    )
    monitor.start(stream_table(spark, str(tmp_path), "captures"))
    assert [row.check_name for row in monitor.findings(spark).collect()] == [
        "completeness"
    ]
    assert monitor.alerts(spark).count() == 1

    # One missing value in four exactly matches the baseline null rate, so it is not a violation.
    append_part_file(
        tmp_path,
        "captures",
        [make_capture(2, [generate_feature_line(rng, cycle) for cycle in (2, 3, 4)])],
    )
    monitor.start(stream_table(spark, str(tmp_path), "captures"))
    assert monitor.findings(spark).isEmpty()
    assert monitor.alerts(spark).isEmpty()


def test_capture_sampling_is_uniform_and_independent_of_order_and_duplicates(
    spark, tmp_path
):
    calls = [
        make_capture(n, [str(n)], hour=n % 2, endpoint_name="ab"[n % 10 > 6])
        for n in range(2000)
    ]
    append_part_file(tmp_path / "once", "captures", calls)
    sampled = monitoring.sample_captures(spark, str(tmp_path / "once")).collect()
    assert all(row.request == str(row.capture_id) for row in sampled)
    for name, total in [("a", 1400), ("b", 600)]:
        assert (
            abs(sum(row.endpoint_name == name for row in sampled) - total / 2)
            <= 2.5 * math.sqrt(total) + 1
        )

    for batch in (calls[:700:-1], calls[:1200]):
        append_part_file(tmp_path, "captures", batch)
        capture_calls(
            stream_table(spark, str(tmp_path), "captures"),
            str(tmp_path / "log"),
            percent=50,
        )
    logged = read_capture_log(spark, str(tmp_path / "log")).collect()
    assert sorted(row.capture_id for row in logged) == sorted(
        row.capture_id for row in sampled
    )


def test_distance_equal_to_threshold_is_not_flagged_as_drift(spark):
    baseline_df = spark.range(30).selectExpr("id AS x")
    shifted_df = (
        spark.range(30)
        .selectExpr("explode(array(0, 3, 4)) AS shift", "id")
        .selectExpr("*", "id + shift AS x")
    )
    distances_df = compute_exact_drift(
        baseline_df, shifted_df, ["shift"], ["x"]
    ).select("shift", "distance", "drifted")
    assert_same_rows(
        to_row_tuples(distances_df),
        [(0, 0.0, False), (3, 0.1, False), (4, 4 / 30, True)],
    )


def exact_ks_distance(left, right):
    left, right = np.sort(left.dropna()), np.sort(right.dropna())
    points = np.r_[left, right]
    ecdfs = [
        np.searchsorted(sample, points, "right") / len(sample)
        for sample in (left, right)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]).max()


def assert_close_to_exact_distances(estimates, baseline_pdf, current_pdf):
    for row in estimates:
        assert (row.n_baseline, row.n_values) == (
            baseline_pdf[row.feature].count(),
            current_pdf[row.feature].count(),
        )
        assert row.distance == pytest.approx(
            exact_ks_distance(baseline_pdf[row.feature], current_pdf[row.feature]),
            abs=0.02,
        )
        assert row.drifted == (row.distance > 0.1)


def test_drift_estimate_is_accurate_with_outliers_and_ties(spark):
    def make_features_df(n_rows, shift):
        return spark.range(n_rows, numPartitions=4).selectExpr(
            f"IF(id % 500 = 0, 1e12, randn({n_rows}) + {shift}) AS wild",
            f"floor(rand({n_rows}) * 3 + {shift}) AS steps",
            "0.07D AS constant",
            f"IF({shift} > 0, 1, NULL) AS one_sided",
        )

    baseline_df = make_features_df(60_000, 0)
    current_df = make_features_df(9_000, 0.4)
    estimates = estimate_drift(baseline_df, current_df, baseline_df.columns).collect()
    assert {row.feature for row in estimates} == {"wild", "steps", "constant"}
    assert_close_to_exact_distances(
        estimates, baseline_df.toArrow().to_pandas(), current_df.toArrow().to_pandas()
    )


def test_estimate_test_drift_uses_training_units_as_baseline(spark, odd_dir):
    baseline_pdf = (
        read_table(spark, odd_dir, "readings")
        .where("filename IS NOT NULL AND unit_number % 3 != 0")
        .toPandas()
    )
    estimates = monitoring.estimate_test_drift(spark, odd_dir).collect()
    assert len(estimates) == len(FEATURES) - 1
    assert_close_to_exact_distances(
        estimates, baseline_pdf, read_table(spark, odd_dir, "test_readings").toPandas()
    )
