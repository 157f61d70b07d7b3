"""Test queries against hand-computed results on minimal tables."""

import math

import pytest

from tests.comparing import assert_same_rows, to_row_tuples
from tests.odd_tables import HOURS, append_part_file
from wearline.plans import evaluation, exploration, monitoring

COLUMNS = {
    "readings": ("filename", "unit_number", "cycle", "op_1"),
    "test_readings": ("record_id", "filename", "unit_number", "cycle"),
    "rul_labels": ("filename", "unit_number", "remaining_cycles"),
    "predictions": (
        "prediction_id",
        "model_name",
        "filename",
        "unit_number",
        "cycle",
        "prediction",
    ),
    "monitor_docs": ("report_id", "endpoint_name", "kind", "hour_start", "body"),
}
ROWS = {
    # Unit 1 is in the training split (labels 4 and 0). Unit 3 is in the validation split (labels 8, 4 and 0).
    "readings": [
        ("f", 1, 1, 1.0),
        ("f", 1, 5, 2.0),
        ("f", 3, 1, 0.0),
        ("f", 3, 5, 0.0),
        ("f", 3, 9, 2.0),
    ],
    # Unit 1 has a lifetime of 4 + 57 cycles and unit 2 has no label. Their median observed length is 5.5.
    "test_readings": [(1, "t", 1, 1), (2, "t", 1, 4), (3, "t", 2, 7)],
    "rul_labels": [("t", 1, 57)],
    "predictions": [
        (1, "m", "f", 3, 1, 6.0),
        (2, "m", "f", 3, 5, 5.0),
        (3, "m", "f", 3, 9, 2.0),
        (4, "m", "t", 1, 1, 48.5),
        (5, "m", "t", 1, 4, 50.0),
        (6, "m", "t", 2, 7, 80.0),
        (7, "m", "t", 2, 7, -1.0),
    ],
    # The second body is intentionally malformed JSON.
    "monitor_docs": [
        (1, "quiet", "violations", HOURS[0], '{"violations": []}'),
        (2, "broken", "violations", HOURS[0], '{"violations": []}, "x": 1'),
    ],
}

RESIDUALS = [
    ("validation", "f", 1, 2.0),
    ("validation", "f", 5, -1.0),
    ("validation", "f", 9, -2.0),
    ("test", "t", 1, 11.5),
    ("test", "t", 4, 7.0),
]
TEST_RMSE = math.sqrt((11.5**2 + 7**2) / 2)
TEST_BASELINE_RMSE = math.sqrt((58**2 + 55**2) / 2)
EXPECTED = {
    evaluation.mean_baseline: [(2, 3, 2.0, math.sqrt(44 / 3))],
    evaluation.evaluate_validation: [("m", 3, 1, -1 / 3, math.sqrt(3), 1 - 9 / 32)],
    evaluation.evaluate_test: [("m", 2, 1, TEST_RMSE, math.sqrt((11**2 + 7**2) / 2))],
    evaluation.median_percent_error: [
        ("m", "validation", 2, 25.0),
        ("m", "test", 2, (1150 / 60 + 700 / 57) / 2),
    ],
    evaluation.truncated_rmse: [("m", 5.5, 3, math.sqrt(3), 2, math.sqrt(2.5))],
    evaluation.compare_models: [
        (
            "m",
            "validation",
            3,
            math.sqrt(3),
            math.sqrt(44 / 3),
            1 - math.sqrt(9 / 44),
            1,
        ),
        (
            "m",
            "test",
            2,
            TEST_RMSE,
            TEST_BASELINE_RMSE,
            1 - TEST_RMSE / TEST_BASELINE_RMSE,
            1,
        ),
    ],
    evaluation.residual_stats_by_file: [
        (
            "m",
            "validation",
            "f",
            3,
            -1 / 3,
            math.sqrt(13 / 3),
            -2.0,
            -1.5,
            -1.0,
            0.5,
            2.0,
        ),
        ("m", "test", "t", 2, 9.25, 4.5 / math.sqrt(2), 7.0, 8.125, 9.25, 10.375, 11.5),
    ],
    evaluation.residuals_by_cycle: [
        ("m", *group_key, cycle, 1, residual, None)
        for *group_key, cycle, residual in RESIDUALS
    ],
    evaluation.residual_series: [
        ("m", "validation", 1, 1, "f", 3, 1, 2.0),
        ("m", "validation", 2, 2, "f", 3, 5, -1.0),
        ("m", "validation", 3, 3, "f", 3, 9, -2.0),
        ("m", "test", 1, 4, "t", 1, 1, 11.5),
        ("m", "test", 2, 5, "t", 1, 4, 7.0),
    ],
    # The decile upper bounds are 1.8, 2.6, ..., 9. The first decile includes cycle 1 only for the validation set.
    evaluation.residuals_by_decile: [
        ("m", dataset, filename, bucket, 1, residual, None, *[residual] * 5)
        for (dataset, filename, _, residual), bucket in zip(
            RESIDUALS, (1, 5, 10, None, 4), strict=True
        )
        if bucket
    ],
    evaluation.attach_predictions: [
        (1, "m", "t", 1, 1, 60, 48.5, 49, 11),
        (2, "m", "t", 1, 4, 57, 50.0, 50, 7),
    ],
    evaluation.maintenance_policy_outcomes: [("m", 1, 1, 0, 8, 8.0, 8)],
    evaluation.flag_maintenance: [("m", "f", 3, 9, 2.0), ("m", "t", 2, 7, -1.0)],
    # With means 1 and 3.2, the centered sums of squares are 4 and 44.8, and the sum of cross products is -12.
    exploration.setting_trends: [
        (*scope, "op_1", 5, -3.0, 6.2, 144 / (4 * 44.8))
        for scope in (("all", "*"), ("file", "f"))
    ],
    exploration.setting_life_histogram: [
        ("op_1", 0, 19, 1, 2, 1),
        ("op_1", 0, 10, 1, 2, 2),
        ("op_1", 10, 10, 1, 1, 2),
        ("op_1", 19, 0, 2, 2, 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for table_name, rows in ROWS.items():
        append_part_file(
            data_dir,
            table_name,
            [dict(zip(COLUMNS[table_name], row, strict=True)) for row in rows],
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_rows(spark, tiny_dir, query):
    assert_same_rows(to_row_tuples(query(spark, tiny_dir)), EXPECTED[query])


def test_approximate_quartiles_are_exact_for_small_input(spark, tiny_dir):
    expected = [
        ("f", "cycle", 5, 1.0, 1.0, 5.0, 5.0, 9.0),
        ("f", "op_1", 5, 0.0, 0.0, 1.0, 2.0, 2.0),
    ]
    assert_same_rows(
        to_row_tuples(exploration.describe_readings_approx(spark, tiny_dir)), expected
    )


def test_report_with_trailing_json_is_malformed_not_violation_free(spark, tiny_dir):
    alerts_df = monitoring.violation_alerts(spark, tiny_dir).select(
        "endpoint_name", "n_violations", "retrain"
    )
    assert_same_rows(
        to_row_tuples(alerts_df), [("quiet", 0, False), ("broken", None, None)]
    )
