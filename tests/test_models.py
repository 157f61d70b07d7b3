"""Tests for model accuracy on held-out engines. Ensembles are kept small so the tests run quickly."""

import inspect
import math
from dataclasses import replace

import numpy as np
import pytest

from tests.comparing import assert_same_rows, to_row_tuples, run_sql
from tests.failures import stop
from wearline.models import fitting
from wearline.models.fitting import (
    repartition_deterministically,
    prepare_train_validation,
)
from wearline.operators.features import build_labelled_examples
from wearline.plans import labels_sql, training
from wearline.schema import FEATURES, MEASURES
from wearline.sources.tables import read_table

MAX_BASELINE_RMSE_RATIO = 0.8


def rmse(y_true, y_pred):
    return math.sqrt(np.nanmean((y_true - y_pred) ** 2))


def load_examples(data_dir):
    return (
        run_sql(labels_sql.REMAINING_LIFE, data_dir)
        .to_pandas()
        .dropna()
        .drop_duplicates("record_id")
    )


@pytest.fixture(scope="module")
def held_out(fleet_dir):
    return load_examples(fleet_dir).query("unit_number % 3 == 0").set_index("record_id")


@pytest.fixture(scope="module")
def assert_beats_mean(fleet_dir):
    train_mean = (
        load_examples(fleet_dir).query("unit_number % 3 != 0").failure_cycle.mean()
    )

    def check_predictions(y_true, y_pred):
        assert np.isfinite(y_pred).all()
        assert rmse(y_true, y_pred) <= MAX_BASELINE_RMSE_RATIO * rmse(
            y_true, train_mean
        )

    return check_predictions


@pytest.fixture(scope="module")
def true_rul(fleet_dir):
    return (
        run_sql(labels_sql.LABELLED_TEST_READINGS, fleet_dir)
        .to_pandas()
        .set_index("record_id")
        .rul
    )


@pytest.fixture(scope="module")
def odd_sides(spark, odd_dir):
    return prepare_train_validation(
        build_labelled_examples(
            read_table(spark, odd_dir, "readings").fillna(0, "sensor_measurement_5")
        )
    )


def test_max_concurrent_fits_is_limited_by_session_memory(two_effects):
    assert [
        fitting.max_concurrent_fits(two_effects, row_bytes, 10)
        for row_bytes in (2**10, 2**40)
    ] == [10, 1]


@pytest.fixture(scope="module")
def two_effects(spark):
    """40 rows with two independent effects. The first stump splits on the larger one, leaving residuals of +/-5."""
    constant_exprs = [f"0D AS {name}" for name in MEASURES[1:]]
    df = spark.range(40).selectExpr(
        "id % 2 AS cycle", "id DIV 2 % 2 AS op_1", *constant_exprs
    )
    return repartition_deterministically(
        df.selectExpr("*", "100 * cycle + 10 * op_1 AS failure_cycle")
    )


def test_large_training_set_partition_count_is_multiple_of_core_count(
    spark, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_ROWS_PER_TASK", 100)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(100 * n_cores + 1).selectExpr(
        *(f"id AS {name}" for name in ("failure_cycle", *FEATURES))
    )
    train_df = repartition_deterministically(df)
    assert train_df.rdd.getNumPartitions() == 2 * n_cores
    assert_same_rows(to_row_tuples(train_df), to_row_tuples(df))


@pytest.mark.parametrize("rows_per_core", [900, 5400])
def test_partition_size_stays_bounded_as_training_set_grows(
    spark, monkeypatch, rows_per_core
):
    monkeypatch.setattr(fitting, "MAX_ROWS_PER_TASK", 1050)
    ids_df = spark.range(rows_per_core * spark.sparkContext.defaultParallelism)
    train_df = repartition_deterministically(
        ids_df.selectExpr(*(f"id AS {name}" for name in ("failure_cycle", *FEATURES))),
        min_rows_per_task=1,
    )
    partition_sizes = (
        train_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    # Hash partitioning is only approximately even, so allow some tolerance.
    assert (
        max(n_rows for _, n_rows in partition_sizes) < 1.15 * fitting.MAX_ROWS_PER_TASK
    )


def test_empty_training_set_raises(spark):
    with pytest.raises(ValueError, match="no complete training rows"):
        repartition_deterministically(spark.range(0))


def test_tracking_records_learning_curves_and_one_row_per_failed_trial(
    spark, fleet_dir
):
    trials = [replace(params, n_trees=3) for params in training.TRACKED_TRIALS]
    rows = sorted(training.track_tuning_trials(spark, fleet_dir, trials).collect())
    assert [(row.trial, row.n_trees) for row in rows] == [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 0),
        (3, 1),
        (3, 2),
        (3, 3),
    ]
    assert tuple(rows[3]) == (2, 0, "Failed", -1.0, 5, None, None, False)
    assert rows[2].train_rmse < rows[0].train_rmse
    assert [row for row in rows if row.is_best] == [
        min(rows[2], rows[6], key=lambda row: row.validation_rmse)
    ]
