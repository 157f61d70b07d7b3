"""Tests for sampling, bootstrapping and clustering against brute-force reference implementations."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, to_row_tuples, run_sql
from wearline.operators.bootstrap import bootstrap_truncated_rmse
from wearline.operators.clustering import cluster_modes
from wearline.operators.selection import sample_records, sample_by_key
from wearline.plans import (
    browsing,
    evaluation,
    evaluation_sql,
    exploration,
    labels_sql,
    shared_sql,
)
from wearline.schema import SETTINGS
from wearline.sources.tables import read_table


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(20_000).selectExpr(
        "id AS record_id", "IF(id < 2000, 'small', 'large') AS filename"
    )
    duplicated_df = population_df.unionAll(
        population_df.where("filename = 'small'")
    ).repartition(5)
    sample = set(sample_records(population_df, 1000, seed=1).collect())

    assert len(sample) == 1000
    assert abs(sum(row.filename == "small" for row in sample) - 100) <= 5 * math.sqrt(
        100
    )
    assert set(sample_records(duplicated_df, 1000, seed=1).collect()) == sample
    assert set(sample_records(population_df, 19_000, seed=1).head(1000)) == sample
    assert set(sample_records(population_df, 1000, seed=2).collect()) != sample


def test_sampling_small_population_returns_all_labelled_rows(spark, odd_dir):
    sample_df = browsing.sample_readings(spark, odd_dir)
    population_sql = f"SELECT DISTINCT {', '.join(sample_df.columns)} FROM ({labels_sql.REMAINING_LIFE}) WHERE cycle IS NOT NULL"
    assert_same_rows(
        to_row_tuples(sample_df), to_row_tuples(run_sql(population_sql, odd_dir))
    )


def test_sample_by_key_validates_percent_range(spark):
    assert [
        sample_by_key(spark.range(50), "id", percent, seed=0).count()
        for percent in (0, 100)
    ] == [0, 50]
    with pytest.raises(ValueError, match="percent"):
        sample_by_key(spark.range(50), "id", 101, seed=0)


def weighted_rmse(residuals_pdf, lengths):
    weights = (lengths[None] >= residuals_pdf.cycle.to_numpy()[:, None]).mean(axis=1)
    return math.sqrt(np.average(residuals_pdf.residual**2, weights=weights))


def simulate_rmses(residuals_pdf, lengths):
    rng = np.random.default_rng(0)
    unit_indices = (
        residuals_pdf.groupby(["filename", "unit_number"]).ngroup().to_numpy()
    )
    cycles = residuals_pdf.cycle.to_numpy()
    squared_errors = residuals_pdf.residual.to_numpy() ** 2
    return [
        math.sqrt(
            squared_errors[
                cycles <= rng.choice(lengths, unit_indices.max() + 1)[unit_indices]
            ].mean()
        )
        for _ in range(3000)
    ]


def test_bootstrap_matches_simulation(spark):
    rng = np.random.default_rng(8)
    rows = [
        ("m", "f", unit, cycle, rng.normal(unit % 5, 40 / math.sqrt(cycle)))
        for unit in range(60)
        for cycle in range(1, 20 + unit)
    ]
    rows.append(("beyond all lengths", "f", 1, 500, 1.0))
    residuals_pdf = pd.DataFrame(
        rows, columns=["model_name", "filename", "unit_number", "cycle", "residual"]
    )
    lengths = rng.integers(3, 70, 40)
    input_dfs = (
        spark.createDataFrame(pdf)
        for pdf in (residuals_pdf, pd.DataFrame({"length": lengths}))
    )
    results = {
        name: metrics
        for name, *metrics in bootstrap_truncated_rmse(*input_dfs, seed=0).collect()
    }

    assert results["beyond all lengths"] == [None] * 4
    simulated = simulate_rmses(residuals_pdf[:-1], lengths)
    weighted, mean, ci_lower, ci_upper = results["m"]
    assert weighted == pytest.approx(
        weighted_rmse(residuals_pdf[:-1], lengths), rel=1e-9
    )
    assert mean == pytest.approx(np.mean(simulated), abs=np.std(simulated) / 3)
    assert [ci_lower, ci_upper] == pytest.approx(
        np.percentile(simulated, [2.5, 97.5]), abs=np.std(simulated)
    )
    assert ci_lower < weighted < ci_upper


def test_bootstrap_with_single_length_equals_truncated_rmse(spark):
    cycles = [-1500, 0, 1, 2, 7, 1023, 1024, 1030, 1500, 1501, 5000]
    residuals_pdf = pd.DataFrame(
        {"model_name": "m", "filename": "f", "unit_number": 3, "cycle": cycles + [7]}
    )
    residuals_pdf["residual"] = residuals_pdf.cycle / 3 + 1
    input_dfs = (
        spark.createDataFrame(pdf)
        for pdf in (residuals_pdf, pd.DataFrame({"length": [1499]}))
    )
    _, *metrics = bootstrap_truncated_rmse(*input_dfs, seed=0).first()
    assert metrics == pytest.approx(
        [weighted_rmse(residuals_pdf, np.array([1499]))] * 4
    )


def test_weighted_rmse_is_exact_on_edge_case_data(spark, odd_dir):
    residuals_pdf = (
        run_sql(evaluation_sql.NUMBERED_RESIDUALS, odd_dir)
        .to_pandas()
        .query("dataset == 'validation'")
    )
    lengths = run_sql(f"FROM {shared_sql.OBSERVED_LENGTHS}", odd_dir)[
        "length"
    ].to_numpy()
    result_df = evaluation.bootstrap_truncated_rmse(spark, odd_dir).select(
        "model_name", "weighted_rmse"
    )
    expected = [
        (name, weighted_rmse(group, lengths))
        for name, group in residuals_pdf.groupby("model_name")
    ]
    assert_same_rows(to_row_tuples(result_df), expected)


def reference_k_means(readings_pdf, max_iterations=50):
    points = (
        readings_pdf[list(SETTINGS)].dropna().sort_values(list(SETTINGS)).to_numpy()
    )

    def compute_squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)

    centroids = [points[0]]
    while (
        len(centroids) < 6
        and compute_squared_distances(centroids).min(axis=1).max() > 0
    ):
        centroids.append(
            points[compute_squared_distances(centroids).min(axis=1).argmax()]
        )
    assignments = None
    for _ in range(max_iterations):
        previous_assignments, assignments = assignments, compute_squared_distances(
            centroids
        ).argmin(axis=1)
        centroids = [
            points[assignments == k].mean(axis=0) if k in assignments else c
            for k, c in enumerate(centroids)
        ]
        if np.array_equal(previous_assignments, assignments):
            break
    modes = sorted(
        (*centroids[k].tolist(), int((assignments == k).sum()))
        for k in set(assignments)
    )
    return [(mode_id, *mode) for mode_id, mode in enumerate(modes, 1)]


@pytest.mark.parametrize("tables", ["odd_dir", "fleet_dir"])
def test_operating_modes_match_reference_k_means(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_k_means(
        read_table(spark, data_dir, "readings").toArrow().to_pandas()
    )
    assert_same_rows(
        to_row_tuples(exploration.cluster_operating_modes(spark, data_dir)), expected
    )


@pytest.mark.parametrize(("n_distinct", "max_iterations"), [(2, 50), (60, 50), (60, 2)])
def test_clustering_with_few_points_or_without_clear_modes(
    spark, n_distinct, max_iterations
):
    points_pdf = pd.DataFrame(
        np.random.default_rng(9).random((n_distinct, 3)).repeat(2, axis=0),
        columns=SETTINGS,
    )
    modes_df = cluster_modes(
        spark.createDataFrame(points_pdf), max_iterations=max_iterations
    )
    assert_same_rows(
        to_row_tuples(modes_df), reference_k_means(points_pdf, max_iterations)
    )
