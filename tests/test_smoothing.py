"""Tests for exponentially weighted means and per-unit functions, using pandas as the reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, to_row_tuples
from wearline.operators.per_unit import apply_per_unit


def make_trajectory(unit_number, cycles, values):
    return pd.DataFrame(
        {
            "filename": "f",
            "unit_number": unit_number,
            "cycle": cycles,
            "x": np.array(values, float),
        }
    )


def make_shuffled_df(spark, pdf):
    return spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1, random_state=1), preserve_index=False)
    )


@pytest.fixture(scope="module")
def trajectories():
    """Long, sparse, mostly null, negative-cycle and single-row trajectories, sorted by unit and cycle."""
    rng = np.random.default_rng(5)
    values_with_nulls = np.where(
        rng.random(20_000) < 0.2, np.nan, rng.normal(100, 30, 20_000)
    )
    mostly_null_values = np.r_[[np.nan] * 1500, 7.0, 9.0, [np.nan] * 2500, 4.0, np.nan]
    return pd.concat(
        [
            make_trajectory(1, np.arange(1, 20_001), values_with_nulls),
            make_trajectory(2, np.arange(60) * 40_000, rng.random(60)),
            make_trajectory(3, np.arange(len(mostly_null_values)), mostly_null_values),
            make_trajectory(4, np.arange(-1100, 1100), rng.random(2200) * 1e290),
            make_trajectory(5, [1], [3.5]),
        ],
        ignore_index=True,
    )


def test_apply_per_unit_passes_each_complete_unit_once_in_cycle_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    sizes = [1, 6, 7, 30, 2, 2, 15]
    readings_pdf = pd.concat(
        [
            make_trajectory(unit, np.arange(size), np.zeros(size))
            for unit, size in enumerate(sizes)
        ]
    )

    def summarize_unit(unit_pdf):
        return pd.DataFrame(
            {"unit": [unit_pdf.unit_number[0]], "cycles": [unit_pdf.cycle.tolist()]}
        )

    summary_df = apply_per_unit(
        make_shuffled_df(spark, readings_pdf),
        summarize_unit,
        "unit long, cycles array<long>",
    )
    assert_same_rows(
        to_row_tuples(summary_df),
        [(unit, list(range(size))) for unit, size in enumerate(sizes)],
    )


def test_apply_per_unit_handles_very_large_unit(spark):
    readings_df = spark.range(260_003).selectExpr(
        "'f' AS filename", "IF(id < 3, 1, 2) AS unit_number", "-id AS cycle"
    )

    def summarize_unit(unit_pdf):
        return pd.DataFrame(
            {"n": [len(unit_pdf)], "in_order": [unit_pdf.cycle.is_monotonic_increasing]}
        )

    assert_same_rows(
        to_row_tuples(
            apply_per_unit(readings_df, summarize_unit, "n long, in_order boolean")
        ),
        [(3, True), (260_000, True)],
    )
