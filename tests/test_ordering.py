"""Tests for row numbers, running totals and quantiles, with groups that span several partitions."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import assert_same_rows, to_row_tuples
from wearline.operators.ordering import (
    get_head_and_tail,
    number_rows,
    add_running_totals,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def values():
    """Skewed data with a hot key, a null key, a constant group, a single-row group and many small groups."""
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.normal(3000, 0.05, 900).round(3),
        None: rng.integers(0, 400, 300),
        "flat": [0.1] * 7,
    }
    groups |= {"one": [5.0], "gaps": [1.0, None, 4.0]} | {
        f"g{n}": rng.random(n % 5 + 2) for n in range(30)
    }
    return pd.DataFrame(
        [(name, x) for name, xs in groups.items() for x in xs], columns=["g", "x"]
    )


def test_rows_are_numbered_consecutively_within_each_group(spark, values):
    numbered_pdf = number_rows(
        spark.createDataFrame(values), ["x"], by=["g"], total="size"
    ).toPandas()
    assert len(numbered_pdf) == len(values)
    for _, group in numbered_pdf.sort_values("position").groupby("g", dropna=False):
        assert group.position.tolist() == list(range(1, len(group) + 1))
        assert group.x.fillna(np.inf).is_monotonic_increasing
        assert (group["size"] == len(group)).all()


def test_identical_sort_keys_are_spread_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    numbered_df = number_rows(
        spark.range(4000, numPartitions=8).selectExpr("1 AS x"), ["x"]
    )
    assert sorted(position for position, _ in numbered_df.collect()) == list(
        range(1, 4001)
    )
    partition_sizes = (
        numbered_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .toPandas()
    )
    assert partition_sizes["count"].max() <= 1500


def test_running_totals_match_pandas(spark, values):
    counts_pdf = (
        values.dropna(subset="x")
        .groupby(["g", "x"], dropna=False)
        .size()
        .reset_index(name="n")
    )
    counts_pdf = counts_pdf.replace({np.nan: None})
    grouped_counts = counts_pdf.groupby("g", dropna=False).n
    expected = counts_pdf.assign(
        through=grouped_counts.cumsum(), total=grouped_counts.transform("sum")
    )
    totals_df = add_running_totals(spark.createDataFrame(counts_pdf), ["n"], "x", ["g"])
    assert_same_rows(to_row_tuples(totals_df), expected.itertuples(index=False))


@pytest.mark.parametrize(
    ("n_rows", "positions"),
    [(0, []), (1, [1]), (2, [1, 2]), (3, [1, 2, 3]), (9, [1, 2, 9])],
)
def test_head_and_tail_contain_no_duplicates(spark, n_rows, positions):
    assert_same_rows(
        to_row_tuples(get_head_and_tail(spark.range(1, n_rows + 1), ["id"])),
        [(n, n) for n in positions],
    )
