"""Tests for fitting large training sets on packed blocks, which must produce the same trees as MLlib."""

import gzip
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from wearline.models import blocks, ensembles, trees
from wearline.models.fitting import repartition_deterministically
from wearline.operators.features import get_complete_records
from wearline.plans import training
from wearline.schema import FEATURES, MEASURES
from wearline.sources.published import publish_splits


@pytest.fixture
def pack_from_now_on(monkeypatch):
    """Return a function that forces later fits to use packed blocks and fails the test on any fallback to MLlib."""

    def force_packing():
        monkeypatch.setattr(blocks, "MIN_ROWS_TO_PACK", 1)
        for estimator_cls in (GBTRegressor, RandomForestRegressor):
            monkeypatch.setattr(
                estimator_cls,
                "fit",
                lambda *_: pytest.fail("A large fit was left to MLlib"),
            )

    return force_packing


@pytest.fixture(scope="module")
def sides(spark):
    """Synthetic train and validation sets with one constant sensor and a noisy label derived from three features."""

    def generate_examples(n_rows, seed):
        noise_exprs = [
            f"rand({seed + 10 * index}) AS {name}"
            for index, name in enumerate(MEASURES[:-1], 1)
        ]
        readings_df = spark.range(n_rows, numPartitions=2).selectExpr(
            "id % 97 AS cycle", *noise_exprs, f"1D AS {MEASURES[-1]}"
        )
        return readings_df.selectExpr(
            "*", f"200 - cycle + 80 * op_1 * op_2 + 15 * randn({seed}) AS failure_cycle"
        )

    return repartition_deterministically(
        generate_examples(6000, 0), min_rows_per_task=2000
    ), repartition_deterministically(generate_examples(2000, 1000))


def test_packed_task_count_is_low_for_small_inputs_and_multiple_of_cores_for_large():
    assert [
        blocks.packed_task_count(n_rows, 12) for n_rows in (0, 10**6, 2 * 10**7, 10**8)
    ] == [1, 2, 12, 24]


def test_adaptive_search_completes_deep_tree_trials_on_packed_blocks(
    spark, fleet_dir, pack_from_now_on
):
    pack_from_now_on()
    search = replace(training.ADAPTIVE_SEARCH, n_trials=5, max_trees=2)
    trials = training.tune_boosted_adaptive(spark, fleet_dir, search).collect()
    assert [row.status for row in trials] == ["Completed"] * 5
    assert max(row.max_depth for row in trials) > trees.MAX_HISTOGRAM_DEPTH


def test_sample_weights_are_equivalent_to_duplicated_rows(spark):
    rng = np.random.default_rng(1)
    constraints = trees.Limits(max_depth=4, min_leaf_rows=20)
    weighted_sample = trees.Sample(
        rng.integers(32, size=(3, 500), dtype=np.uint8),
        rng.random(500),
        rng.poisson(1, 500),
    )
    duplicated_sample = weighted_sample._replace(weights=np.ones(500)).take(
        np.repeat(np.arange(500), weighted_sample.weights)
    )
    blocks.ship_library(spark)
    rdds = (
        spark.sparkContext.parallelize([sample], 2)
        for sample in (weighted_sample, duplicated_sample)
    )
    weighted_tree, unweighted_tree = (
        trees.grow_tree(rdd, trees.Grid(3, 32), constraints) for rdd in rdds
    )
    assert (
        weighted_tree[["input", "cut", "left"]].tolist()
        == unweighted_tree[["input", "cut", "left"]].tolist()
    )
    assert trees.compute_node_means(weighted_tree) == pytest.approx(
        trees.compute_node_means(unweighted_tree)
    )


def test_histograms_are_aggregated_only_for_smaller_child(spark, monkeypatch):
    rng = np.random.default_rng(2)
    shape = trees.Grid(5, 33)
    constraints = trees.Limits(max_depth=5, min_leaf_rows=40)
    bins = rng.integers(33, size=(5, 4000), dtype=np.uint8)
    sample = trees.Sample(
        bins,
        rng.normal(bins[0] / 9 + (bins[4] > 29)),
        (rng.random(4000) < 0.7).view(np.uint8),
    )
    blocks.ship_library(spark)
    aggregated_row_counts = []
    original_parts = trees._LevelSplitFinder._parts

    def spy_on_parts(finder, tree, nodes):
        aggregated_row_counts.append(tree["sums"].real[nodes].sum())
        return original_parts(finder, tree, nodes)

    monkeypatch.setattr(trees._LevelSplitFinder, "_parts", spy_on_parts)
    tree = trees.grow_tree(
        spark.sparkContext.parallelize([sample], 2), shape, constraints
    )
    assert (
        len(aggregated_row_counts) == 5
        and max(aggregated_row_counts[1:]) <= sample.weights.sum() / 2
    )
    monkeypatch.setattr(trees, "_MAX_COLLECTED_HISTOGRAMS", 0)
    in_bag_rdd = spark.sparkContext.parallelize(
        [sample.take(np.flatnonzero(sample.weights))], 2
    )
    expected = trees.grow_tree(in_bag_rdd, shape, constraints)
    assert (
        tree[["input", "cut", "left"]].tolist()
        == expected[["input", "cut", "left"]].tolist()
    )
    assert trees.compute_node_means(tree) == pytest.approx(
        trees.compute_node_means(expected), abs=1e-12
    )
    assert (
        trees.LeafLocator(tree)(bins).tolist()
        == trees.LeafLocator(tree)._walk(bins).tolist()
    )


def test_split_thresholds_match_mllib_while_vectorizing_only_a_sample(
    spark, monkeypatch
):
    df = spark.range(50_001, numPartitions=3).selectExpr(
        "IF(id % 5 = 0, 0, randn(1)) AS x", "x AS label"
    )
    estimator = GBTRegressor(maxIter=1, maxDepth=10, seed=7)
    original_transform = VectorAssembler.transform
    assembled_df = VectorAssembler(inputCols=["x"], outputCol="features").transform(df)
    lines = estimator.fit(assembled_df).toDebugString.splitlines()
    expected = sorted(
        float(line.partition("<=")[2].rstrip(")")) for line in lines if "<=" in line
    )

    def transform_with_size_check(assembler, sample_df):
        assert sample_df.count() < 11_000
        return original_transform(assembler, sample_df)

    monkeypatch.setattr(VectorAssembler, "transform", transform_with_size_check)
    assert ensembles.find_split_thresholds(estimator, df, ["x"])[0].tolist() == expected
    for value in ("NULL", "'NaN'", "'-Infinity'"):
        with pytest.raises(ValueError, match="1 rows have a null, NaN or infinite"):
            ensembles.find_split_thresholds(
                estimator, df.union(spark.sql(f"SELECT double({value}), 1D")), ["x"]
            )


def test_get_complete_records_deduplicates_without_repartitioning(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    ids_df = spark.range(1000, numPartitions=4).selectExpr(
        "nullif(IF(id < 500, id, id % 5), 3) AS record_id"
    )
    readings_df = ids_df.selectExpr(
        "*", "'f' AS filename", *(f"1 AS {name}" for name in ("unit_number", *FEATURES))
    )
    records_df = get_complete_records(readings_df)
    assert (
        "REPARTITION" not in records_df._jdf.queryExecution().executedPlan().toString()
    )
    assert sorted(records_df.collect(), key=str) == sorted(
        readings_df.distinct().collect(), key=str
    )


def test_repartitioning_gives_same_layout_without_caching(sides, monkeypatch):
    df = sides[0].repartition(5)
    layout_exprs = ("op_1", "monotonically_increasing_id()")
    expected = (
        repartition_deterministically(df, 1000).selectExpr(*layout_exprs).collect()
    )
    monkeypatch.setattr(
        type(df), "persist", lambda *_: pytest.fail("The rows were cached")
    )
    assert (
        repartition_deterministically(df, 1000, cache=False)
        .selectExpr(*layout_exprs)
        .collect()
        == expected
    )


def test_packing_reads_all_bins_and_flags_from_single_column(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "13"})
    df = spark.range(200, numPartitions=2).selectExpr(
        "id", "IF(id = 7, double('NaN'), id % 10) AS x", "1 AS flat"
    )
    thresholds = [np.array([2, 4.5, 9]), np.array([])]
    flags = [f"rand({seed}) < 0.7" for seed in range(120)]
    expected = np.array(df.selectExpr("x", *flags).collect()).T
    original_map_in_arrow = type(df).mapInArrow

    def map_with_column_check(input_df, *args):
        assert len(input_df.columns) == 1
        return original_map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", map_with_column_check)
    with blocks.packed(df, ["x", "flat"], thresholds, "id", flags) as blocks_rdd:
        packed_blocks = blocks_rdd.collect()
    bins, targets = (
        np.hstack([block[field] for block in packed_blocks]).tolist()
        for field in range(2)
    )
    assert bins == [np.searchsorted(thresholds[0], expected[0]).tolist(), [0] * 200]
    assert targets == list(range(200))
    assert (
        np.hstack(
            [[block.flagged(flag) for flag in range(120)] for block in packed_blocks]
        )
        == expected[1:]
    ).all()
