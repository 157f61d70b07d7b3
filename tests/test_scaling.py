"""Tests for query plan properties that determine scalability on a cluster."""

from unittest.mock import Mock

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.test_queries_match_sql import REFERENCE_SQL
from wearline.operators.deliveries import distinct_records, first_deliveries
from wearline.operators.labeling import label_remaining_life
from wearline.operators.ordering import head
from wearline.plans import (
    browsing,
    evaluation,
    exploration,
    features,
    labels,
    monitoring,
)
from wearline.session import (
    SOURCE_BYTES_PER_TASK,
    checkpoint,
    get_shared_dir,
    estimate_num_partitions,
    generate_work_path,
)
from wearline.sources.partitioned import rewrite_partitions
from wearline.sources.tables import read_table


@pytest.fixture
def hot_readings(spark):
    """120,000 skewed readings across 8,000 units, with one unit accounting for a third of the rows."""
    return spark.range(120_000, numPartitions=16).selectExpr(
        "'f' AS filename",
        "IF(id % 3 = 0, -1, id DIV 15) AS unit_number",
        "id AS cycle",
        "rand(1) AS op_1",
    )


def test_labelling_splits_skewed_unit_across_tasks(configure, hot_readings):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1k",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    labelled_df = label_remaining_life(hot_readings).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    pdf = labelled_df.toArrow().to_pandas()
    assert "skew=true" in get_physical_plan(labelled_df)
    assert "Broadcast" not in get_physical_plan(labelled_df)
    assert pdf.task.value_counts().max() < len(pdf) / 10
    assert pdf.failure_cycle.equals(
        pdf.groupby("unit_number").cycle.transform("max") - pdf.cycle
    )


def test_small_lifetimes_table_is_broadcast_without_shuffling_readings(
    configure, hot_readings
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "400k"})
    plan = get_physical_plan(label_remaining_life(hot_readings))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("dedupe", [distinct_records, first_deliveries])
def test_deduplication_uses_partial_aggregation_before_shuffle(
    spark, fleet_dir, dedupe
):
    _, pre_shuffle_plan = get_physical_plan(
        dedupe(read_table(spark, fleet_dir, "readings"))
    ).split("Exchange")
    assert "partial_" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("limit", "join"), [("1k", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_large_table_deduplication_aggregates_only_duplicate_records(
    spark, configure, limit, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    ids_df = spark.range(1000, numPartitions=4).selectExpr(
        "nullif(IF(id < 500, id, id % 5), 3) AS record_id"
    )
    readings_df = ids_df.selectExpr(
        "'f' AS filename", "record_id", "record_id / 2 AS op_1"
    )
    deduplicated_df = distinct_records(readings_df)
    assert deduplicated_df.columns == readings_df.columns
    assert_same_rows(deduplicated_df.collect(), readings_df.distinct().collect())
    _, aggregate_input_plan = get_physical_plan(deduplicated_df).split("partial_first")
    assert any(
        join in line and "LeftSemi" in line
        for line in aggregate_input_plan.splitlines()
    )


def test_large_partition_rewrite_is_split_into_bounded_files(
    spark, tmp_path, monkeypatch
):
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr("wearline.session.SOURCE_BYTES_PER_TASK", 8000)
    df = spark.range(1000 * n_tasks, numPartitions=1).selectExpr(
        "xxhash64(id) AS value", "int(id % 9 = 0) AS hour"
    )
    rewrite_partitions(spark, str(tmp_path), ["hour"], "first", lambda: df)
    stored_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(stored_df.collect(), df.collect())
    assert (
        max(
            n_rows
            for _, n_rows in stored_df.groupBy("_metadata.file_path").count().collect()
        )
        < 2000
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, fleet_dir):
    summary_plan = get_physical_plan(labels.split_summary(spark, fleet_dir))
    assert (
        "ReadSchema: struct<filename:string,unit_number:bigint,cycle:bigint>"
        in summary_plan
    )
    assert "Join" not in summary_plan
    assert "EqualTo(filename,x)," in get_physical_plan(
        browsing.select_trajectory(spark, fleet_dir, "x", 2)
    )


def test_head_merges_top_rows_from_all_partitions_in_two_stages(hot_readings):
    top_df = head(
        hot_readings.selectExpr("(cycle * 7919) % 120000 AS place"), ["place"], 2000
    )
    assert [tuple(row) for row in top_df.collect()] == [
        (index + 1, index) for index in range(2000)
    ]
    final_stage, scan_stage = get_physical_plan(top_df).split(
        "Exchange hashpartitioning(_group"
    )
    assert (
        "TakeOrderedAndProject" in final_stage
        and "< 2000" in final_stage
        and "< 2000" in scan_stage
    )
    assert "Coalesce " not in get_physical_plan(top_df)


def test_partition_count_scales_with_input_size(spark):
    assert (
        estimate_num_partitions(spark.range(2**40))
        == 2**40 * 8 // SOURCE_BYTES_PER_TASK
    )
    joined_df = spark.range(1000).join(spark.range(1000), "id").repartition(50)
    assert estimate_num_partitions(checkpoint(joined_df)) == 50


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        browsing.file_codes,
        exploration.describe_readings,
        exploration.pivot_sensor_trajectories,
        features.build_model_features,
        evaluation.residuals_by_decile,
        evaluation.residual_series,
        monitoring.detect_file_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_large_input_plans_match_sql_without_python_udfs_or_cross_joins(
    spark, odd_dir, query
):
    result_df = query(spark, odd_dir)
    assert_matches_sql(result_df, REFERENCE_SQL[query], odd_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize(
    "query", [evaluation.residual_series, evaluation.bootstrap_truncated_rmse]
)
def test_results_are_deterministic_when_lost_shuffle_output_is_recomputed(
    spark, odd_dir, query
):
    result_df = query(spark, odd_dir)
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.collect(), expected)


def test_work_path_uses_configured_checkpoint_dir():
    mock_spark = Mock(conf={"spark.checkpoint.dir": "hdfs://cluster/scratch/"})
    assert generate_work_path(mock_spark, "models").startswith(
        "hdfs://cluster/scratch/models_"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
