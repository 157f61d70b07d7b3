"""Incrementally update the curated table as readings arrive.

An index of each unit's hour partitions identifies the partitions to rewrite, so no others are listed or read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.sql import quoted
from wearline.operators.joins import join_lookup
from wearline.operators.labeling import (
    label_remaining_life,
    build_labelled_schema,
    get_last_cycles,
)
from wearline.operators.parsing import parse_raw_readings
from wearline.operators.relational import aggregate, union_tagged
from wearline.schema import (
    BIGINT,
    HOUR_COLUMNS,
    HOUR_FIELDS,
    LABEL,
    UNIT_KEY,
    UNIT_FIELDS,
    build_schema,
)
from wearline.session import cached, checkpoint
from wearline.sources import filesystem
from wearline.sources.partitioned import (
    apply_change_once,
    split_scan_by_partition,
    get_partition_paths,
    read_or_empty,
    read_partitions,
    replacing,
)
from wearline.sources.zones import UNIT_INDEX_PATH
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_groups, upsert

UNIT_HOURS_SCHEMA = build_schema(UNIT_FIELDS, HOUR_FIELDS, cycle=BIGINT)
CHANGE_FOLDER = "_change"
INSERTED, RELABELLED = "inserted", "relabelled"

ChangeCallback = Callable[[DataFrame, str], None]
"""Callback that receives all rows of the overwritten hour partitions and the change ID.

The ``CHANGE_FOLDER`` column holds each row's change type, if any. A change may be redelivered after a restart.
"""


def _aggregate_unit_hours(readings: DataFrame) -> DataFrame:
    """Return the maximum ``cycle`` per unit and arrival hour."""
    return aggregate(readings, [*UNIT_KEY, *HOUR_COLUMNS], "max(cycle) AS cycle")


def _add_to_index(readings: DataFrame, path: str, change_id: int | str) -> None:
    index_path = f"{path}/{UNIT_INDEX_PATH}"
    upsert(
        _aggregate_unit_hours(readings),
        index_path,
        [*UNIT_KEY, *HOUR_COLUMNS],
        change_id,
        ["max(cycle) AS cycle"],
        group=["filename"],
    )
    filesystem.write_text(readings.sparkSession, f"{index_path}/_COMPLETE")


def _build_changed_partitions(incoming: DataFrame, path: str) -> DataFrame:
    """Return all rows of the hour partitions affected by the ``incoming`` readings, with updated labels.

    A partition is affected if it receives new rows or holds labelled rows of a unit whose maximum cycle increased.
    """
    index = read_groups(
        incoming.select("filename"), f"{path}/{UNIT_INDEX_PATH}", UNIT_HOURS_SCHEMA
    )
    existing_unit_hours = join_lookup(
        index, incoming.select(*UNIT_KEY).distinct(), UNIT_KEY, "left_semi"
    )
    unit_window = "PARTITION BY filename, unit_number"
    unit_hours = checkpoint(
        union_tagged(
            {"stored": existing_unit_hours, "new": _aggregate_unit_hours(incoming)},
            "origin",
        ).selectExpr(
            "*",
            f"max(cycle) OVER ({unit_window}) AS life",
            f"max(IF(origin = 'new', NULL, cycle)) OVER ({unit_window}) AS stored_life",
        )
    )
    partitions = get_partition_paths(
        unit_hours.filter(
            "origin = 'new' OR (cycle IS NOT NULL AND life > stored_life)"
        ),
        HOUR_COLUMNS,
    )
    existing = read_partitions(
        incoming.sparkSession,
        path,
        build_labelled_schema(incoming),
        partitions,
        with_others=True,
    )
    combined = existing.unionByName(
        incoming.selectExpr("*", f"'{INSERTED}' AS {CHANGE_FOLDER}"),
        allowMissingColumns=True,
    )
    label_expr = f"coalesce(life - cycle, {LABEL}) AS {LABEL}"
    return join_lookup(
        combined, get_last_cycles(unit_hours), UNIT_KEY, "left"
    ).selectExpr(
        *(
            label_expr if column == LABEL else quoted(column)
            for column in existing.columns
        ),
        f"coalesce({CHANGE_FOLDER}, IF(life - cycle != {LABEL}, '{RELABELLED}', NULL)) AS {CHANGE_FOLDER}",
    )


def _notify_partition_changes(
    df: DataFrame, path: str, change_id: int | str, follower: ChangeCallback | None
) -> None:
    _add_to_index(df.filter(f"{CHANGE_FOLDER} = '{INSERTED}'"), path, change_id)
    if follower:
        follower(df, str(change_id))


def _overwrite_partitions(
    staged: DataFrame, path: str, change_id: str, follower: ChangeCallback | None
) -> None:
    replacing(
        split_scan_by_partition(
            staged.drop(CHANGE_FOLDER), HOUR_COLUMNS
        ).write.partitionBy(*HOUR_COLUMNS)
    ).parquet(path)
    _notify_partition_changes(staged, path, change_id, follower)


def merge_readings(
    spark: SparkSession,
    path: str,
    change_id: str,
    get_readings: Callable[[], DataFrame],
    follower: ChangeCallback | None = None,
) -> None:
    """Merge new readings into a labelled table and relabel the existing rows of units whose maximum cycle increased.

    ``get_readings`` is called after any interrupted change has been completed. A bulk-loaded table is scanned once
    in full to build its index.
    """
    if not filesystem.exists(spark, f"{path}/{UNIT_INDEX_PATH}/_COMPLETE"):
        _add_to_index(read_or_empty(spark, path, UNIT_HOURS_SCHEMA), path, 0)
    apply_change_once(
        spark,
        path,
        change_id,
        stage=lambda staging_path: _build_changed_partitions(get_readings(), path)
        .hint("rebalance", *HOUR_COLUMNS)
        .write.parquet(staging_path),
        apply=lambda staging_path, staged_change_id: _overwrite_partitions(
            spark.read.parquet(staging_path), path, staged_change_id, follower
        ),
    )


def curate_stream(
    raw_lines: DataFrame,
    path: str,
    every: str | None = None,
    follower: ChangeCallback | None = None,
) -> StreamingQuery:
    """Parse each raw file once and merge its readings into the curated table."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if batch_id == 0:
                labelled = label_remaining_life(batch).selectExpr(
                    "*", f"'{INSERTED}' AS {CHANGE_FOLDER}"
                )
                rebalanced = labelled.hint("rebalance", *HOUR_COLUMNS)
                replacing(
                    rebalanced.drop(CHANGE_FOLDER).write.partitionBy(*HOUR_COLUMNS)
                ).parquet(path)
                _notify_partition_changes(rebalanced, path, batch_id, follower)
            else:
                merge_readings(
                    batch.sparkSession, path, str(batch_id), lambda: batch, follower
                )

    return for_each_batch(parse_raw_readings(raw_lines), merge_batch, path, every)
