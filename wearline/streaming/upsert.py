"""Upsert micro-batches into a plain Parquet table with one row per key.

The table is partitioned into *cohorts* of keys first inserted at about the same time. Most updates target engines and
hours that are still active, and therefore recent cohorts, whereas hash bucketing would spread every batch over the
whole table. New keys go into the latest cohort until it is full, so small batches do not accumulate small files. A
large cohort is split into *shards*, and only the shards with an updated key are rewritten.

A manifest lists the key *groups* in each cohort, such as files or hours. It is used for partition pruning: a batch
reads only the cohorts that contain one of its groups.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.functions.sql import names, quoted
from wearline.operators.joins import join_lookup
from wearline.operators.relational import aggregate
from wearline.schema import BIGINT, build_uniform_schema, build_schema
from wearline.session import cached
from wearline.sources import filesystem
from wearline.sources.partitioned import (
    filter_by_partitions,
    create_partitioned_writer,
    get_partition_paths,
    read_or_empty,
    read_partitions,
    replacing,
    rewrite_partitions,
)

FULL_COHORT_BYTES = 8 * 2**20
# Above this row count, shard count and shard size both grow with its square root, so neither becomes too large.
UNSHARDED_ROWS = 10_000

_PARTITION_COLUMNS = ("cohort", "shard")
_MANIFEST_FOLDER = "_manifest/groups"
_MANIFEST_SCHEMA = build_schema(group_hash=BIGINT, cohort=BIGINT)


def newest(column: str) -> str:
    """Return a merge expression that takes ``column`` from the incoming row, if there is one."""
    return f"max_by({quoted(column)}, is_new) AS {quoted(column)}"


def _with_partition_fields(schema: StructType) -> StructType:
    return build_schema(schema, build_uniform_schema(BIGINT, _PARTITION_COLUMNS))


def _hash_group_keys(groups: DataFrame) -> DataFrame:
    return groups.selectExpr(
        f"xxhash64({names(groups.columns)}) AS group_hash"
    ).distinct()


def _write_manifest(groups: DataFrame, path: str, cohort: int) -> None:
    entries = _hash_group_keys(groups).selectExpr("*", f"{cohort}L AS cohort")
    replacing(create_partitioned_writer(entries, ["cohort"])).parquet(
        f"{path}/{_MANIFEST_FOLDER}"
    )


def _find_cohorts_for_groups(groups: DataFrame, path: str) -> list[str]:
    manifest = read_or_empty(
        groups.sparkSession, f"{path}/{_MANIFEST_FOLDER}", _MANIFEST_SCHEMA
    )
    return get_partition_paths(
        join_lookup(manifest, _hash_group_keys(groups), ["group_hash"], "left_semi"),
        ["cohort"],
    )


def _get_writable_cohort(spark: SparkSession, path: str) -> int:
    latest = max(
        (
            int(name.removeprefix("cohort="))
            for name in filesystem.list_names(spark, path)
        ),
        default=-1,
    )
    return latest + (
        latest < 0
        or filesystem.get_dir_size(spark, f"{path}/cohort={latest}")
        >= FULL_COHORT_BYTES
    )


def read_upserted(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current rows of a table maintained by ``upsert``."""
    return read_or_empty(spark, path, _with_partition_fields(schema)).drop(
        *_PARTITION_COLUMNS
    )


def read_groups(groups: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Read the cohorts that contain any of ``groups``, including their rows from other groups.

    The columns of ``groups`` must match the table's ``group`` columns.
    """
    return read_partitions(
        groups.sparkSession,
        path,
        _with_partition_fields(schema),
        _find_cohorts_for_groups(groups, path),
    ).drop(*_PARTITION_COLUMNS)


def upsert(
    changes: DataFrame,
    path: str,
    keys: Sequence[str],
    batch_id: int | str,
    merge_exprs: Sequence[str] | None = None,
    *,
    group: Sequence[str],
) -> None:
    """Upsert a batch's ``changes`` (one row per key). Batch 0 creates the table, and replays are idempotent.

    ``merge_exprs`` holds an aliased aggregate for every non-key column, combining a key's existing and incoming rows.
    By default the incoming row replaces the existing one. ``group`` is the subset of ``keys`` tracked in the manifest.
    """
    spark = changes.sparkSession
    merge_exprs = merge_exprs or [
        newest(column) for column in changes.columns if column not in keys
    ]

    def assign_partitions(cohort: int) -> DataFrame:
        n_shards = max(1, math.ceil(math.sqrt(changes.count() / UNSHARDED_ROWS)))
        return changes.selectExpr(
            "*",
            f"{cohort}L AS cohort",
            f"pmod(xxhash64({names(keys)}), {n_shards}) AS shard",
        )

    def build_merged_shards() -> DataFrame:
        cohort = _get_writable_cohort(spark, path)
        schema = _with_partition_fields(changes.schema)
        existing = read_partitions(spark, path, schema, [f"cohort={cohort}"])
        _write_manifest(
            existing.select(*group).union(changes.select(*group)), path, cohort
        )
        if full_cohorts := set(
            _find_cohorts_for_groups(changes.select(*group), path)
        ) - {f"cohort={cohort}"}:
            full_cohort_rows = read_partitions(spark, path, schema, full_cohorts)
            affected_shards = get_partition_paths(
                join_lookup(full_cohort_rows, changes.select(*keys), keys, "left_semi"),
                _PARTITION_COLUMNS,
            )
            existing = existing.unionByName(
                filter_by_partitions(
                    full_cohort_rows, _PARTITION_COLUMNS, affected_shards
                )
            )
        incoming = assign_partitions(cohort).selectExpr("*", "true AS is_new")
        combined = existing.selectExpr("*", "false AS is_new").unionByName(incoming)
        merged = aggregate(
            combined,
            keys,
            *merge_exprs,
            *(f"min_by({column}, is_new) AS {column}" for column in _PARTITION_COLUMNS),
        )
        return merged.select(*changes.columns, *_PARTITION_COLUMNS)

    with cached(changes):
        if batch_id == 0:
            _write_manifest(changes.select(*group), path, 0)
            replacing(
                create_partitioned_writer(assign_partitions(0), _PARTITION_COLUMNS)
            ).parquet(path)
        else:
            rewrite_partitions(
                spark,
                path,
                _PARTITION_COLUMNS,
                f"batch-{batch_id}",
                build_merged_shards,
            )
