"""Deduplicate and audit readings received with at-least-once delivery.

A record may be delivered twice under one id, and a reading may be resent under a new id with different values.
Both are deduplicated by aggregation, so any number of duplicates are combined map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.functions.sql import names, all_not_null
from wearline.operators.joins import join_skewed, materialize_lookup
from wearline.operators.relational import aggregate
from wearline.schema import MEASURES, READING_KEY, UNIT_KEY
from wearline.session import (
    get_broadcast_threshold,
    estimate_input_bytes,
    estimate_num_partitions,
)


def _deduplicate_records(readings: DataFrame) -> DataFrame:
    # Strings in the grouping key allow hash aggregation; in the aggregation buffer they would force a sort.
    string_columns = [name for name, dtype in readings.dtypes if dtype == "string"]
    return readings.dropDuplicates(["record_id", *string_columns])


def distinct_records(readings: DataFrame, spread: bool = True) -> DataFrame:
    """Return one row per ``record_id``; rows that share an id are assumed to be exact duplicates.

    An aggregation holds every distinct row of its task in memory. Unless the input is small, ids are therefore
    counted first, and only rows with duplicate ids are aggregated. With ``spread``, that large result is then split
    into small partitions, which is a wasted shuffle if the next step repartitions it again.
    """
    if estimate_input_bytes(readings) <= get_broadcast_threshold(readings.sparkSession):
        return _deduplicate_records(readings)
    # Hashing makes the join key null-safe. The aggregation resolves any hash collisions.
    hashed_df = readings.selectExpr("*", "xxhash64(record_id) AS _id_hash")
    duplicate_hashes_df, _ = materialize_lookup(
        aggregate(hashed_df, ["_id_hash"], "count(*) AS n")
        .filter("n > 1")
        .select("_id_hash")
    )
    unique_df, duplicates_df = (
        join_skewed(hashed_df, duplicate_hashes_df, ["_id_hash"], how).drop("_id_hash")
        for how in ("anti", "semi")
    )
    deduplicated_df = unique_df.unionByName(_deduplicate_records(duplicates_df))
    return (
        deduplicated_df.repartition(estimate_num_partitions(readings), "record_id")
        if spread
        else deduplicated_df
    )


def first_deliveries(
    readings: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Return ``columns`` (including nulls) of the lowest ``record_id`` per unit and cycle, with ``n_deliveries``."""
    first_deliveries_df = aggregate(
        readings.filter(all_not_null(*READING_KEY)),
        READING_KEY[
            ::-1
        ],  # This aggregation is sort-based, and comparisons short-circuit sooner on cycle than on filename.
        f"min_by(struct(record_id, {names(columns)}), record_id) AS kept",
        "count(*) AS n_deliveries",
    )
    return first_deliveries_df.select(*READING_KEY, "kept.*", "n_deliveries")


def count_by_file(readings: DataFrame) -> DataFrame:
    """Count rows, distinct records and units per file, with its share of all rows. Null filenames form one group."""
    unit_counts_df = aggregate(
        readings,
        UNIT_KEY,
        "count(*) AS n_rows",
        "count(DISTINCT record_id) AS n_records",
    )
    file_counts_df = aggregate(
        unit_counts_df,
        ["filename"],
        "sum(n_rows) AS n_rows",
        "sum(n_records) AS n_records",
        "count(unit_number) AS n_units",
    )
    return file_counts_df.withColumn(
        "row_share", col("n_rows") / aggregate(readings, [], "count(*)").scalar()
    )


def audit_trajectories(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Count each unit's missing cycles, duplicate cycles and cycles with conflicting measures."""
    versions_df = aggregate(
        readings.filter(f"{all_not_null(*UNIT_KEY)} AND cycle >= 1"),
        [*READING_KEY, *measures],
        "count(*) AS n",
    )
    cycles_df = aggregate(
        versions_df, READING_KEY, "sum(n) AS n", "count(*) AS n_versions"
    )
    return aggregate(
        cycles_df,
        UNIT_KEY,
        "sum(n) AS n_rows",
        "max(cycle) AS last_cycle",
        "max(cycle) - count(*) AS n_missing",
        "count_if(n > 1) AS n_repeated",
        "count_if(n_versions > 1) AS n_conflicting",
    ).selectExpr("*", "n_missing = 0 AND n_repeated = 0 AS is_whole")
