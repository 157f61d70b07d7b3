"""Build the curated table from raw lines and incrementally merge new records into it."""

from pyspark.sql import DataFrame

from wearline.functions.sql import all_not_null
from wearline.operators.deliveries import distinct_records
from wearline.operators.labeling import label_remaining_life, get_last_cycles
from wearline.operators.parsing import parse_keys, parse_raw_readings, validate_records
from wearline.operators.relational import aggregate
from wearline.schema import (
    BIGINT,
    HOUR_COLUMNS,
    LABEL,
    RAW_LINE_SCHEMA,
    READING_KEY,
    UNIT_KEY,
    build_schema,
)
from wearline.session import checkpoint, estimate_num_partitions
from wearline.sources.partitioned import (
    get_partition_paths,
    read_or_empty,
    read_partitions,
)
from wearline.sources.zones import write_curated
from wearline.streaming.curation import merge_readings


def curate(raw_df: DataFrame, path: str) -> None:
    """Parse raw lines, label each reading with its remaining useful life, and write the curated table."""
    write_curated(
        label_remaining_life(
            parse_raw_readings(raw_df),
            get_last_cycles(parse_keys(raw_df, RAW_LINE_SCHEMA)),
        ),
        path,
    )


def write_records_by_status(records_df: DataFrame, path: str) -> DataFrame:
    """Validate records, write them to a new directory partitioned by ``status``, and read them back.

    Records that are not ``ok`` are quarantined in separate partitions and keep their raw ``line`` for inspection.
    """
    validated_df = validate_records(records_df).selectExpr(
        "* EXCEPT (line)", "IF(status = 'ok', NULL, line) AS line"
    )
    validated_df.write.partitionBy("status").parquet(path)
    return read_or_empty(records_df.sparkSession, path, validated_df.schema).select(
        *validated_df.columns
    )


def upsert_records(incoming_df: DataFrame, path: str, change_id: str) -> None:
    """Insert new records into a labelled table, deduplicating by ``record_id``, and update any stale labels.

    Unaffected hourly partitions are neither read nor written. ``change_id`` identifies the batch, which is skipped if
    it was the most recently merged. The merge is idempotent, so replaying the same records later is also safe.
    """
    spark = incoming_df.sparkSession
    keyed_df = incoming_df.filter(all_not_null(*READING_KEY))

    def get_new_records() -> DataFrame:
        # Duplicates share the same hour, so only the partitions of the incoming records need to be checked.
        existing_ids_df = read_partitions(
            spark,
            path,
            build_schema(record_id=BIGINT),
            get_partition_paths(keyed_df, HOUR_COLUMNS),
        )
        return checkpoint(
            distinct_records(keyed_df).join(existing_ids_df, "record_id", "left_anti")
        )

    merge_readings(spark, path, change_id, get_new_records)


def diff_labels(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return ``after_df`` with each row's ``previous_failure_cycle`` and the ``action`` taken by the merge."""
    previous_label_col = f"previous_{LABEL}"
    old_labels_df = before_df.selectExpr(
        "record_id", f"{LABEL} AS {previous_label_col}"
    ).hint(
        "merge"
    )  # Table-sized; avoid a broadcast.
    current_df, old_labels_df = (
        df.repartition(estimate_num_partitions(after_df), "record_id")
        for df in (after_df, old_labels_df)
    )
    return current_df.join(old_labels_df, "record_id", "left").selectExpr(
        "*",
        f"""CASE WHEN {previous_label_col} IS NULL THEN 'inserted' WHEN {previous_label_col} != {LABEL} THEN 'updated'
            ELSE 'unchanged' END AS action""",
    )


def summarize_partitions(curated_df: DataFrame) -> DataFrame:
    """Return row, file, unit and failure counts and the label sum for each hourly partition of the curated table."""
    unit_stats_df = aggregate(
        curated_df,
        [*HOUR_COLUMNS, *UNIT_KEY],
        "count(*) AS n_rows",
        f"bool_or({LABEL} = 0) AS failed",
        f"sum({LABEL}) AS labels",
    )
    return aggregate(
        unit_stats_df,
        HOUR_COLUMNS,
        "sum(n_rows) AS n_rows",
        "count(DISTINCT filename) AS n_files",
        "count(*) AS n_units",
        "count_if(failed) AS n_failures",
        f"sum(labels) AS sum_{LABEL}",
    )
