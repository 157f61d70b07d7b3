"""Queries that move records through the raw, curated and published zones and return the stored results."""

import math
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import literal, all_not_null
from wearline.jobs import curation, lake
from wearline.operators.deliveries import distinct_records
from wearline.operators.discovery import detect_schema_changes
from wearline.operators.labeling import label_remaining_life, get_last_cycles
from wearline.operators.relational import aggregate
from wearline.operators.selection import filter_partition
from wearline.schema import CURATED_SCHEMA, HOUR_COLUMNS, LABEL, READING_KEY, UNIT_KEY
from wearline.session import checkpoint, generate_unique_name, generate_work_path
from wearline.sources import published
from wearline.sources.catalog import create_database
from wearline.sources.partitioned import read_or_empty
from wearline.sources.tables import read_table, stream_table
from wearline.sources.zones import (
    read_curated,
    read_raw,
    stream_raw,
    write_curated,
    write_raw,
)
from wearline.streaming.curation import curate_stream
from wearline.streaming.landing import land_records

_ARRIVAL_DAY = "concat(year, month, day)"
_DAY_SECONDS = 24 * 3600


def _create_lake(spark: SparkSession, with_training_table: bool = False) -> lake.Lake:
    return lake.Lake.under(
        generate_work_path(spark, "lake"),
        generate_unique_name("lake"),
        with_training_table,
    )


def _load_curated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_remaining_life(read_table(spark, data_dir, "readings")).select(
        *CURATED_SCHEMA.names
    )


def _create_scratch_training_table(labelled_df: DataFrame) -> str:
    base_path = generate_work_path(labelled_df.sparkSession, "published")
    database = generate_unique_name("published")
    create_database(labelled_df.sparkSession, database, base_path)
    published.create_training_table(
        labelled_df, f"{database}.training", f"{base_path}/training"
    )
    return f"{database}.training"


def _compute_batch_size(total: int, min_batches: int) -> int:
    """Return a batch size that splits ``total`` items into at least ``min_batches`` batches, given enough items."""
    batch_size = math.ceil(total / min_batches)
    return max(
        1, batch_size if batch_size * (min_batches - 1) < total else batch_size - 1
    )


def land_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the record stream unchanged as text files partitioned by hour, and read them back."""
    path = generate_work_path(spark, "raw")
    land_records(stream_table(spark, data_dir, "raw_records"), path, every=None)
    return read_raw(spark, path)


def crawl_raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone, infer its positional schema, and register it in the catalog."""
    data_lake = _create_lake(spark)
    write_raw(read_table(spark, data_dir, "raw_records"), data_lake.raw_path)
    return data_lake.crawl_raw(spark)


def crawl_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a file's field count changed."""
    return detect_schema_changes(read_table(spark, data_dir, "raw_records"))


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct record and return it with its schema validation status. Invalid records are quarantined."""
    raw_df = read_table(spark, data_dir, "raw_records")
    return curation.write_records_by_status(
        raw_df, generate_work_path(spark, "validated")
    ).drop("line")


def curate_raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone, parse and label its lines, and return the curated table."""
    data_lake = _create_lake(spark)
    write_raw(read_table(spark, data_dir, "raw_records"), data_lake.raw_path)
    curation.curate(read_raw(spark, data_lake.raw_path), data_lake.curated_path)
    return read_curated(spark, data_lake.curated_path)


def curate_incremental(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Build the same table as ``curate_raw_batch``, ingesting the raw files in at least ``n_batches`` micro-batches."""
    data_lake = _create_lake(spark)
    raw_df = read_table(spark, data_dir, "raw_records")
    write_raw(
        raw_df,
        data_lake.raw_path,
        lines_per_file=_compute_batch_size(raw_df.count(), n_batches),
    )
    n_files = spark.read.format("binaryFile").load(data_lake.raw_path).count()
    curate_stream(
        stream_raw(spark, data_lake.raw_path, _compute_batch_size(n_files, n_batches)),
        data_lake.curated_path,
    )
    return read_curated(spark, data_lake.curated_path)


def crawl_curated_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the curated table after its first day, discover later partitions, and summarize each hour."""
    data_lake = _create_lake(spark)
    readings_df = read_table(spark, data_dir, "readings").filter(
        all_not_null(*UNIT_KEY)
    )
    first_day = literal(aggregate(readings_df, [], f"min({_ARRIVAL_DAY})").first()[0])
    curated_df = _load_curated_readings(spark, data_dir)
    for day_filter in (
        f"{_ARRIVAL_DAY} = {first_day}",
        f"{_ARRIVAL_DAY} > {first_day}",
    ):
        write_curated(curated_df.filter(day_filter), data_lake.curated_path)
        data_lake.crawl_curated(spark)
    return curation.summarize_partitions(spark.table(data_lake.curated_table)).drop(
        f"sum_{LABEL}"
    )


def read_curated_year(
    spark: SparkSession, data_dir: str, year: str = "2021"
) -> DataFrame:
    """Write the curated zone and read back the partitions for one year."""
    path = generate_work_path(spark, "curated")
    write_curated(_load_curated_readings(spark, data_dir), path)
    return read_curated(spark, path, year=year)


def merge_new_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest day into a labelled table of earlier days, and return each record's merge action."""
    path = generate_work_path(spark, "curated")
    readings_df = read_table(spark, data_dir, "readings").filter(
        all_not_null(*READING_KEY)
    )
    latest_day = aggregate(readings_df, [], f"max({_ARRIVAL_DAY})").first()[0]
    history_df = readings_df.filter(f"{_ARRIVAL_DAY} < {literal(latest_day)}")
    labelled_df = label_remaining_life(
        distinct_records(history_df), get_last_cycles(history_df)
    )
    write_curated(labelled_df, path)
    previous_labels_df = checkpoint(
        read_or_empty(spark, path, labelled_df.schema).select("record_id", LABEL)
    )
    curation.upsert_records(
        readings_df.filter(f"{_ARRIVAL_DAY} = {literal(latest_day)}"),
        path,
        f"day-{latest_day}",
    )
    changes_df = curation.diff_labels(
        previous_labels_df, read_or_empty(spark, path, labelled_df.schema)
    )
    return changes_df.select(
        "record_id", *READING_KEY, LABEL, f"previous_{LABEL}", "action", *HOUR_COLUMNS
    )


def run_lake_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and crawl the raw zone, build and crawl the curated zone, then reconcile the two tables by hour."""
    return lake.run_lake_workflow(
        stream_table(spark, data_dir, "raw_records"),
        _create_lake(spark),
        run_id="initial",
    )


def refresh_lake_zones(
    spark: SparkSession,
    data_dir: str,
    morning_run: timedelta = timedelta(hours=8, minutes=30),
) -> DataFrame:
    """Summarize the raw, curated and training tables and their changes after each of four incremental runs.

    The runs ingest records before the latest UTC day, that day's records before ``morning_run``, the rest, and no data.
    """
    data_lake = _create_lake(spark, with_training_table=True)
    staging_dir = generate_work_path(spark, "inbox")
    raw_df = read_table(spark, data_dir, "raw_records")
    epoch_expr = "unix_seconds(arrived_at)"
    latest_day_start = (
        (aggregate(raw_df, [], f"max({epoch_expr})").first()[0] or 0)
        // _DAY_SECONDS
        * _DAY_SECONDS
    )
    run_expr = f"1 + int({epoch_expr} >= {latest_day_start}) + int({epoch_expr} >= {latest_day_start + morning_run.seconds})"
    run_summaries = []
    for run in range(1, 5):
        raw_df.filter(f"{run_expr} = {run}").write.mode("append").parquet(
            f"{staging_dir}/raw_records.parquet"
        )
        lake.refresh_zones(
            stream_table(spark, staging_dir, "raw_records"), data_lake, f"run-{run}"
        )
        run_summaries.append(
            checkpoint(
                lake.summarize_run(spark, data_lake, f"run-{run}").selectExpr(
                    f"{run}L AS run", "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, run_summaries)


def create_training_table(
    spark: SparkSession, data_dir: str, hour: str = "08"
) -> DataFrame:
    """Publish one arrival hour of every day as a new training table, and read it from the catalog."""
    return spark.table(
        _create_scratch_training_table(
            filter_partition(_load_curated_readings(spark, data_dir), hour=hour)
        )
    )


def append_training_table(
    spark: SparkSession, data_dir: str, hour: str = "08", added_hour: str = "19"
) -> DataFrame:
    """Create a training table, append ``added_hour`` twice to simulate a retry, and read it from the catalog."""
    labelled_df = _load_curated_readings(spark, data_dir)
    table_name = _create_scratch_training_table(
        filter_partition(labelled_df, hour=hour)
    )
    for _attempt in range(2):
        published.append_training_table(
            filter_partition(labelled_df, hour=added_hour), table_name
        )
    return spark.table(table_name)
