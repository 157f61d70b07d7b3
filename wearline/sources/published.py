"""The published zone: CSV with the label in the first column, so any ML framework can read it without our schema."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wearline.operators.selection import filter_partition, select_features
from wearline.operators.splits import assign_split
from wearline.schema import (
    HOUR_COLUMNS,
    LABEL,
    LABELLED_FEATURES_SCHEMA,
    TRAINING_TABLE_SCHEMA,
)
from wearline.sources import filesystem
from wearline.sources.catalog import get_table_location
from wearline.sources.partitioned import create_partitioned_writer, replacing

PARTITION_COLUMNS = ("split", *HOUR_COLUMNS)
# On numeric data, the default compression level is several times slower for only moderately smaller files.
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def _create_training_writer(labelled_df: DataFrame) -> DataFrameWriter:
    output_df = assign_split(labelled_df).select(*TRAINING_TABLE_SCHEMA.names)
    return (
        create_partitioned_writer(output_df, PARTITION_COLUMNS)
        .format("csv")
        .options(header="false", **_FAST_GZIP_OPTIONS)
    )


def publish_splits(labelled_df: DataFrame, path: str) -> None:
    """Write headerless gzip CSV partitioned by split and arrival hour. Dynamic overwrite makes reruns idempotent."""
    replacing(_create_training_writer(labelled_df)).save(path)


def create_training_table(labelled_df: DataFrame, table: str, path: str) -> None:
    """Publish labelled rows as a new table. Fails if the table exists or the location already contains data."""
    spark = labelled_df.sparkSession
    if filesystem.has_data(spark, path):
        raise FileExistsError(
            f"{path} already holds a table; use append_training_table to add to it"
        )
    _create_training_writer(labelled_df).mode("errorifexists").saveAsTable(
        table, path=filesystem.qualify_path(spark, path)
    )


def append_training_table(labelled_df: DataFrame, table: str) -> None:
    """Add complete arrival-hour partitions to a training table, overwriting matching ones to avoid duplicates."""
    spark = labelled_df.sparkSession
    # INSERT OVERWRITE would also delete the other partitions, unless dynamic overwrite is enabled for the session.
    publish_splits(labelled_df, get_table_location(spark, table))
    spark.catalog.recoverPartitions(table)


def read_training_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read the label and feature columns from one split's partition."""
    return select_features(
        filter_partition(
            spark.read.csv(path, schema=TRAINING_TABLE_SCHEMA), split=split
        ),
        LABEL,
    )


def export_baseline_csv(labelled_df: DataFrame, path: str) -> None:
    """Write the label and feature columns to a new directory as CSV with a header."""
    select_features(labelled_df, LABEL).write.csv(path, header=True)


def read_baseline_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``export_baseline_csv``, validating its header against the expected schema."""
    return spark.read.csv(
        path, schema=LABELLED_FEATURES_SCHEMA, header=True, enforceSchema=False
    )
