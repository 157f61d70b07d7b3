"""Readers for the input tables at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wearline.schema import TABLE_SCHEMAS
from wearline.sources import filesystem


def file_stream(
    spark: SparkSession, schema: StructType, max_files_per_trigger: int | None = None
) -> DataStreamReader:
    """Create a file stream reader. Unless capped, each micro-batch reads all available files to avoid a backlog."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an input table's existing and newly arriving files with its declared schema."""
    reader = file_stream(spark, TABLE_SCHEMAS[name], max_files_per_trigger)
    if filesystem.is_file(spark, f"{folder}/{name}.parquet"):
        # A streaming source accepts a single file only as a glob, so use braces to match exactly this name.
        return reader.parquet(f"{folder}/{{{name}}}.parquet")
    return reader.parquet(f"{folder}/{name}.parquet")
