"""Read and write the raw zone (unmodified lines) and the curated zone (labelled Parquet), both partitioned by hour."""

from codecs import BOM_UTF8
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.clock import hour_partition_columns
from wearline.operators.selection import filter_partition
from wearline.schema import CURATED_SCHEMA, HOUR_COLUMNS, RAW_ZONE_SCHEMA
from wearline.sources import filesystem
from wearline.sources.partitioned import (
    create_partitioned_writer,
    read_or_empty,
    replacing,
)
from wearline.sources.tables import file_stream

BACKLOG_FILE_BYTES = 32 * 2**20
UNIT_INDEX_PATH = "_index/unit_hours"


def to_raw_lines(records: DataFrame) -> DataFrame:
    """Select each record's ``line`` and the partition columns for its ``arrived_at`` hour."""
    return records.selectExpr("line", *hour_partition_columns("arrived_at"))


def pack_files(
    lines: DataFrame, max_bytes: int, max_lines: int | None = None
) -> DataFrame:
    """Concatenate each task's raw lines into one row per file, capped at ``max_bytes`` unless a single line is longer.

    Spark only rolls files by row count. Each task buffers one file for every hour partition in its input.
    """
    hour_keys = list(HOUR_COLUMNS)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(bytearray)
        n_lines = Counter()

        def flush_buffer(hour: tuple[str, ...]) -> pa.RecordBatch:
            content = buffers.pop(hour)
            del n_lines[hour]
            # Readers strip one leading BOM from a file, so prepend an extra one to preserve the first line's BOM.
            extra_bom = BOM_UTF8 if content.startswith(BOM_UTF8) else b""
            return pa.record_batch(
                [[extra_bom + content[:-1]], *([value] for value in hour)],
                ["line", *hour_keys],
            )

        for batch in batches:
            lines_by_hour = (
                pa.table(batch)
                .group_by(hour_keys, use_threads=False)
                .aggregate([("line", "list")])
            )
            for group in lines_by_hour.to_pylist():
                hour = tuple(group[key] for key in hour_keys)
                for line in group["line_list"]:
                    if n_lines[hour] and (
                        len(buffers[hour]) + len(line) >= max_bytes
                        or n_lines[hour] == max_lines
                    ):
                        yield flush_buffer(hour)
                    buffers[hour] += line + b"\n"
                    n_lines[hour] += 1
        yield from map(flush_buffer, list(buffers))

    binary_lines = lines.selectExpr("binary(coalesce(line, '')) AS line", *HOUR_COLUMNS)
    return binary_lines.mapInArrow(pack_batches, binary_lines.schema).selectExpr(
        "string(line)", *HOUR_COLUMNS
    )


def write_raw(records: DataFrame, path: str, lines_per_file: int | None = None) -> None:
    """Bulk-load complete hour partitions into the raw zone, for example in a backfill."""
    if filesystem.exists(records.sparkSession, f"{path}/_spark_metadata"):
        raise FileExistsError(
            f"{path} is fed by a stream, and readers see only the files that the stream has logged"
        )
    files = pack_files(
        to_raw_lines(records).hint("rebalance", *HOUR_COLUMNS),
        BACKLOG_FILE_BYTES,
        lines_per_file,
    )
    replacing(files.write.partitionBy(*HOUR_COLUMNS)).option(
        "maxRecordsPerFile", 1
    ).text(path, compression="none")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines with their hour partition columns."""
    return read_or_empty(spark, path, RAW_ZONE_SCHEMA, "text")


def stream_raw(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the raw lines of unprocessed files with their hour partition columns."""
    return file_stream(spark, RAW_ZONE_SCHEMA, files_per_batch).text(path)


def write_curated(labelled_readings: DataFrame, path: str) -> None:
    """Write labelled readings by arrival hour, overwriting the affected partitions so that reruns are idempotent."""
    if filesystem.exists(labelled_readings.sparkSession, f"{path}/{UNIT_INDEX_PATH}"):
        raise FileExistsError(
            f"{path} is kept current by merges, whose index would not know these rows"
        )
    replacing(create_partitioned_writer(labelled_readings, HOUR_COLUMNS)).parquet(path)


def read_curated(spark: SparkSession, path: str, **partition_filters: str) -> DataFrame:
    """Read the curated readings, optionally filtered by any of ``year``, ``month``, ``day`` and ``hour``."""
    if unknown_keys := sorted(set(partition_filters) - set(HOUR_COLUMNS)):
        raise ValueError(
            f"{unknown_keys} are not among the partition keys {HOUR_COLUMNS}"
        )
    return filter_partition(
        spark.read.schema(CURATED_SCHEMA).parquet(path), **partition_filters
    )
