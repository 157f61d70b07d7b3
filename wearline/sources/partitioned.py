"""Idempotent writes to partitioned tables, safe to retry after a failure. Assumes one writer per table at a time."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from wearline.functions.sql import literal, quoted
from wearline.operators.relational import create_literal_dataframe
from wearline.schema import build_schema
from wearline.session import cached, estimate_num_partitions
from wearline.sources import filesystem


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if nothing has been written yet.

    The explicit schema keeps partition values such as hour ``08`` as strings.
    """
    if filesystem.has_data(spark, path):
        return spark.read.schema(schema).format(file_format).load(path)
    return create_literal_dataframe(spark, [], schema)


def create_partitioned_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Create a writer that rebalances for reasonable file sizes, coalescing small partitions and splitting large ones."""
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def replacing(writer: DataFrameWriter) -> DataFrameWriter:
    """Enable dynamic partition overwrite, which replaces only the partitions being written."""
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def split_scan_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Range-partition a large scan on ``partition_by`` into evenly sized tasks, regardless of file size.

    Each task of a partitioned write sorts all its rows first, and a full Parquet split decompresses to gigabytes.
    """
    n_tasks = estimate_num_partitions(df)
    if n_tasks <= df.sparkSession.sparkContext.defaultParallelism:
        return df
    indexed_df = df.selectExpr("*", "monotonically_increasing_id() AS _place")
    return indexed_df.repartitionByRange(n_tasks, *partition_by, "_place").drop(
        "_place"
    )


def _partition_path_sql(partition_by: Sequence[str]) -> str:
    segment_exprs = (
        f"concat({literal(f'{key}=')}, {quoted(key)})" for key in partition_by
    )
    return f"concat_ws('/', {', '.join(segment_exprs)})"


def get_partition_paths(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Return the sorted, distinct partition paths of ``df``, such as ``day=01/hour=08``.

    Partition values must be non-null and must not need path escaping.
    """
    return sorted(
        path
        for (path,) in df.selectExpr(_partition_path_sql(partition_by))
        .distinct()
        .collect()
    )


def filter_by_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[str]
) -> DataFrame:
    """Return the rows that belong to the given partition paths."""
    return df.filter(expr(_partition_path_sql(partition_by)).isin(*partitions))


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partitions: Collection[str],
    with_others: bool = False,
) -> DataFrame:
    """Read the given partitions of a Parquet table without listing or opening the rest. Missing ones are skipped.

    Set ``with_others`` to include columns that are in the files but not in ``schema``.
    """
    partition_dirs = [
        f"{path}/{partition}"
        for partition in partitions
        if filesystem.has_data(spark, f"{path}/{partition}")
    ]
    if not partition_dirs:
        return create_literal_dataframe(spark, [], schema)
    if with_others:
        merged_schema = spark.read.parquet(*partition_dirs, mergeSchema=True).schema
        schema = build_schema(
            schema, (field for field in merged_schema if field.name not in schema.names)
        )
    return spark.read.schema(schema).option("basePath", path).parquet(*partition_dirs)


def append_missing(
    df: DataFrame, path: str, keys: Sequence[str], partition_by: Sequence[str]
) -> None:
    """Append rows whose ``keys`` are not yet in the table. Writes are append-only, so it can be read as a stream.

    A key must always map to the same partition, since only the partitions present in ``df`` are checked.
    """
    spark = df.sparkSession

    def append(new_df: DataFrame) -> None:
        create_partitioned_writer(new_df.select(*df.columns), partition_by).mode(
            "append"
        ).parquet(path)

    if not filesystem.has_data(spark, path):
        append(df)
        return
    with cached(df):
        existing_df = read_partitions(
            spark, path, df.schema, get_partition_paths(df, partition_by)
        )
        append(df.join(existing_df, list(keys), "left_anti"))


def apply_change_once(
    spark: SparkSession,
    path: str,
    change_id: str,
    stage: Callable[[str], None],
    apply: Callable[[str, str], None],
) -> None:
    """Apply a change to a table with crash recovery, skipping it if ``change_id`` matches the most recent change.

    ``stage`` writes the full change to a staging directory before the table is modified. ``apply`` then receives
    that directory and the change ID, and must be idempotent. If it is interrupted, the next call completes the
    pending change first, so nothing is staged from a partially updated table. The journal is two marker files.
    """
    journal_dir = f"{path}/_changes"

    def read_marker(marker: str) -> str:
        return (
            filesystem.read_text(spark, f"{journal_dir}/{marker}")
            if filesystem.exists(spark, f"{journal_dir}/{marker}")
            else ""
        )

    def commit(entry: str) -> None:
        staging_name, _, staged_change_id = entry.partition(" ")
        apply(f"{journal_dir}/{staging_name}", staged_change_id)
        filesystem.write_text(spark, f"{journal_dir}/_APPLIED", entry)

    last_staged = read_marker("_STAGED")
    if last_staged and last_staged != read_marker("_APPLIED"):
        commit(last_staged)
    if last_staged.partition(" ")[2] != change_id:
        staging_dir = filesystem.StagingDirectory(spark, journal_dir)
        stage(staging_dir.path)
        filesystem.write_text(
            spark, f"{journal_dir}/_STAGED", f"{staging_dir.name} {change_id}"
        )
        commit(f"{staging_dir.name} {change_id}")
        staging_dir.discard()


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    change_id: str,
    build_df: Callable[[], DataFrame],
) -> None:
    """Overwrite Parquet partitions with rows that ``build_df`` derives from the same table, via ``apply_change_once``."""

    def overwrite_partitions(staging_path: str, _change_id: str) -> None:
        staged_df = split_scan_by_partition(
            spark.read.parquet(staging_path), partition_by
        )
        replacing(staged_df.write.partitionBy(*partition_by)).parquet(path)

    apply_change_once(
        spark,
        path,
        change_id,
        stage=lambda staging_path: build_df()
        .hint("rebalance", *partition_by)
        .write.parquet(staging_path),
        apply=overwrite_partitions,
    )
