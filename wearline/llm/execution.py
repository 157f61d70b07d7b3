"""Run batch functions on executors, and materialize intermediate tables in storage that survives executor loss."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wearline.functions.sql import quoted
from wearline.session import get_shared_dir, generate_unique_name, generate_work_path
from wearline.sources import filesystem

CHUNK_BYTES = 2**20
_BLOOM_BITS = 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


@cache
def _ship_once(context: SparkContext) -> None:
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return  # The library was already submitted with the job as an archive.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{generate_work_path(spark, package_dir.name)}.zip"
    filesystem.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(filesystem.qualify_path(spark, path))


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    _ship_once(spark.sparkContext)


def text_column() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return expr("make_valid_utf8(coalesce(CAST(text AS STRING), ''))")


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices for consecutive chunks of whole texts, each under ``chunk_bytes`` excluding its last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def map_texts(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a column that applies ``func`` to ``text_column`` and ``extra_cols`` as an Arrow UDF.

    ``func`` receives one chunk at a time (see ``chunk_slices``) to bound memory use. No other column leaves the JVM.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    ship_library(spark)
    # Mark the UDF as nondeterministic so the optimiser does not duplicate it into every filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        text_column(), *extra_cols
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting any columns with the same names."""
    temp_name = generate_unique_name("result")
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(f"{temp_name}.{quoted(field)}") for field in fields}
    ).drop(temp_name)


def bounded_sample(df: DataFrame, limit: int, seed: int) -> DataFrame:
    """Return up to ``limit`` rows with the lowest seeded hash (``draw``), sorted by that hash."""
    hashed_df = df.withColumn("draw", shiftrightunsigned(xxhash64(lit(seed), "*"), 1))
    # Pre-filter so the single task that merges each partition's top rows does not grow with the table.
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        hashed_df.filter(col("draw") <= fraction * 2**63).orderBy("draw").limit(limit)
    )


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` is in ``keys_df``, plus some false positives, to reduce the shuffle in a join.

    The filter has at most ``2 ** _BLOOM_BITS`` words, so its false positive rate climbs beyond about ten million keys.
    """
    hash_expr = f"xxhash64({quoted(key)})"
    word_col = generate_unique_name("word")
    mask_col = generate_unique_name("mask")
    word_expr = f"shiftrightunsigned({hash_expr}, {64 - _BLOOM_BITS})"
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = keys_df.groupBy(expr(f"{word_expr} AS {word_col}")).agg(
        expr(f"bit_or({bits_expr}) AS {mask_col}")
    )
    might_contain = expr(
        f"{word_col} = {word_expr} AND ({mask_col} | {bits_expr}) = {mask_col}"
    )
    return df.join(broadcast(bloom_df), might_contain, "semi")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. The shuffle files of the write are cleaned up immediately."""
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.option("parquet.block.size", 16 * 2**20).parquet(
            path, compression="zstd"
        )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and persist it as a table in the shared directory."""
    return write_table(df, generate_work_path(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``materialize`` whose tables are deleted when the ``with`` block exits."""
    staging_dir = filesystem.StagingDirectory(spark, get_shared_dir(spark))
    try:
        yield lambda df: write_table(
            df, f"{staging_dir.path}/{generate_unique_name('table')}"
        )
    finally:
        staging_dir.discard()
