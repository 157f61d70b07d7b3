"""Read directories of trajectory files (``train_X.txt``, ``test_X.txt``) and their label files (``RUL_X.txt``)."""

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wearline.functions import text
from wearline.operators.joins import join_lookup
from wearline.operators.labeling import label_truncated, compute_true_lifetimes
from wearline.operators.parsing import parse_keys, parse_lines
from wearline.operators.relational import aggregate, create_literal_dataframe
from wearline.schema import (
    BIGINT,
    LABEL_LINE_SCHEMA,
    STRING,
    TRAJECTORY_LINE_SCHEMA,
    build_schema,
)
from wearline.session import checkpoint
from wearline.sources import filesystem

TRAJECTORY_FILE_PATTERN = "{train,test}_*.txt"
TEST_FILE_PATTERN = "test_*.txt"
LABEL_FILE_PATTERN = "RUL_*.txt"

NUMBERED_LINES_SCHEMA = build_schema(filename=STRING, line_no=BIGINT, line=STRING)

# Spark's text reader decompresses files with these extensions regardless of their content.
_COMPRESSION_EXTENSIONS = (
    ".gz",
    ".gzip",
    ".bz2",
    ".deflate",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_FILENAME_EXPR = "url_decode(replace(file, '+', '%2B')) AS filename"


def _read_lines_from_whole_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file in a single task, as a fallback for the few files that the text reader would misread."""
    files = (
        spark.read.format("binaryFile")
        .load(paths)
        .selectExpr("_metadata.file_name AS file", "content")
    )
    lines_expr = r"posexplode(split(regexp_replace(string(content), r'\r?\n\z', ''), r'\r?\n')) AS (index, line)"
    return files.selectExpr("file", lines_expr).selectExpr(
        _FILENAME_EXPR, "index + 1L AS line_no", "line"
    )


def _read_lines_by_block(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read file blocks in parallel, with each task numbering its own lines.

    Line numbers are then offset by the line counts of earlier blocks. The checkpoint gives both steps the same blocks.
    """
    lines = checkpoint(
        spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_name AS file",
            "_metadata.file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    block_stats = aggregate(
        lines,
        ["file", "block"],
        "count(*) AS n_lines",
        "max(row_id) AS last_row_id",
        "sum(octet_length(line) + 1L) AS ended_bytes",
        "max(file_size) AS file_size",
    )
    # The reader does not expose a leading BOM or a missing final newline, so infer them by comparing the file size
    # with the size of its LF-terminated lines: a BOM adds three bytes and a missing final newline subtracts one.
    block_offsets = block_stats.selectExpr(
        "file",
        "block",
        _FILENAME_EXPR,
        "sum(n_lines) OVER (PARTITION BY file ORDER BY block) - last_row_id AS shift",
        "sum(n_lines) OVER (PARTITION BY file) AS last_line_no",
        "file_size - sum(ended_bytes) OVER (PARTITION BY file) AS surplus",
    )
    bom_expr = r"IF(line_no = 1 AND surplus IN (2, 3), '\ufeff', '')"
    # A carriage return is part of the line terminator only if a line feed follows it.
    ends_in_crlf = (
        r"endswith(line, '\r') AND NOT (line_no = last_line_no AND surplus IN (-1, 2))"
    )
    line_expr = f"concat({bom_expr}, IF({ends_in_crlf}, left(line, length(line) - 1), line)) AS line"
    numbered_lines = join_lookup(lines, block_offsets, ["file", "block"]).selectExpr(
        "*", "row_id + shift AS line_no"
    )
    return numbered_lines.selectExpr("filename", "line_no", line_expr)


def read_lines_from_files(
    spark: SparkSession, directory: str, file_sizes: Mapping[str, int]
) -> DataFrame:
    """Read the files in ``file_sizes`` (file name to size in bytes) as ``NUMBERED_LINES_SCHEMA`` rows.

    Files are read as plain text regardless of extension. Line numbers start at 1, and only the LF or CRLF
    terminator is stripped.
    """
    paths_by_reader = defaultdict(list)
    for name, size in file_sizes.items():
        needs_fallback = size == len(BOM_UTF8) or name.lower().endswith(
            _COMPRESSION_EXTENSIONS
        )
        if size:
            escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", f"{directory}/{name}")
            paths_by_reader[
                _read_lines_from_whole_files if needs_fallback else _read_lines_by_block
            ].append(escaped)
    dfs = (reader(spark, paths) for reader, paths in paths_by_reader.items())
    return reduce(
        DataFrame.unionByName,
        dfs,
        create_literal_dataframe(spark, [], NUMBERED_LINES_SCHEMA),
    )


def read_numbered_lines(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the files that match a glob pattern with ``read_lines_from_files``."""
    return read_lines_from_files(
        spark, directory, filesystem.get_file_sizes(spark, directory, pattern)
    )


def read_trajectories(
    spark: SparkSession, directory: str, pattern: str = TRAJECTORY_FILE_PATTERN
) -> DataFrame:
    """Parse the matching files' non-blank lines into typed rows with file name, line number and ``dataset`` prefix."""
    lines = read_numbered_lines(spark, directory, pattern).filter(
        f"NOT {text.is_blank('line')}"
    )
    tagged_lines = lines.selectExpr("*", "substring_index(filename, '_', 1) AS dataset")
    return parse_lines(
        tagged_lines, TRAJECTORY_LINE_SCHEMA, keep=["filename", "line_no", "dataset"]
    ).drop("n_fields")


def read_rul_labels(spark: SparkSession, directory: str) -> DataFrame:
    """Read line n of ``RUL_X.txt`` as the ``remaining_cycles`` of unit n in ``test_X.txt``, or null if malformed."""
    lines = read_numbered_lines(spark, directory, LABEL_FILE_PATTERN)
    return parse_lines(
        lines, LABEL_LINE_SCHEMA, keep=["filename", "line_no"]
    ).selectExpr(
        "regexp_replace(filename, '^RUL_', 'test_') AS filename",
        "line_no AS unit_number",
        "remaining_cycles",
    )


def read_labelled_test_files(
    spark: SparkSession, directory: str, keep_unlabelled: bool = False
) -> DataFrame:
    """Read the test readings with ``max_cycles`` and remaining life ``rul``, dropping unlabelled rows by default."""
    lines = read_numbered_lines(spark, directory, TEST_FILE_PATTERN)
    cycles = parse_keys(lines, TRAJECTORY_LINE_SCHEMA, keep=["filename"])
    readings = parse_lines(
        lines, TRAJECTORY_LINE_SCHEMA, keep=["filename", "line_no"]
    ).drop("n_fields")
    return label_truncated(
        readings,
        compute_true_lifetimes(cycles, read_rul_labels(spark, directory)),
        keep_unlabelled,
    )
