"""Publish stored trajectory files to the lake as stream records."""

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.joins import join_lookup
from wearline.operators.relational import aggregate, create_literal_dataframe
from wearline.schema import BIGINT, STRING, build_schema
from wearline.session import checkpoint, generate_unique_name
from wearline.sources import filesystem
from wearline.sources.partitioned import apply_change_once, read_or_empty
from wearline.sources.tables import file_stream
from wearline.sources.text_files import read_lines_from_files

RECORDS_SCHEMA = build_schema(filename=STRING, line_no=BIGINT, record=STRING)
_FILES_SCHEMA = build_schema(filename=STRING, n_bytes=BIGINT)
_RECEIPTS_SCHEMA = build_schema(_FILES_SCHEMA, n_records=BIGINT)


def publish_files(
    spark: SparkSession, source_dir: str, outbox_dir: str, pattern: str = "train_*"
) -> None:
    """Append each line of the matching files to the outbox, prefixed with its filename, and write a receipt per file.

    A file is reread only if its size differs from the size in its receipt, and then only its new lines are appended.
    Rerunning completes an interrupted run without writing duplicates.
    """

    def stage_changes(staging_dir: str) -> None:
        files_df = create_literal_dataframe(
            spark,
            filesystem.get_file_sizes(spark, source_dir, pattern).items(),
            _FILES_SCHEMA,
        )
        changed_df = files_df.join(
            read_or_empty(spark, f"{outbox_dir}/receipts", _RECEIPTS_SCHEMA),
            _FILES_SCHEMA.names,
            "left_anti",
        )
        changed_df = checkpoint(
            changed_df.join(
                read_receipts(spark, outbox_dir), "filename", "left"
            ).fillna(0)
        )
        if not (file_sizes := dict(changed_df.select(*_FILES_SCHEMA.names).collect())):
            return
        lines_df = join_lookup(
            read_lines_from_files(spark, source_dir, file_sizes),
            changed_df,
            ["filename"],
        )
        record_expr = "concat(filename, ' ', line) AS record"
        lines_df.filter("line_no > n_records").selectExpr(
            "filename", "line_no", record_expr
        ).write.parquet(f"{staging_dir}/records")
        last_lines_df = aggregate(
            read_published(spark, staging_dir),
            ["filename"],
            "max(line_no) AS last_line",
        )
        total_expr = "coalesce(last_line, n_records) AS n_records"
        changed_df.join(last_lines_df, "filename", "left").selectExpr(
            *_FILES_SCHEMA.names, total_expr
        ).write.parquet(f"{staging_dir}/receipts")

    def commit_changes(staging_dir: str, _change_id: str) -> None:
        for table in ("records", "receipts"):
            filesystem.move_files(
                spark, f"{staging_dir}/{table}", f"{outbox_dir}/{table}"
            )

    apply_change_once(
        spark,
        outbox_dir,
        generate_unique_name("publication"),
        stage_changes,
        commit_changes,
    )


def read_published(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Read the records in an outbox."""
    return read_or_empty(spark, f"{outbox_dir}/records", RECORDS_SCHEMA)


def read_receipts(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Return the number of published records per file, which is 0 for an empty file."""
    receipts_df = read_or_empty(spark, f"{outbox_dir}/receipts", _RECEIPTS_SCHEMA)
    return aggregate(receipts_df, ["filename"], "max(n_records) AS n_records")


def stream_published(spark: SparkSession, outbox_dir: str) -> DataFrame:
    """Read an outbox as a record stream for ingestion, using each file's modification time as the arrival time."""
    records_df = file_stream(spark, RECORDS_SCHEMA).parquet(f"{outbox_dir}/records")
    return records_df.selectExpr(
        "_metadata.file_modification_time AS arrived_at", "record AS line"
    )
