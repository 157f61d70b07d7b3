"""Register data lake directories as catalog tables. Table names have the form ``database.table``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.functions import text
from wearline.functions.sql import literal, names, quoted
from wearline.operators.discovery import infer_columns
from wearline.operators.parsing import numeric_fields_sql, typed_field_exprs
from wearline.schema import (
    BIGINT,
    DOUBLE,
    HOUR_COLUMNS,
    STRING,
    build_uniform_schema,
    build_schema,
)
from wearline.session import checkpoint
from wearline.sources import filesystem

_INFERRED_TYPES = {"long": BIGINT, "double": DOUBLE, "string": STRING}


@dataclass(frozen=True)
class TableLayout:
    """A table's full schema and its partition columns."""

    schema: StructType
    partition_by: Sequence[str]


def _quote_table_name(table: str) -> str:
    return ".".join(map(quoted, table.split(".")))


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a zone's database if it does not exist."""
    location = filesystem.qualify_path(spark, location)
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {literal(location)}"
    )


def get_table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location of a registered table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote_table_name(table)}").collect()
    return next(row.data_type for row in details if row.col_name == "Location")


def discover_layout(spark: SparkSession, path: str) -> TableLayout | None:
    """Infer the merged schema and partition columns of a Parquet directory, or return None if it is empty.

    Partition columns are typed as strings.
    """
    entries = filesystem.list_names(spark, path)
    if not entries:
        return None
    partition_by, current_dir = [], path
    while entries and "=" in entries[0]:
        partition_by.append(entries[0].partition("=")[0])
        current_dir = f"{current_dir}/{entries[0]}"
        entries = filesystem.list_names(spark, current_dir)
    data_fields = [
        field
        for field in spark.read.parquet(path, mergeSchema=True).schema
        if field.name not in partition_by
    ]
    return TableLayout(
        build_schema(data_fields, build_uniform_schema(STRING, partition_by)),
        partition_by,
    )


def register_table(
    spark: SparkSession,
    table: str,
    path: str,
    layout: TableLayout,
    file_format: str = "parquet",
) -> None:
    """Create or update a catalog table, adding new columns and partitions without dropping existing ones."""
    location = filesystem.qualify_path(spark, path)
    if spark.catalog.tableExists(table):
        existing_columns = spark.table(table).columns
        if new_fields := build_schema(
            field for field in layout.schema if field.name not in existing_columns
        ):
            spark.sql(
                f"ALTER TABLE {_quote_table_name(table)} ADD COLUMNS ({new_fields.toDDL()})"
            )
    else:
        partition_clause = (
            f"PARTITIONED BY ({names(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        # Start from an empty directory: a table created directly on streaming output
        # would lose its declared schema and partitions.
        filesystem.make_dirs(spark, f"{location}/_empty")
        spark.sql(
            f"""CREATE TABLE {_quote_table_name(table)} ({layout.schema.toDDL()}) USING {file_format}
                {partition_clause} LOCATION {literal(f"{location}/_empty")}"""
        )
    if filesystem.has_data(spark, path):
        spark.sql(
            f"ALTER TABLE {_quote_table_name(table)} SET LOCATION {literal(location)}"
        )
    if layout.partition_by:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def register_raw_columns(
    type_counts_df: DataFrame, lines_table: str, records_view: str
) -> DataFrame:
    """Create a typed view over a table of raw lines and return the columns inferred by ``infer_columns``.

    ``records_view`` has the columns ``col0``, ``col1`` and so on. A view is needed because no Spark file format
    treats consecutive spaces as a single delimiter.
    """
    spark = type_counts_df.sparkSession
    columns_df = checkpoint(infer_columns(type_counts_df))
    schema_rows = sorted(
        columns_df.filter("in_schema")
        .select("position", "column_name", "inferred_type")
        .collect()
    )
    schema = build_schema(
        **{name: _INFERRED_TYPES[type_name] for _, name, type_name in schema_rows}
    )
    spark.sql(
        f"""CREATE OR REPLACE VIEW {_quote_table_name(records_view)} AS
            SELECT {", ".join([*typed_field_exprs(schema, "fields", "numbers"), *HOUR_COLUMNS])}
            FROM (SELECT *, {numeric_fields_sql(schema, "fields")} AS numbers
                  FROM (SELECT *, {text.split_on_spaces("line")} AS fields FROM {_quote_table_name(lines_table)}))"""
    )
    return columns_df.drop("position")
