"""Aggregation, union and reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearline.functions.sql import literal, quoted


def create_literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as fitted centroids or scores, that can be read without a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def aggregate(df: DataFrame, by: Sequence[str], *expressions: str) -> DataFrame:
    """Apply ``groupBy(by).agg(...)`` with aliased SQL expressions."""
    return df.groupBy(*by).agg(*map(expr, expressions))


def aggregate_columns(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], **agg_templates: str
) -> DataFrame:
    """Aggregate each of ``columns``, returning one row per group and column index (``slot``).

    In ``agg_templates``, ``{}`` is a placeholder for the column cast to double. All columns of a group share one
    aggregation buffer, so this is faster than aggregating ``unpivot_columns`` output for many groups or large buffers.
    """

    def agg_struct_sql(column: str) -> str:
        value = f"CAST({quoted(column)} AS DOUBLE)"
        return (
            "struct("
            + ", ".join(
                f"{template.format(value)} AS {name}"
                for name, template in agg_templates.items()
            )
            + ")"
        )

    wide = aggregate(
        df, by, f"array({', '.join(map(agg_struct_sql, columns))}) AS results"
    )
    unpivoted = wide.selectExpr(
        *map(quoted, by), "posexplode(results) AS (slot, result)"
    )
    return unpivoted.select(*by, "slot", "result.*")


def union_tagged(dfs: Mapping[str, DataFrame], tag_column: str) -> DataFrame:
    """Union DataFrames by column name, prepending ``tag_column`` with each one's key in ``dfs``."""
    tagged = [
        df.selectExpr(f"{literal(name)} AS {quoted(tag_column)}", "*")
        for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, tagged)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``slot`` (the zero-based index in ``columns``) and ``value`` (as a double).

    Integers hash faster than names, so aggregate first and call ``map_slots_to_names`` on the result.
    """
    values = ", ".join(f"CAST({quoted(column)} AS DOUBLE)" for column in columns)
    return df.selectExpr(
        *map(quoted, keep), f"posexplode(array({values})) AS (slot, value)"
    )


def map_slots_to_names(
    df: DataFrame, columns: Sequence[str], name: str = "feature"
) -> DataFrame:
    """Replace the ``slot`` index with the corresponding name from ``columns``, preserving column order."""
    return df.withColumn(
        "slot", expr(f"get({literal(columns)}, slot)")
    ).withColumnRenamed("slot", name)
