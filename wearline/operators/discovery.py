"""Infer the schema of headerless text and detect schema changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wearline.functions import text
from wearline.functions.clock import hour_start
from wearline.operators.relational import aggregate

VOTE_COLUMNS = ("n_long", "n_double", "n_string")


def count_type_votes(lines_df: DataFrame) -> DataFrame:
    """Count the values of each type (``VOTE_COLUMNS``) per field ``position``. Counts are additive across batches."""
    type_expr = f"""CASE WHEN NOT {text.is_number("field")} THEN 'string'
                    WHEN contains(field, '.') OR contains(field, 'e') OR contains(field, 'E') THEN 'double'
                    ELSE 'long' END"""
    fields_df = lines_df.selectExpr(
        f"posexplode({text.split_on_spaces('line')}) AS (position, field)"
    )
    return aggregate(
        fields_df.selectExpr("bigint(position)", f"{type_expr} AS kind"),
        ["position"],
        *(
            f"count_if(kind = '{name.removeprefix('n_')}') AS {name}"
            for name in VOTE_COLUMNS
        ),
    )


def infer_columns(votes_df: DataFrame) -> DataFrame:
    """Return each position's type counts and most frequent type; ties go to the wider type.

    A position is ``in_schema`` if more than half of the non-blank lines have it, so malformed lines cannot add columns.
    """
    # Every non-blank line has a first field, so the maximum count is the number of non-blank lines.
    n_lines = aggregate(votes_df, [], "max(n_long + n_double + n_string)").scalar()
    return votes_df.withColumn("n_lines", n_lines).selectExpr(
        "position",
        "concat('col', position) AS column_name",
        """CASE greatest(n_long, n_double, n_string) WHEN n_string THEN 'string' WHEN n_double THEN 'double'
           ELSE 'long' END AS inferred_type""",
        "n_long",
        "n_double",
        "n_string",
        "2 * (n_long + n_double + n_string) > n_lines AS in_schema",
    )


def detect_schema_changes(records_df: DataFrame) -> DataFrame:
    """Return the hours in which a file's most frequent field count differs from that of its previous hour.

    ``catalog_fields`` is the running maximum field count, because removed columns are logged but never dropped.
    """
    lines_df = records_df.selectExpr(
        f"{hour_start('arrived_at')} AS hour_start",
        f"explode_outer(array({text.split_on_spaces('line')})) AS fields",
    )
    field_counts_df = lines_df.filter("size(fields) >= 2").selectExpr(
        "fields[0] AS filename",
        "hour_start",
        "CAST(size(fields) AS BIGINT) AS n_fields",
    )
    frequencies_df = aggregate(
        field_counts_df, ["filename", "hour_start", "n_fields"], "count(*) AS n"
    )
    hourly_df = aggregate(
        frequencies_df,
        ["filename", "hour_start"],
        "max(struct(n, n_fields)).n_fields AS n_fields",
    )
    file_window = "PARTITION BY filename ORDER BY hour_start"
    return (
        hourly_df.withColumn(
            "previous_fields", expr(f"lag(n_fields) OVER ({file_window})")
        )
        .selectExpr(
            "*",
            "IF(n_fields > previous_fields, 'added', 'removed') AS change",
            f"max(n_fields) OVER ({file_window}) AS catalog_fields",
        )
        .filter("n_fields != previous_fields")
    )
