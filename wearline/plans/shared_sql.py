"""DuckDB SQL fragments shared by the ``_sql`` modules."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from wearline.schema import BIGINT, FEATURES, MEASURES, SENSORS, STRING

FEATURE_LIST = ", ".join(FEATURES)
MEASURE_LIST = ", ".join(MEASURES)
SENSOR_LIST = ", ".join(SENSORS)
HOUR_LIST = "year, month, day, hour"

UNIT_READINGS = (
    "(SELECT * FROM readings WHERE filename IS NOT NULL AND unit_number IS NOT NULL)"
)

LABELLED_READINGS = f"""(
    SELECT *, max(cycle) OVER (PARTITION BY filename, unit_number) - cycle AS failure_cycle FROM {UNIT_READINGS})"""

VALIDATION_LIFETIMES = f"""(
    SELECT filename, unit_number, max(cycle) AS life FROM {UNIT_READINGS} WHERE unit_number % 3 = 0 GROUP BY ALL)"""

TEST_LIFETIMES = """(
    SELECT filename, unit_number, max(cycle) + max(remaining_cycles) AS life
    FROM test_readings JOIN rul_labels USING (filename, unit_number)
    WHERE remaining_cycles IS NOT NULL GROUP BY ALL)"""

OBSERVED_LENGTHS = """(
    SELECT max(cycle) AS length FROM test_readings
    WHERE unit_number IS NOT NULL AND cycle IS NOT NULL GROUP BY filename, unit_number)"""

VALIDATION_DECILES = f"""(
    WITH cycles AS (
        SELECT list(cycle ORDER BY cycle) AS sorted, count(*) AS n
        FROM {UNIT_READINGS} WHERE unit_number % 3 = 0 AND cycle IS NOT NULL),
    edges AS (
        SELECT k, sorted[k * (n - 1) // 10 + 1] AS below, coalesce(sorted[k * (n - 1) // 10 + 2], below) AS above,
               below + (above - below) * (k * (n - 1) % 10) / 10 AS edge
        FROM cycles, range(11) AS steps(k))
    SELECT k AS bucket, lag(edge) OVER (ORDER BY k) AS lo, edge AS hi FROM edges QUALIFY k > 0)"""

IN_DECILE = "((cycle > lo AND cycle <= hi) OR (bucket = 1 AND cycle = lo AND dataset = 'validation'))"


def deduplicate_readings_sql(table: str) -> str:
    """Return a subquery that keeps the row with the lowest ``record_id`` for each unit and cycle."""
    return f"""(
        SELECT * FROM {table} WHERE filename IS NOT NULL AND unit_number IS NOT NULL AND cycle IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY filename, unit_number, cycle ORDER BY record_id) = 1)"""


def unpivot_sql(
    source: str,
    columns: Sequence[str],
    id_columns: str = "NULL AS nothing",
    name: str = "feature",
) -> str:
    """Return a subquery that unpivots ``columns`` of ``source`` into rows of column name and value ``x``."""
    values = ", ".join(f"{column}::DOUBLE" for column in columns)
    return f"(SELECT {id_columns}, unnest({list(columns)}) AS {name}, unnest([{values}]) AS x FROM {source})"


def std(value: str) -> str:
    """Return SQL for the sample standard deviation, yielding exactly 0 when all values are equal."""
    return f"CASE WHEN count({value}) > 1 THEN if(min({value}) = max({value}), 0, stddev_samp({value})) END"


def summary_stats_sql(value: str) -> str:
    """Return SQL aggregates for the count, mean, standard deviation, min, quartiles and max."""
    x = f"({value})::DOUBLE"
    return f"""count({x}) AS n, avg({x}) AS mean, {std(x)} AS std, min({x}) AS min_value,
        quantile_cont({x}, 0.25) AS q25, quantile_cont({x}, 0.5) AS q50, quantile_cont({x}, 0.75) AS q75,
        max({x}) AS max_value"""


def bin_index_sql(value: str, low: str, high: str, n_bins: int) -> str:
    """Return SQL for a value's equal-width bin index, with -1 below the range and ``n_bins`` above it."""
    return f"""CASE WHEN {value} < {low} THEN -1 WHEN {value} > {high} THEN {n_bins} WHEN {value} = {high} THEN {n_bins - 1}
        WHEN {value} < {high} THEN least(floor({n_bins} * ({value} - {low}) / ({high} - {low})), {n_bins - 1})::BIGINT
        END"""


TEN_BIN_COUNTS = (
    "[" + ", ".join(f"count(*) FILTER (bin = {index})" for index in range(10)) + "]"
)


def utc_hour_parts_sql(timestamp: str) -> str:
    """Return SQL for a timestamp's zero-padded UTC year, month, day and hour partition columns."""
    formats = {"year": "%Y", "month": "%m", "day": "%d", "hour": "%H"}
    return ", ".join(
        f"strftime(make_timestamp(epoch_us({timestamp})), '{f}') AS {name}"
        for name, f in formats.items()
    )


def utc_hour_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start of its UTC hour."""
    return f"date_trunc('hour', make_timestamp(epoch_us({timestamp})))"


def parse_number_sql(field: str) -> str:
    """Return SQL that parses a field as a DOUBLE, yielding NULL if it is non-numeric or out of range."""
    return rf"""CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND abs(try_cast({field} AS DOUBLE)) < 1e15 THEN try_cast({field} AS DOUBLE) END"""


def split_fields_sql(line: str) -> str:
    """Return SQL that splits a space-delimited line into a list of fields."""
    return f"regexp_extract_all({line}, '[^ ]+')"


def typed_fields_sql(schema: StructType) -> str:
    """Return SQL that projects the ``fields`` list into columns with the names and types in ``schema``."""

    def cast_field_sql(position: int) -> str:
        field = f"fields[{position + 1}]"
        data_type = schema[position].dataType
        if data_type == STRING:
            return field
        return (
            f"if({parse_number_sql(field)} % 1 = 0, {parse_number_sql(field)}, NULL)::BIGINT"
            if data_type == BIGINT
            else parse_number_sql(field)
        )

    return ", ".join(
        f"{cast_field_sql(position)} AS {name}"
        for position, name in enumerate(schema.names)
    )
