"""Parse space-delimited lines into typed columns. Malformed values become null instead of failing the job."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from wearline.functions import text
from wearline.functions.sql import all_not_null, quoted
from wearline.schema import (
    BIGINT,
    DOUBLE,
    HOUR_COLUMNS,
    MEASURES,
    RAW_LINE_SCHEMA,
    READING_KEY,
    STRING,
    UNIT_KEY,
)


def apply_mapping(
    df: DataFrame, mappings: Iterable[tuple[str, str, DataType]]
) -> DataFrame:
    """Select, rename and cast columns by ``(source, target, type)``, using the same rules as ``parse_lines``."""
    source_types = dict(df.dtypes)

    def cast_sql(source: str, data_type: DataType) -> str:
        value = quoted(source)
        if source_types[source] == "string" and data_type in (BIGINT, DOUBLE):
            value = text.parse_number(value)
        if (
            source_types[source] in ("string", "double", "float")
            and data_type == BIGINT
        ):
            value = text.to_exact_bigint(value)
        return f"try_cast({value} AS {data_type.simpleString()})"

    return df.selectExpr(
        *(
            f"{cast_sql(source, data_type)} AS {quoted(target)}"
            for source, target, data_type in mappings
        )
    )


def _first_numeric_index(schema: StructType) -> int:
    return next(
        (index for index, field in enumerate(schema) if field.dataType != STRING),
        len(schema),
    )


def numeric_fields_sql(schema: StructType, fields: str) -> str:
    """Return SQL that parses ``fields`` as numbers, from the first numeric column of ``schema`` to its last column."""
    start = _first_numeric_index(schema)
    return text.parse_numbers(f"slice({fields}, {start + 1}, {len(schema) - start})")


def typed_field_exprs(schema: StructType, fields: str, numbers: str) -> list[str]:
    """Return aliased expressions that extract each column of ``schema`` from ``fields`` or ``numbers``.

    ``numbers`` is the array produced by ``numeric_fields_sql``.
    """

    def field_sql(index: int, data_type: DataType) -> str:
        if data_type == STRING:
            return f"get({fields}, {index})"
        value = f"get({numbers}, {index - _first_numeric_index(schema)})"
        return text.to_exact_bigint(value) if data_type == BIGINT else value

    return [
        f"{field_sql(index, field.dataType)} AS {quoted(field.name)}"
        for index, field in enumerate(schema)
    ]


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse ``line`` into the columns of ``schema``, preceded by the ``keep`` columns and ``n_fields``.

    Missing fields, invalid numbers and fractional values in integer columns become null; extra fields are ignored.
    """
    keep_columns = list(map(quoted, keep))
    # Exploding a one-element array blocks predicate pushdown, which would repeat the parsing for each later filter.
    return (
        lines.selectExpr(*keep_columns, f"{text.split_on_spaces('line')} AS _fields")
        .selectExpr(
            "*",
            f"explode_outer(array({numeric_fields_sql(schema, '_fields')})) AS _numbers",
        )
        .selectExpr(
            *keep_columns,
            "CAST(size(_fields) AS BIGINT) AS n_fields",
            *typed_field_exprs(schema, "_fields", "_numbers"),
        )
    )


def parse_keys(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse only the columns up to and including ``cycle``, which is enough to compute unit lifetimes."""
    key_schema = schema[: schema.names.index("cycle") + 1]
    line_prefixes = lines.selectExpr(
        *map(quoted, keep), f"{text.leading_fields('line', len(key_schema))} AS line"
    )
    return parse_lines(line_prefixes, key_schema, keep).drop("n_fields")


def parse_raw_readings(raw: DataFrame) -> DataFrame:
    """Parse raw lines into typed readings with their arrival hour, dropping rows with a null unit key."""
    return (
        parse_lines(raw, RAW_LINE_SCHEMA, keep=HOUR_COLUMNS)
        .filter(all_not_null(*UNIT_KEY))
        .select(*RAW_LINE_SCHEMA.names, *HOUR_COLUMNS)
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Deduplicate and parse records, keeping ``line`` and adding a ``status`` that names the first failed check."""
    deduplicated = records.select("record_id", "line").distinct()
    status_expr = f"""CASE WHEN n_fields = 0 THEN 'blank'
                      WHEN n_fields < {len(RAW_LINE_SCHEMA)} THEN 'too_few_fields'
                      WHEN n_fields > {len(RAW_LINE_SCHEMA)} THEN 'too_many_fields'
                      WHEN NOT ({all_not_null(*READING_KEY)}) THEN 'bad_key'
                      WHEN NOT ({all_not_null(*MEASURES)}) THEN 'bad_value'
                      ELSE 'ok' END"""
    parsed = parse_lines(deduplicated, RAW_LINE_SCHEMA, keep=["record_id", "line"])
    return parsed.selectExpr(
        "record_id",
        f"{status_expr} AS status",
        "n_fields",
        *RAW_LINE_SCHEMA.names,
        "line",
    )
