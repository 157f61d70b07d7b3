"""Parse model monitoring JSON reports into DataFrames."""

from pyspark.sql import DataFrame

from wearline.functions.sql import literal
from wearline.operators.relational import aggregate

ENDPOINT_HOUR_KEY = ("endpoint_name", "hour_start")
DRIFT_CHECK = "baseline_drift_check"

# Statistics and constraints documents share this schema; each populates only its own fields.
# Counts are parsed as decimals because JSON writers may serialize an integer as 12.0.
BASELINE_DOCUMENT_SCHEMA = """STRUCT<features: ARRAY<STRUCT<
    name: STRING,
    inferred_type: STRING,
    completeness: DOUBLE,
    num_constraints: STRUCT<is_non_negative: BOOLEAN>,
    numerical_statistics: STRUCT<
        common: STRUCT<num_present: DECIMAL(19, 0), num_missing: DECIMAL(19, 0)>,
        mean: DOUBLE, std_dev: DOUBLE, min: DOUBLE, max: DOUBLE>>>>"""
VIOLATIONS_DOCUMENT_SCHEMA = """STRUCT<violations: ARRAY<STRUCT<
    feature_name: STRING, constraint_check_type: STRING, description: STRING>>>"""


def _parse_document_sql(json_col: str, schema: str) -> str:
    """Build a SQL expression that parses ``json_col``, yielding null unless it is a single complete JSON value.

    ``from_json`` ignores trailing text and may return partial results for truncated input, so the input is wrapped
    for two checks. Wrapped in an object, a trailing sentinel field is parsed only if the input terminates correctly.
    Wrapped in an array, it must produce exactly one element, which stops it from injecting fields into that object.
    """
    wrapped_json = f"""concat('{{"document": ', {json_col}, ', "is_whole": true}}')"""
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    parsed_json = f"from_json({wrapped_json}, {literal(f'document {schema}, is_whole BOOLEAN')}, {strict_options})"
    is_single_value = f"json_array_length(concat('[', {json_col}, ']')) = 1"
    return f"get(filter(array({parsed_json}), wrapper -> wrapper.is_whole AND {is_single_value}), 0).document"


def flatten_baselines(documents_df: DataFrame) -> DataFrame:
    """Explode the ``features`` array of statistics and constraints documents into one row per element."""
    features_df = documents_df.filter(
        "kind IN ('statistics', 'constraints')"
    ).selectExpr(
        "report_id",
        "endpoint_name",
        "kind",
        f"posexplode({_parse_document_sql('body', BASELINE_DOCUMENT_SCHEMA)}.features) AS (index, entry)",
    )
    stats_field = "entry.numerical_statistics"
    return features_df.selectExpr(
        "report_id",
        "index + 1L AS position",
        "endpoint_name",
        "kind",
        "entry.name AS feature",
        "entry.inferred_type",
        f"try_cast({stats_field}.common.num_present AS BIGINT) AS num_present",
        f"try_cast({stats_field}.common.num_missing AS BIGINT) AS num_missing",
        f"{stats_field}.mean",
        f"{stats_field}.std_dev",
        f"{stats_field}.min AS min_value",
        f"{stats_field}.max AS max_value",
        "entry.completeness",
        "entry.num_constraints.is_non_negative",
    )


def latest_violation_reports(documents_df: DataFrame) -> DataFrame:
    """Return the latest parseable violations report per endpoint and hour, with null fields if there is none."""
    reports_df = documents_df.filter("kind = 'violations'").selectExpr(
        *ENDPOINT_HOUR_KEY,
        "report_id",
        f"{_parse_document_sql('body', VIOLATIONS_DOCUMENT_SCHEMA)}.violations AS violations",
    )
    latest_expr = "max_by(struct(report_id, violations), IF(violations IS NULL, NULL, report_id)) AS latest"
    return aggregate(reports_df, ENDPOINT_HOUR_KEY, latest_expr).select(
        *ENDPOINT_HOUR_KEY, "latest.*"
    )


def flatten_violations(reports_df: DataFrame) -> DataFrame:
    """Explode the ``violations`` array into one row per violation, with a 1-based ``position``."""
    violations_df = reports_df.selectExpr(
        *ENDPOINT_HOUR_KEY, "report_id", "posexplode(violations) AS (index, entry)"
    )
    return violations_df.selectExpr(
        *ENDPOINT_HOUR_KEY, "report_id", "index + 1L AS position", "entry.*"
    )


def count_violations(reports_df: DataFrame) -> DataFrame:
    """Count violations per report. A null array yields nulls so it is not mistaken for zero violations."""
    drift_violations = (
        f"filter(violations, entry -> entry.constraint_check_type = '{DRIFT_CHECK}')"
    )
    return reports_df.selectExpr(
        *ENDPOINT_HOUR_KEY,
        "report_id",
        "CAST(array_size(violations) AS BIGINT) AS n_violations",
        "CAST(array_size(array_distinct(array_compact(violations.feature_name))) AS BIGINT) AS n_features",
        f"CAST(array_size({drift_violations}) AS BIGINT) AS n_drift",
        "array_size(violations) > 0 AS retrain",
    )
