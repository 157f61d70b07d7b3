"""Validate scoring requests against the constraints of a baseline.

Counting and validation are separate steps: counts are additive across batches, so a report can be updated with
late-arriving calls without reprocessing earlier ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions import text
from wearline.functions.sql import literal, names
from wearline.operators.baseline import INTEGRAL, Baseline, baseline_attribute_sql
from wearline.operators.payloads import explode_requests
from wearline.operators.relational import aggregate
from wearline.schema import FEATURES

# Sentinel slot for lines with the wrong field count, whose fields cannot be mapped to features.
_LINE_LEVEL_SLOT = -1


def count_defects(calls_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the request lines with each type of defect, per group and feature ``slot``."""
    n_features = len(FEATURES)
    values_expr = (
        f"IF(size(fields) = {n_features}, {text.parse_numbers('fields')}, NULL)"
    )
    fields_df = (
        explode_requests(calls_df, by)
        .selectExpr("*", f"posexplode_outer({values_expr}) AS (slot, value)")
        .selectExpr(
            *by,
            "size(fields) AS n_fields",
            "get(fields, slot) AS field",
            f"coalesce(slot, {_LINE_LEVEL_SLOT}) AS slot",
            "value",
        )
    )
    return aggregate(
        fields_df,
        [*by, "slot"],
        "count(*) AS n",
        f"count_if(n_fields < {n_features}) AS n_short",
        f"count_if(n_fields > {n_features}) AS n_long",
        "count_if(field = '') AS n_empty",
        "count_if(field != '' AND value IS NULL) AS n_not_number",
        "count_if(value != rint(value)) AS n_fractional",
        "count_if(value < 0) AS n_negative",
    )


def find_violations(
    defects_df: DataFrame, baseline: Baseline, by: Sequence[str]
) -> DataFrame:
    """Return one row per group, ``feature`` and failed ``check_name``. Field-count checks use feature ``*``."""

    def baseline_sql(attribute: str) -> str:
        return baseline_attribute_sql(baseline, FEATURES, attribute)

    failure_exprs = {
        "missing_column": "n_short",
        "extra_column": "n_long",
        "completeness": f"IF((n_lines - n_empty) / n_lines < {baseline_sql('completeness')}, n_empty, 0)",
        "data_type": f"n_not_number + IF({baseline_sql('inferred_type')} = '{INTEGRAL}', n_fractional, 0)",
        "non_negative": f"IF({baseline_sql('is_non_negative')}, n_negative, 0)",
    }
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in failure_exprs.items())
    # A line is counted either under the line-level slot or once under every feature.
    line_count_expr = f"sum(IF(slot IN ({_LINE_LEVEL_SLOT}, 0), n, 0)) OVER (PARTITION BY {names(by)})"
    return (
        defects_df.selectExpr("*", f"{line_count_expr} AS n_lines")
        .selectExpr(
            *by,
            f"coalesce(get({literal(FEATURES)}, slot), '*') AS feature",
            f"stack({len(failure_exprs)}, {stack_args}) AS (check_name, n_failed)",
            "n_lines",
        )
        .filter("n_failed > 0")
    )
