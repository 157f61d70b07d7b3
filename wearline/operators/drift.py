"""Measure drift as the Kolmogorov-Smirnov (KS) distance: the maximum difference between two empirical CDFs."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from wearline.functions import text
from wearline.functions.sql import literal, names, quoted
from wearline.operators.baseline import (
    NUM_BINS,
    Baseline,
    FeatureBaseline,
    count_bins,
    baseline_attribute_sql,
)
from wearline.operators.joins import join_lookup
from wearline.operators.ordering import add_running_totals
from wearline.operators.payloads import explode_requests
from wearline.operators.quantiles import estimate_quantiles, value_counts
from wearline.operators.relational import aggregate, map_slots_to_names, unpivot_columns
from wearline.schema import FEATURES

DRIFT_THRESHOLD = 0.1
_N_QUANTILES = 400


def _scaled_cdf_difference_sql(baseline_count: str, observed_count: str) -> str:
    """Build SQL for the CDF difference times ``n_baseline * n_values``: an integer, so comparisons are exact."""
    decimal_type = "DECIMAL(18, 0)"
    return f"""abs(CAST({baseline_count} AS {decimal_type}) * CAST(n_values AS {decimal_type})
                   - CAST({observed_count} AS {decimal_type}) * CAST(n_baseline AS {decimal_type}))"""


def _compute_ks_distance(
    cumulative_counts_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Compute ``distance`` and ``drifted`` from both sides' exclusive and inclusive cumulative counts per observed value.

    Between these values the group's CDF is constant and the baseline's is non-decreasing, so the maximum difference
    occurs at one of them, and no group needs to be joined to the baseline's other values.
    """
    diff_exprs = (
        _scaled_cdf_difference_sql("baseline_below", "n_through - n"),
        _scaled_cdf_difference_sql("baseline_through", "n_through"),
    )
    keys = [*by, "slot", "n_baseline", "n_values"]
    scale_expr = _scaled_cdf_difference_sql("n_baseline", "0")
    threshold_ratio = Fraction(str(threshold))
    return aggregate(
        cumulative_counts_df, keys, f"max(greatest({', '.join(diff_exprs)})) AS gap"
    ).selectExpr(
        *map(quoted, keys),
        f"CAST(gap AS DOUBLE) / CAST({scale_expr} AS DOUBLE) AS distance",
        f"gap * {threshold_ratio.denominator} > {scale_expr} * {threshold_ratio.numerator} AS drifted",
    )


def compute_exact_drift(
    baseline_df: DataFrame,
    observed_df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str] = FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each group's exact KS distance from the baseline, for every ``feature`` with values on both sides."""
    group_keys = [*by, "slot"]
    observed_ranks_df = add_running_totals(
        value_counts(
            unpivot_columns(observed_df, columns, keep=by), "value", group_keys
        ),
        ["n"],
        "value",
        group_keys,
    )
    tagged_values_df = (
        unpivot_columns(baseline_df, columns)
        .filter("value IS NOT NULL")
        .selectExpr("*", "1 AS baseline")
    )
    tagged_values_df = tagged_values_df.unionByName(
        observed_ranks_df.selectExpr("slot", "value", "0 AS baseline")
    )
    baseline_ranks_df = add_running_totals(
        aggregate(tagged_values_df, ["slot", "value"], "sum(baseline) AS baseline"),
        ["baseline"],
        "value",
        ["slot"],
    )
    cumulative_counts_df = join_lookup(
        observed_ranks_df,
        baseline_ranks_df.filter("baseline_total > 0"),
        ["slot", "value"],
    ).selectExpr(
        "*",
        "baseline_through - baseline AS baseline_below",
        "baseline_total AS n_baseline",
        "n_total AS n_values",
    )
    return map_slots_to_names(
        _compute_ks_distance(cumulative_counts_df, by, threshold), columns
    )


def estimate_drift(
    baseline_df: DataFrame,
    observed_df: DataFrame,
    columns: Sequence[str] = FEATURES,
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Estimate the KS distance of every ``feature`` to within 0.02, in one pass that shuffles only quantile sketches.

    Each side is approximated by evenly spaced quantiles. Errors are in rank, so outliers do not affect them: under
    0.008 for each side's sketch, and 0.00125 for the spacing of its quantiles.
    """
    probabilities = [(index + 0.5) / _N_QUANTILES for index in range(_N_QUANTILES)]

    def sketch_quantiles(
        df: DataFrame, count_alias: str, quantiles_alias: str
    ) -> DataFrame:
        return estimate_quantiles(df, columns, probabilities).selectExpr(
            "slot", f"n AS {count_alias}", f"quantiles AS {quantiles_alias}"
        )

    quantiles_df = sketch_quantiles(baseline_df, "n_baseline", "expected").join(
        sketch_quantiles(observed_df, "n_values", "observed"), "slot"
    )
    keys = ["slot", "n_baseline", "n_values"]
    cdf_steps_df = quantiles_df.selectExpr(
        *keys,
        """inline(concat(transform(expected, point -> struct(point AS value, 1 AS move)),
                         transform(observed, point -> struct(point AS value, -1 AS move))))""",
    )
    cdf_diffs_df = cdf_steps_df.selectExpr(
        *keys, "sum(move) OVER (PARTITION BY slot ORDER BY value) AS gap"
    )
    distances_df = aggregate(
        cdf_diffs_df, keys, f"max(abs(gap)) / {_N_QUANTILES} AS distance"
    )
    return map_slots_to_names(
        distances_df.selectExpr("*", f"distance > {literal(threshold)} AS drifted"),
        columns,
    )


def count_request_bins(
    calls_df: DataFrame, baseline: Baseline, by: Sequence[str]
) -> DataFrame:
    """Apply ``count_bins`` to scoring requests. Field k maps to feature k regardless of the line's field count."""
    values_expr = text.parse_numbers(f"slice(fields, 1, {len(FEATURES)})")
    values_df = explode_requests(calls_df, by).selectExpr(
        *by, f"posexplode({values_expr}) AS (slot, value)"
    )
    return count_bins(values_df, baseline, FEATURES, by)


def compute_binned_drift(
    bin_counts_df: DataFrame,
    baseline: Baseline,
    by: Sequence[str],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute the KS distance between each group's bin counts and the baseline's, for every ``feature`` counted."""
    # Element b + 1 counts the baseline's values below bin b, for b from -1 to one past the overflow bin.
    baseline_cumulative = [
        list(
            accumulate(
                [
                    0,
                    0,
                    *baseline.get(feature, FeatureBaseline()).bin_counts[:NUM_BINS],
                    0,
                ]
            )
        )
        for feature in FEATURES
    ]
    feature_window = f"PARTITION BY {names([*by, 'slot'])}"
    cumulative_counts_df = bin_counts_df.selectExpr(
        "*", f"{literal(baseline_cumulative)}[slot] AS cumulative"
    ).selectExpr(
        "*",
        f"sum(n) OVER ({feature_window} ORDER BY bin) AS n_through",
        f"sum(n) OVER ({feature_window}) AS n_values",
        "cumulative[bin + 1] AS baseline_below",
        "cumulative[bin + 2] AS baseline_through",
        f"{baseline_attribute_sql(baseline, FEATURES, 'n_present')} AS n_baseline",
    )
    return map_slots_to_names(
        _compute_ks_distance(cumulative_counts_df, by, threshold), FEATURES
    ).drop("n_baseline")
