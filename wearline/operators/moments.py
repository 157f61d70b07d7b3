"""Mergeable hourly moments and cumulative statistics.

Variance is tracked as the sum of squared deviations from the mean and merged with the formula of Chan, Golub and
LeVeque. Raw sums of squares would suffer catastrophic cancellation, since sensors vary by hundredths around
values in the thousands.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import names
from wearline.operators.relational import aggregate, map_slots_to_names, unpivot_columns
from wearline.schema import FEATURES, HOUR_COLUMNS

# Aggregate expressions that merge at most two rows of ``compute_hourly_moments`` output.
MERGE_MOMENTS_EXPRS = (
    "sum(n) AS n",
    "try_divide(sum(n * mean), sum(n)) AS mean",
    "sum(squares) + try_divide(pow(max(mean) - min(mean), 2) * min(n) * max(n), sum(n)) AS squares",
    "min(min_value) AS min_value",
    "max(max_value) AS max_value",
)


def compute_hourly_moments(
    readings: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute the count, mean, sum of squared deviations, min and max per arrival hour and ``feature``."""
    moments = aggregate(
        unpivot_columns(readings, columns, keep=HOUR_COLUMNS),
        [*HOUR_COLUMNS, "slot"],
        "count(value) AS n",
        "avg(value) AS mean",
        "var_pop(value) * count(value) AS squares",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    return map_slots_to_names(moments, columns)


def compute_cumulative_moments(moments: DataFrame) -> DataFrame:
    """Compute each feature's cumulative statistics as of every hour. Window partitions hold one row per hour."""
    cumulative_window = (
        f"PARTITION BY feature ORDER BY {names(HOUR_COLUMNS)} ROWS UNBOUNDED PRECEDING"
    )
    preceding_window = f"PARTITION BY feature ORDER BY {names(HOUR_COLUMNS)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_stats = moments.selectExpr(
        *HOUR_COLUMNS,
        "feature",
        "n AS n_new",
        "squares",
        f"mean - try_divide(sum(n * mean) OVER ({preceding_window}), sum(n) OVER ({preceding_window})) AS shift",
        f"sum(n) OVER ({cumulative_window}) AS n",
        f"try_divide(sum(n * mean) OVER ({cumulative_window}), sum(n) OVER ({cumulative_window})) AS mean",
        f"min(min_value) OVER ({cumulative_window}) AS min_value",
        f"max(max_value) OVER ({cumulative_window}) AS max_value",
    )
    squared_deviations = f"sum(squares + coalesce(try_divide(shift * shift * n_new * (n - n_new), n), 0)) OVER ({cumulative_window})"
    return running_stats.selectExpr(
        *HOUR_COLUMNS,
        "feature",
        "n_new",
        "n",
        "IF(min_value = max_value, min_value, mean) AS mean",
        f"CASE WHEN min_value < max_value THEN sqrt({squared_deviations} / (n - 1)) WHEN n > 1 THEN 0D END AS std",
        "min_value",
        "max_value",
    )
