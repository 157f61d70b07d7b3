"""Evaluation metrics for remaining useful life (RUL) predictions.

A residual is truth minus prediction, so it is positive where RUL was underestimated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from wearline.functions.sql import literal, all_not_null
from wearline.functions.stats import r_squared, rmse, sample_std
from wearline.functions.targets import served_cycles
from wearline.operators.joins import join_lookup, join_skewed
from wearline.operators.labeling import get_last_cycles, compute_true_lifetimes
from wearline.operators.quantiles import describe
from wearline.operators.relational import aggregate, union_tagged
from wearline.operators.selection import truncate_cycles
from wearline.operators.splits import (
    TRAIN,
    VALIDATION,
    summarize_labels_by_unit,
    filter_training_units,
    filter_validation_units,
)
from wearline.schema import READING_KEY, UNIT_KEY

TEST = "test"


def get_validation_lifetimes(readings: DataFrame) -> DataFrame:
    """Return the ``life`` of each validation unit from run-to-failure readings."""
    return get_last_cycles(filter_validation_units(readings))


def get_test_lifetimes(truncated: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``life`` of each labelled test unit."""
    return compute_true_lifetimes(truncated, labels).selectExpr(
        *UNIT_KEY, "max_cycles AS life"
    )


def get_evaluation_lifetimes(
    readings: DataFrame, truncated: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return the ``life`` of every validation and test unit, tagged with its ``dataset``."""
    return union_tagged(
        {
            VALIDATION: get_validation_lifetimes(readings),
            TEST: get_test_lifetimes(truncated, labels),
        },
        "dataset",
    )


def compute_residuals(predictions: DataFrame, lifetimes: DataFrame) -> DataFrame:
    """Return the predictions for units with a known ``life``, adding ``truth`` and a non-null ``residual``."""
    joined = join_lookup(
        predictions.filter(all_not_null("cycle", "prediction")),
        lifetimes.filter(all_not_null("life")),
        UNIT_KEY,
    )
    return joined.selectExpr(
        "*", "life - cycle AS truth", "life - cycle - prediction AS residual"
    ).drop("life")


def compute_error_metrics(residuals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute counts, bias, RMSE and R squared per group; ``served_rmse`` uses predictions rounded up."""
    served_residual = f"truth - {served_cycles('prediction')}"
    return aggregate(
        residuals,
        by,
        "count(*) AS n",
        "count(DISTINCT filename, unit_number) AS n_units",
        "avg(residual) AS bias",
        f"{rmse('residual')} AS rmse",
        f"{r_squared('truth', 'residual')} AS r2",
        f"{rmse(served_residual)} AS served_rmse",
    )


def compute_residual_moments(residuals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the count, mean and sample standard deviation of the residuals in each group."""
    return aggregate(
        residuals,
        by,
        "count(*) AS n",
        "avg(residual) AS mean",
        f"{sample_std('residual')} AS std",
    )


def compute_median_percent_error(residuals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``mdape``, the exact median absolute percent error, skipping rows at failure (``truth`` is 0)."""
    errors = residuals.filter("truth != 0").selectExpr(
        "*", "100 * abs(residual) / abs(truth) AS percent_error"
    )
    return describe(errors, "percent_error", by, continuous=True).selectExpr(
        *by, "n", "q50 AS mdape"
    )


def mean_training_label(readings: DataFrame) -> Column:
    """Return the mean RUL over all rows of the training units, as a scalar subquery."""
    label_stats = summarize_labels_by_unit(filter_training_units(readings))
    return aggregate(
        label_stats, [], "try_divide(sum(label_sum), sum(n_labels))"
    ).scalar()


def compute_mean_baseline(readings: DataFrame) -> DataFrame:
    """Return one row with the mean training label as ``prediction`` and its ``rmse`` on the validation set."""
    label_stats = summarize_labels_by_unit(readings.filter(all_not_null("cycle")))
    squared_error = (
        "n_labels * (label_variance + pow(label_sum / n_labels - prediction, 2))"
    )
    validation_filter = f"FILTER (WHERE split = '{VALIDATION}')"
    return aggregate(
        label_stats.withColumn("prediction", mean_training_label(readings)),
        [],
        f"coalesce(sum(n_labels) FILTER (WHERE split = '{TRAIN}'), 0) AS n_train",
        f"coalesce(sum(n_labels) {validation_filter}, 0) AS n_validation",
        "max(prediction) AS prediction",
        f"sqrt(sum({squared_error}) {validation_filter} / sum(n_labels) {validation_filter}) AS rmse",
    )


def rank_models(residuals: DataFrame, baseline: Column) -> DataFrame:
    """Rank models per dataset by ``gain``, the relative RMSE improvement over ``baseline`` on the same rows."""
    errors = aggregate(
        residuals.withColumn("baseline", baseline),
        ["model_name", "dataset"],
        "count(*) AS n",
        f"{rmse('residual')} AS rmse",
        f"{rmse('truth - baseline')} AS baseline_rmse",
    )
    rank_window = "PARTITION BY dataset ORDER BY gain DESC NULLS LAST, model_name"
    return errors.selectExpr(
        "*", "1 - try_divide(rmse, baseline_rmse) AS gain"
    ).selectExpr("*", f"CAST(row_number() OVER ({rank_window}) AS BIGINT) AS place")


def attach_predictions(labelled: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join readings labelled with ``rul`` to each model's latest prediction, by reading key rather than position."""
    latest = aggregate(
        predictions.filter(all_not_null(*READING_KEY, "prediction")),
        ["model_name", *READING_KEY],
        "max_by(prediction, prediction_id) AS prediction",
    )
    served_expr = served_cycles("prediction")
    return join_skewed(labelled, latest, READING_KEY).selectExpr(
        "*", f"{served_expr} AS served_cycles", f"rul - {served_expr} AS residual"
    )


def compute_truncated_rmse(residuals: DataFrame, cutoff: float | None) -> DataFrame:
    """Compute each model's RMSE on all rows and on the rows before cycle ``cutoff``."""
    cycle_errors = aggregate(
        residuals,
        ["model_name", "cycle"],
        "count(*) AS n",
        "sum(pow(residual, 2)) AS squares",
    )
    rmse_expr = "sqrt(sum(squares) / sum(n))"
    overall = aggregate(
        cycle_errors, ["model_name"], "sum(n) AS n", f"{rmse_expr} AS rmse"
    )
    truncated = aggregate(
        truncate_cycles(cycle_errors, cutoff),
        ["model_name"],
        "sum(n) AS n_truncated",
        f"{rmse_expr} AS truncated_rmse",
    )
    return overall.join(truncated, "model_name", "left").selectExpr(
        "model_name",
        f"CAST({literal(cutoff)} AS DOUBLE) AS cutoff",
        "n",
        "rmse",
        "coalesce(n_truncated, 0) AS n_truncated",
        "truncated_rmse",
    )
