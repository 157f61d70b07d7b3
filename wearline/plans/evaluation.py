"""Queries that evaluate logged model predictions and hyperparameter tuning jobs."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.bins import bucketize
from wearline.operators import bootstrap, evaluation, maintenance, trials
from wearline.operators.labeling import (
    label_truncated,
    get_last_cycles,
    compute_true_lifetimes,
)
from wearline.operators.ordering import number_rows
from wearline.operators.quantiles import describe, quantile_edges
from wearline.operators.splits import VALIDATION, filter_validation_units
from wearline.schema import READING_KEY
from wearline.sources.tables import read_table

MODEL_DATASET_KEY = ("model_name", "dataset")


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _load_validation_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df, readings_df = _read_tables(
        spark, data_dir, "predictions", "readings"
    )
    return evaluation.compute_residuals(
        predictions_df, evaluation.get_validation_lifetimes(readings_df)
    )


def _load_all_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    lifetimes_df = evaluation.get_evaluation_lifetimes(
        *_read_tables(spark, data_dir, "readings", "test_readings", "rul_labels")
    )
    return evaluation.compute_residuals(
        read_table(spark, data_dir, "predictions"), lifetimes_df
    )


def _load_observed_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_last_cycles(read_table(spark, data_dir, "test_readings"), "length")


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of always predicting the training mean, the baseline any model must beat."""
    return evaluation.compute_mean_baseline(read_table(spark, data_dir, "readings"))


def evaluate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's bias, RMSE and R-squared on the validation engines."""
    return evaluation.compute_error_metrics(
        _load_validation_residuals(spark, data_dir), ["model_name"]
    ).drop("served_rmse")


def evaluate_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's test RMSE for both raw and served (rounded-up) predictions."""
    predictions_df, test_df, labels_df = _read_tables(
        spark, data_dir, "predictions", "test_readings", "rul_labels"
    )
    residuals_df = evaluation.compute_residuals(
        predictions_df, evaluation.get_test_lifetimes(test_df, labels_df)
    )
    return evaluation.compute_error_metrics(residuals_df, ["model_name"]).drop(
        "bias", "r2"
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by their RMSE improvement over the mean baseline on the validation and test sets."""
    baseline = evaluation.mean_training_label(read_table(spark, data_dir, "readings"))
    return evaluation.rank_models(_load_all_residuals(spark, data_dir), baseline)


def median_percent_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's median absolute percentage error (MdAPE) on the validation and test sets."""
    return evaluation.compute_median_percent_error(
        _load_all_residuals(spark, data_dir), MODEL_DATASET_KEY
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join labelled test readings to each model's latest prediction and compute the residual of the served value."""
    predictions_df, test_df, labels_df = _read_tables(
        spark, data_dir, "predictions", "test_readings", "rul_labels"
    )
    joined_df = evaluation.attach_predictions(
        label_truncated(test_df, compute_true_lifetimes(test_df, labels_df)),
        predictions_df,
    )
    return joined_df.select(
        "record_id",
        "model_name",
        *READING_KEY,
        "rul",
        "prediction",
        "served_cycles",
        "residual",
    )


def residual_stats_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's residuals per file to identify fleets with high bias or variance."""
    return describe(
        _load_all_residuals(spark, data_dir),
        "residual",
        [*MODEL_DATASET_KEY, "filename"],
        continuous=True,
    )


def residuals_by_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of each model's residuals per file and cycle."""
    return evaluation.compute_residual_moments(
        _load_all_residuals(spark, data_dir), [*MODEL_DATASET_KEY, "filename", "cycle"]
    )


def residuals_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize residuals per file and cycle decile. The test set reuses the validation decile edges."""
    decile_edges = quantile_edges(
        filter_validation_units(read_table(spark, data_dir, "readings")), "cycle"
    )
    bucket_expr = bucketize(
        "cycle", decile_edges, include_lowest=f"dataset = '{VALIDATION}'"
    )
    bucketed_df = (
        _load_all_residuals(spark, data_dir)
        .selectExpr("*", f"{bucket_expr} AS bucket")
        .filter("bucket IS NOT NULL")
    )
    return describe(
        bucketed_df,
        "residual",
        [*MODEL_DATASET_KEY, "filename", "bucket"],
        continuous=True,
    )


def residual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to residuals per model and dataset, ordered by file, engine and cycle."""
    columns = ["prediction_id", *READING_KEY, "residual"]
    residuals_df = _load_all_residuals(spark, data_dir).select(
        *MODEL_DATASET_KEY, *columns
    )
    numbered_df = number_rows(
        residuals_df, [*READING_KEY, "prediction_id"], by=MODEL_DATASET_KEY
    )
    return numbered_df.select(*MODEL_DATASET_KEY, "position", *columns)


def truncated_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE on cycles below the median observed test length, to explain the gap to test RMSE."""
    length_edges = quantile_edges(
        _load_observed_lengths(spark, data_dir), "length", parts=2
    )
    return evaluation.compute_truncated_rmse(
        _load_validation_residuals(spark, data_dir),
        length_edges[1] if length_edges else None,
    )


def bootstrap_truncated_rmse(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate validation RMSE with a bootstrap interval, truncating trajectories at sampled test lengths."""
    residuals_df = _load_validation_residuals(spark, data_dir)
    return bootstrap.bootstrap_truncated_rmse(
        residuals_df, _load_observed_lengths(spark, data_dir), seed
    )


def flag_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engines whose latest prediction is under 50 remaining cycles."""
    return maintenance.flag_maintenance(read_table(spark, data_dir, "predictions"))


def maintenance_policy_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's detected and missed failures and its warning lead times on the validation engines."""
    predictions_df, readings_df = _read_tables(
        spark, data_dir, "predictions", "readings"
    )
    return maintenance.evaluate_maintenance_policy(
        predictions_df, evaluation.get_validation_lifetimes(readings_df)
    )


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed trial with the lowest validation RMSE in each tuning job."""
    return trials.best_trials(read_table(spark, data_dir, "trials"))


def trial_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each trial's training and validation RMSE per boosting round from the training logs."""
    return trials.logged_curves(read_table(spark, data_dir, "trial_logs"))


def trial_best_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each trial's optimal early-stopping round from the training logs."""
    return trials.best_rounds(
        trials.logged_curves(read_table(spark, data_dir, "trial_logs"))
    )
