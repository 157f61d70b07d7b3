"""Queries that train, tune and apply remaining useful life (RUL) models."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import all_not_null
from wearline.functions.stats import rmse
from wearline.jobs.acceptance import evaluate_winner, shadow_score, summarize_shadow
from wearline.jobs.fleet import run_fleet_workflow
from wearline.jobs.training import report, serve_truncated, train_from_published
from wearline.models import experiments
from wearline.models.boosting import (
    DEFAULT_BOOSTING,
    BoostingParams,
    count_trees,
    fit_boosted,
    fit_until_no_gain,
    learning_curve,
    with_validation,
)
from wearline.models.fitting import (
    BOOSTING_ROWS_PER_TASK,
    FOREST_ROWS_PER_TASK,
    repartition_deterministically,
    prepare_train_validation,
)
from wearline.models.forest import DEFAULT_FOREST, ForestParams, fit_forest
from wearline.models.scoring import assess, feature_importances, score
from wearline.models.store import ModelStore
from wearline.models.tuning import Search, TrialRunner, tune
from wearline.operators.baseline import profile_baseline
from wearline.operators.features import (
    SMOOTHED_SENSORS,
    build_extended_features,
    build_labelled_examples,
)
from wearline.operators.labeling import label_truncated, compute_true_lifetimes
from wearline.operators.relational import aggregate, create_literal_dataframe
from wearline.operators.selection import select_series
from wearline.operators.splits import filter_training_units, filter_validation_units
from wearline.schema import (
    BIGINT,
    DOUBLE,
    FEATURES,
    HOUR_COLUMNS,
    LABEL,
    READING_KEY,
    STRING,
    build_schema,
)
from wearline.session import checkpoint, generate_work_path
from wearline.sources.published import publish_splits
from wearline.sources.tables import read_table, stream_table
from wearline.streaming.deployment import FLEET_DRIFT_LIMIT, Deployment
from wearline.streaming.scoring import read_score_log, score_readings

MODEL_NAME = "remaining_life"

# The defaults run only a few trials for speed. Pass a custom ``Search`` for more thorough tuning.
RANDOM_SEARCH = Search(n_trials=6)
ADAPTIVE_SEARCH = Search(n_trials=8, parallelism=4, adaptive=True)
# The second trial is intentionally invalid, to show how failed trials are recorded.
TRACKED_TRIALS = tuple(
    BoostingParams(120, depth, eta) for eta, depth in ((0.2, 5), (-1.0, 5), (0.5, 2))
)


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, generate_work_path(spark, "models"))


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_examples(
        read_table(spark, data_dir, "readings").drop(*HOUR_COLUMNS)
    )


def _load_train_validation(
    spark: SparkSession, data_dir: str, min_rows_per_task: int = BOOSTING_ROWS_PER_TASK
) -> tuple[DataFrame, DataFrame]:
    return prepare_train_validation(
        _load_examples(spark, data_dir), min_rows_per_task, cache=False
    )


def _load_extended_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_extended_features(read_table(spark, data_dir, "readings")).filter(
        all_not_null(*FEATURES)
    )


def _predict_validation(model: PipelineModel, validation_df: DataFrame) -> DataFrame:
    return score(model, validation_df).select(
        "record_id", *READING_KEY, LABEL, "prediction"
    )


def _create_store_with_model(
    spark: SparkSession, data_dir: str, params: BoostingParams
) -> ModelStore:
    store = _create_model_store(spark)
    train_df = repartition_deterministically(
        filter_training_units(_load_examples(spark, data_dir)), cache=False
    )
    store.save(MODEL_NAME, fit_boosted(train_df, params), asdict(params))
    return store


def train_forest(
    spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Train a random forest, report model and baseline error metrics, and return validation predictions."""
    train_df, validation_df = _load_train_validation(
        spark, data_dir, FOREST_ROWS_PER_TASK
    )
    model = fit_forest(train_df, params=params)
    report(
        spark,
        generate_work_path(spark, "reports"),
        "forest",
        asdict(assess(model, train_df, validation_df)),
    )
    return _predict_validation(model, validation_df)


def train_log_forest(
    spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Train a random forest on raw and smoothed sensors with a log-transformed target.

    Report error metrics and feature importances, and return validation predictions.
    """
    train_df, validation_df = prepare_train_validation(
        _load_extended_examples(spark, data_dir), FOREST_ROWS_PER_TASK
    )
    model = fit_forest(
        train_df, [*FEATURES, *SMOOTHED_SENSORS], params, on_log_scale=True
    )
    metrics = asdict(assess(model, train_df, validation_df)) | {
        "importances": feature_importances(model)
    }
    report(spark, generate_work_path(spark, "reports"), "log_forest", metrics)
    return score(model, validation_df).select(*READING_KEY, LABEL, "prediction")


def rank_feature_importances(
    spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Train a random forest and rank its features by importance."""
    train_df = repartition_deterministically(
        filter_training_units(_load_examples(spark, data_dir)),
        FOREST_ROWS_PER_TASK,
        cache=False,
    )
    ranked = enumerate(
        feature_importances(fit_forest(train_df, params=params)).items(), 1
    )
    rows = [(feature, importance, rank) for rank, (feature, importance) in ranked]
    return create_literal_dataframe(
        spark, rows, build_schema(feature=STRING, importance=DOUBLE, place=BIGINT)
    )


def compare_feature_sets(
    spark: SparkSession, data_dir: str, params: ForestParams = DEFAULT_FOREST
) -> DataFrame:
    """Evaluate whether a feature cross, smoothed sensors or a log-transformed target improves the random forest."""
    train_df, validation_df = prepare_train_validation(
        _load_extended_examples(spark, data_dir), FOREST_ROWS_PER_TASK
    )
    return experiments.compare_feature_sets(train_df, validation_df, params)


def train_boosted(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Publish both splits, use them to train and save a boosted model, and return validation predictions."""
    examples_df = build_labelled_examples(read_table(spark, data_dir, "readings"))
    path = generate_work_path(spark, "published")
    publish_splits(examples_df, path)
    model = train_from_published(path, _create_model_store(spark), MODEL_NAME, params)
    return _predict_validation(model, filter_validation_units(examples_df))


def boosting_learning_curve(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Return the training and validation RMSE after each boosting round."""
    train_df, validation_df = _load_train_validation(spark, data_dir)
    return learning_curve(fit_boosted(train_df, params), train_df, validation_df)


def train_with_early_stopping(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Train a boosted model until validation error stops improving, save it, and return validation predictions."""
    train_df, validation_df = _load_train_validation(spark, data_dir)
    model = fit_until_no_gain(with_validation(train_df, validation_df), params)
    n_trees = count_trees(model)
    _create_model_store(spark).save(
        MODEL_NAME, model, asdict(params) | {"n_trees": n_trees}
    )
    return _predict_validation(model, validation_df).selectExpr(
        "*", f"{n_trees}L AS n_trees"
    )


def tune_boosted(
    spark: SparkSession, data_dir: str, search: Search = RANDOM_SEARCH
) -> DataFrame:
    """Run a random search over boosting hyperparameters and return the trials."""
    trial_log = tune(
        *_load_train_validation(spark, data_dir),
        generate_work_path(spark, "search"),
        search,
    )
    return trial_log.trials().drop("status")


def tune_boosted_adaptive(
    spark: SparkSession, data_dir: str, search: Search = ADAPTIVE_SEARCH
) -> DataFrame:
    """Run a Bayesian search and return the trials. Each batch (``wave``) is guided by the scores of earlier ones."""
    trial_log = tune(
        *_load_train_validation(spark, data_dir),
        generate_work_path(spark, "search"),
        search,
    )
    tree_counts_df = aggregate(trial_log.curves(), ["trial"], "max(n_trees) AS n_trees")
    wave_expr = f"(trial - 1) DIV {search.parallelism} + 1 AS wave"
    return (
        trial_log.trials()
        .join(tree_counts_df, "trial", "left")
        .selectExpr("*", wave_expr)
    )


def track_tuning_trials(
    spark: SparkSession,
    data_dir: str,
    trials: Sequence[BoostingParams] = TRACKED_TRIALS,
    max_seconds: float | None = None,
) -> DataFrame:
    """Run the given trials and return their logged RMSE per round. A failed or stopped trial has a single row."""
    search = Search(len(trials), stop_early=False, max_seconds=max_seconds)
    runner = TrialRunner(
        *_load_train_validation(spark, data_dir),
        generate_work_path(spark, "search"),
        search,
    )
    runner.run(dict(enumerate(trials, 1)))
    rounds_df = (
        runner.trial_log.trials()
        .drop("validation_rmse")
        .join(runner.trial_log.curves(), "trial", "left")
    )
    return rounds_df.fillna({"n_trees": 0}).selectExpr(
        "trial",
        "n_trees",
        "status",
        "eta",
        "max_depth",
        "train_rmse",
        "validation_rmse",
        "is_best AND n_trees = max(n_trees) OVER (PARTITION BY trial) AS is_best",
    )


def evaluate_tuned_model(
    spark: SparkSession, data_dir: str, search: Search = RANDOM_SEARCH
) -> DataFrame:
    """Tune hyperparameters, reload the best model, and return its residuals on the validation and test sets."""
    train_df, validation_df = _load_train_validation(spark, data_dir)
    test_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("test_readings", "rul_labels")
    )
    return evaluate_winner(
        tune(train_df, validation_df, generate_work_path(spark, "search"), search),
        validation_df,
        test_df,
        labels_df,
    )


def retrain_on_new_files(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Compare, per file, a model retrained on all files with one trained on only the first file."""
    train_df, validation_df = _load_train_validation(spark, data_dir)
    return experiments.retrain_and_compare(
        train_df, validation_df, _create_model_store(spark), MODEL_NAME, params
    )


def serve_test_predictions(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Score all complete test readings with a saved model and return the predicted and actual RUL."""
    test_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("test_readings", "rul_labels")
    )
    return serve_truncated(
        _create_store_with_model(spark, data_dir, params),
        MODEL_NAME,
        test_df,
        labels_df,
    )


def score_stream(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Score the test readings as a stream with a saved model and return the score log."""
    model = _create_store_with_model(spark, data_dir, params).load(MODEL_NAME)
    path = generate_work_path(spark, "scores")
    score_readings(model, stream_table(spark, data_dir, "test_readings"), path)
    return read_score_log(spark, path)


def shadow_score_captures(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Replay captured requests through a newly trained candidate model and show which decisions would change.

    Validation metrics and a per-endpoint summary of the changes are written alongside the saved model.
    """
    store, (train_df, validation_df) = _create_model_store(
        spark
    ), _load_train_validation(spark, data_dir)
    fitted_model = fit_boosted(train_df, params)
    store.save("candidate", fitted_model, asdict(params))
    candidate_model = store.load("candidate")
    report(
        spark,
        store.folder,
        "candidate-errors",
        asdict(assess(fitted_model, train_df, validation_df)),
    )
    shadow_scores_df = checkpoint(
        shadow_score(candidate_model, read_table(spark, data_dir, "captures"))
    )
    summarize_shadow(shadow_scores_df).write.parquet(
        f"{store.folder}/candidate-by-endpoint"
    )
    return shadow_scores_df


def serve_and_monitor_model(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = DEFAULT_BOOSTING,
    drift_limit: float = FLEET_DRIFT_LIMIT,
) -> DataFrame:
    """Train a model on the first fleet, serve it to all test fleets, and return feature drift and RMSE per fleet."""
    store = _create_model_store(spark)
    examples_df = filter_training_units(_load_examples(spark, data_dir))
    train_df = repartition_deterministically(
        select_series(
            examples_df, aggregate(examples_df, [], "min(filename)").first()[0]
        )
    )
    store.save(
        MODEL_NAME,
        fit_boosted(train_df, params),
        asdict(params),
        profile_baseline(train_df, FEATURES),
    )
    deployment = Deployment(
        store, MODEL_NAME, generate_work_path(spark, "deployment"), drift_limit
    )
    deployment.serve(stream_table(spark, data_dir, "test_readings"))
    deployment.monitor()

    test_df, labels_df = (
        read_table(spark, data_dir, name) for name in ("test_readings", "rul_labels")
    )
    ground_truth_df = label_truncated(
        test_df, compute_true_lifetimes(test_df, labels_df)
    ).selectExpr("record_id AS capture_id", "rul")
    agg_exprs = (
        "count(response) AS n_scored",
        f"{rmse('rul - double(response)')} AS rmse",
    )
    metrics_df = aggregate(
        deployment.calls().join(ground_truth_df, "capture_id", "left"),
        ["endpoint_name"],
        *agg_exprs,
    )
    return (
        deployment.drift()
        .join(metrics_df, "endpoint_name")
        .withColumnRenamed("endpoint_name", "filename")
    )


def train_and_flag_fleet(
    spark: SparkSession, data_dir: str, params: BoostingParams = DEFAULT_BOOSTING
) -> DataFrame:
    """Label, publish, train and score in one run, then flag the in-service engines that need maintenance."""
    readings_df, in_service_df = (
        read_table(spark, data_dir, name) for name in ("readings", "test_readings")
    )
    return run_fleet_workflow(
        readings_df,
        in_service_df,
        generate_work_path(spark, "fleet"),
        "initial",
        params,
    )
