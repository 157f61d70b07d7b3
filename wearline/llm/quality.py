"""Quality filtering: apply two fixed rules, then filter the rest with an isolation forest on the rule statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, ceil, col, expr, lit

from wearline.llm.execution import bounded_sample, scratch_tables, ship_library
from wearline.llm.isolation_forest import IsolationForest, fit_isolation_forest
from wearline.operators.joins import join_skewed
from wearline.operators.relational import aggregate

BASE_FAILED_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_FEATURE_EXPRS = (
    "ln(n_words + 1)",
    "word_chars / greatest(n_words, 1)",
    "n_symbols / greatest(n_words, 1)",
    "n_letters / greatest(word_chars, 1)",
    "n_capitals / greatest(word_chars, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "ln(n_distinct_words + 2) / ln(n_words + 2)",
)
_FEATURE_VECTOR_EXPR = f"array({', '.join(_FEATURE_EXPRS)})"
# A feature may be constant across good documents (e.g. no symbols). Jitter lets the trees still split on it.
_JITTER = 0.005
_SCORE_BINS = 1000
_SCORING_BATCH_SIZE = 500


@dataclass(frozen=True)
class QualityModel:
    """An optional isolation forest fitted on good documents, and the maximum anomaly score to keep."""

    forest: IsolationForest | None = None
    threshold: float = 1.0


def _anomaly_score(
    spark: SparkSession, forest: IsolationForest | None, features_col: Column
) -> Column:
    if forest is None:
        return lit(0.5)
    broadcast_forest = spark.sparkContext.broadcast(forest)

    def score_batch(features: pa.Array) -> pa.Array:
        feature_matrix = features.flatten().to_numpy().reshape(len(features), -1)
        chunks = np.array_split(
            feature_matrix, len(feature_matrix) // _SCORING_BATCH_SIZE + 1
        )
        return pa.array(
            np.concatenate([broadcast_forest.value.scores(chunk) for chunk in chunks])
        )

    ship_library(spark)
    return arrow_udf(score_batch, "double").asNondeterministic()(features_col)


def calibrate_threshold(good: np.ndarray, bad: np.ndarray) -> int:
    """Return the highest histogram bin to keep, minimising the sum of both error rates. Ties use the middle bin."""
    errors = (
        1 - np.cumsum(good) / max(good.sum(), 1) + np.cumsum(bad) / max(bad.sum(), 1)
    )
    best_bins = np.flatnonzero(errors == errors.min())
    return int(best_bins[len(best_bins) // 2])


def fit_quality(
    stats_df: DataFrame,
    labels_df: DataFrame,
    n_trees: int = 200,
    subsample: int = 256,
    max_examples: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the rows from ``with_rule_statistics`` that pass the fixed rules and have a ``quality`` label.

    The trees draw their subsamples from a uniform sample of at most ``max_examples`` good documents, so low-quality
    text is not learned as normal. The threshold is calibrated on the scores of all labelled documents. Labels other
    than 0 and 1 are ignored, and a document with both is treated as 0. With fewer than two good documents, the model
    has no forest.
    """
    spark = stats_df.sparkSession
    doc_labels_df = aggregate(
        labels_df.filter("quality IN (0, 1)"), ["doc_id"], "min(quality) = 1 AS is_good"
    )
    features_df = stats_df.filter(f"NOT ({BASE_FAILED_CONDITION})").selectExpr(
        "doc_id", f"{_FEATURE_VECTOR_EXPR} AS point"
    )
    with scratch_tables(spark) as store:
        labelled_df = store(join_skewed(features_df, doc_labels_df, ["doc_id"]))
        sample = np.array(
            bounded_sample(labelled_df.filter("is_good"), max_examples, seed)
            .toArrow()["point"]
            .to_pylist()
        )
        if len(sample) < 2:
            return QualityModel()
        noise = np.random.default_rng(seed).uniform(-_JITTER, _JITTER, sample.shape)
        forest = fit_isolation_forest(sample + noise, n_trees, subsample, seed)
        score_bin = ceil(_anomaly_score(spark, forest, col("point")) * _SCORE_BINS)
        bin_counts = (
            labelled_df.withColumn("step", score_bin)
            .groupBy("is_good", "step")
            .count()
            .collect()
        )

    histograms = {
        is_good: np.zeros(_SCORE_BINS + 1, np.int64) for is_good in (True, False)
    }
    for is_good, score_bin, count in bin_counts:
        histograms[is_good][score_bin] = count
    return QualityModel(
        forest, calibrate_threshold(histograms[True], histograms[False]) / _SCORE_BINS
    )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed``, ``anomaly_score`` and ``kept`` to the output of ``with_rule_statistics``.

    A text fails the fixed rules if it is null, has fewer than 50 words, or more than half of its words are repeats.
    Other texts are kept unless their score exceeds the threshold. Without a forest, all scores are 0.5.
    """
    score_col = _anomaly_score(
        stats_df.sparkSession, model.forest, expr(_FEATURE_VECTOR_EXPR)
    )
    scored_df = stats_df.withColumns(
        {"base_failed": expr(BASE_FAILED_CONDITION), "anomaly_score": score_col}
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("anomaly_score") <= model.threshold)
    )
