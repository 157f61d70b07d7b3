"""Test the FTRL learner against its published update rule, and the toxicity classifier on held-out documents."""

import math
import random

import numpy as np
import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    table,
    with_conflicting_columns,
    words,
)
from wearline.llm.ftrl import FtrlLearner, pack_features, unpack_features
from wearline.llm.toxicity import WordFeatures, fit_toxicity, score_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_updates_match_per_coordinate_rule():
    learner = FtrlLearner(alpha=0.3, beta=0.7, l1=0.4, l2=0.2)
    rng = random.Random(0)
    z = [0.0] * 6
    n = [0.0] * 6
    state = (np.zeros(6), np.zeros(6))

    def compute_weight(i):
        return (
            0.0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((0.7 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for _ in range(200):
        features = rng.sample(range(6), 3)
        label = int(0 in features)
        gradient = 1 / (1 + math.exp(-sum(map(compute_weight, features)))) - label
        for i in features:
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
        learner.learn(*state, np.array(features), label)
    assert learner.weights(*state) == pytest.approx(list(map(compute_weight, range(6))))


@pytest.mark.parametrize(
    "features",
    [[], [0], [0, 1, 255, 256, 70_000, 2**31 - 1], list(range(0, 90_000, 3))],
)
def test_packed_features_round_trip(features):
    assert (
        unpack_features(pack_features(np.array(features, np.int64))).tolist()
        == features
    )


def made_up_text(n: int) -> str:
    """Generate text containing both words of a fictional slur, one word apart only when ``n`` is a multiple of 4."""
    tokens = words(30, n)
    tokens[5], tokens[7 if n % 4 == 0 else 20] = "Zib,", "zob"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(
        spark,
        [(n, int(n % 4 == 0)) for n in range(600)]
        + [(1, None), (0, 0), (None, 1), (-5, 1)],
        LABELS_SCHEMA,
    )
    docs_df = make_documents_df(spark, map(made_up_text, range(600)))
    return fit_toxicity(
        docs_df.union(docs_df.limit(5)),
        labels_df,
        learner=FtrlLearner(shard_size=200),
        max_examples=550,
    )


def test_sharded_training_learns_skip_gram_with_sparse_weights(spark, model):
    held_out_rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, map(made_up_text, range(600, 800))), model
        )
    )
    assert [row.predicted for row in held_out_rows] == [
        int(n % 4 == 0) for n in range(200)
    ]
    assert 0 < len(model.sparse.weights) < 500


def test_scores_full_text_and_uses_intercept_for_empty_text(spark, model):
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [None, "", "…", "q " * 700_000 + "“ZIB” x zob"]),
        "score",
        "label",
    )
    null_text, empty, punctuation_only, long_doc = collect_sorted_by_id(
        score_toxicity(docs_df, model)
    )
    assert 0 < null_text.score == empty.score == punctuation_only.score < 0.5
    assert (long_doc.predicted, long_doc.label) == (1, "label")
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_learns_word_that_is_toxic_only_when_repeated(spark):
    texts = [
        " ".join(words(30, n) + ["zib", f"x{n}", f"y{n}"] * (n % 3)) for n in range(300)
    ]
    labels_df = table(spark, [(n, int(n % 3 == 2)) for n in range(150)], LABELS_SCHEMA)
    docs_df = make_documents_df(spark, texts)
    scored_rows = collect_sorted_by_id(
        score_toxicity(
            docs_df, fit_toxicity(docs_df, labels_df, learner=FtrlLearner(rounds=2))
        )
    )
    assert [row.predicted for row in scored_rows[150:]] == [
        int(n % 3 == 2) for n in range(150, 300)
    ]


def test_occurrences_are_counted_per_text_up_to_max_count():
    row_indices, features = WordFeatures(max_count=2).counted(
        np.array([1, 0, 0, 1, 0, 0]), np.array([7, 7, 7, 3, 7, 4])
    )
    assert list(zip(row_indices, features, strict=True)) == [
        (0, 8),
        (0, 14),
        (0, 15),
        (1, 6),
        (1, 14),
    ]


def test_model_fitted_without_labels_scores_one_half(spark):
    docs_df = make_documents_df(spark, ["some words"])
    untrained_model = fit_toxicity(
        docs_df, table(spark, [], LABELS_SCHEMA), learner=FtrlLearner(rounds=1)
    )
    assert score_toxicity(docs_df, untrained_model).first().score == 0.5
