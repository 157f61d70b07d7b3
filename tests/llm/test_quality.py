"""Test rule statistics against reference counts, and the isolation forest on unseen types of low-quality text."""

import random
import re
from collections import Counter

import numpy as np

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from wearline.llm.isolation_forest import fit_isolation_forest
from wearline.llm.quality import calibrate_threshold, fit_quality, score_quality
from wearline.llm.rule_statistics import with_rule_statistics
from wearline.llm.texts import WORD_PATTERN

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_rule_statistics(text: str) -> dict[str, int]:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_distinct_words": len(set(words)),
    }


def test_rule_statistics_match_reference_implementation(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "a\n",
        "\r\n",
        "é😀",
        "\xa0",
        "#<",
        "\x0b",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1500)
    ] + [None, generate_text(200_000, 1)]
    rows = collect_sorted_by_id(
        with_rule_statistics(
            with_conflicting_columns(make_documents_df(spark, texts), "n_words")
        )
    )
    expected = [reference_rule_statistics(text or "") for text in texts]
    assert [{name: row[name] for name in expected[0]} for row in rows] == expected


def test_anomaly_scores_increase_with_distance_from_training_data():
    forest = fit_isolation_forest(
        np.random.default_rng(0).normal(size=(1000, 2)),
        n_trees=50,
        subsample=256,
        seed=0,
    )
    centre_score, edge_score, outlier_score, extreme_score = forest.scores(
        np.array([[0.0, 0], [2.5, 0], [6, 0], [60, 0]])
    )
    assert centre_score < 0.45 < edge_score < outlier_score < extreme_score < 1
    assert fit_isolation_forest(np.zeros((9, 2)), 3, 256, 0).scores(
        np.zeros((1, 2))
    ) == [0.5]


def test_threshold_is_midpoint_between_good_and_bad_scores():
    assert (
        calibrate_threshold(
            good=np.array([5, 9, 0, 0, 0, 0]), bad=np.array([0, 0, 0, 0, 2, 1])
        )
        == 2
    )


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    # Low-quality examples are synthetic text that is intentionally corrupted.
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
        str.upper,
    ]
    clean_texts = [generate_text(60 + seed, seed) for seed in range(400)]
    corrupted_texts = [
        corruptions[seed % 3](generate_text(80 + seed, seed)) for seed in range(60)
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*clean_texts, *corrupted_texts, None, generate_text(49, 1), "a b c " * 40],
        ),
        "kept",
        "point",
    )
    labels = [(doc_id, int(doc_id < 400)) for doc_id in range(0, 460, 2)] + [
        (0, 1),
        (1, None),
        (None, 0),
    ]
    stats_df = with_rule_statistics(docs)
    rows = collect_sorted_by_id(
        score_quality(
            stats_df, fit_quality(stats_df, table(spark, labels, LABELS_SCHEMA))
        )
    )

    assert sum(row.kept for row in rows[1:400:2]) >= 198
    assert not any(row.kept for row in rows[400:])
    assert [row.doc_id for row in rows if row.base_failed] == [460, 461, 462]
    assert rows[0].point == "point"


def test_only_base_rules_apply_without_labels(spark):
    stats_df = with_rule_statistics(
        make_documents_df(spark, [generate_text(50, 1), "short"])
    )
    model = fit_quality(stats_df, table(spark, [], LABELS_SCHEMA))
    assert [
        row.kept
        for row in collect_sorted_by_id(score_quality(stats_df.union(stats_df), model))
    ] == [True, True, False, False]
    assert score_quality(
        with_rule_statistics(make_documents_df(spark, [])), model
    ).isEmpty()
