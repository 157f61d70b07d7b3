"""Test character n-gram models against the textbook Kneser-Ney recursion, and language ID on unseen text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit

from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from wearline.llm.kneser_ney import (
    extract_character_ngrams,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
    compute_probabilities,
)
from wearline.llm.language import fit_language_identifier, identify_languages

LABELLED_SCHEMA = "text string, lang string"
TRAINING_TEXTS = [generate_text(60, seed, "south") for seed in range(8)] + [
    "",
    "12, É!",
]


def extract_ngrams(text: str) -> list[str]:
    padded = "   " + re.sub(r"[\W\d_]+", " ", text.lower()).lstrip()
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def textbook_cross_entropy(text: str) -> float:
    counts_by_order = {
        4: Counter(
            ngram
            for training_text in TRAINING_TEXTS
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in (3, 2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 2.0**-16
        ngram_counts = counts_by_order[len(ngram)]
        successor_counts = [
            n for other, n in ngram_counts.items() if other[:-1] == ngram[:-1]
        ]
        count_of_counts = Counter(ngram_counts.values())
        if not successor_counts:
            return compute_probability(ngram[1:])
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 3
        )
        return (
            max(ngram_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in extract_ngrams(text)
    ) / max(len(extract_ngrams(text)), 1)


@pytest.fixture(scope="module")
def counts(spark):
    return count_ngrams(
        table(spark, [(text, "south") for text in TRAINING_TEXTS], LABELLED_SCHEMA),
        length("text") % 2 == 0,
    )


def test_cross_entropies_match_reference_implementation(counts):
    texts = [generate_text(30, 99, "south"), "", "  ¿Kato, да?", "é", "7"]
    entropies, _ = compute_cross_entropies(
        [estimate_models(counts, 10**6)["south"]], pa.array(texts)
    )
    assert entropies[0] == pytest.approx(list(map(textbook_cross_entropy, texts)))


def test_pruned_model_respects_max_grams_and_stays_normalized(counts):
    model = estimate_models(counts, max_grams=150)["south"]
    assert 50 < len(model.shares.hashes) <= 150
    context = extract_character_ngrams(pa.array(["belm"]))[0][-1] & np.uint64(2**48 - 1)
    (next_char_probs,) = compute_probabilities(
        [model], context | np.arange(2**16, dtype=np.uint64) << np.uint64(48)
    )
    # Skip code 0, which is reserved for "no character".
    assert next_char_probs[1:].sum() == pytest.approx(1, abs=1e-6)


def test_pruning_preserves_low_resource_language(spark):
    rows = [(generate_text(2000, seed), "north") for seed in range(100)] + [
        (generate_text(16, 1, "south"), "south")
    ]
    identifier = fit_language_identifier(
        table(spark, rows, LABELLED_SCHEMA), max_grams=600
    )
    predictions = collect_sorted_by_id(
        identify_languages(
            make_documents_df(
                spark, [generate_text(40, 900), generate_text(40, 901, "south")]
            ),
            identifier,
        )
    )

    assert [row.lang_pred for row in predictions] == ["north", "south"]
    assert sum(len(model.shares.hashes) for model in identifier.models.values()) <= 600


def test_languages_share_ngram_budget_and_insufficient_budget_raises(spark):
    rows = [(generate_text(20_000, 1), "north"), ("Belmé dorvin.", "south")]
    skewed_counts = count_ngrams(table(spark, rows, LABELLED_SCHEMA), lit(False))

    def get_model_sizes(max_grams: int) -> list[int]:
        return [
            len(model.shares.hashes)
            for model in estimate_models(skewed_counts, max_grams).values()
        ]

    large_size, small_size = get_model_sizes(10**6)
    assert get_model_sizes(large_size + small_size) == [large_size, small_size]
    pruned_size, unpruned_size = get_model_sizes(large_size // 2)
    assert (
        unpruned_size == small_size
        and large_size // 4 < pruned_size <= large_size // 2 - small_size
    )
    with pytest.raises(ValueError, match="leaves no model"):
        get_model_sizes(1)


def test_identifies_known_languages_and_rejects_other_text(spark):
    rows = [
        (generate_text(20 + seed % 90, seed, lang), lang)
        for seed in range(150)
        for lang in ("north", "south")
    ]
    identifier = fit_language_identifier(
        table(spark, [*rows, rows[0], (None, "north"), ("xyz", None)], LABELLED_SCHEMA)
    )
    unseen_texts = [
        generate_text(n_words, 1000 + n_words, lang)
        for lang in SYLLABLES
        for n_words in (3, 40, 150_000)
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*unseen_texts, None, "", "12 + 3 = 😀"]),
        "score",
        "lang",
    )
    predictions = collect_sorted_by_id(
        identify_languages(docs, identifier).drop("text")
    )

    assert [(row.lang_pred, row.rejected) for row in predictions[:6]] == [
        ("north", False)
    ] * 3 + [("south", False)] * 3
    assert all(0.9 < row.score <= 1 for row in predictions[:6])
    assert all(
        row.rejected and row.lang_pred in ("north", "south") for row in predictions[6:9]
    )
    assert [
        (row.lang_pred, row.score, row.rejected, row.lang) for row in predictions[9:]
    ] == [("und", 0, True, "lang")] * 3
    assert identify_languages(make_documents_df(spark, []), identifier).isEmpty()


def test_predicts_undetermined_without_training_data(spark):
    identifier = fit_language_identifier(table(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_documents_df(spark, ["kato"]), identifier)
        .first()
        .lang_pred
        == "und"
    )
