"""Test water-filling against hand-computed allocations and check that sampling meets per-source targets."""

import random
from collections import Counter

import pytest

from tests.llm.corpora import table, with_conflicting_columns
from wearline.llm.mixing import (
    assign_repeats,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    water_fill,
    with_word_counts,
)

DOCS_SCHEMA = "doc_id bigint, text string, source string"


@pytest.mark.parametrize(
    ("budget", "expected"),
    [
        (60, [20, 20, 20, 0, 0]),
        # Redistributing the first source's excess pushes the second over its cap as well.
        (330, [30, 120, 180, 0, 0]),
        (10**6, [30, 120, 3000, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(
    spark, budget, expected
):
    rows = [
        ("a", 10, 1.0),
        ("b", 40, 1.0),
        ("c", 1000, 1.0),
        ("d", 0, 5.0),
        ("e", 500, 0.0),
    ]
    targets_df = water_fill(
        table(spark, rows, "source string, source_size bigint, weight double"),
        budget,
        max_epochs=3,
    )
    assert [row.target for row in sorted(targets_df.collect())] == pytest.approx(
        expected
    )


def test_sources_are_within_half_a_document_of_target_regardless_of_partitioning(
    spark, as_if_large
):
    rng = random.Random(0)
    sources = rng.choices(["Z", "a", "é", "😀", None], (60, 25, 2, 8, 5), k=900)
    word_counts_df = with_word_counts(
        table(
            spark,
            [
                (doc_id, "w " * rng.randint(0, 40), source)
                for doc_id, source in enumerate(sources)
            ],
            DOCS_SCHEMA,
        )
    )
    plan_df = plan_mix(word_counts_df, cyclic_weights((1, 2, 3)))
    rows = assign_repeats(word_counts_df, plan_df).collect()

    assert {row.source: row.weight for row in plan_df.collect()} == {
        "Z": 1,
        "a": 2,
        "é": 3,
        "😀": 1,
        None: 2,
    }
    targets = {row.source: row.target for row in rows}
    sampled_sizes = Counter()
    for row in rows:
        sampled_sizes[row.source] += row.size * row.repeats
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert all(
        abs(sampled_sizes[source] - target) <= 20 for source, target in targets.items()
    )
    assert (
        {row.repeats for row in rows if row.source == "é"}
        == {3}
        == {max(row.repeats for row in rows)}
    )

    def get_sampling_cutoffs(plan_df):
        return dict(plan_df.select("source", "last_draw").collect())

    assert get_sampling_cutoffs(
        plan_mix(word_counts_df.repartition(7), cyclic_weights((1, 2, 3)))
    ) == get_sampling_cutoffs(plan_df)
    assert get_sampling_cutoffs(
        plan_mix(word_counts_df, cyclic_weights((1, 2, 3)), seed=1)
    ) != get_sampling_cutoffs(plan_df)


def test_edge_case_rows_are_upsampled_with_passthrough_columns(spark):
    long_text = "x " * 300_000
    rows = [
        (1, "a\tb", None),
        (1, "a\tb", None),
        (None, "c", None),
        (2, None, None),
        (3, long_text, "big"),
        (4, "", "void"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA), "draw", "weight", "seed", "target"
    )
    mixed_rows = mix_sources(docs, named_weights({None: 1, "void": 1})).collect()
    assert Counter((row.doc_id, row.text) for row in mixed_rows) == {
        (1, "a\tb"): 6,
        (None, "c"): 3,
        (2, None): 3,
    }
    assert {(row.draw, row.weight, row.seed, row.target) for row in mixed_rows} == {
        ("draw", "weight", "seed", 15.0)
    }


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(table(spark, [], DOCS_SCHEMA), cyclic_weights((1, 2))).isEmpty()
