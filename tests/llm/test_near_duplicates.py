"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    table,
    with_conflicting_columns,
    words,
)
from wearline.llm.collisions import EDGES_SCHEMA, find_tile_edges
from wearline.llm.components import connected_components
from wearline.llm.execution import scratch_tables
from wearline.llm.minhash import MinHash
from wearline.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def brute_force_clusters(texts: list[str | None], minhash: MinHash) -> list[tuple]:
    shingle_size = minhash.shingle_words
    tokenized_texts = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= minhash.min_percent * len(left | right):
            min_label, max_label = sorted((labels[left_id], labels[right_id]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def replace_random_words(tokens: list[str], n_edits: int, rng: random.Random) -> str:
    replacements = dict(
        zip(
            rng.sample(range(len(tokens)), n_edits),
            words(n_edits, rng.random()),
            strict=True,
        )
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(tokens))


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark, as_if_large):
    rng = random.Random(3)
    minhash = MinHash(shingle_words=3, min_percent=85)
    sliding_window_words = words(400, 9)
    texts = [
        replace_random_words(words(120, 1), rng.randint(0, 7), rng) for _ in range(150)
    ]
    texts += [
        replace_random_words(words(100, 1) + words(20, 2), rng.randint(0, 2), rng)
        for _ in range(60)
    ]
    texts += [" ".join(sliding_window_words[i : i + 100]) for i in range(0, 300, 7)]
    # The first pair shares 17 of 20 shingles (exactly the threshold); the second shares 16 of 20.
    texts += [
        " ".join(words(n, seed)) for n, seed in ((22, 4), (19, 4), (22, 5), (18, 5))
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), minhash, block_load=25_000
    )
    assert list(map(tuple, collect_sorted_by_id(clusters_df))) == brute_force_clusters(
        texts, minhash
    )


def test_keeps_one_row_per_cluster_with_passthrough_columns(spark):
    long_doc_words = words(150_000, 1)
    rows = [
        (7, " ".join(long_doc_words)),
        (-3, " ".join(long_doc_words[50:])),
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, None),
        (4, None),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), "kept", "signature", "row"
    )
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(docs).drop("text"))
    assert list(map(tuple, deduplicated_rows)) == [
        (doc_id, "kept", "signature", "row") for doc_id in (-3, 1, 2, 4)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_tile_emits_one_edge_per_near_duplicate_instead_of_all_pairs():
    minhash, rng = MinHash(), random.Random(0)
    sketches = minhash.sketch(
        pa.array([replace_random_words(words(300, 1), 1, rng) for _ in range(200)]),
        with_sets=True,
    )
    sketch_cols = {name: sketches.field(name) for name in ("signature", "shingles")}
    role_cols = {
        "component_id": range(200),
        "is_posted": [True] * 200,
        "is_probing": [True] * 200,
    }
    edges = find_tile_edges(
        minhash,
        pa.table({**sketch_cols, **role_cols, "prefix": sketch_cols["signature"]}),
    )
    assert edges.to_pydict() == {"node": list(range(1, 200)), "other": [0] * 199}


def test_minhash_collisions_match_expected_distribution():
    minhash = MinHash(shingle_words=1, min_percent=80)
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(offset, 45 + offset))
        for pair_id in range(2000)
        for offset in (0, 5)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(0.8 * 96, abs=0.3)
    assert match_counts.std() == pytest.approx(math.sqrt(96 * 0.8 * 0.2), rel=0.06)
    assert match_counts.min() >= minhash.min_matches
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(n_coordinates=4)


def test_connected_components_handles_long_shuffled_path(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        (max(pair), min(pair)) for pair in [*pairwise(path), (100, 101), (101, 100)]
    ]
    with scratch_tables(spark) as materialize:
        components = sorted(
            connected_components(
                table(spark, edges, EDGES_SCHEMA), materialize
            ).collect()
        )
    assert components == [*((node, 0) for node in range(1, 40)), (101, 100)]
