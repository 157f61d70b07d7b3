"""Test the FM-index and the decontamination operator against a brute-force scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from wearline.llm.decontamination import (
    remove_benchmark_passages,
    find_benchmark_passages,
)
from wearline.llm.fm_index import FmIndex, suffix_array

BENCHMARK_SCHEMA = "item_id bigint, text string"


@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 3, 70_000]), min_size=1, max_size=200),
    st.data(),
)
@settings(deadline=None)
def test_fm_index_locates_all_occurrences(text, data):
    terminated_text = [*text, 0]
    assert suffix_array(np.array(terminated_text)).tolist() == sorted(
        range(len(terminated_text)), key=lambda i: terminated_text[i:]
    )
    pattern = data.draw(st.lists(st.sampled_from(text), min_size=1, max_size=5))
    index = FmIndex(np.array(text))
    (start,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(pattern)] == pattern]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def brute_force_hits(text: str | None, items: list[tuple], window_words: int) -> tuple:
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(window_words, len(item_words))
        windows = [
            item_words[i : i + size] for i in range(len(item_words) - size + 1) if size
        ]
        for start in (i for i in range(len(words)) if words[i : i + size] in windows):
            hit_positions.update(range(start, start + size))
            matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_characters": 80}])
def test_hits_match_brute_force_regardless_of_shard_and_block_size(spark, sizes):
    rng = random.Random(0)
    fragments = ["a ", "A,", "b_", "c\n", "é ", "É ", "7-"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(200)
    ] + [None, "?!"]
    items = [(n, "".join(rng.choices(fragments, k=n))) for n in range(3, 13)]
    items += [
        items[0],
        (20, items[5][1]),
        (None, "7 7"),
        (21, None),
        (22, "..."),
        (23, "never seen"),
    ]
    flagged_df = find_benchmark_passages(
        make_documents_df(spark, texts),
        table(spark, items, BENCHMARK_SCHEMA),
        window_words=4,
        **sizes,
    )
    actual = [
        (row.n_words, row.n_hit, row.item_ids)
        for row in collect_sorted_by_id(flagged_df)
    ]
    assert actual == [brute_force_hits(text, items, 4) for text in texts]


def test_overlapping_hits_are_merged_and_removed_without_shuffle(spark):
    benchmark_df = table(
        spark, [(1, "one two three four"), (2, "four five six")], BENCHMARK_SCHEMA
    )
    long_text = generate_text(250_000, 1)
    texts = [
        "Né 😀: One, two three four five SIX! Rest",
        "one two",
        "three",
        None,
        f"{long_text} two three four",
    ]
    flagged_df = find_benchmark_passages(
        with_conflicting_columns(make_documents_df(spark, texts), "n_hit", "result"),
        benchmark_df,
        3,
    )
    rows = collect_sorted_by_id(remove_benchmark_passages(flagged_df))
    assert (rows[0].removal_spans, rows[0].hit_words, rows[0].result) == (
        [(6, 34)],
        [(2, 8)],
        "result",
    )
    assert [row.text for row in rows] == [
        "Né 😀: ! Rest",
        "one two",
        "three",
        None,
        f"{long_text} ",
    ]
    assert "Exchange" not in get_physical_plan(flagged_df)


def test_handles_empty_inputs_and_duplicate_rows(spark):
    docs = make_documents_df(spark, ["a b"])
    empty_benchmark_df = table(spark, [], BENCHMARK_SCHEMA)
    assert [
        row.contaminated
        for row in find_benchmark_passages(
            docs.union(docs), empty_benchmark_df
        ).collect()
    ] == [False] * 2
    assert find_benchmark_passages(
        make_documents_df(spark, []), table(spark, [(1, "a")], BENCHMARK_SCHEMA)
    ).isEmpty()
