"""Test substring deduplication against a brute-force search over all sentence spans."""

import random

from tests.llm.corpora import (
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from wearline.llm.repeated_spans import SpanThresholds, remove_repeated_spans


def brute_force_deduplicate(
    corpus: list[list[str]], thresholds: SpanThresholds
) -> list[list[str]]:
    seen, deduplicated = set(), []
    for sentences in corpus:
        removed = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_words = len(" ".join(span).split())
                if n_words >= thresholds.ample_words or (
                    len(span) >= thresholds.min_sentences
                    and n_words >= thresholds.min_words
                ):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
        deduplicated.append(
            [sentence for i, sentence in enumerate(sentences) if i not in removed]
        )
    return deduplicated


def test_sentence_span_deduplication_matches_brute_force(spark):
    rng = random.Random(1)
    thresholds = SpanThresholds(min_sentences=3, min_words=7, ample_words=11)
    sentence_pool = [
        " ".join([f"w{n}"] * length) + "."
        for n, length in enumerate((1, 1, 2, 2, 3, 4, 6, 12))
    ]
    corpus = [
        rng.choices(sentence_pool, (8, 8, 8, 8, 8, 4, 2, 1), k=rng.randint(0, 12))
        for _ in range(120)
    ]
    rows = collect_sorted_by_id(
        remove_repeated_spans(
            make_documents_df(spark, map(" ".join, corpus)), thresholds
        )
    )

    expected = brute_force_deduplicate(corpus, thresholds)
    assert [row.text.strip() for row in rows] == list(map(" ".join, expected))
    assert [row.n_sentences - row.n_removed for row in rows] == list(map(len, expected))
    assert 0 < sum(row.n_removed for row in rows) < sum(map(len, corpus)) / 2


def test_handles_edge_case_rows_and_duplicate_starting_mid_sentence(spark, as_if_large):
    passage = generate_text(56, 1, "south")
    long_text = generate_text(200_000, 2)
    rows = [
        (None, passage),
        (1, f"{passage}\nOne more."),
        (1, f"{passage}\nOne more."),
        (2, f"Né 😀 {passage.replace(' ', '  ')}\nThe end."),
        (3, None),
        (4, ""),
        (5, long_text),
        (6, long_text.upper()),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"),
        "run",
        "n_removed",
        "_key_hash",
    )
    (
        null_id,
        first,
        duplicate_id,
        partial_duplicate,
        null_text,
        empty,
        original,
        uppercased,
    ) = collect_sorted_by_id(remove_repeated_spans(docs_df))

    assert (null_id.text, first.n_removed, duplicate_id.n_removed, original.text) == (
        passage,
        0,
        0,
        long_text,
    )
    prefix = f"Né 😀 {passage.replace(' ', '  ').partition('.')[0]}.  "
    assert (partial_duplicate.text, partial_duplicate.n_removed) == (
        f"{prefix}\nThe end.",
        6,
    )
    assert partial_duplicate.removed_spans == [(len(prefix), rows[3][1].index("\n"))]
    assert (null_text.text, null_text.n_sentences, empty.text, uppercased.text) == (
        None,
        0,
        "",
        "",
    )
    assert (first.run, first["_key_hash"]) == ("run", "_key_hash")


def test_removes_duplicates_of_at_least_51_words_without_matching_sentence_span(spark):
    passage = " ".join(" ".join(words(n, seed=n)) + "." for n in (29, 6, 16))
    shorter_passage = passage.partition(" ")[2]
    texts = [
        f"One. {passage} Two.",
        f"Né 😀 {passage} Three.",
        f"Four {shorter_passage} Five.",
    ]
    first, partial_duplicate, too_short = collect_sorted_by_id(
        remove_repeated_spans(make_documents_df(spark, texts))
    )

    assert (first.text, too_short.text) == (texts[0], texts[2])
    assert (
        partial_duplicate.text,
        partial_duplicate.n_removed,
        partial_duplicate.removed_spans,
    ) == ("Né 😀 Three.", 3, [(5, 5 + len(passage))])


def test_word_window_deduplication_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    source_words = words(4000, 3) + ["la"] * 70 + words(4000, 4)
    corpus = [["solo", *words(60, 5), "again", *words(60, 5), "over"]]
    for n in range(150):
        starts = rng.sample(range(len(source_words)), 2)
        first_span, second_span = (
            source_words[start : start + rng.randint(45, 90)] for start in starts
        )
        copied_span = rng.choice(corpus)[rng.randint(1, 40) :][: rng.randint(49, 54)]
        corpus.append(
            [
                f"start{n}",
                *first_span,
                *second_span,
                f"middle{n}",
                *copied_span,
                f"end{n}",
            ]
        )

    seen, expected = set(), []
    for doc_words in corpus:
        removed = set()
        for window_start in range(len(doc_words) - 50):
            window = tuple(doc_words[window_start : window_start + 51])
            removed.update(
                range(window_start, window_start + 51) if window in seen else ()
            )
            seen.add(window)
        expected.append(
            (
                [word for i, word in enumerate(doc_words) if i not in removed],
                bool(removed),
            )
        )

    rows = collect_sorted_by_id(
        remove_repeated_spans(make_documents_df(spark, map(" ".join, corpus)))
    )
    assert [(row.text.split(), row.n_removed > 0) for row in rows] == expected
    assert 50 < sum(row.n_removed for row in rows) < len(corpus)


def test_empty_input_returns_empty_output(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
