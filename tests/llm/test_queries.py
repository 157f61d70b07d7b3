"""Test the named corpus queries on stored tables, using reference SQL where possible and invariants otherwise."""

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from wearline.llm import queries, queries_sql


@pytest.fixture(scope="module")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def run(spark, corpus_dir):
    """Return a query runner that asserts one row per document and joins in its language, original text and labels."""
    ground_truth_df = queries.read_corpus_table(spark, corpus_dir).selectExpr(
        "doc_id", "lang", "text AS original"
    )
    ground_truth_df = ground_truth_df.join(
        queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id", "left"
    )

    def run_with_ground_truth(query):
        rows = (
            query(spark, corpus_dir).join(ground_truth_df, "doc_id", "left").collect()
        )
        assert len({row.doc_id for row in rows}) == len(rows) == ground_truth_df.count()
        return rows

    return run_with_ground_truth


def fraction_true(flags) -> float:
    flags = list(flags)
    return sum(flags) / len(flags)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_components, queries_sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
    ],
    ids=["near_duplicate_components", "benchmark_overlap"],
)
def test_query_matches_reference_sql(spark, corpus_dir, query, sql):
    assert_matches_sql(query(spark, corpus_dir), sql, corpus_dir)


def test_removes_all_sentences_from_later_exact_duplicates(run):
    seen_texts = set()
    rows = sorted(run(queries.deduplicated_passages))
    for row in rows:
        assert row.changed == (row.text != row.original)
        assert (
            row.original not in seen_texts
            or len(row.original.split()) < 32
            or row.n_removed == row.n_sentences
        )
        seen_texts.add(row.original)
    assert 0.05 < fraction_true(row.changed for row in rows) < 0.3


def test_source_mix_preserves_corpus_size(run):
    rows = run(queries.source_mix)
    assert sum(row.taken for row in rows) == pytest.approx(
        sum(len(row.original.split()) for row in rows), rel=0.02
    )
    assert all(row.taken <= 3 * row.size for row in rows)


def test_held_out_toxic_documents_score_higher(run):
    rows = run(queries.toxicity_scores)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    clean_scores, toxic_scores = (
        [row.score for row in rows if row.held_out and row.toxic == label]
        for label in (0, 1)
    )
    assert (
        fraction_true(
            toxic_score > clean_score
            for toxic_score in toxic_scores
            for clean_score in clean_scores
        )
        > 0.85
    )
    assert fraction_true(score >= 0.5 for score in clean_scores) < 0.03
    assert fraction_true(score >= 0.5 for score in toxic_scores) > 0.6


def test_held_out_languages_are_predicted_correctly_and_not_rejected(run):
    rows = run(queries.document_languages)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        fraction_true(
            row.lang_pred == row.lang and not row.rejected
            for row in rows
            if row.held_out
        )
        > 0.98
    )


def test_base_digest_and_counts_are_consistent_with_reported_spans(run):
    for row in run(queries.personal_data_spans):
        base_spans = [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ]
        span_counts = Counter(span.partition(":")[0] for span in base_spans)
        reported_counts = Counter(
            email=row.n_email, ip=row.n_ip, card=row.n_card, phone=row.n_phone
        )
        assert reported_counts <= span_counts and row.n_email == row.original.count("@")
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        ) == (reported_counts == span_counts)


def test_quality_predictions_match_labels(run):
    rows = [
        row
        for row in run(queries.quality_verdicts)
        if row.quality is not None and not row.base_failed
    ]
    assert fraction_true(row.kept == bool(row.quality) for row in rows) > 0.99


def test_token_counts_are_bounded_by_word_and_byte_counts(run):
    rows = run(queries.token_counts)
    assert all(
        len(row.original.split()) <= row.n_tokens <= len(row.original.encode()) + 1
        for row in rows
    )


def test_training_sequences_include_all_documents(spark, corpus_dir):
    index_rows = queries.export_training_sequences(spark, corpus_dir).collect()
    n_documents = queries.read_corpus_table(spark, corpus_dir).count()
    assert len({doc_id for row in index_rows for doc_id in row.doc_ids}) == n_documents
    assert sum(row.n_tokens != 2048 for row in index_rows) <= 1
