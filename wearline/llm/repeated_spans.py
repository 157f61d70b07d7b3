"""Substring deduplication: remove sentence runs and long passages that already occur earlier in the corpus."""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wearline.llm.execution import (
    Materializer,
    apply_bloom_filter,
    map_texts,
    scratch_tables,
    materialize,
    with_struct_fields,
)
from wearline.llm.spans import (
    SPAN_LIST_TYPE,
    to_character_spans,
    coverage_mask,
    cut_out,
    mask_to_spans,
)
from wearline.llm.texts import (
    Spans,
    TextBatch,
    byte_class,
    chain,
    distinct,
    group_sums,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from wearline.llm.word_windows import HashedRanges, find_windows
from wearline.operators.joins import join_lookup, join_skewed
from wearline.operators.relational import aggregate
from wearline.session import generate_unique_name

_STOPS = byte_class(r"[.!?]")
_CLOSERS = byte_class(r"""["')\]]""")
_LINE_FEED = byte_class(r"\n")
_HASHES_SCHEMA = "runs array<bigint>, blocks array<bigint>, anchors array<bigint>"
_RESULT_SCHEMA = (
    f"text string, n_sentences bigint, n_removed bigint, removed_spans {SPAN_LIST_TYPE}"
)


@dataclass(frozen=True)
class SpanThresholds:
    """Minimum lengths for a repeated sentence run or passage to count as a duplicate rather than a chance match.

    A run needs either ``min_sentences`` consecutive sentences totalling ``min_words`` words, or ``ample_words`` words.
    A passage may start and end anywhere in a sentence, and needs ``passage_words`` words.
    """

    min_sentences: int = 3
    min_words: int = 20
    ample_words: int = 32
    passage_words: int = 51


def _hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    lengths = ends - starts
    indices = concat_ranges(starts, lengths)
    positions = (indices - np.repeat(starts, lengths)).astype(np.uint64)
    return group_sums(
        chain(hashes[indices], positions), lengths_to_offsets(lengths), np.uint64
    )


def _sentence_bounds(batch: TextBatch, words: Spans) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    is_terminator = batch.mask(_STOPS)
    last_bytes = words.ends - 1
    is_start = np.ones(len(last_bytes) + 1, bool)
    is_start[1:] = is_terminator[last_bytes] | (
        batch.mask(_CLOSERS)[last_bytes]
        & is_terminator[np.maximum(last_bytes - 1, words.starts)]
    )
    is_start[np.searchsorted(words.starts, np.flatnonzero(batch.mask(_LINE_FEED)))] = (
        True
    )
    is_start[words.offsets] = True
    return np.flatnonzero(is_start)


def _find_runs(
    words: Spans, hashes: np.ndarray, bounds: np.ndarray, rule: SpanThresholds
) -> HashedRanges:
    """Hash the shortest qualifying run that starts at each sentence and the shortest that ends at it.

    Every longer run is a union of these, so no other runs need to be hashed.
    """
    index = np.arange(len(bounds))
    word_thresholds = (rule.min_words, rule.ample_words)
    min_words_ends, ample_words_ends = (
        np.searchsorted(bounds, bounds + n) for n in word_thresholds
    )
    min_words_starts, ample_words_starts = (
        np.searchsorted(bounds, bounds - n, "right") - 1 for n in word_thresholds
    )
    starts = np.append(
        index,
        np.maximum(
            np.minimum(index - rule.min_sentences, min_words_starts), ample_words_starts
        ),
    )
    ends = np.append(
        np.minimum(
            np.maximum(index + rule.min_sentences, min_words_ends), ample_words_ends
        ),
        index,
    )
    in_batch = (starts >= 0) & (ends < len(bounds))
    starts, ends = np.divmod(
        distinct((starts * len(bounds) + ends)[in_batch]), len(bounds)
    )

    text_indices = words.owners[bounds[:-1]]
    in_same_text = text_indices[starts] == text_indices[ends - 1]
    starts = starts[in_same_text]
    ends = ends[in_same_text]
    run_hashes = _hash_sequences(
        _hash_sequences(hashes, bounds[:-1], bounds[1:]), starts, ends
    )
    return HashedRanges(bounds[starts], bounds[ends], text_indices[starts], run_hashes)


def _tokenize_and_hash(texts: pa.Array) -> tuple[TextBatch, Spans, np.ndarray]:
    batch = TextBatch.of(texts).lower_ascii()
    words = batch.runs()
    return batch, words, batch.hashes(words)


def _hash_runs_and_blocks(rule: SpanThresholds, texts: pa.Array) -> pa.Array:
    batch, words, hashes = _tokenize_and_hash(texts)
    runs = _find_runs(words, hashes, _sentence_bounds(batch, words), rule)
    _, blocks = find_windows(hashes, words.owners, rule.passage_words)
    is_new = blocks.is_new()
    return to_struct_array(
        runs=runs.by_text(runs.hashes, runs.is_new(), len(texts)),
        blocks=blocks.by_text(blocks.hashes, is_new, len(texts)),
        anchors=blocks.by_text(blocks.anchors, is_new, len(texts)),
    )


def _hash_windows(
    rule: SpanThresholds, texts: pa.Array, wanted_blocks: pa.ListArray
) -> pa.Array:
    _, words, hashes = _tokenize_and_hash(texts)
    windows, blocks = find_windows(hashes, words.owners, rule.passage_words)
    is_candidate = np.repeat(blocks.is_among(wanted_blocks), blocks.n_windows)
    return windows.by_text(windows.hashes, is_candidate & windows.is_new(), len(texts))


def _remove_repeats(
    rule: SpanThresholds, texts: pa.Array, seen_before: pa.ListArray
) -> pa.Array:
    batch, words, hashes = _tokenize_and_hash(texts)
    bounds = _sentence_bounds(batch, words)

    def mark_duplicate_words(ranges: HashedRanges) -> np.ndarray:
        is_duplicate = ~ranges.is_new() | ranges.is_among(seen_before)
        return coverage_mask(
            ranges.firsts[is_duplicate], ranges.ends[is_duplicate], len(hashes)
        )

    windows, blocks = find_windows(hashes, words.owners, rule.passage_words)
    in_passage = mark_duplicate_words(windows) | mark_duplicate_words(blocks)
    in_run = mark_duplicate_words(_find_runs(words, hashes, bounds, rule))
    # A few words next to a duplicate run may match by chance, so don't split a sentence for a short remainder.
    remainders = mask_to_spans(in_passage & ~in_run, words.offsets)
    is_long = remainders.ends - remainders.starts >= min(
        rule.min_words, rule.passage_words
    )
    sentence_lengths = np.diff(bounds)
    in_duplicate_sentence = np.repeat(
        group_sums(in_run | in_passage, bounds) == sentence_lengths, sentence_lengths
    )
    is_removed = in_duplicate_sentence | coverage_mask(
        remainders.starts[is_long], remainders.ends[is_long], len(hashes)
    )

    spans = to_character_spans(batch, words, mask_to_spans(is_removed, words.offsets))
    sentence_offsets = np.searchsorted(bounds, words.offsets)
    return to_struct_array(
        text=cut_out(texts, spans),
        n_sentences=np.diff(sentence_offsets),
        n_removed=group_sums(group_sums(is_removed, bounds) > 0, sentence_offsets),
        removed_spans=spans,
    )


def _find_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return rows whose ``key`` occurs in multiple documents, adding the smallest ``doc_id`` as ``first_id``."""
    doc_id_ranges_df = aggregate(
        df, [key], "min(doc_id) AS first_id", "max(doc_id) AS last_id"
    )
    return join_skewed(
        df, doc_id_ranges_df.filter("first_id < last_id").drop("last_id"), [key]
    )


def _find_duplicate_hashes(hashed_df: DataFrame, column: str) -> DataFrame:
    """Return ``(doc_id, hash)`` rows for hashes in the array ``column`` that also occur under a smaller ``doc_id``."""
    shared_hashes_df = _find_shared_keys(
        hashed_df.selectExpr("doc_id", f"explode({column}) AS hash"), "hash"
    )
    return shared_hashes_df.filter("doc_id > first_id").select("doc_id", "hash")


def _hash_candidate_windows(
    texts: DataFrame, hashed_df: DataFrame, rule: SpanThresholds, store: Materializer
) -> DataFrame:
    """Hash the ``windows`` that may be duplicates even though their blocks differ.

    Such blocks share an anchor. Only the first document containing each block is needed, as the rest are duplicates.
    """
    blocks_df = hashed_df.selectExpr(
        "doc_id", "inline(arrays_zip(blocks, anchors)) AS (block, anchor)"
    )
    first_occurrences_df = store(
        aggregate(blocks_df, ["block", "anchor"], "min(doc_id) AS doc_id")
    )
    candidate_blocks_df = store(
        aggregate(
            _find_shared_keys(first_occurrences_df, "anchor"),
            ["doc_id"],
            "collect_set(block) AS wanted",
        )
    )
    candidate_docs_df = join_lookup(
        apply_bloom_filter(texts, candidate_blocks_df, "doc_id"),
        candidate_blocks_df,
        ["doc_id"],
    )
    window_hashes = map_texts(
        texts.sparkSession, partial(_hash_windows, rule), "array<bigint>", "wanted"
    )
    return candidate_docs_df.select("doc_id", window_hashes.alias("windows"))


def remove_repeated_spans(
    docs_df: DataFrame, rule: SpanThresholds = SpanThresholds()
) -> DataFrame:
    """Remove duplicate sentence runs and passages from ``text``, keeping the first occurrence in the corpus.

    A sentence ends at a line feed, or at a word ending in ``.``, ``!`` or ``?`` plus an optional closing quote or
    bracket. Passages are removed at word boundaries, even mid-sentence. However, if a passage extends fewer than
    ``min_words`` words beyond a removed run, the partially matched sentence stays intact. Runs and passages are
    compared by a 64-bit hash of their words, ignoring whitespace and ASCII case. Occurrences are ordered by
    ``doc_id``, then by start position within the text.

    Adds ``n_sentences``, ``n_removed`` (sentences fully or partially removed) and ``removed_spans`` (merged code point
    ranges in the original text). Null text stays null. Rows with the same ``doc_id`` are not deduplicated against each
    other, and a row with a null ``doc_id`` is only deduplicated against itself.
    """
    spark = docs_df.sparkSession
    seen_before_col = generate_unique_name("seen_before")
    with scratch_tables(spark) as store:
        texts_df = docs_df.filter("doc_id IS NOT NULL").select("doc_id", "text")
        hashed_df = store(
            with_struct_fields(
                texts_df,
                map_texts(spark, partial(_hash_runs_and_blocks, rule), _HASHES_SCHEMA),
            ).drop("text")
        )
        candidate_windows_df = store(
            _hash_candidate_windows(texts_df, hashed_df, rule, store)
        )
        # Materialize one hash type at a time so its shuffle files are freed before the next one starts.
        hash_sources = (
            (hashed_df, "runs"),
            (hashed_df, "blocks"),
            (candidate_windows_df, "windows"),
        )
        duplicates_df = reduce(
            DataFrame.unionByName,
            (store(_find_duplicate_hashes(*source)) for source in hash_sources),
        )
        duplicates_by_doc_df = materialize(
            aggregate(
                duplicates_df, ["doc_id"], f"collect_set(hash) AS {seen_before_col}"
            )
        )

    result_col = generate_unique_name("result")
    joined_df = join_lookup(docs_df, duplicates_by_doc_df, ["doc_id"], "left")
    deduplicated_df = joined_df.withColumn(
        result_col,
        map_texts(
            spark, partial(_remove_repeats, rule), _RESULT_SCHEMA, seen_before_col
        ),
    )
    result_with_nulls = col(result_col).withField(
        "text", when(col("text").isNotNull(), col(f"{result_col}.text"))
    )
    return with_struct_fields(deduplicated_df, result_with_nulls).drop(
        result_col, seen_before_col
    )
