"""Benchmark decontamination: find passages from benchmark items in training documents.

Each task splits its documents into shards, builds an FM-index over each shard's words and searches it for every
benchmark window (word n-gram). Words are matched exactly, and the documents are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from wearline.llm.execution import (
    map_texts,
    materialize,
    text_column,
    with_struct_fields,
)
from wearline.llm.fm_index import FmIndex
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
    distinct,
    group_sums,
    to_list_array,
    concat_ranges,
    to_struct_array,
)
from wearline.session import generate_unique_name

_WORD_BYTES = byte_class(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_END_OF_TEXT, _FIRST_WORD = 1, 2
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, item_ids array<string>, hit_words {SPAN_LIST_TYPE}, removal_spans {SPAN_LIST_TYPE}"


@dataclass(frozen=True)
class _Windows:
    """The sliding windows of one benchmark block.

    Window ``i`` is ``vocabulary[words[starts[i]:ends[i]]]`` and belongs to item ``item_ids[items[i]]``.
    """

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: list[tuple[str | None, str]], window_words: int) -> "_Windows":
        batch = TextBatch.of(
            pa.array([text for _, text in items], pa.string())
        ).lower_ascii()
        words = batch.runs(_WORD_BYTES)
        word_ids, vocabulary = batch.encode(words)
        widths = np.minimum(words.counts, window_words)
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        item_indices = np.repeat(np.arange(len(batch)), n_windows)
        return cls(
            vocabulary,
            word_ids,
            starts,
            starts + widths[item_indices],
            item_indices,
            [item_id for item_id, _ in items],
        )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, window_words: int, block_characters: int
) -> Iterator[_Windows]:
    """Yield the benchmark windows in one or more blocks. Only a single-item block can exceed ``block_characters``."""
    block, block_size = [], 0
    for item_id, text in benchmark_df.select(
        col("item_id").cast("string"), text_column()
    ).toLocalIterator():
        if block and block_size + len(text) > block_characters:
            yield _Windows.of(block, window_words)
            block, block_size = [], 0
        block.append((item_id, text))
        block_size += len(text) + 1
    yield _Windows.of(block, window_words)


def _search_shard(
    batch: TextBatch, words: Spans, windows: _Windows
) -> tuple[np.ndarray, list[set[str | None]]]:
    """Return a mask of the words covered by a matching window, and the ids of the items matched in each text."""
    word_ids, vocabulary = batch.encode(words)
    index = FmIndex(np.insert(word_ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT))
    query_word_ids = (
        pc.index_in(windows.vocabulary, vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.words]
    )
    cumulative_missing = np.append(0, np.cumsum(query_word_ids < 0))
    candidates = np.flatnonzero(
        cumulative_missing[windows.starts] == cumulative_missing[windows.ends]
    )
    first_rows, counts = index.search(
        query_word_ids + _FIRST_WORD,
        windows.starts[candidates],
        windows.ends[candidates],
    )

    # Identical windows match the same index rows, so deduplicate them and locate each phrase once.
    matched_windows = candidates[counts > 0]
    phrase_keys = np.stack(
        [
            first_rows[counts > 0],
            counts[counts > 0],
            windows.ends[matched_windows] - windows.starts[matched_windows],
        ]
    )
    (first_rows, counts, widths), phrase_by_window = np.unique(
        phrase_keys, axis=1, return_inverse=True
    )
    phrase_ids = np.repeat(np.arange(len(counts)), counts)
    positions = index.locate(concat_ranges(first_rows, counts))
    text_indices = (
        np.searchsorted(words.offsets + np.arange(len(batch) + 1), positions, "right")
        - 1
    )
    is_hit = coverage_mask(
        positions - text_indices,
        positions - text_indices + widths[phrase_ids],
        len(word_ids),
    )

    items_by_phrase = [set() for _ in counts]
    items_by_text = [set() for _ in range(len(batch))]
    for phrase_id, item_index in zip(
        phrase_by_window, windows.items[matched_windows], strict=True
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item_index])
    for phrase_id, text_index in zip(
        *np.divmod(distinct(phrase_ids * len(batch) + text_indices), len(batch)),
        strict=True,
    ):
        items_by_text[text_index] |= items_by_phrase[phrase_id]
    return is_hit, items_by_text


def _find_windows(
    shared: Broadcast, texts: pa.Array, earlier: pa.StructArray | None = None
) -> pa.Array:
    batch = TextBatch.of(texts).lower_ascii()
    words = batch.runs(_WORD_BYTES)
    is_hit, items_by_text = _search_shard(batch, words, shared.value)
    if earlier is not None:
        hit_words = earlier.field("hit_words")
        base_offsets = np.repeat(words.offsets[:-1], pc.list_value_length(hit_words))
        is_hit |= coverage_mask(
            *(
                base_offsets + bounds.to_numpy()
                for bounds in hit_words.flatten().flatten()
            ),
            len(is_hit),
        )
        items_by_text = [
            new.union(old)
            for new, old in zip(
                items_by_text, earlier.field("item_ids").to_pylist(), strict=True
            )
        ]

    hit_spans = mask_to_spans(is_hit, words.offsets)
    base_offsets = words.offsets[hit_spans.owners]
    return to_struct_array(
        n_words=words.counts,
        n_hit=group_sums(is_hit, words.offsets),
        item_ids=pa.array(
            [sorted(item_ids - {None}) for item_ids in items_by_text],
            pa.list_(pa.string()),
        ),
        hit_words=to_list_array(
            hit_spans.offsets,
            to_struct_array(
                start=hit_spans.starts - base_offsets, end=hit_spans.ends - base_offsets
            ),
        ),
        removal_spans=to_character_spans(batch, words, hit_spans),
    )


def find_benchmark_passages(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = 10,
    shard_bytes: int = 2**20,
    block_characters: int = 2**23,
) -> DataFrame:
    """Flag every document word that is covered by a matching window from an item in ``benchmark_df``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item's ``text``; a shorter item with at least one word forms a single
    window. Null texts have no words.

    Adds ``n_words``, ``n_hit``, ``contaminated``, the distinct ``item_ids`` as sorted strings, and the merged hits as
    word ranges (``hit_words``) and code point ranges (``removal_spans``). An item with a null id flags words but is
    not listed. The benchmark is broadcast in blocks of ``block_characters``, with one pass over the documents for each.
    """
    spark = docs_df.sparkSession
    result_name = generate_unique_name("result")
    for windows in _iter_benchmark_blocks(benchmark_df, window_words, block_characters):
        previous_result_cols = [result_name] if result_name in docs_df.columns else []
        search = partial(_find_windows, spark.sparkContext.broadcast(windows))
        result_col = map_texts(
            spark,
            search,
            _RESULT_SCHEMA,
            *previous_result_cols,
            chunk_bytes=shard_bytes,
        )
        docs_df = (
            materialize(docs_df) if previous_result_cols else docs_df
        ).withColumn(result_name, result_col)
    return (
        with_struct_fields(docs_df, col(result_name))
        .drop(result_name)
        .withColumn("contaminated", col("n_hit") > 0)
    )


def remove_benchmark_passages(annotated_df: DataFrame) -> DataFrame:
    """Remove the ``removal_spans`` found by ``find_benchmark_passages`` from ``text``. Null texts stay null."""
    cleaned_text = map_texts(
        annotated_df.sparkSession, cut_out, "string", "removal_spans"
    )
    return annotated_df.withColumn("text", when(col("text").isNotNull(), cleaned_text))
