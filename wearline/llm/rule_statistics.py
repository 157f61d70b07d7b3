"""Statistics for common web text quality heuristics: length, symbols, case and repetition."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wearline.llm.execution import map_texts, with_struct_fields
from wearline.llm.spans import coverage_mask
from wearline.llm.texts import (
    TextBatch,
    byte_class,
    chain,
    group_sums,
    to_struct_array,
    hash_word_windows,
)

REPEAT_WINDOW = 3

_CHARACTER_CLASSES = {
    "word_chars": byte_class(r"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(r"[#*$%&|<>]"),
    "n_letters": byte_class(r"[A-Za-z\xC3-\xE1\xE3-\xEF]"),
    "n_capitals": byte_class(r"[A-Z]"),
}
_LINE_BYTES = byte_class(r"[^\n]")
STATISTICS = (
    "n_words",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def _group_equal_hashes(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equal hashes within each text, returning each hash's group ID and each group's text index."""
    encoded = pa.array(
        chain(hashes, text_indices.astype(np.uint64))
    ).dictionary_encode()
    group_ids = encoded.indices.to_numpy()
    group_text_indices = np.empty(len(encoded.dictionary), np.int64)
    group_text_indices[group_ids] = text_indices
    return group_ids, group_text_indices


def _compute_statistics(texts: pa.Array) -> pa.Array:
    batch = TextBatch.of(texts)
    words = batch.runs()
    lines = batch.runs(_LINE_BYTES)
    hashes = batch.hashes(words)
    text_indices = words.owners

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(batch))

    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    line_text_indices = lines.owners[has_word]
    window_starts, window_hashes = hash_word_windows(
        hashes, text_indices, tuple(range(1, REPEAT_WINDOW))
    )
    window_group_ids, _ = _group_equal_hashes(
        window_hashes, text_indices[window_starts]
    )
    repeat_starts = window_starts[np.bincount(window_group_ids)[window_group_ids] > 1]
    return to_struct_array(
        n_words=words.counts,
        **{
            name: batch.count(char_class)
            for name, char_class in _CHARACTER_CLASSES.items()
        },
        n_lines=count_per_text(line_text_indices),
        n_dup_lines=count_per_text(line_text_indices)
        - count_per_text(
            _group_equal_hashes(batch.hashes(lines)[has_word], line_text_indices)[1]
        ),
        n_repeat_words=group_sums(
            coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(hashes)),
            words.offsets,
        ),
        n_distinct_words=count_per_text(_group_equal_hashes(hashes, text_indices)[1]),
    )


def with_rule_statistics(docs_df: DataFrame) -> DataFrame:
    """Add the count columns below, all 0 for null text. Words are split on ASCII whitespace and are case-sensitive.

    - ``n_words``, ``n_distinct_words`` and ``word_chars``: total words, distinct words and code points in words.
    - ``n_symbols``: characters in ``#*$%&|<>``; ``n_capitals``: characters A to Z; ``n_letters``: ASCII letters
      and characters from Unicode blocks that consist mostly of letters.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by trigrams that occur more than once, including the first occurrence.
    """
    result_schema = ", ".join(f"{name} bigint" for name in STATISTICS)
    return with_struct_fields(
        docs_df, map_texts(docs_df.sparkSession, _compute_statistics, result_schema)
    )
