"""Test the byte-level text helpers against equivalent string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wearline.llm.execution import chunk_slices
from wearline.llm.texts import WORD_PATTERN, TextBatch

TEXTS = st.lists(
    st.none() | st.text("ab é漢😀\n\t\x00\xa0", max_size=40), min_size=2, max_size=8
)


@given(TEXTS)
@settings(deadline=None)
def test_words_hashes_codes_and_offsets_match_regex_reference(texts):
    batch, texts = TextBatch.of(pa.array(texts, pa.string())[1:]), texts[1:]
    matches = [
        (row_index, match)
        for row_index, text in enumerate(texts)
        for match in re.finditer(WORD_PATTERN, text or "")
    ]
    expected = [match[0].encode() for _, match in matches]
    word_spans = batch.runs()

    assert [
        batch.content[start:end]
        for start, end in zip(word_spans.starts, word_spans.ends, strict=True)
    ] == expected
    assert word_spans.owners.tolist() == [row_index for row_index, _ in matches]
    assert batch.character_offsets(word_spans.ends, word_spans.owners).tolist() == [
        match.end() for _, match in matches
    ]
    codes, vocabulary = batch.encode(word_spans)
    assert vocabulary.take(codes).to_pylist() == expected
    hashes = batch.hashes(word_spans).tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


def test_long_word_hash_depends_on_block_order():
    batch = TextBatch.of(
        pa.array(["x" * 8 + "a" * 8 + "b" * 8, "x" * 8 + "b" * 8 + "a" * 8])
    )
    assert len(np.unique(batch.hashes(batch.runs()))) == 2


def test_chunk_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["x" * size for size in (4, 4, 4, 50, 0, 1, 1)])
    assert chunk_slices(texts, 10) == [slice(0, 3), slice(3, 4), slice(4, 7)]
