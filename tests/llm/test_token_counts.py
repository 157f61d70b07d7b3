"""Test token counts against the ``tokenizers`` unigram model, using vocabularies with many tied scores."""

import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from tests.llm.corpora import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from wearline.llm.queries import PIECE_MODEL
from wearline.llm.token_counts import UnigramCounter, count_tokens
from wearline.llm.tokenizer_files import read_vocabulary


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )


@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.lists(st.text("aab▁é😀", max_size=20), min_size=1, max_size=4),
    st.booleans(),
)
@settings(deadline=None, max_examples=400)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    expected = [
        len(build_reference_model(scores, byte_fallback).tokenize(text))
        for text in texts
    ]
    assert (
        UnigramCounter(scores, byte_fallback).count_all(pa.array(texts)).tolist()
        == expected
    )


def test_tie_break_prefers_path_with_longer_last_piece():
    # abc + d and a + b + cd both score -4.
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -2.0, "abc": -2.0, "cd": -2.0}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == 3


def test_counts_match_reference_with_public_vocabulary(spark):
    model = read_vocabulary(PIECE_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    reference_model = build_reference_model(
        {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(259, len(processor))
        },
        True,
    )
    texts = [generate_text(200, 1, lang) for lang in SYLLABLES] * 2
    texts += [
        None,
        "",
        "  two  spaces ",
        "tab\tand\nline 2024 ▁ 𓀀",
        generate_text(150_000, 2),
        "ab" * 50_000,
    ]
    rows = collect_sorted_by_id(
        count_tokens(
            with_conflicting_columns(make_documents_df(spark, texts), "n_tokens"), model
        ).drop("text")
    )
    assert [row.n_tokens for row in rows] == [
        len(reference_model.tokenize(processor.normalize(text or ""))) for text in texts
    ]
    assert count_tokens(make_documents_df(spark, []), model).isEmpty()
