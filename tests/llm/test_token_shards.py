"""Test that token shards decode to the original documents, in an order determined only by the permutation key."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    table,
    with_conflicting_columns,
)
from wearline.llm.byte_pairs import encode_documents, load_encoder
from wearline.llm.feistel import permute
from wearline.llm.queries import RANK_FILE
from wearline.llm.shard_files import read_layout, read_sequences, shard_name
from wearline.llm.token_shards import write_token_shards
from wearline.llm.tokenizer_files import read_vocabulary

END_OF_TEXT = 50256


@pytest.fixture(scope="module")
def ranks():
    return read_vocabulary(RANK_FILE)


@pytest.fixture(scope="module")
def tokenizer():
    reference_tokenizer = Tokenizer.from_buffer(read_vocabulary("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1000, 4097])
def test_permute_is_bijective(size):
    assert sorted(permute(np.arange(size), size, key=7)) == list(range(size))


def test_permutation_is_well_mixed_and_deterministic_per_key():
    indices = np.arange(20_000)
    permuted = permute(indices, 20_000, key=1)
    assert permute(indices[::-97], 20_000, key=1).tolist() == permuted[::-97].tolist()
    for other in (indices, np.roll(permuted, 1), permute(indices, 20_000, key=2)):
        assert abs(np.corrcoef(permuted, other)[0, 1]) < 0.03
    with pytest.raises(ValueError, match="0 to 4"):
        permute(np.array([5]), 5, key=1)


TEXT_FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\xa0",
        "'",
        "s",
        "'ll",
        "the",
        "É",
        "42",
        "!",
        "😀",
        "<|endoftext|>",
    ]
)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=15).map("".join), min_size=1, max_size=4)
)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(ranks, tokenizer, texts):
    packed = load_encoder(ranks).encode_all(pa.array(texts)).to_pylist()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_TEXT]
        for text in texts
    ]
    assert [np.frombuffer(tokens, "<u2").tolist() for tokens in packed] == expected


def test_shards_round_trip_resume_from_any_slot_and_ignore_partitioning(
    spark, ranks, tokenizer, tmp_path, as_if_large
):
    rows = [(n, generate_text(n, n, "south")) for n in range(60)]
    rows += [
        rows[9],
        rows[9],
        (None, "no id"),
        (70, None),
        (71, generate_text(20_000, 1)),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string"), "slot", "tokens"
    )
    shard_options = {"sequence_length": 64, "shard_sequences": 100}
    output_dir = tmp_path / "one"
    index_rows = sorted(
        write_token_shards(docs_df, str(output_dir), ranks, **shard_options).collect()
    )
    layout = read_layout(str(output_dir))
    sequences = list(read_sequences(str(output_dir)))

    assert (
        [row.slot for row in index_rows]
        == list(range(layout.n_sequences))
        != [row.sequence for row in index_rows]
    )
    assert [row.crc32 for row in index_rows] == list(map(zlib.crc32, sequences))
    stream_ordered_rows = sorted(index_rows, key=lambda row: row.sequence)
    token_stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in stream_ordered_rows]
    )
    encoded_docs = np.split(
        token_stream, np.flatnonzero(token_stream == END_OF_TEXT)[:-1] + 1
    )
    eot_counts = {
        row.slot: np.count_nonzero(sequences[row.slot][: row.n_tokens] == END_OF_TEXT)
        for row in index_rows
    }
    doc_ids = [
        doc_id
        for row in stream_ordered_rows
        for doc_id in row.doc_ids[: eot_counts[row.slot]]
    ]
    decoded_docs = zip(
        doc_ids,
        (tokenizer.decode(token_ids[:-1].tolist()) for token_ids in encoded_docs),
        strict=True,
    )
    assert Counter(decoded_docs) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )

    row = index_rows[257]
    assert (output_dir / shard_name(row.shard)).read_bytes()[row.byte_offset :][
        :128
    ] == sequences[257].tobytes()
    assert np.array_equal(
        list(read_sequences(str(output_dir), first_slot=257)), sequences[257:]
    )
    assert not list(read_sequences(str(output_dir), first_slot=layout.n_sequences))

    write_token_shards(
        docs_df.repartition(5), str(tmp_path / "two"), ranks, n_waves=1, **shard_options
    )
    assert np.array_equal(list(read_sequences(str(tmp_path / "two"))), sequences)
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(output_dir), ranks)


def test_duplicate_rows_are_aggregated_before_shuffle_and_all_written(
    spark, ranks, tmp_path, as_if_large
):
    doc_id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN id END AS doc_id"
    docs_df = spark.range(3000, numPartitions=4).selectExpr(
        doc_id_expr, "'one two' AS text"
    )
    encoded_rows = (
        encode_documents(docs_df, ranks)
        .filter("doc_id IS NULL OR doc_id = -1")
        .collect()
    )
    assert [row.n_copies for row in encoded_rows] == [250] * 8

    index_rows = write_token_shards(
        docs_df, str(tmp_path), ranks, sequence_length=30, n_waves=1
    ).collect()
    doc_ids = [
        doc_id
        for row in sorted(index_rows, key=lambda row: row.sequence)
        for doc_id in row.doc_ids
    ]
    assert Counter(doc_ids) == Counter(row.doc_id for row in docs_df.collect())
    assert len(set(doc_ids[:1002])) == 1002


def test_empty_input_writes_no_shards(spark, ranks, tmp_path):
    assert write_token_shards(
        make_documents_df(spark, []), str(tmp_path), ranks
    ).isEmpty()
    assert not list(read_sequences(str(tmp_path)))
