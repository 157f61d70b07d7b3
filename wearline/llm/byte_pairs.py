"""Tokenise text with a byte-level BPE vocabulary in the tiktoken rank format."""

import base64
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearline.llm.execution import chunk_slices, ship_library, text_column
from wearline.llm.texts import TextBatch, byte_class

# The GPT-2 pre-tokenisation pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WHITE_SPACE, _VISIBLE, _TWO_BYTE_LEAD = map(
    byte_class, (r"[ \t\r\n]", r"[\x21-\x7E]", r"[\xC3-\xDF]")
)
# Larger chunks have a higher share of duplicate words, which are encoded only once.
_CHUNK_BYTES = 4 * 2**20


class BytePairEncoder:
    """Encodes texts as little-endian token ids of ``token_type``. ``end_of_text`` is the highest rank plus one."""

    def __init__(self, rank_file: bytes):
        entries = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end_of_text = max(ranks.values()) + 1
        self.token_type = np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_all(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed token ids, followed by ``end_of_text``. Each distinct word is encoded only once."""
        batch = TextBatch.of(texts)
        # The pattern always splits where whitespace follows a visible character, so words can be encoded independently.
        is_visible_char_end = batch.mask(_VISIBLE) | np.roll(
            batch.mask(_TWO_BYTE_LEAD), 1
        )
        words = batch.cut(
            np.flatnonzero(is_visible_char_end[:-1] & batch.mask(_WHITE_SPACE)[1:]) + 1
        )
        word_ids, unique_words = batch.encode(words)
        encoded_words = map(
            self._encoding.encode_ordinary,
            unique_words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
        )
        word_tokens = pa.array(
            encoded_words, pa.large_list(pa.from_numpy_dtype(self.token_type))
        ).take(word_ids)
        token_ids = word_tokens.values.to_numpy()
        text_offsets = word_tokens.offsets.to_numpy()[words.offsets].tolist()
        eot_bytes = np.array(self.end_of_text, self.token_type).tobytes()
        return pa.array(
            [
                token_ids[start:end].tobytes() + eot_bytes
                for start, end in pairwise(text_offsets)
            ],
            pa.binary(),
        )


load_encoder = lru_cache(maxsize=1)(BytePairEncoder)


def _encode_batches(
    rank_file: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(rank_file.value)
    for batch in batches:
        digests = pa.array(
            map(
                xxhash.xxh3_128_digest,
                batch["text"].cast(pa.large_binary()).to_pylist(),
            ),
            pa.binary(),
        )
        dedup_keys = pa.table(
            {"doc_id": batch["doc_id"], "digest": digests, "row": np.arange(len(batch))}
        )
        groups = dedup_keys.group_by(["doc_id", "digest"], use_threads=False).aggregate(
            [("row", "min"), ("row", "count")]
        )
        unique_docs = batch.take(groups["row_min"].to_numpy())
        n_copies = groups["row_count"].to_numpy()
        for chunk in chunk_slices(unique_docs["text"], _CHUNK_BYTES):
            tokens = encoder.encode_all(unique_docs["text"][chunk])
            yield pa.record_batch(
                {
                    "doc_id": unique_docs["doc_id"][chunk],
                    "tokens": tokens,
                    "n_copies": n_copies[chunk],
                }
            )


def encode_documents(docs_df: DataFrame, rank_file: bytes) -> DataFrame:
    """Tokenise documents with ``BytePairEncoder.encode_all`` and return ``doc_id``, ``tokens`` and ``n_copies``.

    Rows are deduplicated within each Arrow batch, and ``n_copies`` is the number of input rows each output row
    represents. Special token strings are encoded as ordinary text.
    """
    ship_library(docs_df.sparkSession)
    encode = partial(
        _encode_batches, docs_df.sparkSession.sparkContext.broadcast(rank_file)
    )
    input_df = docs_df.select(col("doc_id").cast("bigint"), text_column().alias("text"))
    return input_df.mapInArrow(encode, "doc_id bigint, tokens binary, n_copies bigint")
