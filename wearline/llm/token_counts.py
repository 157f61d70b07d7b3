"""Count tokens under a unigram vocabulary with a Viterbi search, without materialising the tokens."""

import math
import re
from collections.abc import Callable, Mapping
from functools import lru_cache, partial
from heapq import merge
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from wearline.llm.execution import map_texts
from wearline.llm.texts import TextBatch, group_sums
from wearline.llm.word_memo import WordCache

WORD_START = "▁"
# Subtracted from the lowest piece score to score an unknown character, as in SentencePiece.
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the tokens in the segmentation that maximises the sum of ``scores``.

    Follows the SentencePiece and Hugging Face unigram tokenizers. At each position, ties go to the path whose last
    piece starts earliest. A character that is not itself in the vocabulary may be treated as unknown. With
    ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise consecutive unknowns count as a single token.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, None))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback, self._normalize, self._memo = (
            byte_fallback,
            normalize,
            WordCache(self.count),
        )
        # If no piece crosses a word boundary, the best path splits at each one and words can be counted independently.
        cross_word_pattern = re.compile(f"[^{WORD_START}]{WORD_START}")
        self._by_words = WORD_START in scores and not any(
            map(cross_word_pattern.search, scores)
        )

    @classmethod
    def from_sentencepiece(cls, model: bytes) -> "UnigramCounter":
        """Create a counter from the pieces, scores and normaliser of a serialised SentencePiece model."""
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(len(sp))
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        scores = {
            sp.id_to_piece(i): sp.get_score(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        return cls(scores, any(map(sp.is_byte, ids)), sp.normalize)

    def count(self, text: str) -> int:
        """Count the tokens in an already normalised text."""
        # Matches are ordered by end position, longest first, so keeping the first best score breaks ties correctly.
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (i, (1, self._unknown_score, c))
                for i, c in enumerate(text)
                if c not in self._characters
            )
            matches = merge(matches, unknown_matches, key=itemgetter(0))
        best_scores = [0.0] + [-math.inf] * len(text)
        counts = [0] * (len(text) + 1)
        unknown_ends = set()
        for last_index, (length, score, unknown_character) in matches:
            end = last_index + 1
            start = end - length
            if (path_score := best_scores[start] + score) > best_scores[end]:
                best_scores[end], counts[end] = path_score, counts[start] + 1
                if unknown_character:
                    n_tokens = (
                        len(unknown_character.encode())
                        if self._byte_fallback
                        else start not in unknown_ends
                    )
                    counts[end] = counts[start] + n_tokens
                    unknown_ends.add(end)
        return counts[-1]

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Normalise each text and return its token count."""
        batch = TextBatch.of(
            pa.array(map(self._normalize, texts.to_pylist()), pa.large_string())
        )
        data, (first_byte, second_byte, third_byte) = (
            np.frombuffer(batch.content + bytes(2), np.uint8),
            WORD_START.encode(),
        )
        marker_offsets = np.flatnonzero((data == first_byte) & self._by_words)
        marker_offsets = marker_offsets[
            (data[marker_offsets + 1] == second_byte)
            & (data[marker_offsets + 2] == third_byte)
        ]
        words = batch.cut(marker_offsets[np.diff(marker_offsets, prepend=-4) > 3])
        counts, codes = self._memo.look_up(batch, words)
        return group_sums(np.array(counts, np.int64)[codes], words.offsets)


_load_counter = lru_cache(maxsize=1)(UnigramCounter.from_sentencepiece)


def _count_batch_tokens(model: Broadcast, texts: pa.Array) -> pa.Array:
    return pa.array(_load_counter(model.value).count_all(texts))


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """Add ``n_tokens``, each text's token count under the pieces and scores of a serialised SentencePiece ``model``.

    Always uses unigram segmentation, regardless of how the model was trained. BOS and EOS tokens are not counted,
    and null or empty texts have a count of zero.
    """
    spark = docs.sparkSession
    count_batch = partial(_count_batch_tokens, spark.sparkContext.broadcast(model))
    return docs.withColumn("n_tokens", map_texts(spark, count_batch, "bigint"))
