"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams."""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from wearline.llm.execution import bounded_sample, map_texts, scratch_tables
from wearline.llm.ftrl import (
    INTERCEPT,
    FtrlLearner,
    SparseWeights,
    fit_ftrl,
    pack_features,
    sigmoid,
)
from wearline.llm.texts import (
    Spans,
    TextBatch,
    byte_class,
    chain,
    run_start_mask,
    hash_word_windows,
)
from wearline.operators.relational import aggregate

_WORD_BYTES = byte_class(r"[0-9a-z\x80-\xFF]")
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class WordFeatures:
    """Feature extractor that hashes the terms of a text into ``2 ** bits`` buckets.

    Words are lowercased runs of letters and digits. Each entry of ``grams`` lists offsets from a term's first word:
    ``()`` is a unigram, ``(1,)`` a bigram and ``(2,)`` a skip-gram that skips one word. Word prefixes with the byte
    lengths in ``stems`` are also terms, so that inflected forms share features.

    The first ``max_count`` occurrences of a term are separate features, since a word may be harmless when used once
    but toxic when repeated. Further occurrences are ignored.
    """

    bits: int = 20
    grams: tuple[tuple[int, ...], ...] = ((), (1,), (2,))
    stems: tuple[int, ...] = (4, 5, 6)
    max_count: int = 3

    @property
    def size(self) -> int:
        """The number of features, an upper bound on the number of weights."""
        return self.max_count * 2**self.bits

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash bucket of every term occurrence, plus one intercept per text."""
        batch = TextBatch.of(
            pc.utf8_lower(
                pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
            )
        )
        words = batch.runs(_WORD_BYTES)
        hashes = batch.hashes(words)
        text_ids = words.owners
        terms = [hash_word_windows(hashes, text_ids, offsets) for offsets in self.grams]
        for length in self.stems:
            long_words = np.flatnonzero(words.ends - words.starts > length)
            stems = Spans(
                words.starts[long_words],
                words.starts[long_words] + length,
                np.searchsorted(long_words, words.offsets),
            )
            terms.append((long_words, batch.hashes(stems)))
        buckets = [
            chain(term_hashes, np.uint64(kind)) >> np.uint64(64 - self.bits)
            for kind, (_, term_hashes) in enumerate(terms)
        ]
        return (
            np.concatenate(
                [np.arange(len(batch)), *(text_ids[starts] for starts, _ in terms)]
            ),
            np.concatenate([np.full(len(batch), INTERCEPT, np.uint64), *buckets]).view(
                np.int64
            ),
        )

    def counted(
        self, text_ids: np.ndarray, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert term occurrences to text indices and feature ids, sorted by text and then by feature."""
        pairs = np.sort(text_ids << self.bits | buckets)
        index = np.arange(len(buckets))
        occurrence = index - np.maximum.accumulate(index * run_start_mask(pairs))
        pairs = pairs[occurrence < self.max_count]
        occurrence = occurrence[occurrence < self.max_count]
        return (
            pairs >> self.bits,
            (pairs & (2**self.bits - 1)) * self.max_count + occurrence,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A feature extractor and the weights that remain non-zero after L1 regularisation."""

    features: WordFeatures
    sparse: SparseWeights


def _extract_packed_features(features: WordFeatures, texts: pa.Array) -> pa.Array:
    text_ids, feature_ids = features.counted(*features.of(texts))
    bounds = pairwise(np.searchsorted(text_ids, np.arange(len(texts) + 1)))
    return pa.array(
        [pack_features(feature_ids[start:end]) for start, end in bounds], pa.binary()
    )


def _score_texts(shared: Broadcast, texts: pa.Array) -> pa.Array:
    model: ToxicityModel = shared.value
    weights = np.zeros(model.features.size, np.float32)
    has_weight = np.zeros(2**model.features.bits, bool)
    weights[model.sparse.features] = model.sparse.weights
    has_weight[model.sparse.features // model.features.max_count] = True
    text_ids, buckets = model.features.of(texts)
    active_terms = np.flatnonzero(has_weight[buckets])
    text_ids, feature_ids = model.features.counted(
        text_ids[active_terms], buckets[active_terms]
    )
    return pa.array(
        sigmoid(np.bincount(text_ids, weights[feature_ids], minlength=len(texts)))
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    features: WordFeatures = WordFeatures(),
    learner: FtrlLearner = FtrlLearner(),
    max_examples: int = 24_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a classifier for ``labels.toxic`` on the full text of up to ``max_examples`` uniformly sampled documents.

    Only labelled documents are sampled; labels other than 0 and 1, or with no matching document, are ignored. Each
    ``doc_id`` yields one example, which uses ``max(text)`` and is toxic if any of its labels is 1.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    with scratch_tables(docs.sparkSession) as materialize:
        sampled_labels = bounded_sample(
            materialize(
                aggregate(valid_labels, ["doc_id"], "int(max(toxic)) AS label")
            ),
            max_examples,
            seed,
        )
        labelled_docs = docs.select("doc_id", "text").join(
            broadcast(sampled_labels), "doc_id"
        )
        texts = aggregate(
            labelled_docs, ["doc_id", "label", "draw"], "max(text) AS text"
        )
        features_col = map_texts(
            docs.sparkSession, partial(_extract_packed_features, features), "binary"
        )
        examples = materialize(
            texts.select("label", "draw", features_col.alias("features"))
        )
        return ToxicityModel(features, fit_ftrl(examples, features.size, learner))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and ``predicted``, which is 1 if ``score >= 0.5``.

    Null and empty texts are scored on the intercept alone. A model trained on no examples scores every text 0.5.
    """
    spark = docs.sparkSession
    scored = docs.withColumn(
        "score",
        map_texts(
            spark, partial(_score_texts, spark.sparkContext.broadcast(model)), "double"
        ),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
