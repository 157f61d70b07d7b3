"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), with counting and estimation done in Spark.

Text is normalized by lowercasing letters and collapsing each run of other characters to one space. An n-gram is packed
into 64 bits, 16 per character with the last in the high bits, so a shift gives its suffix and a mask its context.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    expr,
    length,
    lit,
    shiftrightunsigned,
    try_element_at,
)

from wearline.llm.execution import (
    chunk_slices,
    scratch_tables,
    ship_library,
    text_column,
)
from wearline.llm.texts import (
    CHARACTER_STARTS,
    TextBatch,
    group_sums,
    mix64,
    lengths_to_offsets,
)
from wearline.operators.relational import aggregate

ORDER = 4
_BITS_PER_SYMBOL = 16
_SPACE = 0x20
# Letters whose code points exceed 16 bits are hashed into the Unicode surrogate range.
_FIRST_SPARE, _N_SPARE = 0xD800, 0x800


@cache
def _build_symbol_table() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint16)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower
                if lower < 2**_BITS_PER_SYMBOL
                else _FIRST_SPARE + lower % _N_SPARE
            )
    return table


def extract_character_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol and each text's offset into them. Texts are left-padded with spaces."""
    batch = TextBatch.of(texts)
    symbols = _build_symbol_table().take(
        np.frombuffer(batch.content.decode().encode("utf-32-le"), "<u4")
    )
    char_offsets = lengths_to_offsets(batch.count(CHARACTER_STARTS))
    follows_letter = np.append(False, symbols != _SPACE)
    follows_letter[char_offsets] = False
    keep_mask = (symbols != _SPACE) | follows_letter[:-1]
    offsets = lengths_to_offsets(group_sums(keep_mask, char_offsets))

    pad_positions = np.repeat(offsets, ORDER - 1)
    padded = np.insert(symbols[keep_mask], pad_positions, _SPACE).astype(
        "<u2", copy=False
    )
    ngrams = np.ndarray(len(padded) - ORDER + 1, "<u8", padded, strides=(2,))
    cross_text_indices = pad_positions[ORDER - 1 :] + np.arange(
        len(pad_positions) - ORDER + 1
    )
    return np.delete(ngrams, cross_text_indices), offsets


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = pa.table(
            {
                "lang": batch["lang"],
                "reserved": batch["reserved"],
                "row": np.arange(len(batch)),
            }
        )
        for group in (
            keys.group_by(["lang", "reserved"], use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            texts = batch["text"].take(group["row_list"])
            for chunk in chunk_slices(texts):
                ngrams, counts = pc.value_counts(
                    extract_character_ngrams(texts[chunk])[0].view(np.int64)
                ).flatten()
                key_columns = {
                    name: pa.repeat(group[name], len(ngrams))
                    for name in ("lang", "reserved")
                }
                yield pa.record_batch({**key_columns, "gram": ngrams, "n": counts})


def count_ngrams(docs: DataFrame, is_holdout: Column) -> DataFrame:
    """Count the occurrences ``n`` of each ``gram``, grouped by ``lang`` and the holdout flag ``reserved``."""
    ship_library(docs.sparkSession)
    texts = docs.select(
        col("lang").cast("string"),
        is_holdout.alias("reserved"),
        text_column().alias("text"),
    )
    counts = texts.mapInArrow(
        _count_batches, "lang string, reserved boolean, gram bigint, n bigint"
    )
    return aggregate(counts, ["lang", "reserved", "gram"], "sum(n) AS n")


@dataclass(frozen=True)
class SortedHashes:
    """A read-only map from hashes to numbers, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build a map from each key's hash to the sum of its ``values``."""
        hashes, inverse = np.unique(mix64(keys.view(np.uint64)), return_inverse=True)
        return cls(hashes, np.bincount(inverse, values))

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash by binary search, returning 0 for missing hashes."""
        index = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[index] == hashes, self.values[index], 0.0)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted conditional probabilities per n-gram (``shares``) and their total per context (``claimed``).

    ``P(c | context) = shares(context c) + (1 - claimed(context)) * P(c | context without its first character)``
    """

    shares: SortedHashes
    claimed: SortedHashes


def compute_probabilities(
    models: list[CharacterModel], ngrams: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of every n-gram's last character given its context."""
    levels = []
    for order in range(ORDER, 0, -1):
        # Each level looks up only its distinct suffixes, sorted by hash.
        hashes, index, inverse = np.unique(
            mix64(ngrams), return_index=True, return_inverse=True
        )
        levels.append(
            (
                hashes,
                mix64(
                    ngrams[index] & np.uint64(2 ** (_BITS_PER_SYMBOL * (order - 1)) - 1)
                ),
                inverse,
            )
        )
        ngrams = ngrams[index] >> np.uint64(_BITS_PER_SYMBOL)
    for model in models:
        probability = 2.0**-_BITS_PER_SYMBOL
        for hashes, contexts, inverse in reversed(levels):
            probability = (
                model.shares.get(hashes)
                + (1 - model.claimed.get(contexts)) * probability
            )[inverse]
        yield probability


def compute_cross_entropies(
    models: list[CharacterModel], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-entropies in bits per symbol, shaped ``(n_models, n_texts)``, and each text's symbol count."""
    ngrams, offsets = extract_character_ngrams(texts)
    encoded = pa.array(ngrams).dictionary_encode()
    index = encoded.indices.to_numpy().astype(np.intp)
    lengths = np.diff(offsets)
    bits = [
        group_sums((-np.log2(probability)).take(index), offsets, np.float64)
        for probability in compute_probabilities(models, encoded.dictionary.to_numpy())
    ]
    return np.reshape(bits, (len(models), len(texts))) / np.maximum(lengths, 1), lengths


def _count_all_orders(counts: DataFrame) -> DataFrame:
    """Return n-grams of every order with their ``frequency``. For lower orders, ``n`` is the continuation count."""
    levels = [
        aggregate(
            counts,
            ["lang", "gram"],
            "sum(n) AS n",
            "sum(n) AS frequency",
            f"{ORDER} AS order",
        )
    ]
    for order in range(ORDER - 1, 0, -1):
        suffixes = levels[-1].withColumn(
            "gram", shiftrightunsigned("gram", _BITS_PER_SYMBOL)
        )
        agg_exprs = (
            "count(*) AS n",
            "sum(frequency) AS frequency",
            f"{order} AS order",
        )
        levels.append(aggregate(suffixes, ["lang", "gram"], *agg_exprs))
    return reduce(DataFrame.unionByName, levels)


def _survives_pruning(ngrams: DataFrame, max_grams: int) -> Column:
    """Build a filter for n-grams that meet their language's rank threshold, set as low as its budget allows.

    ``max_grams`` is split evenly across languages, and budget unused by smaller ones is reallocated to larger ones.
    """
    # Rank by log2 frequency bucket, then shorter first, so that no n-gram outranks its suffix.
    rank = ORDER * length(F.bin("frequency")) - col("order")
    sizes = defaultdict(dict)
    for lang, bucket, n_grams in ngrams.groupBy("lang", rank).count().collect():
        sizes[lang][bucket] = n_grams

    thresholds, remaining_budget = {}, max_grams
    for lang in sorted(sizes, key=lambda lang: (sum(sizes[lang].values()), lang)):
        buckets = sorted(sizes[lang], reverse=True)
        cumulative_counts = np.cumsum([sizes[lang][bucket] for bucket in buckets])
        cutoff = (
            np.searchsorted(
                cumulative_counts,
                remaining_budget // (len(sizes) - len(thresholds)),
                "right",
            )
            - 1
        )
        if cutoff < 0:
            raise ValueError(
                f"max_grams = {max_grams} leaves no model for {lang!r}, one of {len(sizes)} languages."
            )
        thresholds[lang], remaining_budget = buckets[cutoff], remaining_budget - int(
            cumulative_counts[cutoff]
        )
    min_ranks = create_map(
        *(lit(item) for entry in thresholds.items() for item in entry)
    ).cast("map<string,int>")
    return rank >= try_element_at(min_ranks, col("lang"))


def estimate_models(counts: DataFrame, max_grams: int) -> dict[str, CharacterModel]:
    """Estimate a model per language from ``count_ngrams`` output, with one discount per order from counts of counts.

    Estimation uses all counts. The models are then pruned to at most ``max_grams`` n-grams in total, keeping the most
    frequent ones per language. Pruned probability mass backs off to the next lower order, so probabilities still sum
    to one. Raises ``ValueError`` if ``max_grams`` is too small to give every language a model.
    """
    with scratch_tables(counts.sparkSession) as store:
        ngrams = store(_count_all_orders(counts))
        # Add-one smoothing of the counts of counts keeps the discount strictly between 0 and 1.
        discount = "(count_if(n = 1) + 1) / (count_if(n = 1) + 2 * count_if(n = 2) + 3) AS discount"
        retained = (
            ngrams.withColumn(
                "context",
                expr(f"gram & (shiftleft(1L, {_BITS_PER_SYMBOL} * (order - 1)) - 1)"),
            )
            .withColumn("total", F.sum("n").over(Window.partitionBy("lang", "context")))
            .filter(_survives_pruning(ngrams, max_grams))
            .join(aggregate(ngrams, ["lang", "order"], discount), ["lang", "order"])
            .selectExpr("lang", "gram", "context", "(n - discount) / total AS share")
            .toArrow()
            .sort_by("gram")
        )
    models = {}
    for lang in sorted(retained["lang"].unique().to_pylist()):
        ngram, context, prob = (
            column.to_numpy()
            for column in retained.filter(pc.field("lang") == lang).columns[1:]
        )
        models[lang] = CharacterModel(
            SortedHashes.summing(ngram, prob), SortedHashes.summing(context, prob)
        )
    return models
