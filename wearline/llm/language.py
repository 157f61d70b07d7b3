"""Language identification by lowest character-model cross-entropy, with a rejection threshold for poor matches."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    percentile,
    pmod,
    sqrt,
    try_divide,
    try_element_at,
    xxhash64,
)

from wearline.llm.execution import map_texts, scratch_tables, with_struct_fields
from wearline.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    compute_cross_entropies,
    estimate_models,
)
from wearline.llm.texts import to_struct_array
from wearline.operators.relational import aggregate

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, n_symbols bigint"
)
_HOLDOUT_MODULUS = 10
# Below about this many symbols, variation in cross-entropy is dominated by sampling noise rather than style.
_STABLE_ENTROPY_LENGTH = 50
# In bits per symbol. A small calibration set would otherwise put the threshold too close to the baseline.
_SAFETY_MARGIN = 1.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language ``models``, their ``typical`` held-out cross-entropy, and the rejection threshold ``max_excess``."""

    models: Mapping[str, CharacterModel]
    typical: Mapping[str, float] = field(default_factory=dict)
    max_excess: float = math.inf


def _excess_entropy(baselines: Mapping[str, float]) -> Column:
    """Return the bits per symbol above the predicted language's baseline, scaled down for short texts."""
    lookup = create_map(
        *(lit(item) for entry in baselines.items() for item in entry)
    ).cast("map<string,double>")
    excess = col("cross_entropy") - try_element_at(lookup, col("lang_pred"))
    return excess / sqrt(1 + try_divide(lit(_STABLE_ENTROPY_LENGTH), "n_symbols"))


def _predict_languages(shared: Broadcast, texts: pa.Array) -> pa.Array:
    models: Mapping[str, CharacterModel] = shared.value
    entropies, lengths = compute_cross_entropies(list(models.values()), texts)
    is_undetermined = ~pc.match_substring_regex(texts, r"\pL").to_numpy(
        zero_copy_only=False
    ) | (not models)
    entropies = np.vstack([entropies, np.where(is_undetermined, -1.0, np.inf)])
    min_entropy = entropies.min(axis=0)
    # Adjacent characters are strongly correlated, so scale the log-odds by the square root of the length.
    odds = np.exp2((min_entropy - entropies) * np.sqrt(np.maximum(lengths, 1)))
    return to_struct_array(
        lang_pred=pa.array([*models, UNDETERMINED]).take(entropies.argmin(axis=0)),
        score=np.where(is_undetermined, 0.0, 1 / odds.sum(axis=0)),
        cross_entropy=pa.array(min_entropy, mask=is_undetermined),
        n_symbols=lengths,
    )


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add the predicted language ``lang_pred`` and a ``rejected`` flag for texts that exceed the rejection threshold.

    ``score`` is the prediction's confidence from 0 to 1, and ``cross_entropy`` is its bits per symbol over the text's
    ``n_symbols``. Null texts and texts without letters are labelled ``und`` with score 0 and rejected, as is every
    text if there are no trained models. Ties are broken by language name in ascending order.
    """
    spark = docs.sparkSession
    prediction = map_texts(
        spark,
        partial(_predict_languages, spark.sparkContext.broadcast(identifier.models)),
        _RESULT_SCHEMA,
    )
    is_outlier = coalesce(
        _excess_entropy(identifier.typical) > identifier.max_excess, lit(False)
    )
    return with_struct_fields(docs, prediction).withColumn(
        "rejected", col("cross_entropy").isNull() | is_outlier
    )


def fit_language_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.001, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Train on all rows with a non-null ``lang``, without deduplicating them.

    For calibration, 10% of the texts are held out together with their duplicates and scored by models trained on the
    rest. The threshold is set to reject at most ``false_rejection_rate`` of them; if the holdout set is empty, no text
    containing a letter is rejected. The final models use all texts and keep up to ``max_grams`` n-grams, at most 32
    bytes each.
    """
    labelled = docs.filter("lang IS NOT NULL").select("lang", "text")
    is_holdout = pmod(xxhash64("text"), lit(_HOLDOUT_MODULUS)) == 0
    with scratch_tables(docs.sparkSession) as store:
        counts = store(count_ngrams(labelled, is_holdout))
        models = estimate_models(counts, max_grams)
        uncalibrated = LanguageIdentifier(
            estimate_models(counts.filter("NOT reserved"), max_grams)
        )
        holdout = store(
            identify_languages(labelled.filter(is_holdout), uncalibrated).drop("text")
        ).filter("NOT rejected")

        # Rounding limits the number of distinct values that an exact percentile must keep in memory.
        medians = dict(
            aggregate(
                holdout, ["lang_pred"], "median(round(cross_entropy, 3))"
            ).collect()
        )
        if not medians:
            return LanguageIdentifier(models)
        baselines = {
            lang: medians.get(lang, max(medians.values()))
            for lang in {*models, *medians}
        }
        cutoff = holdout.agg(
            percentile(F.round(_excess_entropy(baselines), 3), 1 - false_rejection_rate)
        ).first()[0]
    return LanguageIdentifier(models, baselines, cutoff + _SAFETY_MARGIN)
