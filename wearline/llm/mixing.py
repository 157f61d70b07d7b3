"""Resample sources to target mixture weights, with a cap on how often any document is repeated.

Sizes, targets and budgets are word counts. The plan is a DataFrame with one row per source, which supports both high
cardinality (as many sources as documents) and heavy skew (one source making up most of the corpus).
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from wearline.llm.execution import materialize
from wearline.llm.texts import WORD_PATTERN
from wearline.operators.joins import join_lookup
from wearline.operators.ordering import number_rows, add_running_totals
from wearline.operators.relational import aggregate
from wearline.session import generate_unique_name

Weighting = Callable[[DataFrame], DataFrame]
"""A transform that adds ``weight`` to a DataFrame with ``source`` and ``source_size`` columns."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Weight sources by name. The key ``None`` matches documents with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources in code point order, with nulls last."""
    weight = get(
        lit([float(value) for value in weights]),
        ((col("position") - 1) % len(weights)).cast("int"),
    )
    return (
        lambda sources: number_rows(sources, ["source"])
        .withColumn("weight", weight)
        .drop("position")
    )


def with_word_counts(docs: DataFrame) -> DataFrame:
    """Add the word count as ``size``, using 0 for null text."""
    return docs.withColumn(
        "size", coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` by ``weight``, capped at ``max_epochs`` times its size.

    The excess from capped sources is redistributed to the others by weight until none exceeds its cap. Sources without
    a positive weight get a target of 0. If all sources are capped, the targets fall short of the budget.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * scale, cap))
        scale = max(scale, (budget - (capped_total or 0.0)) / uncapped_weight)
        prev_n_capped = n_capped


def _sampling_hash(seed: Column) -> Column:
    return xxhash64(seed.cast("bigint"), col("doc_id").cast("bigint"))


def _join_by_source(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join on ``source``, wrapping the join key in a struct to make it null-safe."""
    join_key = generate_unique_name("source")
    lookup = sources.withColumn(join_key, struct("source")).drop("source")
    keyed = df.drop(*lookup.columns).withColumn(join_key, struct("source"))
    return join_lookup(keyed, lookup, [join_key], "left").drop(join_key)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for ``budget_share`` times the total word count. ``docs`` must have a ``size`` column.

    Returns one row per ``source`` with its ``source_size``, ``weight``, ``target`` and sampling rule: take
    ``whole_epochs`` copies of every document, plus one more if its hash of ``seed`` and ``doc_id`` is at most
    ``last_draw``. That threshold accounts for document sizes, so a source misses its target by at most half a document.
    """
    hashed = docs.select("source", "size", _sampling_hash(lit(seed)).alias("draw"))
    sizes_by_hash = materialize(
        aggregate(hashed, ["source", "draw"], "sum(size) AS size")
    )
    sources = materialize(
        weighting(aggregate(sizes_by_hash, ["source"], "sum(size) AS source_size"))
    )
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = water_fill(sources, budget_share * total_words, max_epochs).withColumn(
        "whole_epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    running_totals = _join_by_source(
        add_running_totals(sizes_by_hash, ["size"], "draw", ["source"]), targets
    )
    partial_epoch = running_totals.filter(
        "size_through - size / 2 < target - whole_epochs * source_size"
    )
    hash_thresholds = aggregate(partial_epoch, ["source"], "max(draw) AS last_draw")
    return materialize(
        _join_by_source(targets, hash_thresholds).withColumn("seed", lit(seed))
    )


def assign_repeats(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``repeats``, the document's number of copies in the mix, and its source's ``source_size`` and ``target``.

    Null is treated as a regular source, and sources missing from the plan get 0 repeats. Within a source, rows with
    the same ``doc_id``, including null, each count towards the source size and are sampled together.
    """
    rule = generate_unique_name("rule")
    lookup = plan.select(
        "source",
        "source_size",
        "target",
        struct("whole_epochs", "last_draw", "seed").alias(rule),
    )
    is_sampled = coalesce(
        _sampling_hash(col(f"{rule}.seed")) <= col(f"{rule}.last_draw"), lit(False)
    )
    repeats = coalesce(col(f"{rule}.whole_epochs"), lit(0)) + is_sampled.cast("bigint")
    return _join_by_source(docs, lookup).withColumn("repeats", repeats).drop(rule)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus, repeating whole documents according to ``assign_repeats`` with a 1-based ``epoch``."""
    plan = plan_mix(with_word_counts(docs), weighting, budget_share, max_epochs, seed)
    return (
        assign_repeats(docs, plan)
        .filter("repeats > 0")
        .withColumn("epoch", expr("explode(sequence(1, repeats))"))
    )
