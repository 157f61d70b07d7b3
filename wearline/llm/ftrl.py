"""Distributed sparse logistic regression using FTRL-Proximal (McMahan et al., 2013).

The per-coordinate state is ``z``, the linear term of the objective, and ``sqrt_n``, the square root of the sum of
squared gradients, which sets the learning rate. In each round, every shard starts from the broadcast state and trains
online on its own examples. Spark then averages each coordinate's delta over the shards that updated it: summing would
overshoot on frequent features, and averaging over all shards would dilute the updates to rare ones.

Each feature present in an example takes its log-count ratio between the classes as its value (Wang and Manning, 2012).
This lets discriminative features overcome the L1 penalty with few examples, while features common to both classes
stay at zero.
"""

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from wearline.llm.execution import scratch_tables, ship_library
from wearline.operators.relational import aggregate
from wearline.session import cached

INTERCEPT = 0

# Deltas are quantized to integer multiples of this value so that their sums do not depend on task order.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class FtrlLearner:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt_n)`` and ``l1`` and ``l2`` regularization.

    Training runs for ``rounds`` rounds, each making ``passes`` passes over shards of about ``shard_size`` examples.
    A feature must occur in at least ``min_support`` examples, and its log-count ratio is smoothed with ``smoothing``
    pseudo-counts distributed according to the class prior.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.0
    rounds: int = 4
    passes: int = 2
    shard_size: int = 4000
    min_support: int = 3
    smoothing: float = 20.0

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Return the weights that minimize the objective. A weight is exactly zero where ``abs(z) <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        sqrt_n: np.ndarray,
        features: np.ndarray,
        label: int,
        values: np.ndarray | float = 1.0,
    ) -> None:
        """Update the state in place with one example, given as its distinct feature indices and their values."""
        old_z, old_sqrt_n = z[features], sqrt_n[features]
        weights = self.weights(old_z, old_sqrt_n)
        gradient = (sigmoid((weights * values).sum()) - label) * values
        sqrt_n[features] = new_sqrt_n = np.sqrt(
            old_sqrt_n * old_sqrt_n + gradient * gradient
        )
        z[features] = (
            old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
        )


@dataclass(frozen=True)
class SparseWeights:
    """The non-zero ``weights`` of a linear model, with their indices in ascending order in ``features``."""

    features: np.ndarray
    weights: np.ndarray


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def pack_features(features: np.ndarray) -> bytes:
    """Compress sorted feature indices to under two bytes each with delta encoding, byte shuffling and zlib."""
    deltas = np.diff(features, prepend=0).astype("<u4")
    return zlib.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_features(packed: bytes) -> np.ndarray:
    """Decode feature indices compressed by ``pack_features``."""
    deltas = (
        np.frombuffer(zlib.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.copy()
        .view("<u4")
    )
    return np.cumsum(deltas, dtype=np.int32)


def _map_reduce_shards(
    shards: DataFrame,
    map_func: Callable[[pa.Table], pa.Table],
    schema: str,
    *agg_exprs: str,
) -> pa.Table:
    """Apply ``map_func`` per shard and aggregate by ``feature``, staging in a table so shuffle files are freed."""
    shard_results = shards.groupBy("shard").applyInArrow(
        map_func, f"feature bigint, {schema}"
    )
    with scratch_tables(shards.sparkSession) as store:
        return store(aggregate(shard_results, ["feature"], *agg_exprs)).toArrow()


def _count_shard(examples: pa.Table) -> pa.Table:
    features = list(map(unpack_features, examples["features"].to_pylist()))
    occurrences = np.concatenate(features)
    is_positive = np.repeat(examples["label"].to_numpy() == 1, list(map(len, features)))
    support = np.bincount(occurrences)
    positives = np.bincount(occurrences[is_positive], minlength=len(support))
    observed = np.flatnonzero(support)
    return pa.table(
        {
            "feature": observed,
            "support": support[observed],
            "positives": positives[observed],
        }
    )


def _log_count_ratios(
    shards: DataFrame, n_features: int, learner: FtrlLearner
) -> np.ndarray:
    """Compute each feature's log-count ratio, using 0 for features below ``min_support`` and 1 for the intercept."""
    agg_exprs = ("sum(support) AS support", "sum(positives) AS positives")
    counts = _map_reduce_shards(
        shards, _count_shard, "support bigint, positives bigint", *agg_exprs
    )
    features, support, positives = (column.to_numpy() for column in counts.columns)
    prior = (positives[features == INTERCEPT].sum() + 1) / (
        support[features == INTERCEPT].sum() + 2
    )
    ratios = (positives / prior + learner.smoothing) / (
        (support - positives) / (1 - prior) + learner.smoothing
    )
    values = np.zeros(n_features, np.float32)
    values[features] = np.log(ratios) * (support >= learner.min_support)
    values[INTERCEPT] = 1
    return values


def _train_shard(
    learner: FtrlLearner,
    active_bitmap: np.ndarray,
    values: np.ndarray,
    initial_state: np.ndarray,
    examples: pa.Table,
) -> pa.Table:
    """Train on one shard and return state deltas. Features are reindexed over the set bits of ``active_bitmap``."""
    is_active = np.unpackbits(active_bitmap).view(bool)
    dense_index = np.cumsum(is_active, dtype=np.int32) - 1
    features = [
        dense_index[ids[is_active[ids]]]
        for ids in map(unpack_features, examples["features"].to_pylist())
    ]
    state = initial_state.copy()
    labels = examples["label"].to_numpy()
    for index in np.tile(np.argsort(examples["draw"].to_numpy()), learner.passes):
        active = features[index].astype(np.intp)
        learner.learn(*state, active, labels[index], values[active])
    updated = np.flatnonzero((state != initial_state).any(axis=0))
    z_delta, sqrt_n_delta = np.rint(
        (state - initial_state).take(updated, axis=1) / _RESOLUTION
    ).astype(np.int64)
    return pa.table({"feature": updated, "z": z_delta, "root": sqrt_n_delta})


def _train_round(
    shards: DataFrame,
    learner: FtrlLearner,
    broadcast_values: Broadcast,
    state: np.ndarray,
) -> None:
    """Run one training round and add the mean shard deltas to ``state``, whose rows are ``z`` and ``sqrt_n``."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train(examples: pa.Table) -> pa.Table:
        return _train_shard(
            learner, *broadcast_values.value, broadcast_state.value, examples
        )

    means = _map_reduce_shards(
        shards,
        train,
        "z bigint, root bigint",
        "sum(z) / count(*) z",
        "sum(root) / count(*) root",
    )
    broadcast_state.destroy()
    updated, *deltas = (column.to_numpy() for column in means.columns)
    state[:, updated] += np.stack(deltas) * _RESOLUTION


def fit_ftrl(
    examples: DataFrame, n_features: int, learner: FtrlLearner = FtrlLearner()
) -> SparseWeights:
    """Fit a model on a materialized table with packed ``features``, a 0/1 ``label`` and ``draw``.

    An example's features are distinct integers below ``n_features`` and must include ``INTERCEPT``. ``draw`` is a hash
    that determines its shard and training order. Only three numbers per feature are collected and broadcast. The
    returned weights are already scaled by the log-count ratios, and are all zero if the input is empty.
    """
    spark = examples.sparkSession
    ship_library(spark)
    n_shards = max(1, math.ceil(examples.count() / learner.shard_size))
    sharded = examples.withColumn("shard", pmod("draw", lit(n_shards)).cast("int"))
    with cached(sharded.repartitionById(n_shards, "shard")) as shards:
        ratios = _log_count_ratios(shards, n_features, learner)
        active = np.flatnonzero(ratios)
        broadcast_values = spark.sparkContext.broadcast(
            (np.packbits(ratios != 0), ratios[active])
        )
        state = np.zeros((2, len(active)), np.float32)
        for _ in range(learner.rounds):
            _train_round(shards, learner, broadcast_values, state)
        broadcast_values.destroy()
    weights = learner.weights(*state) * ratios[active]
    return SparseWeights(active[weights != 0], weights[weights != 0])
