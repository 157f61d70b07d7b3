"""Gradient boosting on packed blocks. Given the same rows, it uses MLlib's split thresholds and per-tree subsamples."""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing

import numpy as np
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from wearline.functions.sql import literal
from wearline.models.blocks import Block, kept, packed, to_blocks
from wearline.models.ensembles import (
    to_mllib_model,
    build_bin_grid,
    get_tree_limits,
    find_split_thresholds,
)
from wearline.models.fitting import build_assembler
from wearline.models.trees import (
    Grid,
    LeafLocator,
    Sample,
    grow_tree,
    compute_node_means,
    take_unchecked,
)
from wearline.schema import FEATURES, LABEL


class BlockBoostedModel(PipelineModel):
    """An MLlib model that retains its binned trees for scoring blocks. Saved and loaded as a plain PipelineModel."""

    def __init__(
        self,
        model: GBTRegressionModel,
        trees: Sequence[np.ndarray],
        weights: Sequence[float],
        thresholds: Sequence[np.ndarray],
    ):
        super().__init__([build_assembler(FEATURES), model])
        self._rounds = [
            (LeafLocator(tree), weight * compute_node_means(tree))
            for tree, weight in zip(trees, weights, strict=True)
        ]
        self._thresholds = thresholds

    def mean_squares(self, df: DataFrame) -> list[float]:
        """Return the MSE after each tree in one pass over null-free ``df``, or an empty list if it has no rows."""
        rounds = self._rounds

        def count_and_sum_squared_errors(block: Block) -> np.ndarray:
            residuals = block.targets.copy()
            sums = [len(block.targets)]
            for locate_leaves, node_predictions in rounds:
                residuals -= take_unchecked(node_predictions, locate_leaves(block.bins))
                sums.append(np.square(residuals).sum())
            return np.array(sums)

        partial_sums = to_blocks(df, FEATURES, self._thresholds, LABEL).map(
            count_and_sum_squared_errors
        )
        n_rows, *totals = partial_sums.fold(np.zeros(1 + len(rounds)), np.add).tolist()
        return [total / n_rows for total in totals] if n_rows else []


class _Residuals:
    """Tracks each row's residual (label minus current prediction) and its subsample flag for the next tree.

    Only these two are re-cached each round, as blocks without bins.
    """

    def __init__(self, blocks: RDD, checkpoint_interval: int):
        self.blocks = blocks
        self._trees_per_checkpoint = checkpoint_interval
        self._n_trees = 0
        self._cached = [
            kept(
                blocks.map(
                    lambda block: Block(block.bins[:0], block.targets, block.flags[:1])
                )
            )
        ]

    @property
    def latest(self) -> RDD:
        """Blocks with the current residuals as ``targets`` and the subsample mask as the only flag."""
        return self._cached[-1]

    def subtract(self, tree: np.ndarray, weight: float) -> None:
        """Lazily subtract a tree's weighted predictions. The previous residuals are needed until the next job runs."""
        self._n_trees += 1
        locate_leaves = LeafLocator(tree)
        node_predictions = weight * compute_node_means(tree)
        n_trees = self._n_trees

        def update_residuals(pair: tuple[Block, Block]) -> Block:
            (bins, _, flags), previous = pair
            return Block(
                bins[:0],
                previous.targets
                - take_unchecked(node_predictions, locate_leaves(bins)),
                flags[n_trees : n_trees + 1],
            )

        residuals = kept(self.blocks.zip(self.latest).map(update_residuals))
        if (
            n_trees % self._trees_per_checkpoint == 0
            and residuals.context.getCheckpointDir()
        ):
            residuals.checkpoint()
        self._cached.append(residuals)
        if len(self._cached) > 2:
            self._cached.pop(0).unpersist()

    def mean_square(self) -> float:
        """Return the mean squared error, or NaN if there are no rows."""
        partial_sums = self.latest.map(
            lambda block: np.array([np.square(block.targets).sum(), len(block.targets)])
        )
        total, n_rows = partial_sums.fold(np.zeros(2), np.add)
        return total / n_rows if n_rows else math.nan

    def close(self) -> None:
        """Unpersist the cached residuals to free executor memory."""
        while self._cached:
            self._cached.pop().unpersist()


def _sample_for_tree(bins: RDD, residuals: _Residuals, tree_index: int) -> RDD:
    """Build the training samples for one tree. The first tree fits the label; later trees fit twice the residual."""

    def to_sample(pair: tuple[np.ndarray, Block]) -> Sample:
        block_bins, residual_block = pair
        return Sample(
            block_bins,
            2 * residual_block.targets if tree_index else residual_block.targets,
            residual_block.flagged(0),
        )

    return bins.zip(residuals.latest).map(to_sample)


def _rounds(
    regressor: GBTRegressor, grid: Grid, residuals: _Residuals
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield the fitted tree and its weight for each boosting round."""
    # Cache the bins separately: the per-level jobs read only the bins, which are half of a block.
    bins = kept(residuals.blocks.map(lambda block: block.bins))
    try:
        for tree_index in range(regressor.getMaxIter()):
            tree = grow_tree(
                _sample_for_tree(bins, residuals, tree_index),
                grid,
                get_tree_limits(regressor),
            )
            weight = regressor.getStepSize() if tree_index else 1.0
            yield tree, weight
            residuals.subtract(tree, weight)
    finally:
        bins.unpersist()


def _with_early_stopping(
    rounds: Iterator[tuple], validation_residuals: _Residuals, tolerance: float
) -> Iterator[tuple]:
    """Yield the first round, then continue while the relative drop in validation error is at least ``tolerance``."""
    best_error = None
    for tree, weight in rounds:
        validation_residuals.subtract(tree, weight)
        error = validation_residuals.mean_square()
        if best_error is not None and not best_error - error >= tolerance * max(
            error, 0.01
        ):
            return
        best_error = error
        yield tree, weight


def boost_on_blocks(
    regressor: GBTRegressor, train_df: DataFrame, validation_df: DataFrame | None = None
) -> PipelineModel:
    """Fit a model with ``regressor``'s params on all of ``train_df``. ``validation_df`` enables early stopping."""
    thresholds = find_split_thresholds(regressor, train_df, FEATURES)
    seeds = range(
        regressor.getSeed() + 1, regressor.getSeed() + 1 + regressor.getMaxIter()
    )
    subsample_exprs = [
        f"rand({seed}) < {literal(regressor.getSubsamplingRate())}" for seed in seeds
    ]
    with ExitStack() as stack:

        def init_residuals(df: DataFrame, flag_exprs: list[str]) -> _Residuals:
            blocks = stack.enter_context(
                packed(df, FEATURES, thresholds, LABEL, flag_exprs)
            )
            return stack.enter_context(
                closing(_Residuals(blocks, regressor.getCheckpointInterval()))
            )

        rounds = stack.enter_context(
            closing(
                _rounds(
                    regressor,
                    build_bin_grid(thresholds),
                    init_residuals(train_df, subsample_exprs),
                )
            )
        )
        if validation_df is not None:
            rounds = _with_early_stopping(
                rounds, init_residuals(validation_df, []), regressor.getValidationTol()
            )
        trees, weights = zip(*rounds, strict=True)
    model = to_mllib_model(
        train_df.sparkSession, GBTRegressionModel, regressor, trees, weights, thresholds
    )
    return BlockBoostedModel(model, trees, weights, thresholds)
