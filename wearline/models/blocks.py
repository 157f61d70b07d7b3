"""Pack large training sets into columnar blocks with one byte per feature value.

MLlib caches several objects per row, totalling hundreds of bytes, and scans them at every tree level. Blocks store
the same bins in a fraction of the memory and let a task aggregate them one column at a time.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame

from wearline.llm.execution import ship_library

# Smaller datasets use MLlib directly, since its cached copy of them needs little memory.
MIN_ROWS_TO_PACK = 200_000
# Aggregating PACKED_ROWS_PER_TASK rows takes about as long as task start-up. More tasks only delay concurrent fits.
PACKED_ROWS_PER_TASK = 700_000
MAX_PACKED_ROWS_PER_TASK = 8_000_000
_BATCHES_PER_BLOCK = 6
_FLAGS_PER_WORD = 25


class Block(NamedTuple):
    """Thousands of rows in columnar form: ``bins`` (feature x row), ``targets`` and bit-packed ``flags`` (flag x row)."""

    bins: np.ndarray
    targets: np.ndarray
    flags: np.ndarray

    def flagged(self, flag: int) -> np.ndarray:
        """Return 1 for each row where ``flag`` is set and 0 otherwise."""
        return np.unpackbits(self.flags[flag], count=len(self.targets))


def should_pack(n_rows: int) -> bool:
    """Return whether there are enough rows for training on packed blocks to be faster."""
    return n_rows >= MIN_ROWS_TO_PACK


def packed_task_count(n_rows: int, n_cores: int) -> int:
    """Choose a task count that amortises start-up cost, using full waves of bounded-size tasks for large datasets."""
    n_waves = math.ceil(n_rows / (n_cores * MAX_PACKED_ROWS_PER_TASK))
    return max(min(math.ceil(n_rows / PACKED_ROWS_PER_TASK), n_waves * n_cores), 1)


def _reserialize_unbatched(rdd: RDD) -> RDD:
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1))


def kept(rdd: RDD) -> RDD:
    """Persist ``rdd`` unbatched, so that a task holds one element at a time and ``zip`` does not need to rebatch."""
    return _reserialize_unbatched(rdd).persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _assign_bins(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Bin values, with NaN in the last bin. With few thresholds, column comparisons are faster than per-value searches."""
    return len(thresholds) - (values <= thresholds[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    )


def _pack_into_array_column(
    rows: DataFrame, values: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Pack ``values``, followed by bitmasks of ``flags``, into one array to avoid per-column transfer overhead."""
    value_exprs = {f"_value_{i}": f"double({value})" for i, value in enumerate(values)}
    flag_exprs = {f"_flag_{i}": flag for i, flag in enumerate(flags)}
    bits = [
        f"shiftleft(int({name}), {i % _FLAGS_PER_WORD})"
        for i, name in enumerate(flag_exprs)
    ]
    bitmasks = [
        " | ".join(bits[start : start + _FLAGS_PER_WORD])
        for start in range(0, len(bits), _FLAGS_PER_WORD)
    ]
    # Project first: a hundred random flags in one expression would generate a method too large for the JVM to compile.
    projected = rows.selectExpr(
        *(f"{sql} AS {name}" for name, sql in (value_exprs | flag_exprs).items())
    )
    return projected.selectExpr(
        f"array({', '.join([*value_exprs, *bitmasks])}) AS numbers"
    )


def to_blocks(
    rows: DataFrame,
    inputs: Sequence[str],
    thresholds: Sequence[np.ndarray],
    target: str,
    flags: Sequence[str] = (),
) -> RDD:
    """Convert null-free ``rows`` to an RDD of blocks. ``target`` and ``flags`` are SQL expressions.

    A value's bin index is the number of ``thresholds`` for its feature that are less than the value.
    """
    n_inputs, n_flags = len(inputs), len(flags)

    def unpack_batch(
        batch: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = batch[0].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        bitmasks = columns[n_inputs + 1 :].astype(np.int32)
        bits = np.empty((n_flags, len(batch)), bool)
        for flag in range(n_flags):
            mask_index, bit_index = divmod(flag, _FLAGS_PER_WORD)
            bits[flag] = bitmasks[mask_index] & (1 << bit_index)
        return (
            np.array(list(map(_assign_bins, thresholds, columns[:n_inputs]))),
            columns[n_inputs].copy(),
            bits,
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = map(unpack_batch, batches)
        while chunk := list(islice(unpacked, _BATCHES_PER_BLOCK)):
            bins, targets, bits = (
                np.concatenate(values, axis=-1) for values in zip(*chunk, strict=True)
            )
            yield pa.record_batch(
                {
                    "block": [
                        pickle.dumps(Block(bins, targets, np.packbits(bits, axis=1)))
                    ]
                }
            )

    ship_library(rows.sparkSession)
    array_df = _pack_into_array_column(rows, [*inputs, target], flags)
    return array_df.mapInArrow(pack_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row[0])
    )


@contextmanager
def packed(
    rows: DataFrame,
    inputs: Sequence[str],
    thresholds: Sequence[np.ndarray],
    target: str,
    flags: Sequence[str] = (),
) -> Iterator[RDD]:
    """Yield the result of ``to_blocks`` as a persisted RDD, and unpersist it on exit."""
    n_tasks = packed_task_count(
        rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    )
    blocks = kept(
        _reserialize_unbatched(
            to_blocks(rows, inputs, thresholds, target, flags)
        ).coalesce(n_tasks)
    )
    try:
        yield blocks
    finally:
        blocks.unpersist()
