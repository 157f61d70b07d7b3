"""A keyed permutation of any integer range that each task can evaluate independently (Black and Rogaway, 2002)."""

import numpy as np

from wearline.llm.texts import chain, mix64

_ROUNDS = 8


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` to their positions in a permutation of ``0 .. size - 1`` that depends only on ``key``.

    A Feistel network permutes the range rounded up to a power of four. Out-of-range results are passed through it
    again until they are back in range (cycle walking), which takes fewer than four iterations on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(
            f"Only numbers from 0 to {size - 1} have a place in this permutation."
        )
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    half_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    round_keys = chain(
        mix64(np.full(_ROUNDS, key % 2**64, np.uint64)),
        np.arange(_ROUNDS, dtype=np.uint64),
    )

    positions = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = positions[pending] >> half_bits
        right = positions[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ chain(right, round_key) & half_mask
        positions[pending] = left << half_bits | right
        pending = pending[positions[pending] >= size]
    return positions.view(np.int64)
