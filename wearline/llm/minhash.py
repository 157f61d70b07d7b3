"""Word shingling, MinHash signatures, and signature match thresholds for Jaccard similarity."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash

from wearline.llm.texts import (
    TextBatch,
    chain,
    distinct,
    to_list_array,
    mix64,
    lengths_to_offsets,
    to_struct_array,
)

_SHINGLE_BATCH_SIZE = 2**10


@dataclass(frozen=True)
class MinHash:
    """MinHash over shingles of ``shingle_words`` words, with a Jaccard similarity threshold of ``min_percent``.

    Signatures have length ``n_coordinates``. The false negative rate is at most ``miss_rate`` for pairs at the
    threshold, and much lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_coordinates: int = 96
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and 0 < self.min_percent <= 100
            and self.min_matches > 0
        ):
            raise ValueError(
                f"{self} cannot keep its miss rate; it needs a similarity to reach and more coordinates."
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching coordinates for a candidate pair, derived from the binomial distribution."""
        n, p = self.n_coordinates, self.min_percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """The prefix filter length: under any global ordering, signatures meeting the threshold share a prefix entry."""
        return self.n_coordinates - self.min_matches + 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes. A text with too few words forms one shingle."""
        batch = TextBatch.of(texts).lower_ascii()
        words = batch.runs()
        pad_width = self.shingle_words - 1
        padded = np.insert(
            batch.hashes(words), np.repeat(words.offsets[1:], pad_width), 0
        )
        shingles = padded[: len(padded) - pad_width]
        for shift in range(1, pad_width + 1):
            shingles = chain(shingles, padded[shift : shift + len(shingles)])
        starts = words.offsets[:-1] + pad_width * np.arange(len(batch))
        ends = starts + np.maximum(words.counts - pad_width, words.counts > 0)
        return [
            distinct(shingles[start:end])
            for start, end in zip(starts, ends, strict=True)
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set. Each entry packs the minimum hash (high bits) and its coordinate (low bits)."""
        coordinates = np.arange(self.n_coordinates, dtype=np.uint64)
        permutations = (mix64(coordinates) | np.uint64(1))[:, None]
        min_hashes = np.full((len(sets), self.n_coordinates), 2**64 - 1, np.uint64)
        for row, shingles in zip(min_hashes, sets, strict=True):
            for start, end in pairwise(
                [*range(0, len(shingles), _SHINGLE_BATCH_SIZE), len(shingles)]
            ):
                np.minimum(
                    row, (permutations * shingles[start:end]).min(axis=1), out=row
                )
        return (
            min_hashes << np.uint64(self.n_coordinates.bit_length()) | coordinates
        ).view(np.int64)

    def sketch(self, texts: pa.Array, with_sets: bool = False) -> pa.Array:
        """Return each text's ``n_shingles``, 128-bit set ``fingerprint``, ``signature`` and optional ``shingles``."""
        sets = self.shingle_sets(texts)
        return to_struct_array(
            n_shingles=np.array([len(shingles) for shingles in sets]),
            fingerprint=pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in sets]
            ),
            signature=to_list_array(
                lengths_to_offsets(np.full(len(sets), self.n_coordinates)),
                self.signatures(sets).ravel(),
            ),
            **(
                {"shingles": pa.array([shingles.tobytes() for shingles in sets])}
                if with_sets
                else {}
            ),
        )
