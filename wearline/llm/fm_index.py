"""An FM-index (Ferragina and Manzini, 2000) over a sequence of integers, with vectorised queries."""

import numpy as np

from wearline.llm.texts import lengths_to_offsets, run_start_mask

SUFFIX_SAMPLE_INTERVAL = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0."""
    size = len(symbols)
    bits_per_symbol = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bits_per_symbol
    padded = np.append(symbols, np.zeros(prefix_length, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys = keys << bits_per_symbol | padded[offset : offset + size]

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = order[tied[sort_indices]]
        is_run_start = run_start_mask(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._before = lengths_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_masks = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_masks
        )

    def sorted_positions(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Return the new positions of ``bits`` at ``positions`` after a stable partition of zeros before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.n_zeros + n_ones, positions - n_ones)


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one bit vector per level.

    Levels start at the least significant bit, so the leaves are sorted by symbol, and a traversal ends at the rank
    of a symbol plus the count of all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the count of all smaller symbols plus the count of equal symbols before each position.

        ``symbols`` defaults to the symbols stored at ``positions``.
        """
        for level, bit_vector in enumerate(self._levels):
            bits = (
                bit_vector.get(positions) if symbols is None else symbols >> level & 1
            )
            positions = bit_vector.sorted_positions(positions, bits)
        return positions


class FmIndex:
    """Stores the Burrows-Wheeler transform of positive ``symbols`` in a wavelet tree, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % SUFFIX_SAMPLE_INTERVAL == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count of each phrase ``symbols[start:end]`` by backward search.

        All symbols of a phrase must occur in the text.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        active, n_read = np.arange(len(starts)), 0
        while len(active):
            n_read += 1
            current_symbols = symbols[ends[active] - n_read]
            low[active], high[active] = self._preceding.descend(
                np.stack([low[active], high[active]]), current_symbols
            )
            active = active[
                (low[active] < high[active]) & (ends[active] - n_read > starts[active])
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping to the nearest sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        n_steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.descend(rows[~is_sampled])
            n_steps = n_steps + 1
        return positions
