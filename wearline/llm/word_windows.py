"""Hash sliding word windows and group them into blocks by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of the shorter n-grams it contains. It depends only on the window's words, so
identical windows always share an anchor. A block is a maximal run of consecutive windows with the same anchor.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.llm.texts import chain, group_sums, to_list_array, run_start_mask


@dataclass(frozen=True)
class HashedRanges:
    """Sorted word ranges ``firsts[i]:ends[i]`` within a batch, with their text indices and hashes."""

    firsts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    def _keys(self) -> np.ndarray:
        return chain(self.hashes, self.owners.astype(np.uint64))

    def is_new(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each hash within each text."""
        is_first = np.zeros(len(self.hashes), bool)
        is_first[np.unique(self._keys(), return_index=True)[1]] = True
        return is_first

    def is_among(self, hashes_by_text: pa.ListArray) -> np.ndarray:
        """Return a mask of the ranges whose hash appears in their text's entry of ``hashes_by_text``."""
        text_ids = np.repeat(
            np.arange(len(hashes_by_text), dtype=np.uint64),
            pc.list_value_length(hashes_by_text).fill_null(0),
        )
        keys = chain(hashes_by_text.flatten().to_numpy().view(np.uint64), text_ids)
        return pc.is_in(self._keys(), pa.array(keys)).to_numpy(zero_copy_only=False)

    def by_text(
        self, values: np.ndarray, mask: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        """Group the 64-bit ``values`` selected by ``mask`` into one list of signed integers per text."""
        return to_list_array(
            np.searchsorted(self.owners[mask], np.arange(n_texts + 1)),
            values[mask].view(np.int64),
        )


@dataclass(frozen=True)
class Blocks(HashedRanges):
    """The word range, anchor and window count of each block. Blocks with equal hashes contain the same windows."""

    anchors: np.ndarray
    n_windows: np.ndarray


def _sliding_reduce(
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly combining two halves, which may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def find_windows(
    hashes: np.ndarray, text_ids: np.ndarray, width: int
) -> tuple[HashedRanges, Blocks]:
    """Return all ``width``-word windows within each text and their blocks, given each word's hash and text index."""
    window_hashes = _sliding_reduce(chain, hashes, width)
    ngram_size = width // 3 + 1
    starts = np.flatnonzero(text_ids[: len(window_hashes)] == text_ids[width - 1 :])
    windows = HashedRanges(
        starts, starts + width, text_ids[starts], window_hashes[starts]
    )

    anchors = _sliding_reduce(
        np.minimum, _sliding_reduce(chain, hashes, ngram_size), width - ngram_size + 1
    )[starts]
    block_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(windows.owners)
    )
    offsets = np.append(block_starts, len(starts))
    ends = windows.ends[offsets[1:] - 1]
    block_hashes = group_sums(windows.hashes, offsets, np.uint64)
    return windows, Blocks(
        starts[block_starts],
        ends,
        windows.owners[block_starts],
        block_hashes,
        anchors[block_starts],
        np.diff(offsets),
    )
