"""Find similar documents in a tile: merge posting lists, count signature collisions, then verify on full shingle sets.

Counting follows Sarawagi and Kirpal (2004). Only the short posting lists of a document's prefix are merged. The long
lists of its frequent coordinates are skipped, and probed only for the candidates that pass the prefix filter.
"""

import numpy as np
import pyarrow as pa

from wearline.llm.minhash import MinHash
from wearline.llm.texts import group_sums, lengths_to_offsets

EDGES_SCHEMA = "node bigint, other bigint"


def _factorize_groups(groups: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Return the groups with their values encoded as zero-based codes, and the number of distinct values."""
    unique_values, codes = np.unique(np.concatenate(groups), return_inverse=True)
    return np.split(codes, lengths_to_offsets(list(map(len, groups)))[1:-1]), len(
        unique_values
    )


def find_tile_edges(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Return enough edges (``EDGES_SCHEMA``) between ``component_id`` values to connect all similar pairs in the tile.

    Each row has a ``signature``, the ``prefix`` it is indexed under, and its ``shingles``. Rows with ``is_posted``
    are added to the inverted index, and rows with ``is_probing`` query it for earlier rows. Pairs that are already
    connected are skipped, so a tile produces fewer edges than it has rows.
    """
    tile = tile.sort_by("is_probing")
    signatures = (
        tile["signature"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    prefixes, n_posting_lists = _factorize_groups(
        [prefix.values.to_numpy() for prefix in tile["prefix"]]
    )
    shingle_sets, n_shingles = _factorize_groups(
        [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    )
    set_sizes = np.array(list(map(len, shingle_sets)))
    initial_components = tile["component_id"].to_numpy()
    components = initial_components.copy()
    postings = np.zeros((n_posting_lists, len(tile)), bool)
    probe_mask = np.zeros(n_shingles, bool)

    def find_similar_rows(row: int) -> np.ndarray:
        candidates = np.flatnonzero(
            postings[prefixes[row]].any(axis=0) & (components != components[row])
        )
        candidates = candidates[
            (signatures[candidates] == signatures[row]).sum(axis=1)
            >= minhash.min_matches
        ]
        if not len(candidates):
            return candidates
        probe_mask[shingle_sets[row]] = True
        is_shared = probe_mask.take(
            np.concatenate(
                [shingle_sets[candidate] for candidate in candidates.tolist()]
            )
        )
        probe_mask[shingle_sets[row]] = False
        n_shared = group_sums(is_shared, lengths_to_offsets(set_sizes[candidates]))
        return candidates[
            100 * n_shared
            >= minhash.min_percent * (set_sizes[row] + set_sizes[candidates] - n_shared)
        ]

    row_flags = zip(
        tile["is_probing"].to_pylist(), tile["is_posted"].to_pylist(), strict=True
    )
    for row, (is_probing, is_posted) in enumerate(row_flags):
        if is_probing and len(similar_rows := find_similar_rows(row)):
            components_to_merge = components[[row, *similar_rows]]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
        postings[prefixes[row], row] = is_posted

    nodes, first_rows = np.unique(initial_components, return_index=True)
    is_reassigned = components[first_rows] != nodes
    return pa.table(
        {"node": nodes[is_reassigned], "other": components[first_rows][is_reassigned]}
    )
