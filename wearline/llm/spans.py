"""Helpers for merging marked words or sentences into spans and removing those spans from text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wearline.llm.texts import Spans, TextBatch, to_list_array, to_struct_array

SPAN_LIST_TYPE = "array<struct<start: bigint, end: bigint>>"


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at the group boundaries in ``offsets``."""
    indices = np.flatnonzero(mask)
    is_start = (np.diff(indices, prepend=-2) > 1) | np.isin(indices, offsets)
    starts = indices[is_start]
    return Spans(
        starts, indices[np.roll(is_start, -1)] + 1, np.searchsorted(starts, offsets)
    )


def to_character_spans(batch: TextBatch, units: Spans, runs: Spans) -> pa.ListArray:
    """Convert word or sentence runs to one ``SPAN_LIST_TYPE`` value per text, in code points with exclusive ends."""
    boundaries = np.concatenate([units.starts[runs.starts], units.ends[runs.ends - 1]])
    starts, ends = np.split(
        batch.character_offsets(boundaries, np.tile(runs.owners, 2)), 2
    )
    return to_list_array(runs.offsets, to_struct_array(start=starts, end=ends))


def _remove_text_spans(text: str, spans: list[dict[str, int]]) -> str:
    boundaries = [
        0,
        *(boundary for span in spans for boundary in (span["start"], span["end"])),
        len(text),
    ]
    head, *rest = (
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return head + "".join(segment.lstrip(" ") for segment in rest)


def cut_out(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    """Remove each span and the spaces after it, preserving surrounding line breaks. Spans must be in ascending order."""
    has_spans = pc.greater(pc.list_value_length(spans), 0)
    cleaned_texts = map(
        _remove_text_spans,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(cleaned_texts, texts.type))
