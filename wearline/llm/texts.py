"""Vectorised splitting and hashing of words and lines, computed on the UTF-8 bytes of an Arrow buffer."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(pattern.encode(), bytes([byte]))) for byte in range(256)
    )


WORD_BYTES = byte_class(WORD_PATTERN)
CHARACTER_STARTS = byte_class(r"[^\x80-\xBF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Combine hashes element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN_RATIO + right)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert group lengths to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each group delimited by ``offsets``, which must cover all of ``values``. Empty groups sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is much faster than ``numpy.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from group ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges within a batch. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Texts concatenated into one buffer, where text ``i`` is ``content[bounds[i]:bounds[i + 1]]``."""

    content: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBatch":
        """Create a batch from an Arrow string array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower_ascii(self) -> "TextBatch":
        """Return a copy with ASCII letters lowercased. Byte offsets are unchanged."""
        return TextBatch(self.content.lower(), self.bounds)

    def mask(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to a ``byte_class``."""
        return np.frombuffer(self.content.translate(byte_table), bool)

    def count(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to a ``byte_class``."""
        return group_sums(self.mask(byte_table), self.bounds)

    def cut(self, positions: np.ndarray) -> Spans:
        """Split the texts before each of ``positions`` and return the non-empty spans."""
        is_boundary = np.zeros(len(self.content) + 1, bool)
        is_boundary[positions] = is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(
            boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, self.bounds)
        )

    def runs(self, byte_table: bytes = WORD_BYTES) -> Spans:
        """Find the maximal runs of a ``byte_class`` within each text. By default, these are the words."""
        in_class = self.mask(byte_table)
        continues_run = np.zeros(len(in_class) + 1, bool)
        continues_run[1:-1] = in_class[1:] & in_class[:-1]
        continues_run[self.bounds] = False
        starts = np.flatnonzero(in_class & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(in_class & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.bounds),
        )

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        uint64_view = np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )
        lengths = spans.ends - spans.starts
        hashes = chain(
            mix64(uint64_view[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]),
            lengths.astype(np.uint64),
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_blocks = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_blocks)
        byte_offsets = 8 * concat_ranges(np.ones_like(long_spans), n_blocks)
        blocks = (
            uint64_view[spans.starts[span_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
        )
        hashes[long_spans] += group_sums(
            mix64(blocks ^ mix64(byte_offsets.astype(np.uint64))),
            lengths_to_offsets(n_blocks),
            np.uint64,
        )
        return hashes

    def encode(self, spans: Spans) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the spans by their exact bytes, returning one code per span and the dictionary."""
        if not len(spans.starts):
            return np.zeros(0, np.int32), pa.array([], pa.large_binary())
        # Interleave spans and gaps in one array, marking the gaps as null to avoid copying any bytes.
        offsets = np.stack([spans.starts, spans.ends], axis=1).ravel()
        buffers = [b"\x55" * (len(offsets) // 8 + 1), offsets, self.content]
        interleaved = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, list(map(pa.py_buffer, buffers))
        )
        encoded = interleaved.dictionary_encode()
        return encoded.indices.drop_null().to_numpy(), encoded.dictionary

    def character_offsets(
        self, positions: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions in the batch to code point offsets within the texts indexed by ``text_ids``."""
        continuation_bytes = np.flatnonzero(~self.mask(CHARACTER_STARTS))
        text_starts = self.bounds - np.searchsorted(continuation_bytes, self.bounds)
        return (
            positions
            - np.searchsorted(continuation_bytes, positions)
            - text_starts[text_ids]
        )


def hash_word_windows(
    hashes: np.ndarray, text_ids: np.ndarray, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word with the words at relative ``offsets`` in the same text. Return start indices and hashes."""
    max_offset = max(offsets, default=0)
    n_windows = max(len(hashes) - max_offset, 0)
    combined = hashes[:n_windows]
    for offset in offsets:
        combined = chain(combined, hashes[offset : offset + n_windows])
    starts = np.flatnonzero(
        text_ids[:n_windows] == text_ids[max_offset : max_offset + n_windows]
    )
    return starts, combined[starts]
