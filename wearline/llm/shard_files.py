"""File I/O for a tokenised corpus: headerless shards of fixed-length sequences, plus a layout metadata file."""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
from pyarrow.fs import FileSystem, LocalFileSystem

LAYOUT_FILE = "layout.json"


@dataclass(frozen=True)
class ShardLayout:
    """Layout of ``n_tokens`` IDs of ``token_type`` in sequences of ``sequence_length``, ``shard_sequences`` per file."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    token_type: str
    end_of_text: int
    key: int

    @property
    def n_sequences(self) -> int:
        """The number of sequences. One of them may be padded with ``end_of_text``."""
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def token_bytes(self) -> int:
        """The size of one token ID in bytes."""
        return np.dtype(self.token_type).itemsize

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * self.token_bytes

    def slots_of(self, shard_index: int) -> range:
        """Return the range of sequence slots stored in a shard."""
        return range(
            shard_index * self.shard_sequences,
            min((shard_index + 1) * self.shard_sequences, self.n_sequences),
        )


def shard_name(shard_index: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard_index:08d}.bin"


def _resolve_filesystem(directory: str) -> tuple[FileSystem, str]:
    if "://" in directory and not directory.startswith("file:"):
        return FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), directory.removeprefix("file://").removeprefix("file:")


def write_atomically(
    directory: str, filename: str, content: bytes | np.ndarray
) -> None:
    """Write to a unique temporary file and rename it, so failed or duplicate tasks cannot corrupt the output."""
    fs, path = _resolve_filesystem(directory)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{filename}")


def write_layout(directory: str, layout: ShardLayout) -> None:
    """Write the layout file, which marks the directory as complete."""
    write_atomically(directory, LAYOUT_FILE, json.dumps(asdict(layout)).encode())


def read_layout(directory: str) -> ShardLayout:
    """Read the layout from a completed shard directory."""
    fs, path = _resolve_filesystem(directory)
    with fs.open_input_stream(f"{path}/{LAYOUT_FILE}") as stream:
        return ShardLayout(**json.loads(stream.read()))


def read_sequences(directory: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. Resuming at ``first_slot`` takes one seek; all other reads are sequential."""
    layout, (fs, path) = read_layout(directory), _resolve_filesystem(directory)
    for shard_index in range(first_slot // layout.shard_sequences, layout.n_shards):
        slots = layout.slots_of(shard_index)
        with fs.open_input_file(f"{path}/{shard_name(shard_index)}") as stream:
            stream.seek(
                min(max(first_slot - slots.start, 0), len(slots)) * layout.stride
            )
            while sequence := stream.read(layout.stride):
                yield np.frombuffer(sequence, layout.token_type)
