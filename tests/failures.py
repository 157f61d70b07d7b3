"""Fault injection helpers for batch and streaming jobs."""

from contextlib import contextmanager

from tests.comparing import list_data_files
from tests.odd_tables import append_part_file, generate_edge_case_parts


class Stopped(Exception):
    """Raised to simulate a killed job."""


def stop(*_args, **_kwargs):
    raise Stopped


@contextmanager
def unreadable(files):
    """Corrupt files for the duration of a ``with`` block, preserving their sizes. Any job that reads one fails."""
    original_contents = {path: path.read_bytes() for path in files}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(b"?" * len(content))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def delete_last_commit(output_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    (commits_dir / f".{last_commit.name}.crc").unlink(missing_ok=True)


def ingest_with_failures(input_dir, table, output_dir, run_stream):
    """Ingest an edge-case table one part file at a time, forcing a replay of every micro-batch except the last."""
    *replayed_batches, last_batch = generate_edge_case_parts(table)
    for batch in replayed_batches:
        append_part_file(input_dir, table, batch)
        run_stream()
        delete_last_commit(output_dir)
    append_part_file(input_dir, table, last_batch)
    run_stream()
    files = list_data_files(output_dir)
    run_stream()
    assert list_data_files(output_dir) == files
