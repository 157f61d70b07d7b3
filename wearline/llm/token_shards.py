"""Materialise a corpus as token ids in training order, so that a trainer can read the files sequentially.

Documents are concatenated into a stream, which is split into sequences. A keyed permutation assigns each sequence
a slot without sorting, and each range of slots is sent to the task that writes its shard.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, length, row_number

from wearline.llm.byte_pairs import encode_documents, load_encoder
from wearline.llm.execution import Materializer, scratch_tables, write_table
from wearline.llm.feistel import permute
from wearline.llm.shard_files import (
    ShardLayout,
    write_atomically,
    shard_name,
    write_layout,
)
from wearline.operators.joins import join_lookup
from wearline.operators.ordering import add_running_totals
from wearline.operators.relational import aggregate
from wearline.session import estimate_num_partitions
from wearline.sources import filesystem

INDEX_SCHEMA = (
    "slot bigint, sequence bigint, shard bigint, byte_offset bigint, "
    "n_tokens bigint, crc32 bigint, doc_ids array<bigint>"
)
_STREAM_ORDER = ("draw", "doc_id", "tokens")


def _assign_segments(df: DataFrame, n_ranges: int, *segment_keys: str) -> DataFrame:
    """Add each row's segment id (``stretch``) and byte ``offset`` in that segment. Requires a ``copy`` column."""
    segment_window = (
        Window.partitionBy(*segment_keys)
        .orderBy(*_STREAM_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = F.sum(length("tokens")).over(segment_window) - length("tokens")
    return df.withColumns(
        {"stretch": expr(f"bigint(copy) * {n_ranges} + part"), "offset": offset}
    )


def _place_first_copies(encoded: DataFrame, n_ranges: int, key: int) -> DataFrame:
    """Deduplicate rows, summing their ``n_copies``, and assign each a segment and offset."""
    hashed = encoded.selectExpr(
        "*", f"shiftrightunsigned(xxhash64({key}L, doc_id, tokens), 1) AS draw"
    )
    bucketed = hashed.selectExpr(
        "*", f"int(draw DIV {(2**63 - 2) // n_ranges + 1}) AS part"
    )
    duplicate_window = Window.partitionBy("part", *_STREAM_ORDER).orderBy("part")
    numbered = bucketed.repartitionById(n_ranges, "part").withColumns(
        {
            "copy": row_number().over(duplicate_window),
            "n_copies": F.sum("n_copies").over(duplicate_window),
        }
    )
    return _assign_segments(numbered.filter("copy = 1"), n_ranges, "part")


def _place_duplicate_copies(first_copies: DataFrame, n_ranges: int) -> DataFrame:
    """Generate the remaining copies of duplicated rows and assign each a segment and offset.

    To limit skew, block ``b`` generates copies ``b**2 + 1`` to ``(b + 1)**2``, so a task handles O(sqrt(n_copies)).
    """
    blocks = first_copies.filter("n_copies > 1").selectExpr(
        "*", "explode(sequence(1, ceil(sqrt(n_copies)) - 1)) AS block"
    )
    copy_numbers = expr(
        "explode(sequence(block * block + 1, least((block + 1) * (block + 1), n_copies)))"
    )
    copies = blocks.repartition(n_ranges, "part", "block").withColumn(
        "copy", copy_numbers
    )
    return _assign_segments(copies, n_ranges, "part", "block", "copy")


def _build_token_stream(
    docs: DataFrame, rank_file: bytes, key: int, materialize: Materializer
) -> DataFrame:
    """Return each row's ``tokens``, stream segment id (``stretch``) and byte ``offset`` in that segment.

    The stream holds the first copy of every document, ordered by a keyed hash, then all second copies, and so on.
    A segment covers one copy number and one hash range, so the order is independent of the number of ranges.
    """
    n_ranges = estimate_num_partitions(docs)
    columns = ("doc_id", "tokens", "stretch", "offset")
    first_copies = materialize(
        _place_first_copies(encode_documents(docs, rank_file), n_ranges, key)
    )
    return first_copies.select(*columns).union(
        materialize(_place_duplicate_copies(first_copies, n_ranges).select(*columns))
    )


def _split_at_sequence_boundaries(docs: DataFrame, layout: ShardLayout) -> DataFrame:
    """Split each document into one ``piece`` per ``slot`` it spans, given its ``start`` byte offset in the stream."""

    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permute(sequences.to_numpy(), layout.n_sequences, layout.key))

    stride = layout.stride
    doc_offset_sql = f"greatest(n * {stride} - start, 0)"
    split_sql = f"""transform(
        sequence(start DIV {stride}, (start + length(tokens) - 1) DIV {stride}),
        n -> struct(
            n AS sequence,
            greatest(start - n * {stride}, 0) AS position,
            substring(tokens, int({doc_offset_sql}) + 1, int((n + 1) * {stride} - start - {doc_offset_sql})) AS piece))"""
    pieces = docs.selectExpr("doc_id", f"inline({split_sql})")
    with_slots = pieces.withColumn(
        "slot", arrow_udf(assign_slots, "bigint").asNondeterministic()("sequence")
    )
    return with_slots.withColumn(
        "shard", expr(f"int(slot DIV {layout.shard_sequences})")
    )


def _write_shards(
    folder: str, layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write shard files and yield their index rows. The input must be sorted by slot and position."""
    for shard, pieces in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
    ):
        slots = layout.slots_of(shard)
        tokens = np.full(
            (len(slots), layout.sequence_length), layout.end_of_text, layout.token_type
        )
        sequences = [0] * len(slots)
        lengths = [0] * len(slots)
        doc_ids = [[] for _ in slots]
        for piece in pieces:
            row, token_ids = piece["slot"] - slots.start, np.frombuffer(
                piece["piece"], layout.token_type
            )
            tokens[row, lengths[row] : lengths[row] + len(token_ids)] = token_ids
            sequences[row] = piece["sequence"]
            lengths[row] += len(token_ids)
            doc_ids[row].append(piece["doc_id"])
        write_atomically(folder, shard_name(shard), tokens)
        yield pa.record_batch(
            {
                "slot": slots,
                "sequence": sequences,
                "shard": [shard] * len(slots),
                "byte_offset": range(0, tokens.nbytes, layout.stride),
                "n_tokens": lengths,
                "crc32": list(map(zlib.crc32, tokens)),
                "doc_ids": pa.array(doc_ids, pa.list_(pa.int64())),
            }
        )


def write_token_shards(
    docs: DataFrame,
    folder: str,
    rank_file: bytes,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    n_waves: int = 3,
) -> DataFrame:
    """Tokenise all texts with the vocabulary ``rank_file`` and write them to a new ``folder`` in training order.

    Every row ends with an end-of-text token, which also pads the last sequence. A null or empty text yields only that
    token. Duplicate rows are written once per occurrence, in different parts of the stream. The output depends on the
    rows and ``key``, but not on row order or partitioning. Read it back with ``shard_files.read_sequences``.

    Returns the index stored alongside the shards. It has one row per ``slot``, with its ``shard``, ``byte_offset``,
    ``sequence`` number in the stream, ``n_tokens`` excluding padding, ``crc32`` and ``doc_ids``.

    Shards are written in ``n_waves`` passes, so shuffle files hold only one pass's share of the tokens at a time.
    Executors access the folder through Arrow, which supports mounted filesystems, HDFS, S3 and GCS.
    """
    spark = docs.sparkSession
    encoder = load_encoder(rank_file)
    if filesystem.has_data(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    folder = filesystem.qualify_path(spark, folder)
    filesystem.make_dirs(spark, f"{folder}/index")

    with scratch_tables(spark) as materialize:
        token_stream = _build_token_stream(docs, rank_file, key, materialize)
        segment_sizes = aggregate(
            token_stream, ["stretch"], "sum(length(tokens)) AS size"
        )
        segments = materialize(add_running_totals(segment_sizes, ["size"], "stretch"))
        token_type = encoder.token_type
        n_tokens = (segments.agg(F.sum("size")).first()[0] or 0) // token_type.itemsize
        layout = ShardLayout(
            n_tokens,
            sequence_length,
            shard_sequences,
            token_type.str,
            encoder.end_of_text,
            key,
        )
        with_offsets = join_lookup(
            token_stream,
            segments.selectExpr("stretch", "size_through - size AS origin"),
            ["stretch"],
        )
        pieces = _split_at_sequence_boundaries(
            with_offsets.withColumn("start", expr("origin + offset")), layout
        )

        shards_per_wave = max(-(-layout.n_shards // n_waves), 1)
        for first_shard in range(0, layout.n_shards, shards_per_wave):
            wave_pieces = pieces.filter(
                col("shard").between(first_shard, first_shard + shards_per_wave - 1)
            )
            sorted_pieces = wave_pieces.repartitionById(
                shards_per_wave, "shard"
            ).sortWithinPartitions("slot", "position")
            index = sorted_pieces.mapInArrow(
                partial(_write_shards, folder, layout), INDEX_SCHEMA
            )
            write_table(index, f"{folder}/index/{first_shard:08d}")
    write_layout(folder, layout)
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard index that ``write_token_shards`` wrote to ``folder``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        f"{folder}/index", recursiveFileLookup=True
    )
