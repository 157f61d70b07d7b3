"""Five-stage pipeline that turns raw documents into shuffled token shards.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, regardless of column names, and return an empty result for empty input. The first stage
drops null and empty texts; the second drops duplicate rows and rows with a null ``doc_id``. A null ``lang`` only
excludes a text from language model training, and a null ``source`` is treated as a separate source.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wearline.functions.sql import quoted
from wearline.llm.decontamination import find_benchmark_passages
from wearline.llm.execution import write_table
from wearline.llm.language import fit_language_identifier, identify_languages
from wearline.llm.mixing import cyclic_weights, mix_sources
from wearline.llm.near_duplicates import drop_near_duplicates
from wearline.llm.queries import RANK_FILE, SOURCE_WEIGHTS, read_corpus_table
from wearline.llm.stage_outputs import find_completed_output, write_once
from wearline.llm.token_shards import read_index, write_token_shards
from wearline.llm.tokenizer_files import read_vocabulary
from wearline.session import build_session, generate_work_path


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and pack the rest into a struct so operator output columns cannot overwrite them."""
    passthrough_cols = [
        col(quoted(column)) for column in docs.columns if column not in required_cols
    ]
    return docs.select(
        *required_cols,
        *([struct(*passthrough_cols).alias("others")] if passthrough_cols else []),
    )


def _unpack_passthrough_columns(
    packed_df: DataFrame, docs: DataFrame, *required_cols: str
) -> DataFrame:
    """Restore the columns of ``docs`` from a DataFrame packed by ``_pack_passthrough_columns``."""
    return packed_df.select(
        *(
            column if column in required_cols else f"others.{quoted(column)}"
            for column in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that match no known language or contain no letters."""
    identified_df = identify_languages(
        _pack_passthrough_columns(docs, "text"), fit_language_identifier(docs)
    )
    return _unpack_passthrough_columns(
        identified_df.filter("NOT rejected"), docs, "text"
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest ``doc_id``, per near-duplicate cluster (80% similarity on five-word shingles)."""
    return _unpack_passthrough_columns(
        drop_near_duplicates(_pack_passthrough_columns(docs, "doc_id", "text")),
        docs,
        "doc_id",
        "text",
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop entire documents that contain benchmark passages, since an item's answer often appears next to it."""
    flagged_df = find_benchmark_passages(
        _pack_passthrough_columns(docs, "text"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return _unpack_passthrough_columns(
        flagged_df.filter("NOT contaminated"), docs, "text"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three copies each, to match the cyclic source weights 1, 2 and 3."""
    required_cols = ("doc_id", "text", "source")
    return _unpack_passthrough_columns(
        mix_sources(
            _pack_passthrough_columns(docs, *required_cols),
            cyclic_weights(SOURCE_WEIGHTS),
        ),
        docs,
        *required_cols,
    )


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write token shards to a new folder, by default in the shared work directory, and return the sequence index."""
    return write_token_shards(
        docs,
        folder or generate_work_path(spark, "token_shards"),
        read_vocabulary(RANK_FILE),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_shards", write_training_shards),
]


def _write_stage(
    stage: Callable[..., DataFrame], docs: DataFrame, sf_dir: str, path: str
) -> None:
    write_table(stage(docs.sparkSession, docs, sf_dir), path)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each intermediate result as Parquet for the next stage to read.

    Outputs are stored by stage name under ``folder``, which defaults to a new folder in the shared work directory.
    Rerunning with the same folder skips completed stages, so different input tables need a different folder.
    """
    folder = folder or generate_work_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = spark.read.parquet(
            write_once(
                spark, f"{folder}/{name}", partial(_write_stage, stage, docs, sf_dir)
            )
        )
    return read_index(
        spark,
        write_once(
            spark, f"{folder}/{last_name}", partial(last_stage, spark, docs, sf_dir)
        ),
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage has left and where they are."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="a folder that all executors share"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    index_df = run(spark, args.data, args.output)
    for name, _ in STAGES:
        path = find_completed_output(spark, f"{args.output}/{name}")
        stage_df = index_df if name == STAGES[-1][0] else spark.read.parquet(path)
        print(name, stage_df.count(), path, sep="\t")


if __name__ == "__main__":
    main()
