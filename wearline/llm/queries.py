"""Named queries for the corpus operators. Each takes a SparkSession and a data directory, and reads full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wearline.llm.decontamination import find_benchmark_passages
from wearline.llm.execution import materialize
from wearline.llm.language import fit_language_identifier, identify_languages
from wearline.llm.minhash import MinHash
from wearline.llm.mixing import (
    assign_repeats,
    cyclic_weights,
    plan_mix,
    with_word_counts,
)
from wearline.llm.near_duplicates import cluster_near_duplicates
from wearline.llm.personal_data import find_personal_data
from wearline.llm.quality import fit_quality, score_quality
from wearline.llm.repeated_spans import remove_repeated_spans
from wearline.llm.rule_statistics import with_rule_statistics
from wearline.llm.token_counts import count_tokens
from wearline.llm.token_shards import write_token_shards
from wearline.llm.tokenizer_files import read_vocabulary
from wearline.llm.toxicity import fit_toxicity, score_toxicity
from wearline.session import generate_work_path

SOURCE_WEIGHTS = (1, 2, 3)
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sentences and passages across the corpus, returning each document's text and removed spans."""
    deduplicated_df = remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_sentences",
        "n_removed",
        "n_removed > 0 AS changed",
        "removed_spans",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count ``taken`` per document for a corpus-sized mix with source weights cycling 1, 2, 3."""
    word_counts_df = materialize(
        with_word_counts(read_corpus_table(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    mixed_df = assign_repeats(
        word_counts_df, plan_mix(word_counts_df, cyclic_weights(SOURCE_WEIGHTS))
    )
    return mixed_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of one of five folds (``held_out``) from training."""
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(5, 0)
    model = fit_toxicity(
        docs_df, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding one of four folds (``held_out``) from training."""
    docs_df = read_corpus_table(spark, data_dir)
    is_held_out = _in_fold(4, 2)
    predictions_df = identify_languages(
        docs_df, fit_language_identifier(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents linked by at least 85% Jaccard similarity on three-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), MinHash(shingle_words=3, min_percent=85)
    )


def export_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token ID shards to the shared work directory, and list their sequences."""
    docs_df = read_corpus_table(spark, data_dir)
    return write_token_shards(
        docs_df, generate_work_path(spark, "token_shards"), read_vocabulary(RANK_FILE)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the four base kinds."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    findings_df = find_personal_data(read_corpus_table(spark, data_dir))
    return findings_df.selectExpr(
        "doc_id", "findings", "filter(findings, found -> found.is_base) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in ("email", "ip", "card", "phone")
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('findings')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the fixed rules and the isolation forest."""
    stats_df = materialize(
        with_rule_statistics(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        ).drop("text")
    )
    scored_df = score_quality(
        stats_df, fit_quality(stats_df, read_corpus_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    docs_df = read_corpus_table(spark, data_dir)
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_passages(
        docs_df.select("doc_id", "text"), benchmark_df
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    return count_tokens(
        read_corpus_table(spark, data_dir), read_vocabulary(PIECE_MODEL)
    ).select("doc_id", "n_tokens")
