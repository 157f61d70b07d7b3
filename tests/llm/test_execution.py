"""Test the sampling, Bloom filter and scratch table utilities shared by the operators."""

from tests.llm.corpora import make_documents_df, generate_text
from wearline.llm.execution import apply_bloom_filter, bounded_sample, scratch_tables
from wearline.llm.repeated_spans import remove_repeated_spans
from wearline.llm.rule_statistics import with_rule_statistics
from wearline.sources import filesystem


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = bounded_sample(df, 40, seed=1).collect()
    assert len(sample) == 40
    assert (
        sample
        == bounded_sample(df.repartition(3), 40, seed=1).collect()
        != bounded_sample(df, 40, 2).collect()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    counts = (
        apply_bloom_filter(df, df.filter("id % 4 = 0"), "id")
        .selectExpr("count_if(id % 4 = 0)", "count(*)")
        .first()
    )
    assert counts[0] == 50_000 and counts[1] < 50_100


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path)


def test_invalid_utf8_byte_counts_as_one_character(spark):
    # The text intentionally contains invalid UTF-8.
    stats_df = with_rule_statistics(spark.sql("SELECT string(X'61FF2062') AS text"))
    assert tuple(stats_df.select("n_words", "word_chars").first()) == (2, 3)


def test_result_is_unchanged_after_shuffle_output_loss(spark, as_if_large):
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, [generate_text(40, seed % 5) for seed in range(20)])
    )
    initial_rows = sorted(cleaned_df.collect())
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(cleaned_df.collect()) == initial_rows
    assert [row.n_removed for row in initial_rows] == [0] * 5 + [5] * 15
