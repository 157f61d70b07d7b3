"""Test that each pipeline stage handles the documents designed to trigger it and leaves the rest unchanged."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import generate_text, table, with_conflicting_columns
from wearline.llm.execution import materialize
from wearline.llm.shard_files import read_sequences

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_QUESTION = generate_text(16, 999)


def write_tables(spark, data_dir, rows):
    docs = with_conflicting_columns(
        table(spark, rows, DOCS_SCHEMA),
        "score",
        "rejected",
        "contaminated",
        "repeats",
        "others",
        "a.b",
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return docs


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, generate_text(200, n), "north", "a" if n < 50 else "b", 0)
        for n in range(60)
    ]
    edge_case_rows = [
        (60, generate_text(200, 60), None, None, None),
        (100, None, "north", "a", 0),
        (101, generate_text(200, 1, "east"), None, "a", 0),
        (102, clean_rows[3][1].upper(), "north", "b", 0),
        (103, f"{clean_rows[4][1]} Kato.", "north", "b", 0),
        (104, f"{generate_text(96, 104)} {BENCHMARK_QUESTION}", "north", "a", 0),
        clean_rows[5],
    ]
    docs, id_counts_by_stage = (
        write_tables(spark, tmp_path, clean_rows + edge_case_rows),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes and set(docs.collect()) <= set(
            input_df.collect()
        )
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    language_filtered, deduplicated, decontaminated, mixed = id_counts_by_stage
    assert language_filtered == Counter([*range(61), 5, 102, 103, 104])
    assert deduplicated == Counter([*range(61), 104])
    assert decontaminated == Counter(range(61))
    # Source b and the null source are capped at three epochs, leaving 28 of the 61-document budget for source a.
    assert [mixed[n] for n in range(50, 61)] == [3] * 11 and sum(
        mixed[n] for n in range(50)
    ) == 28
    index_rows = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {doc_id for row in index_rows for doc_id in row.doc_ids} == set(mixed)


def test_resume_after_failure_reruns_only_incomplete_stage(
    spark, tmp_path, monkeypatch, capsys
):
    write_tables(
        spark, tmp_path, [(n, generate_text(20, n), "north", "a", 0) for n in range(4)]
    )
    calls = []

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(*args):
        calls.append("shards")
        corpus_pipeline.write_training_shards(*args)
        if calls.count("shards") == 1:
            raise ConnectionError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("shards", fail_once)]
    )
    argv = ["--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    with pytest.raises(ConnectionError):
        corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)
    even_summary, shards_summary = (
        line.split("\t") for line in capsys.readouterr().out.splitlines()
    )
    assert (
        even_summary[:2],
        shards_summary[:2],
        len(list(read_sequences(shards_summary[2]))),
    ) == (["even", "2"], ["shards", "1"], 1)
    assert sorted(
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").first().doc_ids
    ) == [0, 2]
    assert calls == ["even", "shards", "shards"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
