"""Test reading and publishing directories of text files. The malformed lines are synthetic."""

import random

import pytest

from tests.comparing import assert_same_rows, list_data_files, to_row_tuples
from tests.failures import Stopped, stop, unreadable
from tests.odd_tables import generate_feature_line
from wearline.jobs.lake import Lake, run_lake_workflow
from wearline.jobs.publishing import (
    publish_files,
    read_published,
    read_receipts,
    stream_published,
)
from wearline.sources import filesystem, text_files


@pytest.fixture
def folder_with(tmp_path):
    def write_files(files):
        source_dir = tmp_path / "files"
        source_dir.mkdir(exist_ok=True)
        for name, content in files.items():
            (source_dir / name).write_bytes(content.encode())
        return str(source_dir)

    return write_files


def test_splits_lines_on_lf_or_crlf_only(spark, folder_with):
    source_dir = folder_with(
        {
            "a 1+.txt": "x  \r\n\n y\rz\n\r\nlast\r",
            "a2.txt": "",
            "a3.txt": "\n",
            "A4.txt": "no",
        }
    )
    lines = [
        ("a 1+.txt", line_no, line)
        for line_no, line in enumerate(["x  ", "", " y\rz", "", "last\r"], 1)
    ]
    assert_same_rows(
        to_row_tuples(text_files.read_numbered_lines(spark, source_dir, "a*")),
        [*lines, ("a3.txt", 1, "")],
    )


def test_preserves_bom_and_ignores_compression_extensions(spark, folder_with):
    files = {
        "a": "\ufeff1\r\n\ufeff2\r\n",
        "b[1]": "\ufeff1\r",
        "c": "\ufeff",
        "d.txt.gz": "\ufeff1\r\n\n3\r",
    }
    lines = {
        "a": ["\ufeff1", "\ufeff2"],
        "b[1]": ["\ufeff1\r"],
        "c": ["\ufeff"],
        "d.txt.gz": ["\ufeff1", "", "3\r"],
    }
    expected = [
        (name, *numbered_line)
        for name in files
        for numbered_line in enumerate(lines[name], 1)
    ]
    assert_same_rows(
        to_row_tuples(text_files.read_numbered_lines(spark, folder_with(files), "*")),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_preserves_line_numbers_across_input_splits(spark, configure, folder_with):
    configure({"spark.sql.files.maxPartitionBytes": "257"})
    lines = [f"{index}é" * (200 if index == 40 else index % 7) for index in range(300)]
    numbered_df = text_files.read_numbered_lines(
        spark, folder_with({"big": "\r\n".join(lines)}), "*"
    )
    assert numbered_df.orderBy("line_no").select("line_no", "line").collect() == list(
        enumerate(lines, 1)
    )


def test_read_trajectories_casts_fields_and_adds_source_metadata(spark, folder_with):
    line = generate_feature_line(
        random.Random(1),
        4,
        op_1="7f",
        sensor_measurement_17="615.0",
        sensor_measurement_18="1.5",
    )
    files = {
        "train_A.txt": f"\n1 {line}  \n",
        "test_A.txt": "2 x",
        "test_A.txt.bak": "3 1",
        "notes_A.txt": "4 1",
    }
    columns = ["filename", "line_no", "dataset", "unit_number", "cycle", "op_1", "op_3"]
    trajectories_df = text_files.read_trajectories(spark, folder_with(files))
    assert_same_rows(
        to_row_tuples(
            trajectories_df.select(
                *columns, "sensor_measurement_17", "sensor_measurement_18"
            )
        ),
        [
            ("train_A.txt", 2, "train", 1, 4, None, 95.0, 615, None),
            ("test_A.txt", 1, "test", 2, *[None] * 5),
        ],
    )


def test_malformed_label_lines_do_not_shift_later_units(spark, folder_with):
    source_dir = folder_with(
        {
            "RUL_A.txt": "12.0 \n\nx\n7 9\n",
            "test_A.txt": "1 1\n1 3\n2 1\n\n4 2\n4 ?\n5 1\n",
        }
    )
    expected_labels = [
        ("test_A.txt", unit, rul) for unit, rul in enumerate([12, None, None, 7], 1)
    ]
    assert_same_rows(
        to_row_tuples(text_files.read_rul_labels(spark, source_dir)), expected_labels
    )
    labelled_df = text_files.read_labelled_test_files(spark, source_dir).select(
        "line_no", "unit_number", "max_cycles", "rul"
    )
    assert_same_rows(
        to_row_tuples(labelled_df),
        [(1, 1, 15, 14), (2, 1, 15, 12), (5, 4, 9, 7), (6, 4, 9, None)],
    )


def test_republishing_appends_only_new_records(spark, folder_with, tmp_path):
    outbox = tmp_path / "outbox"
    publish_files(spark, folder_with({"train_A.txt": "1 1  \n1 1  \n"}), str(outbox))
    files_before = list_data_files(outbox)
    publish_files(
        spark,
        folder_with({"train_A.txt": "1 1  \n1 1  \n\n", "train_B": "2 1"}),
        str(outbox),
    )

    assert files_before < list_data_files(outbox)
    assert_same_rows(
        to_row_tuples(read_published(spark, str(outbox)).drop("filename")),
        [
            (1, "train_A.txt 1 1  "),
            (2, "train_A.txt 1 1  "),
            (3, "train_A.txt "),
            (1, "train_B 2 1"),
        ],
    )
    assert_same_rows(
        to_row_tuples(read_receipts(spark, str(outbox))),
        [("train_A.txt", 3), ("train_B", 1)],
    )


def test_publish_writes_receipt_for_empty_file_and_skips_unchanged_files(
    spark, folder_with, tmp_path
):
    outbox = tmp_path / "outbox"
    publish_files(
        spark, folder_with({"train_A.txt": "1 1\n", "train_empty.txt": ""}), str(outbox)
    )
    # Four newlines keep the file size unchanged, but would change the record count if the file were reread.
    with unreadable(outbox.glob("records/part-*")):
        publish_files(
            spark,
            folder_with({"train_A.txt": "\n" * 4, "train_B.txt": "2 1"}),
            str(outbox),
        )
        files_before = list_data_files(outbox)
        publish_files(spark, folder_with({}), str(outbox))
    assert list_data_files(outbox) == files_before
    expected_receipts = [("train_A.txt", 1), ("train_B.txt", 1), ("train_empty.txt", 0)]
    assert_same_rows(
        to_row_tuples(read_receipts(spark, str(outbox))), expected_receipts
    )


def test_retry_after_failure_between_records_and_receipts_adds_no_duplicates(
    spark, folder_with, tmp_path, monkeypatch
):
    source_dir = folder_with({"train_A.txt": "1 1\n1 2\n"})
    outbox = str(tmp_path / "outbox")
    original_move = filesystem.move_files
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(
            filesystem, "move_files", lambda *args: stop(original_move(*args))
        )
        publish_files(spark, source_dir, outbox)
    publish_files(spark, source_dir, outbox)
    assert (
        read_published(spark, outbox).count()
        == read_receipts(spark, outbox).first().n_records
        == 2
    )


def test_published_files_are_ingested_into_curated_table(spark, folder_with, tmp_path):
    rng = random.Random(1)
    cycle_counts = {"train_A.txt": 192, "train_B.txt": 149}
    files = {
        name: "".join(f"1 {generate_feature_line(rng, c)}  \n" for c in range(1, n + 1))
        for name, n in cycle_counts.items()
    }
    outbox = str(tmp_path / "outbox")
    lake = Lake.under(str(tmp_path), "from_files")
    publish_files(spark, folder_with(files), outbox)
    run_lake_workflow(stream_published(spark, outbox), lake, "first")

    first_cycle_df = (
        spark.table(lake.curated_table)
        .filter("cycle = 1")
        .select("filename", "failure_cycle")
    )
    assert_same_rows(
        to_row_tuples(first_cycle_df), [("train_A.txt", 191), ("train_B.txt", 148)]
    )
