"""Test the data lake zones, catalog and workflow under reruns, incremental loads and failures."""

import random
import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    get_physical_plan,
    to_row_tuples,
)
from tests.failures import Stopped, stop, unreadable
from tests.odd_tables import (
    HOURS,
    append_part_file,
    generate_feature_line,
    make_table_df,
)
from wearline.jobs import curation, lake
from wearline.operators.labeling import label_remaining_life
from wearline.operators.parsing import apply_mapping
from wearline.plans import lake_sql
from wearline.schema import BIGINT, DOUBLE, HOUR_COLUMNS, STRING
from wearline.sources import catalog, published
from wearline.sources.tables import read_table, stream_table
from wearline.sources.zones import read_curated, read_raw, write_curated, write_raw


def make_records_df(spark, *hour_line_pairs):
    return make_table_df(
        spark,
        "raw_records",
        [{"arrived_at": HOURS[hour], "line": line} for hour, line in hour_line_pairs],
    )


def make_readings_df(spark, *rows):
    """Create a readings DataFrame from ``(record_id, unit_number, cycle, hour)`` tuples."""
    defaults = {
        "filename": "f",
        "op_1": 0.1 + 0.2,
        "year": "2021",
        "month": "01",
        "day": "01",
    }
    columns = ("record_id", "unit_number", "cycle", "hour")
    return make_table_df(
        spark,
        "readings",
        [defaults | dict(zip(columns, row, strict=True)) for row in rows],
    )


def read_stored_labels(spark, path):
    return dict(
        spark.read.parquet(str(path)).select("record_id", "failure_cycle").collect()
    )


def test_curation_is_idempotent(spark, tmp_path):
    raw_path = str(tmp_path / "raw")
    curated_path = str(tmp_path / "curated")
    write_raw(
        make_records_df(spark, (0, "f 1 1"), (0, "f 1 1"), (1, "f 1 5"), (1, "junk")),
        raw_path,
    )
    for _ in range(2):
        curation.curate(read_raw(spark, raw_path), curated_path)
    curated_df = read_curated(spark, curated_path).select(
        "cycle", "failure_cycle", "hour"
    )
    assert_same_rows(
        to_row_tuples(curated_df), [(1, 4, "08"), (1, 4, "08"), (5, 0, "19")]
    )


def test_partition_filter_prunes_other_partitions(spark, tmp_path):
    write_curated(
        label_remaining_life(make_readings_df(spark, (1, 1, 1, "08"), (2, 1, 2, "09"))),
        str(tmp_path),
    )
    for path in tmp_path.glob("*/*/*/hour=09/part-*"):
        path.write_text("made unreadable for the test")
    partition_df = read_curated(spark, str(tmp_path), day="01", hour="08")
    assert [row.cycle for row in partition_df.collect()] == [1]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(partition_df)
    with pytest.raises(ValueError, match="partition keys"):
        read_curated(spark, str(tmp_path), minute="00")


def test_rejected_records_preserve_raw_line(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "raw_records")
    stored_df = curation.write_records_by_status(source_df, str(tmp_path / "sorted"))
    rejected_df = stored_df.filter("status != 'ok'").select("record_id", "line")
    assert not rejected_df.isEmpty()
    assert rejected_df.exceptAll(source_df.select("record_id", "line")).isEmpty()
    assert (tmp_path / "sorted" / "status=too_few_fields").is_dir()


def test_recrawl_updates_raw_table(spark, tmp_path):
    data_lake = lake.Lake.under(str(tmp_path), "recrawled")
    write_raw(make_records_df(spark, (0, "f  1 ")), data_lake.raw_path)
    data_lake.crawl_raw(spark)
    assert spark.table(data_lake.records_table).drop(*HOUR_COLUMNS).dtypes == [
        ("col0", "string"),
        ("col1", "bigint"),
    ]

    write_raw(
        make_records_df(spark, (1, "f 2 0.5"), (1, "f 3 2.0 stray")), data_lake.raw_path
    )
    data_lake.crawl_raw(spark)
    mapping = [
        ("col0", "filename", STRING),
        ("col1", "unit", DOUBLE),
        ("col2", "cycle", BIGINT),
        ("hour", "h", BIGINT),
    ]
    assert_same_rows(
        to_row_tuples(apply_mapping(spark.table(data_lake.records_table), mapping)),
        [("f", 1.0, None, 8), ("f", 2.0, None, 19), ("f", 3.0, 2, 19)],
    )


def test_recrawl_adds_curated_columns_and_partitions(spark, tmp_path):
    data_lake = lake.Lake.under(str(tmp_path / "with space"), "widened")
    write_curated(make_readings_df(spark, (1, 1, 1, "08")), data_lake.curated_path)
    data_lake.crawl_curated(spark)
    write_curated(
        make_readings_df(spark, (2, 1, 2, "09")).selectExpr("*", "'new' AS note"),
        data_lake.curated_path,
    )
    assert spark.table(data_lake.curated_table).count() == 1
    for _ in range(2):
        data_lake.crawl_curated(spark)
    assert_same_rows(
        to_row_tuples(spark.table(data_lake.curated_table).select("hour", "note")),
        [("08", None), ("09", "new")],
    )


def test_training_table_is_label_first_gzip_csv_and_cannot_be_recreated(
    spark, tmp_path
):
    labeled_df = label_remaining_life(
        make_readings_df(spark, (1, 1, 1, "08"), (2, 1, 8, "19"), (3, 3, 2, "08"))
    )
    table_dir = tmp_path / "100% training"
    catalog.create_database(spark, "created_once", str(tmp_path / "database"))
    published.create_training_table(
        labeled_df.filter("hour = '08'"), "created_once.training", str(table_dir)
    )
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        published.create_training_table(
            labeled_df, "created_once.training", str(tmp_path / "elsewhere")
        )
    with pytest.raises(FileExistsError):
        published.create_training_table(
            labeled_df, "created_once.other", str(table_dir)
        )

    initial_files = list_data_files(table_dir)
    published.append_training_table(
        labeled_df.filter("hour = '19'"), "created_once.training"
    )
    assert initial_files < list_data_files(table_dir)
    assert spark.table("created_once.training").count() == 3
    (csv_path,) = table_dir.glob(
        "split=train/year=2021/month=01/day=01/hour=08/*.csv.gz"
    )
    assert spark.read.text(str(csv_path)).collect() == [
        ("7,1,0.30000000000000004" + "," * 23,)
    ]
    assert [
        row.cycle
        for row in published.read_training_split(
            spark, str(table_dir), "validation"
        ).collect()
    ] == [2]


def test_upsert_rewrites_only_changed_partitions(spark, tmp_path):
    existing_df = make_readings_df(
        spark, (1, 1, 1, "01"), (2, 2, 1, "01"), (3, 2, 9, "02"), (4, 3, 4, "03")
    )
    write_curated(
        label_remaining_life(existing_df).selectExpr("*", "'kept' AS note"),
        str(tmp_path),
    )
    files_before = list_data_files(tmp_path)
    incoming_df = make_readings_df(
        spark, (5, 1, 6, "04"), (5, 1, 6, "04"), (6, 3, 2, "04")
    )
    curation.upsert_records(incoming_df, str(tmp_path), "first")
    files_after = list_data_files(tmp_path)
    assert read_stored_labels(spark, tmp_path) == {1: 5, 2: 8, 3: 0, 4: 0, 5: 0, 6: 2}
    assert {path.parent.name for path in files_before & files_after} == {
        "hour=02",
        "hour=03",
    }
    assert spark.read.parquet(str(tmp_path)).filter("note = 'kept'").count() == 4

    for change_id in ("first", "second"):
        curation.upsert_records(incoming_df, str(tmp_path), change_id)
    assert list_data_files(tmp_path) == files_after
    assert not list(tmp_path.glob("_changes/*/part-*"))


@pytest.mark.parametrize("next_id", ["delivery", "another"])
def test_upsert_interrupted_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch, next_id
):
    write_curated(
        label_remaining_life(make_readings_df(spark, (1, 1, 1, "01"), (2, 2, 1, "01"))),
        str(tmp_path),
    )
    incoming_df = make_readings_df(spark, (3, 1, 6, "02"))
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr("wearline.streaming.curation.replacing", stop)
        curation.upsert_records(incoming_df, str(tmp_path), "delivery")
    # Simulate the worst-case failure: the old partition is deleted and its replacement is not yet in place.
    shutil.rmtree(tmp_path / "year=2021/month=01/day=01/hour=01")

    curation.upsert_records(incoming_df, str(tmp_path), next_id)
    assert read_stored_labels(spark, tmp_path) == {1: 5, 2: 0, 3: 0}


def test_workflow_resumes_from_incomplete_stage(spark, odd_dir, tmp_path, monkeypatch):
    data_lake = lake.Lake.under(str(tmp_path), "resumed")
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(lake, "curate_stream", stop)
        lake.run_lake_workflow(
            stream_table(spark, odd_dir, "raw_records"), data_lake, "only"
        )
    assert not spark.catalog.tableExists(data_lake.curated_table)

    # Simulate a new session, which starts with an empty catalog and must not re-ingest the records.
    spark.sql("DROP DATABASE resumed_raw CASCADE")
    monkeypatch.setattr(lake, "land_records", stop)
    report_df = lake.run_lake_workflow(
        stream_table(spark, odd_dir, "raw_records"), data_lake, "only"
    )
    assert_matches_sql(report_df, lake_sql.ZONE_RECONCILIATION, odd_dir)


def test_subsequent_workflow_run_ingests_new_records(spark, tmp_path):
    data_lake = lake.Lake.under(str(tmp_path), "continued")
    rng = random.Random(1)
    for run_index, cycle in enumerate([1, 7]):
        append_part_file(
            tmp_path,
            "raw_records",
            [
                {
                    "arrived_at": HOURS[run_index],
                    "line": f"f 1 {generate_feature_line(rng, cycle)}",
                }
            ],
        )
        report_df = lake.run_lake_workflow(
            stream_table(spark, str(tmp_path), "raw_records"),
            data_lake,
            f"run{run_index}",
        )
    assert_same_rows(
        to_row_tuples(report_df.select("hour", "n_raw", "sum_failure_cycle")),
        [("08", 1, 6), ("19", 1, 0)],
    )


def test_incremental_run_reads_only_new_files_and_rewrites_only_changed_partitions(
    spark, tmp_path
):
    data_lake = lake.Lake.under(str(tmp_path), "incremental", with_training_table=True)

    def append_and_refresh(run_id, *hour_line_pairs):
        append_part_file(
            tmp_path,
            "raw_records",
            [
                {"arrived_at": HOURS[hour], "line": line}
                for hour, line in hour_line_pairs
            ],
        )
        lake.refresh_zones(
            stream_table(spark, str(tmp_path), "raw_records"), data_lake, run_id
        )
        return list_data_files(tmp_path / "curated") | list_data_files(
            tmp_path / "published"
        )

    first_run_files = append_and_refresh(
        "first", (0, "f 1 1"), (0, "f 3 1"), (1, "f 2 1")
    )
    with unreadable(
        [
            *tmp_path.glob("raw/**/part-*"),
            *tmp_path.glob("curated/*/*/*/hour=19/part-*"),
        ]
    ):
        second_run_files = append_and_refresh("second", (2, "f 1 9 0.5"))
        assert append_and_refresh("third") == second_run_files

    assert {
        (path.parts[0], path.parent.name) for path in first_run_files - second_run_files
    } == {
        (f"year={HOURS[0].year}", "hour=08"),
        ("split=train", "hour=08"),
    }
    summary_df = lake.summarize_run(spark, data_lake, "second").drop(*HOUR_COLUMNS)
    assert_same_rows(
        to_row_tuples(summary_df),
        [(2, 0, 1, 1, 1, 8), (1, 0, 0, 1, 0, 0), (1, 1, 0, 1, 0, 0)],
    )
    assert_matches_sql(
        data_lake.crawl_new_raw_files(spark), lake_sql.RAW_COLUMNS, tmp_path
    )
    with pytest.raises(FileExistsError, match="merges"):
        curation.curate(read_raw(spark, data_lake.raw_path), data_lake.curated_path)


def test_subsequent_upserts_do_not_read_unaffected_partitions(spark, tmp_path):
    write_curated(
        label_remaining_life(make_readings_df(spark, (1, 1, 1, "01"), (2, 2, 1, "02"))),
        str(tmp_path),
    )
    curation.upsert_records(
        make_readings_df(spark, (3, 1, 3, "03")), str(tmp_path), "first"
    )
    with unreadable(tmp_path.glob("*/*/*/hour=02/part-*")):
        curation.upsert_records(
            make_readings_df(spark, (4, 1, 8, "04")), str(tmp_path), "second"
        )
    assert read_stored_labels(spark, tmp_path) == {1: 7, 2: 0, 3: 5, 4: 0}


def test_raw_file_preserves_leading_byte_order_mark(spark, tmp_path):
    write_raw(
        make_records_df(spark, (0, "\ufefff 1 1"), (0, "\ufefff 1 9"), (1, "\ufeff")),
        str(tmp_path),
    )
    lines = sorted(row.line for row in read_raw(spark, str(tmp_path)).collect())
    assert lines == ["\ufeff", "\ufefff 1 1", "\ufefff 1 9"]
