"""Data lake workflow: ingest records, crawl the raw zone, label rows, sync the training table, and register the tables.

Every stage tracks its progress, so a run parses only new files and rewrites only the affected hourly partitions.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import literal
from wearline.jobs.curation import summarize_partitions
from wearline.jobs.stages import run_stages
from wearline.operators.discovery import VOTE_COLUMNS, count_type_votes
from wearline.operators.relational import aggregate
from wearline.operators.splits import TRAIN, VALIDATION, assign_split
from wearline.schema import (
    BIGINT,
    CURATED_SCHEMA,
    HOUR_COLUMNS,
    HOUR_FIELDS,
    LABEL,
    RAW_ZONE_SCHEMA,
    TRAINING_TABLE_SCHEMA,
    build_uniform_schema,
    build_schema,
)
from wearline.sources import catalog, published
from wearline.sources.partitioned import (
    filter_by_partitions,
    get_partition_paths,
    read_or_empty,
    replacing,
)
from wearline.sources.zones import BACKLOG_FILE_BYTES
from wearline.streaming.curation import (
    CHANGE_FOLDER,
    INSERTED,
    RELABELLED,
    curate_stream,
)
from wearline.streaming.landing import land_records
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_upserted, upsert

_CHANGE_COUNTS_SCHEMA = build_schema(
    HOUR_FIELDS, n_inserted=BIGINT, n_relabelled=BIGINT
)


@dataclass(frozen=True)
class Lake:
    """Paths of the lake's zones; the published zone is optional. Each has its own database, such as ``<name>_raw``."""

    name: str
    raw_path: str
    curated_path: str
    state_path: str
    published_path: str | None = None

    @classmethod
    def under(
        cls, root_dir: str, name: str, with_training_table: bool = False
    ) -> "Lake":
        """Create a lake with all its zones and state under one root directory."""
        published_path = f"{root_dir}/published" if with_training_table else None
        return cls(
            name,
            f"{root_dir}/raw",
            f"{root_dir}/curated",
            f"{root_dir}/state",
            published_path,
        )

    @property
    def lines_table(self) -> str:
        return f"{self.name}_raw.lines"

    @property
    def records_table(self) -> str:
        return f"{self.name}_raw.records"

    @property
    def curated_table(self) -> str:
        return f"{self.name}_curated.readings"

    @property
    def training_table(self) -> str:
        return f"{self.name}_published.training"

    def run_folder(self, run_id: str) -> str:
        """Return the directory that holds a run's stage markers and change counts."""
        return f"{self.state_path}/runs/{run_id}"

    def crawl_raw(self, spark: SparkSession) -> DataFrame:
        """Register or update the raw tables from a full scan, and return the inferred columns."""
        self._register(
            spark,
            self.lines_table,
            self.raw_path,
            catalog.TableLayout(RAW_ZONE_SCHEMA, HOUR_COLUMNS),
            "text",
        )
        votes_df = count_type_votes(spark.table(self.lines_table))
        return catalog.register_raw_columns(
            votes_df, self.lines_table, self.records_table
        )

    def crawl_new_raw_files(self, spark: SparkSession) -> DataFrame:
        """Incremental ``crawl_raw`` for an append-only zone: add the type votes of new files to the stored totals."""
        path = f"{self.state_path}/type_votes"
        sum_exprs = [f"sum({column}) AS {column}" for column in VOTE_COLUMNS]

        def upsert_votes(lines_df: DataFrame, batch_id: int) -> None:
            upsert(
                count_type_votes(lines_df),
                path,
                ["position"],
                batch_id,
                sum_exprs,
                group=["position"],
            )

        self._register(
            spark,
            self.lines_table,
            self.raw_path,
            catalog.TableLayout(RAW_ZONE_SCHEMA, HOUR_COLUMNS),
            "text",
        )
        for_each_batch(spark.readStream.table(self.lines_table), upsert_votes, path)
        votes_df = read_upserted(
            spark, path, build_uniform_schema(BIGINT, ["position", *VOTE_COLUMNS])
        )
        return catalog.register_raw_columns(
            votes_df, self.lines_table, self.records_table
        )

    def crawl_curated(self, spark: SparkSession) -> None:
        """Register or update the curated table using the layout inferred from its files."""
        self.register_curated(spark, catalog.discover_layout(spark, self.curated_path))

    def register_curated(
        self, spark: SparkSession, layout: catalog.TableLayout | None = None
    ) -> None:
        """Register the curated table, or add its new partitions, without reading any files."""
        self._register(
            spark,
            self.curated_table,
            self.curated_path,
            layout or catalog.TableLayout(CURATED_SCHEMA, HOUR_COLUMNS),
            "parquet",
        )

    def register_training(self, spark: SparkSession) -> None:
        """Register the training table, or add its new partitions, without reading any files."""
        layout = catalog.TableLayout(TRAINING_TABLE_SCHEMA, published.PARTITION_COLUMNS)
        self._register(spark, self.training_table, self.published_path, layout, "csv")

    def _register(
        self,
        spark: SparkSession,
        table: str,
        path: str,
        layout: catalog.TableLayout,
        file_format: str,
    ) -> None:
        database = table.partition(".")[0]
        catalog.create_database(
            spark, database, f"{self.state_path}/databases/{database}"
        )
        catalog.register_table(spark, table, path, layout, file_format)


def _propagate_change(lake: Lake, run_id: str, rows: DataFrame, change_id: str) -> None:
    """Republish the split/hour partitions that contain changed curated rows, and record the run's change counts."""
    rows = assign_split(rows)
    changed_df = rows.filter(f"{CHANGE_FOLDER} IS NOT NULL")
    if lake.published_path:
        stale_partitions = get_partition_paths(changed_df, published.PARTITION_COLUMNS)
        published.publish_splits(
            filter_by_partitions(
                rows, published.PARTITION_COLUMNS, stale_partitions
            ).drop("split"),
            lake.published_path,
        )
    count_exprs = (
        f"count_if({CHANGE_FOLDER} = '{change_type}') AS n_{change_type}"
        for change_type in (INSERTED, RELABELLED)
    )
    writer = aggregate(
        changed_df, HOUR_COLUMNS, *count_exprs, f"{literal(change_id)} AS change"
    ).write.partitionBy("change")
    replacing(writer).parquet(f"{lake.run_folder(run_id)}/changes")


def refresh_zones(records_df: DataFrame, lake: Lake, run_id: str) -> None:
    """Process the new records of a stream through all zones of the lake.

    Reuse a ``run_id`` to resume from its unfinished stage; use a new one to ingest later records.
    """
    spark = records_df.sparkSession
    on_change = partial(_propagate_change, lake, run_id)
    stages = {
        "land": lambda: land_records(
            records_df, lake.raw_path, every=None, flush_bytes=BACKLOG_FILE_BYTES
        ),
        "crawl_raw": lambda: lake.crawl_new_raw_files(spark),
        "label": lambda: curate_stream(
            spark.readStream.table(lake.lines_table),
            lake.curated_path,
            follower=on_change,
        ),
        "register_curated": lambda: lake.register_curated(spark),
    }
    if lake.published_path:
        stages["register_training"] = lambda: lake.register_training(spark)
    # An in-memory catalog loses its tables on restart, so rerun the stages that register any missing ones.
    table_by_stage = {
        "crawl_raw": lake.lines_table,
        "register_curated": lake.curated_table,
        "register_training": lake.training_table,
    }
    stages_to_rerun = [
        stage
        for stage, table in table_by_stage.items()
        if not spark.catalog.tableExists(table)
    ]
    run_stages(spark, lake.run_folder(run_id), stages, redo=stages_to_rerun)


def _count_raw_lines(spark: SparkSession, lake: Lake) -> DataFrame:
    return aggregate(spark.table(lake.lines_table), HOUR_COLUMNS, "count(*) AS n_raw")


def reconcile(spark: SparkSession, lake: Lake) -> DataFrame:
    """Compare hourly row counts between the registered raw and curated tables."""
    curated_summary_df = summarize_partitions(spark.table(lake.curated_table))
    joined_df = (
        _count_raw_lines(spark, lake)
        .join(curated_summary_df, list(HOUR_COLUMNS), "left")
        .fillna(0)
    )
    return joined_df.selectExpr(
        *HOUR_COLUMNS,
        "n_raw",
        "n_rows AS n_curated",
        "n_raw - n_rows AS n_dropped",
        "n_units",
        f"sum_{LABEL}",
    )


def summarize_run(spark: SparkSession, lake: Lake, run_id: str) -> DataFrame:
    """Return hourly counts of the curated rows a run inserted and relabelled, with current raw and training totals."""
    changes_df = read_or_empty(
        spark, f"{lake.run_folder(run_id)}/changes", _CHANGE_COUNTS_SCHEMA
    )
    change_totals_df = aggregate(
        changes_df,
        HOUR_COLUMNS,
        "sum(n_inserted) AS n_inserted",
        "sum(n_relabelled) AS n_relabelled",
    )
    split_count_exprs = (
        f"count_if(split = '{split}') AS n_{split}" for split in (TRAIN, VALIDATION)
    )
    training_totals_df = aggregate(
        spark.table(lake.training_table),
        HOUR_COLUMNS,
        *split_count_exprs,
        f"sum({LABEL}) AS sum_{LABEL}",
    )
    return (
        _count_raw_lines(spark, lake)
        .join(change_totals_df, list(HOUR_COLUMNS), "left")
        .join(training_totals_df, list(HOUR_COLUMNS), "left")
        .fillna(0)
    )


def run_lake_workflow(records_df: DataFrame, lake: Lake, run_id: str) -> DataFrame:
    """Run ``refresh_zones`` and return the ``reconcile`` report. Filter the report by hour to prune partitions."""
    refresh_zones(records_df, lake, run_id)
    return reconcile(records_df.sparkSession, lake)
