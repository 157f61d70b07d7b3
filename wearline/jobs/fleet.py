"""Fleet workflow: train on run-to-failure readings and build a maintenance list for in-service engines."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wearline.functions.sql import literal, all_not_null
from wearline.jobs.stages import run_stages
from wearline.jobs.training import train_from_published
from wearline.models.boosting import DEFAULT_BOOSTING, BoostingParams
from wearline.models.scoring import score
from wearline.models.store import ModelStore
from wearline.operators.features import get_complete_records
from wearline.operators.labeling import label_remaining_life, build_labelled_schema
from wearline.operators.maintenance import (
    THRESHOLD_CYCLES,
    maintenance_due_sql,
    get_latest_readings,
)
from wearline.operators.selection import filter_partition
from wearline.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FEATURES,
    MEASURES,
    STRING,
    UNIT_KEY,
    UNIT_FIELDS,
    build_schema,
)
from wearline.sources.partitioned import read_or_empty, replacing
from wearline.sources.published import publish_splits
from wearline.sources.zones import write_curated

MODEL_NAME = "fleet"
MAINTENANCE_LIST_SCHEMA = build_schema(
    UNIT_FIELDS,
    record_id=BIGINT,
    last_cycle=BIGINT,
    prediction=DOUBLE,
    needs_maintenance=BOOLEAN,
    run=STRING,
)


def build_maintenance_list(
    model: PipelineModel, in_service_df: DataFrame, threshold: float = THRESHOLD_CYCLES
) -> DataFrame:
    """Score the latest complete reading for each in-service unit and add a ``needs_maintenance`` flag."""
    latest_df = get_latest_readings(
        in_service_df.filter(all_not_null(*UNIT_KEY, *FEATURES)), MEASURES
    )
    return score(model, latest_df).selectExpr(
        *UNIT_KEY,
        "record_id",
        "cycle AS last_cycle",
        "prediction",
        f"{maintenance_due_sql(threshold)} AS needs_maintenance",
    )


def run_fleet_workflow(
    readings_df: DataFrame,
    in_service_df: DataFrame,
    output_dir: str,
    run_id: str,
    params: BoostingParams = DEFAULT_BOOSTING,
    threshold: float = THRESHOLD_CYCLES,
) -> DataFrame:
    """Label readings, publish the splits, train a model and return the maintenance list.

    Each stage reads the previous stage's output from ``output_dir``. Reuse a ``run_id`` to resume from the first
    incomplete stage. Maintenance lists from earlier runs are retained.
    """
    spark = readings_df.sparkSession
    curated_path, published_path, maintenance_path = (
        f"{output_dir}/{subdir}" for subdir in ("curated", "published", "maintenance")
    )
    store = ModelStore(spark, f"{output_dir}/models")

    def publish_training_data() -> None:
        publish_splits(
            get_complete_records(
                read_or_empty(spark, curated_path, build_labelled_schema(readings_df))
            ),
            published_path,
        )

    def write_maintenance_list() -> None:
        maintenance_df = build_maintenance_list(
            store.load(MODEL_NAME), in_service_df, threshold
        )
        replacing(
            maintenance_df.selectExpr(
                "*", f"{literal(run_id)} AS run"
            ).write.partitionBy("run")
        ).parquet(maintenance_path)

    stages = {
        "curate": lambda: write_curated(
            label_remaining_life(readings_df), curated_path
        ),
        "publish": publish_training_data,
        "train": lambda: train_from_published(
            published_path, store, MODEL_NAME, params
        ),
        "flag": write_maintenance_list,
    }
    run_stages(spark, f"{output_dir}/runs/{run_id}", stages)
    return filter_partition(
        read_or_empty(spark, maintenance_path, MAINTENANCE_LIST_SCHEMA), run=run_id
    ).drop("run")
