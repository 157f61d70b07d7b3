"""End-to-end text file workflow: ingest, label, publish the splits, train a model and score the test files."""

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import literal, all_not_null
from wearline.functions.stats import rmse
from wearline.jobs.lake import Lake, refresh_zones
from wearline.jobs.publishing import publish_files, stream_published
from wearline.jobs.stages import run_stages
from wearline.jobs.training import report, train_from_published
from wearline.models.boosting import DEFAULT_BOOSTING, BoostingParams
from wearline.models.scoring import serve
from wearline.models.store import ModelStore
from wearline.operators.relational import aggregate
from wearline.operators.selection import filter_partition
from wearline.schema import (
    BIGINT,
    DOUBLE,
    FEATURES,
    STRING,
    build_uniform_schema,
    build_schema,
)
from wearline.sources.partitioned import read_or_empty, replacing
from wearline.sources.text_files import read_labelled_test_files

MODEL_NAME = "from_files"
TEST_SCORES_SCHEMA = build_schema(
    build_schema(filename=STRING),
    build_uniform_schema(BIGINT, ("line_no", "unit_number", "cycle", "rul")),
    prediction=DOUBLE,
    served_cycles=BIGINT,
)


def train_and_test(
    spark: SparkSession,
    source_dir: str,
    lake: Lake,
    run_id: str,
    params: BoostingParams = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train on the ``train_`` files and return a prediction and the actual ``rul`` for each complete test record.

    The lake must have a published zone. The outbox, models and scores are stored under its state path, and validation
    and test RMSE are reported in the run directory. Reuse a ``run_id`` to resume from the first incomplete stage.
    """
    if not lake.published_path:
        raise ValueError("Training from files needs a lake with a published zone")
    outbox_path = f"{lake.state_path}/outbox"
    scores_path = f"{lake.state_path}/test_scores"
    store = ModelStore(spark, f"{lake.state_path}/models")

    def read_scores() -> DataFrame:
        all_scores_df = read_or_empty(
            spark, scores_path, build_schema(TEST_SCORES_SCHEMA, run=STRING)
        )
        return filter_partition(all_scores_df, run=run_id).drop("run")

    def score_test_files() -> None:
        readings_df = read_labelled_test_files(spark, source_dir, keep_unlabelled=True)
        predictions_df = serve(
            store.load(MODEL_NAME),
            readings_df.filter(all_not_null("unit_number", *FEATURES)),
        )
        run_scores_df = predictions_df.selectExpr(
            *TEST_SCORES_SCHEMA.names, f"{literal(run_id)} AS run"
        )
        replacing(run_scores_df.write.partitionBy("run")).parquet(scores_path)
        metrics = {
            "validation_rmse": store.metrics(MODEL_NAME)["validation_rmse"],
            "test_rmse": aggregate(read_scores(), [], rmse("rul - prediction")).first()[
                0
            ],
        }
        report(spark, lake.run_folder(run_id), "errors", metrics)

    stages = {
        "publish": lambda: publish_files(spark, source_dir, outbox_path),
        "refresh_zones": lambda: refresh_zones(
            stream_published(spark, outbox_path), lake, run_id
        ),
        "train": lambda: train_from_published(
            lake.published_path, store, MODEL_NAME, params
        ),
        "score": score_test_files,
    }
    # Always rerun refresh_zones: it skips its own completed stages and re-registers tables missing from the catalog.
    run_stages(spark, lake.run_folder(run_id), stages, redo=["refresh_zones"])
    return read_scores()
