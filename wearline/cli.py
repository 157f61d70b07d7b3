"""Run jobs and named queries from the command line: ``python -m wearline <command> --help``.

Each command's options are derived from its function signature. Streaming jobs process all available data and
stop, unless ``--every`` sets a trigger interval such as "60 seconds" to keep them running.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.jobs import baselining, publishing
from wearline.jobs.fleet import run_fleet_workflow
from wearline.jobs.from_files import train_and_test
from wearline.jobs.lake import Lake, run_lake_workflow
from wearline.jobs.training import train_from_published
from wearline.models import tuning
from wearline.models.fitting import prepare_train_validation
from wearline.models.store import ModelStore
from wearline.operators.features import build_labelled_examples
from wearline.plans import (
    browsing,
    evaluation,
    exploration,
    features,
    labels,
    lake,
    live,
    monitoring,
    training,
)
from wearline.session import build_session
from wearline.sources.baseline_documents import load_baseline
from wearline.sources.published import publish_splits
from wearline.sources.tables import read_table, stream_table
from wearline.sources.zones import read_curated, stream_raw
from wearline.streaming.capture import capture_calls, stream_capture_log
from wearline.streaming.curation import curate_stream
from wearline.streaming.landing import land_records
from wearline.streaming.monitor import ConstraintMonitor, DriftMonitor
from wearline.streaming.scoring import score_readings


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            lake,
            labels,
            browsing,
            exploration,
            features,
            training,
            evaluation,
            monitoring,
            live,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _read_record_stream(
    spark: SparkSession, data: str | None, outbox: str | None
) -> DataFrame:
    if (data is None) == (outbox is None):
        raise SystemExit("Give either --data or --outbox as the source of the records.")
    return (
        stream_table(spark, data, "raw_records")
        if data
        else publishing.stream_published(spark, outbox)
    )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a named query on a directory of tables; preview the result or write it to a new Parquet directory."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, data)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def publish(
    spark: SparkSession, source: str, outbox: str, pattern: str = "train_*"
) -> None:
    """Publish trajectory files as stream records and show the record count per file."""
    publishing.publish_files(spark, source, outbox, pattern)
    publishing.read_receipts(spark, outbox).show(truncate=False)


def land(
    spark: SparkSession,
    raw: str,
    data: str | None = None,
    outbox: str | None = None,
    every: str | None = None,
) -> None:
    """Ingest a record stream into the raw zone, partitioned by hour."""
    land_records(_read_record_stream(spark, data, outbox), raw, every)


def curate(
    spark: SparkSession, raw: str, curated: str, every: str | None = None
) -> None:
    """Incrementally merge new raw files into the curated table."""
    curate_stream(stream_raw(spark, raw), curated, every)


def lake_workflow(
    spark: SparkSession,
    raw: str,
    curated: str,
    state: str,
    run_id: str,
    data: str | None = None,
    outbox: str | None = None,
    published: str | None = None,
    name: str = "lake",
) -> None:
    """Load new records into the raw, curated and optional published zones; reuse a run ID to resume that run."""
    run_lake_workflow(
        _read_record_stream(spark, data, outbox),
        Lake(name, raw, curated, state, published),
        run_id,
    ).show()


def files_workflow(
    spark: SparkSession, source: str, output: str, run_id: str, name: str = "lake"
) -> None:
    """Ingest a directory of text files, train a model and score the test files; reuse a run ID to resume that run."""
    train_and_test(
        spark, source, Lake.under(output, name, with_training_table=True), run_id
    ).show()


def split(
    spark: SparkSession, curated: str, published: str, hour: str | None = None
) -> None:
    """Publish the curated table as train and validation CSV splits, optionally filtered by hour of day."""
    publish_splits(
        read_curated(spark, curated, **({"hour": hour} if hour else {})), published
    )


def train(spark: SparkSession, published: str, models: str, name: str) -> None:
    """Train boosted trees on the published splits and save the model under the given name."""
    train_from_published(published, ModelStore(spark, models), name)


def tune(
    spark: SparkSession,
    data: str,
    output: str,
    trials: int = 20,
    parallelism: int = 10,
    adaptive: bool = False,
) -> None:
    """Tune boosting hyperparameters; reuse an output directory to resume or extend a search."""
    splits = prepare_train_validation(
        build_labelled_examples(read_table(spark, data, "readings"))
    )
    trial_log = tuning.tune(
        *splits, output, tuning.Search(trials, parallelism, adaptive)
    )
    trial_log.trials().orderBy("status", "validation_rmse").show()


def score(
    spark: SparkSession,
    data: str,
    models: str,
    name: str,
    output: str,
    every: str | None = None,
) -> None:
    """Score a stream of test readings with a saved model."""
    score_readings(
        ModelStore(spark, models).load(name),
        stream_table(spark, data, "test_readings"),
        output,
        every,
    )


def fleet_workflow(spark: SparkSession, data: str, output: str, run_id: str) -> None:
    """Label, publish, train and list the engines due for maintenance; reuse a run ID to resume that run."""
    readings_df, in_service_df = (
        read_table(spark, data, name) for name in ("readings", "test_readings")
    )
    run_fleet_workflow(readings_df, in_service_df, output, run_id).filter(
        "needs_maintenance"
    ).orderBy("prediction").show()


def capture(
    spark: SparkSession,
    data: str,
    log: str,
    percent: float = 100.0,
    every: str | None = None,
) -> None:
    """Log calls to the scoring endpoints."""
    capture_calls(stream_table(spark, data, "captures"), log, percent, every=every)


def baseline(spark: SparkSession, curated: str, output: str) -> None:
    """Profile the curated table and write the baseline statistics and constraints for monitoring."""
    baselining.suggest_baseline(read_curated(spark, curated), output)


def monitor(
    spark: SparkSession, log: str, documents: str, output: str, every: str | None = None
) -> None:
    """Check logged calls for constraint violations and drift against a saved baseline."""
    baseline_profile = load_baseline(spark, documents)
    for checker in (
        ConstraintMonitor(baseline_profile, f"{output}/constraints"),
        DriftMonitor(baseline_profile, f"{output}/drift"),
    ):
        checker.start(stream_capture_log(spark, log), every)
        if not every:
            checker.alerts(spark).orderBy("hour_start", ascending=False).show()


COMMANDS = (
    query,
    publish,
    land,
    curate,
    lake_workflow,
    files_workflow,
    split,
    train,
    tune,
    score,
    fleet_workflow,
    capture,
    baseline,
    monitor,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearline", description="Predictive maintenance on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(flag, required=True)
            elif default is False:
                subparser.add_argument(flag, action="store_true")
            else:
                subparser.add_argument(
                    flag,
                    default=default,
                    type=str if default is None else type(default),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and, if ``--every`` is set, block until any streaming query terminates."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    args.pop("command")(spark, **args)
    if args.get("every"):
        spark.streams.awaitAnyTermination()
