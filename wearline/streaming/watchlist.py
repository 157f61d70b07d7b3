"""Streaming watchlist of engines that have triggered at least one maintenance alarm from any model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.operators.maintenance import (
    MODEL_UNIT_KEY,
    THRESHOLD_CYCLES,
    compute_alarm_states,
    maintenance_due_sql,
)
from wearline.schema import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    UNIT_FIELDS,
    build_uniform_schema,
    build_schema,
)
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import read_upserted, upsert

ALARM_STATES_SCHEMA = build_schema(
    build_schema(model_name=STRING),
    UNIT_FIELDS,
    build_uniform_schema(
        BIGINT, ("first_alarm_cycle", "n_alarms", "last_cycle", "prediction_id")
    ),
    prediction=DOUBLE,
    still_due=BOOLEAN,
)

_MERGE_EXPRS = (
    "min(first_alarm_cycle) AS first_alarm_cycle",
    "sum(n_alarms) AS n_alarms",
    *(
        f"max_by({column}, struct(last_cycle, prediction_id)) AS {column}"
        for column in ("last_cycle", "prediction_id", "prediction", "still_due")
    ),
)


def watch_predictions(
    predictions: DataFrame,
    path: str,
    threshold: float = THRESHOLD_CYCLES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts the alarm state of each model and unit.

    States with no alarms are also stored, so a late-arriving alarm is not mistaken for the latest prediction.
    """

    def upsert_alarm_states(batch_df: DataFrame, batch_id: int) -> None:
        states = compute_alarm_states(batch_df, threshold).selectExpr(
            "*", f"{maintenance_due_sql(threshold)} AS still_due"
        )
        upsert(states, path, MODEL_UNIT_KEY, batch_id, _MERGE_EXPRS, group=["filename"])

    return for_each_batch(predictions, upsert_alarm_states, path, every)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Return the alarm state of each model and unit with at least one alarm.

    ``still_due`` indicates whether maintenance is due according to the latest prediction.
    """
    return (
        read_upserted(spark, path, ALARM_STATES_SCHEMA)
        .filter("n_alarms > 0")
        .drop("prediction_id")
    )
