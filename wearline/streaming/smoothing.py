"""Maintain the current EWMA-smoothed sensor values of each running engine."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from wearline.functions.sql import all_not_null
from wearline.operators.deliveries import first_deliveries
from wearline.operators.joins import join_lookup
from wearline.operators.relational import aggregate
from wearline.operators.smoothing import ALPHA, ewma_summaries, smoothed_name
from wearline.schema import (
    BIGINT,
    DOUBLE,
    READING_KEY,
    SENSORS,
    UNIT_KEY,
    UNIT_FIELDS,
    build_schema,
)
from wearline.session import checkpoint
from wearline.sources.partitioned import read_partitions, replacing
from wearline.streaming.running import for_each_batch
from wearline.streaming.upsert import newest, read_groups, read_upserted, upsert

UNIT_STATES_SCHEMA = build_schema(
    UNIT_FIELDS,
    n_cycles=BIGINT,
    last_cycle=BIGINT,
    means=ArrayType(DOUBLE),
    weights=ArrayType(DOUBLE),
)
_MERGE_EXPRS = (
    *map(newest, UNIT_STATES_SCHEMA.names[len(UNIT_KEY) :]),
    "min(first_batch) AS first_batch",
)


def _update_unit_states(
    states: DataFrame,
    read_history: Callable[[range], DataFrame],
    batch_id: int,
    alpha: float,
) -> DataFrame:
    """Return the updated states of the units in a batch.

    In-order rows update a unit's state incrementally. A late or redelivered row shifts the weights of the
    surrounding rows, so only units with such rows are recomputed from their history.
    """
    readings = read_history(range(batch_id, batch_id + 1))
    first_new_cycles = aggregate(readings, UNIT_KEY, "min(cycle) AS first_new_cycle")
    affected_states = checkpoint(states.join(first_new_cycles, list(UNIT_KEY)))
    stale_states = affected_states.filter("first_new_cycle <= last_cycle")
    first_batch_id = aggregate(stale_states, [], "min(first_batch)").first()[0]
    if first_batch_id is not None:
        history = read_history(range(first_batch_id, batch_id))
        readings = readings.unionByName(
            join_lookup(history, stale_states.select(*UNIT_KEY), UNIT_KEY, "left_semi")
        )
    valid_states = affected_states.filter("first_new_cycle > last_cycle").select(
        *UNIT_STATES_SCHEMA.names
    )
    return ewma_summaries(
        first_deliveries(readings, SENSORS), SENSORS, alpha, valid_states
    )


def smooth_stream(
    readings: DataFrame, folder: str, alpha: float = ALPHA, every: str | None = None
) -> StreamingQuery:
    """Upsert the EWMA state of every unit in each batch, keeping the lowest ``record_id`` for duplicate cycles."""
    history_path = f"{folder}/history"
    states_path = f"{folder}/units"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_with_id = batch.selectExpr("*", f"{batch_id}L AS batch")
        replacing(batch_with_id.write.partitionBy("batch")).parquet(history_path)

        def read_history(batch_ids: range) -> DataFrame:
            return read_partitions(
                spark,
                history_path,
                batch_with_id.schema,
                [f"batch={i}" for i in batch_ids],
            )

        if batch_id == 0:
            states = ewma_summaries(first_deliveries(batch, SENSORS), SENSORS, alpha)
        else:
            existing_states = read_groups(
                batch.select("filename"),
                states_path,
                build_schema(UNIT_STATES_SCHEMA, first_batch=BIGINT),
            )
            states = _update_unit_states(existing_states, read_history, batch_id, alpha)
        state_updates = states.selectExpr("*", f"{batch_id}L AS first_batch")
        upsert(
            state_updates,
            states_path,
            UNIT_KEY,
            batch_id,
            _MERGE_EXPRS,
            group=["filename"],
        )

    valid_readings = readings.filter(all_not_null(*READING_KEY)).select(
        "record_id", *READING_KEY, *SENSORS
    )
    return for_each_batch(valid_readings, process_batch, folder, every)


def read_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per unit with ``n_cycles``, ``last_cycle`` and the smoothed sensor values at that cycle."""
    mean_exprs = (
        f"means[{index}] AS {smoothed_name(sensor)}"
        for index, sensor in enumerate(SENSORS)
    )
    return read_upserted(spark, f"{folder}/units", UNIT_STATES_SCHEMA).selectExpr(
        *UNIT_KEY, "n_cycles", "last_cycle", *mean_exprs
    )
