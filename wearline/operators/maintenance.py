"""Maintenance policy: service an engine once fewer than 50 remaining cycles are predicted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import literal, names, all_not_null
from wearline.operators.relational import aggregate
from wearline.schema import READING_KEY, UNIT_KEY

THRESHOLD_CYCLES = 50.0
MODEL_UNIT_KEY = ("model_name", *UNIT_KEY)


def maintenance_due_sql(threshold: float = THRESHOLD_CYCLES) -> str:
    """Return a SQL predicate that is true when ``prediction`` is below the maintenance threshold."""
    return f"(prediction < {literal(threshold)})"


def get_latest_readings(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each unit's latest reading by cycle, breaking ties by highest ``record_id``."""
    latest = aggregate(
        readings, UNIT_KEY, f"max(struct(cycle, record_id, {names(columns)})) AS latest"
    )
    return latest.select(*UNIT_KEY, "latest.*")


def compute_alarm_states(
    predictions: DataFrame, threshold: float = THRESHOLD_CYCLES
) -> DataFrame:
    """Compute the first alarm cycle, alarm count and latest prediction per model and unit."""
    states = aggregate(
        predictions.filter(all_not_null(*READING_KEY, "prediction")),
        MODEL_UNIT_KEY,
        f"min(cycle) FILTER (WHERE {maintenance_due_sql(threshold)}) AS first_alarm_cycle",
        f"count_if({maintenance_due_sql(threshold)}) AS n_alarms",
        "max(struct(cycle AS last_cycle, prediction_id, prediction)) AS latest",
    )
    return states.select(*MODEL_UNIT_KEY, "first_alarm_cycle", "n_alarms", "latest.*")


def flag_maintenance(
    predictions: DataFrame, threshold: float = THRESHOLD_CYCLES
) -> DataFrame:
    """Return the units whose latest prediction is below the threshold, ignoring earlier alarms."""
    due_units = compute_alarm_states(predictions, threshold).filter(
        maintenance_due_sql(threshold)
    )
    return due_units.select(*MODEL_UNIT_KEY, "last_cycle", "prediction")


def evaluate_maintenance_policy(
    predictions: DataFrame, lifetimes: DataFrame, threshold: float = THRESHOLD_CYCLES
) -> DataFrame:
    """Count the units each model flagged before failure, and summarize the lead time in cycles."""
    units = compute_alarm_states(predictions, threshold).join(
        lifetimes.filter(all_not_null("life")), list(UNIT_KEY)
    )
    lead_times = units.selectExpr(
        "model_name",
        "IF(life > first_alarm_cycle, life - first_alarm_cycle, NULL) AS notice",
    )
    return aggregate(
        lead_times,
        ["model_name"],
        "count(*) AS n_units",
        "count(notice) AS n_warned",
        "count(*) - count(notice) AS n_missed",
        "min(notice) AS min_lead",
        "avg(notice) AS mean_lead",
        "max(notice) AS max_lead",
    )
