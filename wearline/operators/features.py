"""Build training examples and features for the models."""

from pyspark.sql import DataFrame

from wearline.functions.sql import all_not_null
from wearline.functions.targets import feature_cross, log_target
from wearline.operators.deliveries import distinct_records, first_deliveries
from wearline.operators.labeling import label_remaining_life, get_last_cycles
from wearline.operators.smoothing import ALPHA, ewma, smoothed_name
from wearline.operators.splits import assign_split
from wearline.schema import FEATURES, LABEL, SENSORS, UNIT_KEY

INTERACTION_FEATURE = "op_1_x_sensor_11"
SMOOTHED_SENSORS = tuple(map(smoothed_name, SENSORS))


def get_complete_records(readings: DataFrame) -> DataFrame:
    """Return deduplicated records with no nulls in the unit key or features."""
    return distinct_records(
        readings.filter(all_not_null(*UNIT_KEY, *FEATURES)), spread=False
    )


def build_labelled_examples(readings: DataFrame) -> DataFrame:
    """Label the output of ``get_complete_records``. Incomplete rows still count towards a unit's lifetime."""
    return label_remaining_life(
        get_complete_records(readings), get_last_cycles(readings)
    )


def build_extended_features(readings: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Build one row per unit and cycle: split, raw and log target, features, interaction term and smoothed sensors.

    Only the targets depend on later cycles.
    """
    smoothed = ewma(first_deliveries(readings), SENSORS, alpha)
    return assign_split(
        label_remaining_life(smoothed, get_last_cycles(readings))
    ).selectExpr(
        *UNIT_KEY,
        "split",
        LABEL,
        f"{log_target(LABEL)} AS log_target",
        *FEATURES,
        f"{feature_cross('op_1', 'sensor_measurement_11')} AS {INTERACTION_FEATURE}",
        *SMOOTHED_SENSORS,
    )
