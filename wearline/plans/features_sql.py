"""DuckDB reference SQL for the feature queries. Each EWMA is computed from its definition over the full history."""

from wearline.plans.shared_sql import FEATURE_LIST, deduplicate_readings_sql
from wearline.schema import SENSORS


def _ewma_sql(column: str, decay: float) -> str:
    """Build a SQL expression for the EWMA of ``column`` over the named window ``history``."""
    values_expr = f"list_reverse(list({column}) OVER history)"
    weight_expr = f"pow({decay}::DOUBLE, k - 1)"
    return f"""list_sum(list_transform({values_expr}, lambda x, k: {weight_expr} * x))
        / list_sum(list_transform({values_expr}, lambda x, k: if(x IS NULL, NULL, {weight_expr})))"""


_SMOOTHED_SENSOR_LIST = ", ".join(
    f"{_ewma_sql(sensor, 0.8)} AS ewma_{sensor}" for sensor in SENSORS
)
_TRAJECTORIES = f"{deduplicate_readings_sql('readings')} WINDOW history AS (PARTITION BY filename, unit_number ORDER BY cycle)"

SMOOTHED_SENSORS = (
    f"SELECT filename, unit_number, cycle, {_SMOOTHED_SENSOR_LIST} FROM {_TRAJECTORIES}"
)

EXTENDED_FEATURES = f"""
SELECT filename, unit_number, if(unit_number % 3 = 0, 'validation', 'train') AS split,
       max(cycle) OVER (PARTITION BY filename, unit_number) - cycle AS failure_cycle,
       ln(1 + failure_cycle) AS log_target, {FEATURE_LIST}, op_1 * sensor_measurement_11 AS op_1_x_sensor_11,
       {_SMOOTHED_SENSOR_LIST}
FROM {_TRAJECTORIES}"""

SLOW_SENSOR_TREND = f"""
SELECT record_id, filename, unit_number, cycle, row_number() OVER history AS position,
       {_ewma_sql("sensor_measurement_11", 0.99)} AS smoothed
FROM test_readings WHERE unit_number IS NOT NULL AND cycle IS NOT NULL
WINDOW history AS (PARTITION BY filename, unit_number ORDER BY cycle, record_id)"""
