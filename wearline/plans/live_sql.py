"""DuckDB reference SQL for the final output tables of the live queries."""

from wearline.plans.shared_sql import (
    HOUR_LIST,
    MEASURE_LIST,
    UNIT_READINGS,
    deduplicate_readings_sql,
    unpivot_sql,
    std,
)
from wearline.schema import FEATURES, SENSORS

UNIQUE_READINGS = f"""
SELECT filename, unit_number, cycle, record_id, {MEASURE_LIST},
       count(*) OVER (PARTITION BY filename, unit_number, cycle) AS n_deliveries
FROM {UNIT_READINGS} WHERE cycle IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filename, unit_number, cycle ORDER BY record_id) = 1"""

CURRENT_SMOOTHED_SENSORS = f"""
SELECT filename, unit_number, count(*) AS n_cycles, max(cycle) AS last_cycle,
       {", ".join(f"sum(w * {sensor}) / sum(w) FILTER ({sensor} IS NOT NULL) AS ewma_{sensor}" for sensor in SENSORS)}
FROM (SELECT *, pow(0.8::DOUBLE, row_number() OVER (PARTITION BY filename, unit_number ORDER BY cycle DESC) - 1) AS w
      FROM {deduplicate_readings_sql("test_readings")})
GROUP BY filename, unit_number"""

CUMULATIVE_DISTRIBUTIONS = f"""
WITH hours AS (SELECT DISTINCT {HOUR_LIST}, concat({HOUR_LIST}) AS as_of FROM {UNIT_READINGS})
SELECT {HOUR_LIST}, feature, count(x) FILTER (arrived = as_of) AS n_new, count(x) AS n, avg(x) AS mean,
       {std("x")} AS std, min(x) AS min_value, max(x) AS max_value
FROM hours JOIN {unpivot_sql(UNIT_READINGS, FEATURES, f"concat({HOUR_LIST}) AS arrived")} ON arrived <= as_of
GROUP BY {HOUR_LIST}, feature"""

WATCHLIST = """
SELECT model_name, filename, unit_number, min(cycle) FILTER (prediction < 50) OVER unit AS first_alarm_cycle,
       count(*) FILTER (prediction < 50) OVER unit AS n_alarms, cycle AS last_cycle, prediction,
       prediction < 50 AS still_due
FROM predictions WHERE unit_number IS NOT NULL AND cycle IS NOT NULL AND prediction IS NOT NULL
WINDOW unit AS (PARTITION BY model_name, filename, unit_number)
QUALIFY n_alarms > 0 AND row_number() OVER (unit ORDER BY cycle DESC, prediction_id DESC) = 1"""
