"""DuckDB reference SQL for the exploration queries."""

from wearline.plans.shared_sql import (
    IN_DECILE,
    LABELLED_READINGS,
    OBSERVED_LENGTHS,
    TEN_BIN_COUNTS,
    TEST_LIFETIMES,
    UNIT_READINGS,
    VALIDATION_DECILES,
    VALIDATION_LIFETIMES,
    bin_index_sql,
    deduplicate_readings_sql,
    unpivot_sql,
    std,
    summary_stats_sql,
)
from wearline.schema import FEATURES, SENSORS, SETTINGS

_EVALUATION_CYCLES = f"""(
    SELECT 'validation' AS dataset, filename, cycle FROM {UNIT_READINGS} WHERE unit_number % 3 = 0 AND cycle IS NOT NULL
    UNION ALL
    SELECT 'test', filename, cycle FROM test_readings WHERE unit_number IS NOT NULL AND cycle IS NOT NULL)"""

_SETTING_POINTS = f"""(
    SELECT * FROM {unpivot_sql(LABELLED_READINGS, SETTINGS, "filename, failure_cycle::DOUBLE AS y", "setting")}
    WHERE x IS NOT NULL AND y IS NOT NULL)"""

_NUMERIC_COLUMNS = ["unit_number", "failure_cycle", *FEATURES]

COLUMN_SUMMARIES = f"""
SELECT column_name, {summary_stats_sql("x")}
FROM (SELECT unnest({_NUMERIC_COLUMNS}) AS column_name)
LEFT JOIN {unpivot_sql(LABELLED_READINGS, _NUMERIC_COLUMNS, name="column_name")} USING (column_name)
GROUP BY column_name"""

FEATURE_DISTRIBUTIONS = f"""
WITH ranged AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM {unpivot_sql(UNIT_READINGS, FEATURES, "filename")} WHERE x IS NOT NULL)
SELECT filename, feature, count(*) AS n, avg(x) AS mean, min(x) AS min_value, max(x) AS max_value,
       {TEN_BIN_COUNTS} AS bin_counts
FROM (SELECT *, {bin_index_sql("x", "lo", "hi", 10)} AS bin FROM ranged) GROUP BY filename, feature"""

CYCLE_SUMMARIES = f"SELECT dataset, filename, {summary_stats_sql('cycle')} FROM {_EVALUATION_CYCLES} GROUP BY dataset, filename"

CYCLE_DECILE_COUNTS = f"""
SELECT dataset, coalesce(bucket, 0) AS bucket, lo, hi, count(*) AS n_rows
FROM {_EVALUATION_CYCLES} LEFT JOIN {VALIDATION_DECILES} ON {IN_DECILE} GROUP BY ALL"""

OBSERVED_LENGTH_SUMMARY = (
    f"SELECT {summary_stats_sql('length')} FROM {OBSERVED_LENGTHS}"
)

TOTAL_LIFE_SUMMARIES = f"""
SELECT dataset, {summary_stats_sql("life")}
FROM (SELECT 'validation' AS dataset, cycle, life FROM readings JOIN {VALIDATION_LIFETIMES} USING (filename, unit_number)
      UNION ALL
      SELECT 'test', cycle, life FROM test_readings JOIN {TEST_LIFETIMES} USING (filename, unit_number))
WHERE cycle = 1 GROUP BY dataset"""

SETTING_TRENDS = f"""
SELECT scope, filename, setting, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN if(min(y) < max(y), regr_slope(y, x), 0) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN pow(corr(y, x), 2) END AS r2
FROM (SELECT 'file' AS scope, * FROM {_SETTING_POINTS}
      UNION ALL
      SELECT 'all', * REPLACE ('*' AS filename) FROM {_SETTING_POINTS})
GROUP BY scope, filename, setting"""

SETTING_LIFE_COUNTS = f"""
WITH ranged AS (
    SELECT *, min(x) OVER s AS x_lo, max(x) OVER s AS x_hi, min(y) OVER s AS y_lo, max(y) OVER s AS y_hi
    FROM {_SETTING_POINTS} WINDOW s AS (PARTITION BY setting)),
binned AS (
    SELECT setting, {bin_index_sql("x", "x_lo", "x_hi", 20)} AS setting_bin, {bin_index_sql("y", "y_lo", "y_hi", 20)} AS life_bin
    FROM ranged)
SELECT DISTINCT *, count(*) OVER (PARTITION BY setting, setting_bin, life_bin) AS n,
       count(*) OVER (PARTITION BY setting, setting_bin) AS n_setting_bin,
       count(*) OVER (PARTITION BY setting, life_bin) AS n_life_bin
FROM binned"""

SENSOR_MATRICES = f"""
WITH kept AS {deduplicate_readings_sql("readings")}
SELECT filename, cycle, list(sensor_measurement_11 ORDER BY unit_number) AS unit_values,
       count(sensor_measurement_11) AS n_present
FROM (SELECT DISTINCT filename, cycle FROM kept)
JOIN (SELECT DISTINCT filename, unit_number FROM kept) USING (filename)
LEFT JOIN kept USING (filename, unit_number, cycle)
GROUP BY filename, cycle"""

SENSOR_MATRIX_PAGES = f"""
WITH kept AS (
    SELECT *, (dense_rank() OVER (PARTITION BY filename ORDER BY unit_number) + 9) // 10 AS page
    FROM {deduplicate_readings_sql("readings")})
SELECT filename, page, cycle, list(sensor_measurement_11 ORDER BY unit_number) AS unit_values,
       count(sensor_measurement_11) AS n_present
FROM (SELECT DISTINCT filename, page, cycle FROM kept)
JOIN (SELECT DISTINCT filename, page, unit_number FROM kept) USING (filename, page)
LEFT JOIN kept USING (filename, page, unit_number, cycle)
GROUP BY filename, page, cycle"""

WEAR_CURVES = f"""
SELECT filename, sensor, cycle, count(*) AS n_units, avg(x) AS mean, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql(deduplicate_readings_sql("readings"), SENSORS, "filename, cycle", "sensor")}
WHERE x IS NOT NULL GROUP BY ALL"""

OPERATING_MODE_PROFILE = f"""
WITH used AS (SELECT *, floor(op_1 + 0.5)::BIGINT AS op_mode FROM {UNIT_READINGS} WHERE op_1 IS NOT NULL),
modes AS (SELECT filename, count(DISTINCT op_mode) AS n_modes FROM used GROUP BY filename)
SELECT filename, op_mode, sensor, count(*) AS n, avg(x) AS mean, {std("x")} AS std, n_modes
FROM {unpivot_sql("used", SENSORS, "filename, op_mode", "sensor")} JOIN modes USING (filename)
WHERE x IS NOT NULL GROUP BY filename, op_mode, sensor, n_modes"""
