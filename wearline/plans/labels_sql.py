"""DuckDB reference SQL for the label queries."""

from wearline.plans.shared_sql import (
    FEATURE_LIST,
    HOUR_LIST,
    LABELLED_READINGS,
    MEASURE_LIST,
    TEST_LIFETIMES,
    UNIT_READINGS,
)

REMAINING_LIFE = f"""
SELECT record_id, filename, unit_number, failure_cycle, {FEATURE_LIST}, {HOUR_LIST} FROM {LABELLED_READINGS}"""

UNIT_LIFETIMES = f"""
WITH units AS (
    SELECT filename, unit_number, max(cycle) AS lifetime FROM {UNIT_READINGS} WHERE cycle IS NOT NULL GROUP BY ALL)
SELECT *, avg(lifetime) OVER () AS mean_lifetime,
       (SELECT avg(longest) FROM (SELECT max(lifetime) AS longest FROM units GROUP BY unit_number)) AS mean_by_number
FROM units"""

TRUE_LIFETIMES = """
SELECT filename, unit_number, max(cycle) AS last_cycle, remaining_cycles, last_cycle + remaining_cycles AS max_cycles
FROM test_readings JOIN rul_labels USING (filename, unit_number)
WHERE cycle IS NOT NULL AND remaining_cycles IS NOT NULL GROUP BY filename, unit_number, remaining_cycles"""

LABELLED_TEST_READINGS = f"""
SELECT test_readings.*, life AS max_cycles, life - cycle AS rul
FROM test_readings JOIN {TEST_LIFETIMES} USING (filename, unit_number)"""

SPLIT_TOTALS = f"""
SELECT if(unit_number % 3 = 0, 'validation', 'train') AS split, count(*) AS n_rows,
       count(DISTINCT (filename, unit_number)) AS n_units, sum(failure_cycle)::BIGINT AS sum_failure_cycle,
       max(failure_cycle) AS max_failure_cycle
FROM {LABELLED_READINGS} GROUP BY ALL"""

RECORDS_SPLIT_BY_CYCLE = f"""
SELECT DISTINCT record_id, filename, unit_number,
       if(3 * cycle <= 2 * max(cycle) OVER (PARTITION BY filename, unit_number), 'train', 'validation') AS split,
       failure_cycle, {FEATURE_LIST}
FROM {LABELLED_READINGS} WHERE cycle IS NOT NULL"""

FILE_COUNTS = """
SELECT filename, count(*) AS n_rows, count(DISTINCT record_id) AS n_records, count(DISTINCT unit_number) AS n_units,
       count(*) / (SELECT count(*) FROM readings) AS row_share
FROM readings GROUP BY filename"""

TRAJECTORY_AUDIT = f"""
WITH cycles AS (
    SELECT filename, unit_number, cycle, count(*) AS n, count(DISTINCT ({MEASURE_LIST})) AS n_versions
    FROM {UNIT_READINGS} WHERE cycle >= 1 GROUP BY ALL)
SELECT filename, unit_number, sum(n)::BIGINT AS n_rows, max(cycle) AS last_cycle, last_cycle - count(*) AS n_missing,
       count(*) FILTER (n > 1) AS n_repeated, count(*) FILTER (n_versions > 1) AS n_conflicting,
       n_missing = 0 AND n_repeated = 0 AS is_whole
FROM cycles GROUP BY filename, unit_number"""

HOURLY_LABEL_SHORTFALLS = f"""
WITH shortfalls AS (
    SELECT *, max(cycle) OVER (PARTITION BY filename, unit_number)
              - max(cycle) OVER (PARTITION BY filename, unit_number, {HOUR_LIST}) AS shortfall
    FROM {UNIT_READINGS} WHERE cycle IS NOT NULL)
SELECT {HOUR_LIST}, count(*) AS n_rows, count(*) FILTER (shortfall > 0) AS n_wrong_rows,
       count(DISTINCT (filename, unit_number)) FILTER (shortfall > 0) AS n_wrong_units,
       avg(shortfall) AS mean_shortfall, max(shortfall) AS max_shortfall
FROM shortfalls GROUP BY ALL"""
