"""DuckDB reference SQL for the browsing queries."""

from wearline.plans.shared_sql import (
    FEATURE_LIST,
    LABELLED_READINGS,
    SENSOR_LIST,
    UNIT_READINGS,
)

_POSITION = "row_number() OVER (ORDER BY unit_number, cycle NULLS LAST, filename, record_id) AS position"

SORTED_READINGS = f"SELECT {_POSITION}, record_id, filename, unit_number, {FEATURE_LIST} FROM {UNIT_READINGS}"

FIRST_READINGS = f"""
SELECT {_POSITION}, record_id, filename, unit_number, failure_cycle, {FEATURE_LIST}
FROM {LABELLED_READINGS} QUALIFY position <= 10000"""

HEAD_AND_TAIL_ROWS = """
SELECT row_number() OVER (ORDER BY filename, unit_number, cycle, record_id) AS position,
       record_id, filename, unit_number, cycle
FROM test_readings WHERE unit_number IS NOT NULL AND cycle IS NOT NULL
QUALIFY position <= 2 OR position = count(*) OVER ()"""

FILE_CODES = f"""
WITH ordered AS (SELECT {_POSITION}, record_id, filename FROM {UNIT_READINGS} WHERE cycle IS NOT NULL),
codes AS (SELECT filename, row_number() OVER (ORDER BY min(position)) - 1 AS file_code FROM ordered GROUP BY filename)
SELECT DISTINCT record_id, filename, file_code FROM ordered JOIN codes USING (filename)"""

FIRST_TRAJECTORY = f"""
SELECT record_id, cycle, {SENSOR_LIST} FROM readings WHERE filename = 'train_K00000.txt'
QUALIFY unit_number = min(unit_number) OVER ()"""
