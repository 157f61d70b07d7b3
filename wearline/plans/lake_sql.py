"""DuckDB reference SQL for the lake queries."""

from wearline.plans.shared_sql import (
    FEATURE_LIST,
    HOUR_LIST,
    LABELLED_READINGS,
    UNIT_READINGS,
    parse_number_sql,
    split_fields_sql,
    typed_fields_sql,
    utc_hour_parts_sql,
    utc_hour_start_sql,
)
from wearline.schema import MEASURES, RAW_LINE_SCHEMA

_SPLIT_RECORDS = f"(SELECT *, {split_fields_sql('line')} AS fields FROM raw_records)"

LANDED_LINES = f"SELECT line, {utc_hour_parts_sql('arrived_at')} FROM raw_records"

RAW_COLUMNS = f"""
WITH fields AS (SELECT unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS place FROM {_SPLIT_RECORDS}),
votes AS (
    SELECT place,
           count({parse_number_sql("field")}) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) AS n_long,
           count({parse_number_sql("field")}) - n_long AS n_double,
           count(*) - n_long - n_double AS n_string
    FROM fields GROUP BY place)
SELECT 'col' || place AS column_name,
       CASE WHEN n_string >= n_double AND n_string >= n_long THEN 'string'
            WHEN n_double >= n_long THEN 'double' ELSE 'long' END AS inferred_type,
       n_long, n_double, n_string,
       n_long + n_double + n_string > (SELECT count(*) / 2 FROM {_SPLIT_RECORDS} WHERE len(fields) > 0) AS in_schema
FROM votes"""

LAYOUT_CHANGES = f"""
WITH widths AS (
    SELECT fields[1] AS filename, {utc_hour_start_sql("arrived_at")} AS hour_start, len(fields) AS n_fields, count(*) AS n
    FROM {_SPLIT_RECORDS} WHERE len(fields) >= 2 GROUP BY ALL),
usual AS (
    SELECT * FROM widths
    QUALIFY row_number() OVER (PARTITION BY filename, hour_start ORDER BY n DESC, n_fields DESC) = 1)
SELECT filename, hour_start, n_fields, lag(n_fields) OVER history AS previous_fields,
       if(n_fields > previous_fields, 'added', 'removed') AS change, max(n_fields) OVER history AS catalog_fields
FROM usual WINDOW history AS (PARTITION BY filename ORDER BY hour_start)
QUALIFY n_fields != previous_fields"""

VALIDATED_RECORDS = f"""
WITH parsed AS (SELECT DISTINCT record_id, len(fields) AS n_fields, {typed_fields_sql(RAW_LINE_SCHEMA)} FROM {_SPLIT_RECORDS})
SELECT record_id,
       CASE WHEN n_fields = 0 THEN 'blank' WHEN n_fields < 27 THEN 'too_few_fields'
            WHEN n_fields > 27 THEN 'too_many_fields' WHEN unit_number IS NULL OR cycle IS NULL THEN 'bad_key'
            WHEN {" OR ".join(f"{name} IS NULL" for name in MEASURES)} THEN 'bad_value' ELSE 'ok' END AS status,
       * EXCLUDE (record_id)
FROM parsed"""

CURATED_FROM_RAW = f"""
WITH parsed AS (SELECT {typed_fields_sql(RAW_LINE_SCHEMA)}, {utc_hour_parts_sql("arrived_at")} FROM {_SPLIT_RECORDS})
SELECT filename, unit_number, max(cycle) OVER (PARTITION BY filename, unit_number) - cycle AS failure_cycle,
       {FEATURE_LIST}, {HOUR_LIST}
FROM parsed WHERE unit_number IS NOT NULL"""

CURATED_PARTITIONS = f"""
SELECT {HOUR_LIST}, count(*) AS n_rows, count(DISTINCT filename) AS n_files,
       count(DISTINCT (filename, unit_number)) AS n_units,
       count(DISTINCT (filename, unit_number)) FILTER (failure_cycle = 0) AS n_failures
FROM {LABELLED_READINGS} GROUP BY ALL"""

CURATED_YEAR = f"""
SELECT filename, unit_number, failure_cycle, {FEATURE_LIST}, {HOUR_LIST} FROM {LABELLED_READINGS} WHERE year = '2021'"""

MERGED_ARRIVALS = f"""
WITH records AS (
    SELECT DISTINCT *, year || month || day = max(year || month || day) OVER () AS is_new
    FROM {UNIT_READINGS} WHERE cycle IS NOT NULL)
SELECT record_id, filename, unit_number, cycle, max(cycle) OVER unit - cycle AS failure_cycle,
       if(is_new, NULL, max(if(is_new, NULL, cycle)) OVER unit - cycle) AS previous_failure_cycle,
       CASE WHEN is_new THEN 'inserted' WHEN failure_cycle != previous_failure_cycle THEN 'updated'
            ELSE 'unchanged' END AS action,
       {HOUR_LIST}
FROM records WINDOW unit AS (PARTITION BY filename, unit_number)"""

ZONE_RECONCILIATION = f"""
WITH raw AS (SELECT {HOUR_LIST}, count(*) AS n_raw FROM ({LANDED_LINES}) GROUP BY ALL)
SELECT {HOUR_LIST}, n_raw, count(unit_number) AS n_curated, n_raw - n_curated AS n_dropped,
       count(DISTINCT (filename, unit_number)) FILTER (unit_number IS NOT NULL) AS n_units,
       coalesce(sum(failure_cycle), 0)::BIGINT AS sum_failure_cycle
FROM raw LEFT JOIN ({CURATED_FROM_RAW}) USING ({HOUR_LIST}) GROUP BY {HOUR_LIST}, n_raw"""

ZONES_AFTER_EACH_RUN = f"""
WITH delivered AS (
    SELECT {typed_fields_sql(RAW_LINE_SCHEMA[:3])}, {utc_hour_parts_sql("arrived_at")},
           epoch(arrived_at) - floor(max(epoch(arrived_at)) OVER () / 86400) * 86400 AS seconds,
           CASE WHEN seconds < 0 THEN 1 WHEN seconds < 8.5 * 3600 THEN 2 ELSE 3 END AS first_run
    FROM {_SPLIT_RECORDS}),
states AS (
    SELECT *, max(cycle) OVER unit - cycle AS label_now,
           max(if(first_run < run, cycle, NULL)) OVER unit - cycle AS label_before
    FROM delivered JOIN range(1, 5) AS runs(run) ON first_run <= run
    WINDOW unit AS (PARTITION BY run, filename, unit_number))
SELECT run, {HOUR_LIST}, count(*) AS n_raw, count(unit_number) FILTER (first_run = run) AS n_inserted,
       count(unit_number) FILTER (first_run < run AND label_now != label_before) AS n_relabelled,
       count(*) FILTER (unit_number % 3 != 0) AS n_train, count(*) FILTER (unit_number % 3 = 0) AS n_validation,
       coalesce(sum(label_now) FILTER (unit_number IS NOT NULL), 0)::BIGINT AS sum_failure_cycle
FROM states GROUP BY run, {HOUR_LIST}"""

_TRAINING_ROWS = f"""
SELECT failure_cycle, {FEATURE_LIST}, if(unit_number % 3 = 0, 'validation', 'train') AS split, {HOUR_LIST}
FROM {LABELLED_READINGS}"""

TRAINING_TABLE_OF_ONE_HOUR = f"{_TRAINING_ROWS} WHERE hour = '08'"

TRAINING_TABLE_OF_TWO_HOURS = f"{_TRAINING_ROWS} WHERE hour IN ('08', '19')"
