"""DuckDB reference SQL for the monitoring queries."""

from wearline.plans.shared_sql import (
    LABELLED_READINGS,
    TEN_BIN_COUNTS,
    UNIT_READINGS,
    bin_index_sql,
    unpivot_sql,
    parse_number_sql,
    split_fields_sql,
    std,
    typed_fields_sql,
    utc_hour_parts_sql,
    utc_hour_start_sql,
)
from wearline.schema import DOUBLE, FEATURES, build_uniform_schema

_CALLS = """(
    SELECT DISTINCT capture_id, endpoint_name, make_timestamp(epoch_us(inference_time)) AS inference_time,
           request, response
    FROM captures)"""

_REQUEST_LINES = f"""(
    SELECT *, if(contains(line, ','), string_split(line, ','), {split_fields_sql("line")}) AS fields
    FROM (SELECT * EXCLUDE (lines, request), {utc_hour_start_sql("inference_time")} AS hour_start,
                 len(lines) AS n_call_lines, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, list_filter(string_split(request, chr(10)), lambda l: regexp_matches(l, '[^ ]')) AS lines
                FROM {_CALLS})))"""

_REQUEST_FIELDS = f"""(
    SELECT *, {parse_number_sql("field")} AS x
    FROM (SELECT endpoint_name, hour_start, len(fields) AS n_fields, unnest({list(FEATURES)}) AS feature,
                 unnest(fields[:25]) AS field
          FROM {_REQUEST_LINES}))"""

_JSON_BODY = "if(json_valid(body), body, NULL)::JSON"

DECODED_CALLS = f"""
SELECT capture_id, line_no, endpoint_name, inference_time, len(fields) AS n_fields,
       {typed_fields_sql(build_uniform_schema(DOUBLE, FEATURES))},
       if(len(answers) = n_call_lines, {parse_number_sql("answers[line_no]")}, NULL) AS prediction,
       ceil(prediction)::BIGINT AS served_cycles
FROM (SELECT *, string_split(response, ',') AS answers FROM {_REQUEST_LINES})"""

LOGGED_CALLS = f"SELECT *, {utc_hour_parts_sql('inference_time')} FROM {_CALLS}"

BASELINE_PROFILE = f"""
WITH ranged AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi
    FROM {unpivot_sql(LABELLED_READINGS, ["failure_cycle", *FEATURES])})
SELECT feature, if(bool_and(x % 1 = 0), 'Integral', 'Fractional') AS inferred_type, count(x) AS n_present,
       count(*) - count(x) AS n_missing, count(x) / count(*) AS completeness, min(x) >= 0 AS is_non_negative,
       avg(x) AS mean, {std("x")} AS std, min(x) AS min_value, max(x) AS max_value, {TEN_BIN_COUNTS} AS bin_counts
FROM (SELECT *, {bin_index_sql("x", "lo", "hi", 10)} AS bin FROM ranged) GROUP BY feature HAVING count(x) > 0"""

HOURLY_VIOLATIONS = f"""
WITH baseline AS (
    SELECT feature, count(*) AS n_rows, count(*) - count(x) AS n_null, count(*) FILTER (x % 1 != 0) AS n_fractional,
           count(*) FILTER (x < 0) AS n_negative
    FROM {unpivot_sql(UNIT_READINGS, FEATURES)} GROUP BY feature),
checked AS (SELECT * FROM {_REQUEST_FIELDS} LEFT JOIN baseline USING (feature) WHERE n_fields = 25),
failures AS (
    SELECT endpoint_name, hour_start, '*' AS feature,
           if(len(fields) < 25, 'missing_column', 'extra_column') AS check_name
    FROM {_REQUEST_LINES} WHERE len(fields) != 25
    UNION ALL
    SELECT endpoint_name, hour_start, feature, 'completeness' FROM checked WHERE field = ''
    UNION ALL
    SELECT endpoint_name, hour_start, feature, 'data_type' FROM checked
    WHERE field != '' AND (x IS NULL OR (x % 1 != 0 AND coalesce(n_fractional, 0) = 0))
    UNION ALL
    SELECT endpoint_name, hour_start, feature, 'non_negative' FROM checked WHERE x < 0 AND coalesce(n_negative, 0) = 0)
SELECT endpoint_name, hour_start, feature, check_name, n_failed, n_lines
FROM (SELECT *, count(*) AS n_failed FROM failures GROUP BY ALL)
JOIN (SELECT endpoint_name, hour_start, count(*) AS n_lines FROM {_REQUEST_LINES} GROUP BY ALL)
    USING (endpoint_name, hour_start)
LEFT JOIN baseline USING (feature)
WHERE check_name != 'completeness' OR n_failed * n_rows > n_null * n_lines"""

HOURLY_DRIFT = f"""
WITH known AS (SELECT * FROM {unpivot_sql(UNIT_READINGS, FEATURES)} WHERE x IS NOT NULL),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM known GROUP BY feature),
expected AS (
    SELECT feature, up_to, count(*) FILTER ({bin_index_sql("x", "lo", "hi", 10)} <= up_to) AS b, count(*) AS n_baseline
    FROM (SELECT *, unnest(range(-1, 11)) AS up_to FROM known JOIN ranges USING (feature)) GROUP BY ALL),
observed AS (
    SELECT endpoint_name, hour_start, feature, up_to, count(*) FILTER ({bin_index_sql("x", "lo", "hi", 10)} <= up_to) AS v,
           count(*) AS n_values
    FROM (SELECT *, unnest(range(-1, 11)) AS up_to FROM {_REQUEST_FIELDS} JOIN ranges USING (feature))
    WHERE x IS NOT NULL GROUP BY ALL)
SELECT endpoint_name, hour_start, feature, n_values, max(abs(b / n_baseline - v / n_values)) AS distance,
       bool_or(10 * abs(b * n_values - v * n_baseline) > n_values * n_baseline) AS drifted
FROM observed JOIN expected USING (feature, up_to) GROUP BY ALL"""

DRIFT_ALERTS = f"SELECT endpoint_name, hour_start, count(*) AS n_drift FROM ({HOURLY_DRIFT}) WHERE drifted GROUP BY ALL"

_FIRST_FILE = (
    "(SELECT * FROM readings WHERE filename = (SELECT min(filename) FROM readings))"
)

FILE_DRIFT = f"""
WITH known AS (SELECT feature, x, count(*) AS n FROM {unpivot_sql(_FIRST_FILE, FEATURES)} GROUP BY ALL),
pooled AS (
    SELECT filename, feature, x, n AS b, 0 AS v FROM known, (SELECT DISTINCT filename FROM test_readings)
    UNION ALL
    SELECT filename, feature, x, 0, count(*) FROM {unpivot_sql("test_readings", FEATURES, "filename")} GROUP BY ALL),
steps AS (
    SELECT filename, feature, (sum(b) OVER whole)::BIGINT AS n_baseline, (sum(v) OVER whole)::BIGINT AS n_values,
           abs(sum(b) OVER so_far * n_values - sum(v) OVER so_far * n_baseline) AS gap
    FROM pooled WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY filename, feature), so_far AS (PARTITION BY filename, feature ORDER BY x))
SELECT filename, feature, n_baseline, n_values, max(gap) / (n_baseline * n_values) AS distance,
       10 * max(gap) > n_baseline * n_values AS drifted
FROM steps WHERE n_baseline > 0 AND n_values > 0 GROUP BY filename, feature, n_baseline, n_values"""

BASELINE_ENTRIES = f"""
WITH entries AS (
    SELECT report_id, endpoint_name, kind, unnest(list) AS e, generate_subscripts(list, 1) AS position
    FROM (SELECT *, json_extract({_JSON_BODY}, '$.features[*]') AS list FROM monitor_docs)
    WHERE kind IN ('statistics', 'constraints'))
SELECT report_id, position, endpoint_name, kind, e ->> 'name' AS feature, e ->> 'inferred_type' AS inferred_type,
       (e ->> '$.numerical_statistics.common.num_present')::BIGINT AS num_present,
       (e ->> '$.numerical_statistics.common.num_missing')::BIGINT AS num_missing,
       (e ->> '$.numerical_statistics.mean')::DOUBLE AS mean,
       (e ->> '$.numerical_statistics.std_dev')::DOUBLE AS std_dev,
       (e ->> '$.numerical_statistics.min')::DOUBLE AS min_value,
       (e ->> '$.numerical_statistics.max')::DOUBLE AS max_value,
       (e ->> 'completeness')::DOUBLE AS completeness,
       (e ->> '$.num_constraints.is_non_negative')::BOOLEAN AS is_non_negative
FROM entries"""

_WITH_LATEST_REPORTS = f"""
WITH reports AS (
    SELECT endpoint_name, make_timestamp(epoch_us(hour_start)) AS hour_start, report_id, {_JSON_BODY} AS document
    FROM monitor_docs WHERE kind = 'violations'),
latest AS (
    SELECT * FROM reports WHERE json_type(document, '$.violations') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY endpoint_name, hour_start ORDER BY report_id DESC) = 1)"""

REPORTED_VIOLATIONS = f"""{_WITH_LATEST_REPORTS}
SELECT endpoint_name, hour_start, report_id, position, e ->> 'feature_name' AS feature_name,
       e ->> 'constraint_check_type' AS constraint_check_type, e ->> 'description' AS description
FROM (SELECT *, unnest(list) AS e, generate_subscripts(list, 1) AS position
      FROM (SELECT *, json_extract(document, '$.violations[*]') AS list FROM latest))"""

HOURLY_ALERTS = f"""{_WITH_LATEST_REPORTS}
SELECT endpoint_name, hour_start, report_id, json_array_length(document, '$.violations')::BIGINT AS n_violations,
       len(list_distinct(document ->> '$.violations[*].feature_name')) AS n_features,
       len(list_filter(document ->> '$.violations[*].constraint_check_type',
                       lambda kind: kind = 'baseline_drift_check')) AS n_drift,
       n_violations > 0 AS retrain
FROM (SELECT DISTINCT endpoint_name, hour_start FROM reports) LEFT JOIN latest USING (endpoint_name, hour_start)"""
