"""DuckDB reference SQL for the evaluation queries."""

from wearline.plans.shared_sql import (
    IN_DECILE,
    LABELLED_READINGS,
    OBSERVED_LENGTHS,
    TEST_LIFETIMES,
    VALIDATION_DECILES,
    VALIDATION_LIFETIMES,
    parse_number_sql,
    std,
    summary_stats_sql,
)

_RESIDUALS = f"""(
    SELECT *, life - cycle AS truth, truth - prediction AS residual
    FROM predictions
    JOIN (SELECT 'validation' AS dataset, * FROM {VALIDATION_LIFETIMES} UNION ALL SELECT 'test', * FROM {TEST_LIFETIMES})
    USING (filename, unit_number)
    WHERE residual IS NOT NULL)"""

_TRAINING_MEAN = (
    f"(SELECT avg(failure_cycle) FROM {LABELLED_READINGS} WHERE unit_number % 3 != 0)"
)

MEAN_BASELINE = f"""
SELECT count(*) FILTER (unit_number % 3 != 0) AS n_train, count(*) FILTER (unit_number % 3 = 0) AS n_validation,
       {_TRAINING_MEAN} AS prediction,
       sqrt(avg(pow(failure_cycle - {_TRAINING_MEAN}, 2)) FILTER (unit_number % 3 = 0)) AS rmse
FROM {LABELLED_READINGS} WHERE cycle IS NOT NULL"""

VALIDATION_ERRORS = f"""
SELECT model_name, count(*) AS n, count(DISTINCT (filename, unit_number)) AS n_units, avg(residual) AS bias,
       sqrt(avg(residual * residual)) AS rmse,
       CASE WHEN min(truth) < max(truth) THEN 1 - sum(residual * residual) / (n * var_pop(truth)) END AS r2
FROM {_RESIDUALS} WHERE dataset = 'validation' GROUP BY model_name"""

TEST_ERRORS = f"""
SELECT model_name, count(*) AS n, count(DISTINCT (filename, unit_number)) AS n_units,
       sqrt(avg(residual * residual)) AS rmse, sqrt(avg(pow(truth - ceil(prediction), 2))) AS served_rmse
FROM {_RESIDUALS} WHERE dataset = 'test' GROUP BY model_name"""

MODEL_RANKING = f"""
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY gain DESC NULLS LAST, model_name) AS place
FROM (SELECT model_name, dataset, count(*) AS n, sqrt(avg(residual * residual)) AS rmse,
             sqrt(avg(pow(truth - baseline, 2))) AS baseline_rmse, 1 - rmse / nullif(baseline_rmse, 0) AS gain
      FROM (SELECT *, {_TRAINING_MEAN} AS baseline FROM {_RESIDUALS}) GROUP BY model_name, dataset)"""

MEDIAN_PERCENT_ERRORS = f"""
SELECT model_name, dataset, count(*) AS n, quantile_cont(100 * abs(residual) / abs(truth), 0.5) AS mdape
FROM {_RESIDUALS} WHERE truth != 0 GROUP BY ALL"""

ATTACHED_PREDICTIONS = f"""
WITH latest AS (
    SELECT * FROM predictions WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, filename, unit_number, cycle ORDER BY prediction_id DESC) = 1)
SELECT record_id, model_name, filename, unit_number, cycle, life - cycle AS rul, prediction,
       ceil(prediction)::BIGINT AS served_cycles, rul - served_cycles AS residual
FROM test_readings JOIN {TEST_LIFETIMES} USING (filename, unit_number) JOIN latest USING (filename, unit_number, cycle)"""

RESIDUALS_BY_FILE = f"""
SELECT model_name, dataset, filename, {summary_stats_sql("residual")} FROM {_RESIDUALS} GROUP BY model_name, dataset, filename"""

RESIDUALS_BY_CYCLE = f"""
SELECT model_name, dataset, filename, cycle, count(*) AS n, avg(residual) AS mean, {std("residual")} AS std
FROM {_RESIDUALS} GROUP BY model_name, dataset, filename, cycle"""

RESIDUALS_BY_DECILE = f"""
SELECT model_name, dataset, filename, bucket, {summary_stats_sql("residual")}
FROM {_RESIDUALS} JOIN {VALIDATION_DECILES} ON {IN_DECILE} GROUP BY model_name, dataset, filename, bucket"""

NUMBERED_RESIDUALS = f"""
SELECT model_name, dataset,
       row_number() OVER (PARTITION BY model_name, dataset ORDER BY filename, unit_number, cycle, prediction_id)
           AS position,
       prediction_id, filename, unit_number, cycle, residual
FROM {_RESIDUALS}"""

ERRORS_BEFORE_MEDIAN_LENGTH = f"""
SELECT model_name, cutoff, count(*) AS n, sqrt(avg(residual * residual)) AS rmse,
       count(*) FILTER (cycle < cutoff) AS n_truncated,
       sqrt(avg(residual * residual) FILTER (cycle < cutoff)) AS truncated_rmse
FROM (SELECT *, (SELECT quantile_cont(length::DOUBLE, 0.5) FROM {OBSERVED_LENGTHS}) AS cutoff FROM {_RESIDUALS})
WHERE dataset = 'validation' GROUP BY model_name, cutoff"""

DUE_UNITS = """
SELECT model_name, filename, unit_number, cycle AS last_cycle, prediction
FROM predictions WHERE unit_number IS NOT NULL AND cycle IS NOT NULL AND prediction IS NOT NULL
QUALIFY prediction < 50
    AND row_number() OVER (PARTITION BY model_name, filename, unit_number ORDER BY cycle DESC, prediction_id DESC) = 1
"""

POLICY_OUTCOMES = f"""
WITH units AS (
    SELECT model_name, life - min(cycle) FILTER (prediction < 50) AS notice
    FROM predictions JOIN {VALIDATION_LIFETIMES} USING (filename, unit_number)
    WHERE cycle IS NOT NULL AND prediction IS NOT NULL AND life IS NOT NULL
    GROUP BY model_name, filename, unit_number, life)
SELECT model_name, count(*) AS n_units, count(*) FILTER (notice > 0) AS n_warned, n_units - n_warned AS n_missed,
       min(notice) FILTER (notice > 0) AS min_lead, avg(notice) FILTER (notice > 0) AS mean_lead,
       max(notice) FILTER (notice > 0) AS max_lead
FROM units GROUP BY model_name"""

BEST_TRIALS = """
SELECT tuning_job, trial_id, validation_rmse, params.*, count(*) OVER (PARTITION BY tuning_job) AS n_candidates
FROM trials WHERE status = 'Completed' AND validation_rmse IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tuning_job ORDER BY validation_rmse, trial_id) = 1"""

LOGGED_LEARNING_CURVES = rf"""
WITH matched AS (
    SELECT trial_id, logged_at,
           regexp_extract(message, '^\[([0-9]{{1,9}})\]\ttrain-rmse:(.*)\tvalidation-rmse:(.*)$', ['r', 'a', 'b']) AS m
    FROM trial_logs),
parsed AS (
    SELECT trial_id, logged_at, try_cast(m.r AS BIGINT) AS r, {parse_number_sql("m.a")} AS a, {parse_number_sql("m.b")} AS b FROM matched)
SELECT trial_id, r AS boosting_round, a AS train_rmse, b AS validation_rmse
FROM parsed WHERE a IS NOT NULL AND b IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trial_id, r ORDER BY logged_at DESC, b, a) = 1"""

BEST_BOOSTING_ROUNDS = f"""
SELECT trial_id, count(*) OVER trial AS n_rounds, boosting_round AS best_round, validation_rmse AS best_validation_rmse,
       train_rmse AS best_train_rmse, row_number() OVER (trial ORDER BY boosting_round DESC) - 1 AS n_wasted
FROM ({LOGGED_LEARNING_CURVES}) WINDOW trial AS (PARTITION BY trial_id)
QUALIFY row_number() OVER (trial ORDER BY validation_rmse, boosting_round) = 1"""
