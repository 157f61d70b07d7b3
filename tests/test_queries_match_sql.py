"""Check every named query expressible in SQL against DuckDB, on handwritten edge cases and on fleet data."""

import pytest

from tests.comparing import assert_matches_sql
from tests.odd_tables import append_part_file
from wearline.plans import (
    browsing,
    browsing_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    labels,
    labels_sql,
    lake,
    lake_sql,
    live,
    live_sql,
    monitoring,
    monitoring_sql,
)
from wearline.schema import TABLE_SCHEMAS

REFERENCE_SQL = {
    lake.land_raw_stream: lake_sql.LANDED_LINES,
    lake.crawl_raw_schema: lake_sql.RAW_COLUMNS,
    lake.crawl_schema_changes: lake_sql.LAYOUT_CHANGES,
    lake.validate_raw_records: lake_sql.VALIDATED_RECORDS,
    lake.curate_raw_batch: lake_sql.CURATED_FROM_RAW,
    lake.curate_incremental: lake_sql.CURATED_FROM_RAW,
    lake.crawl_curated_table: lake_sql.CURATED_PARTITIONS,
    lake.read_curated_year: lake_sql.CURATED_YEAR,
    lake.merge_new_arrivals: lake_sql.MERGED_ARRIVALS,
    lake.run_lake_workflow: lake_sql.ZONE_RECONCILIATION,
    lake.refresh_lake_zones: lake_sql.ZONES_AFTER_EACH_RUN,
    lake.create_training_table: lake_sql.TRAINING_TABLE_OF_ONE_HOUR,
    lake.append_training_table: lake_sql.TRAINING_TABLE_OF_TWO_HOURS,
    labels.label_remaining_life: labels_sql.REMAINING_LIFE,
    labels.unit_lifetimes: labels_sql.UNIT_LIFETIMES,
    labels.true_lifetimes: labels_sql.TRUE_LIFETIMES,
    labels.label_test_readings: labels_sql.LABELLED_TEST_READINGS,
    labels.split_summary: labels_sql.SPLIT_TOTALS,
    labels.split_by_cycle: labels_sql.RECORDS_SPLIT_BY_CYCLE,
    labels.file_record_counts: labels_sql.FILE_COUNTS,
    labels.audit_trajectories: labels_sql.TRAJECTORY_AUDIT,
    labels.audit_hourly_labels: labels_sql.HOURLY_LABEL_SHORTFALLS,
    browsing.sort_readings: browsing_sql.SORTED_READINGS,
    browsing.head_readings: browsing_sql.FIRST_READINGS,
    browsing.edge_rows: browsing_sql.HEAD_AND_TAIL_ROWS,
    browsing.file_codes: browsing_sql.FILE_CODES,
    browsing.select_trajectory: browsing_sql.FIRST_TRAJECTORY,
    exploration.describe_readings: exploration_sql.COLUMN_SUMMARIES,
    exploration.feature_dashboard: exploration_sql.FEATURE_DISTRIBUTIONS,
    exploration.cycle_stats_by_file: exploration_sql.CYCLE_SUMMARIES,
    exploration.cycle_deciles: exploration_sql.CYCLE_DECILE_COUNTS,
    exploration.observed_length_stats: exploration_sql.OBSERVED_LENGTH_SUMMARY,
    exploration.total_life_stats: exploration_sql.TOTAL_LIFE_SUMMARIES,
    exploration.setting_trends: exploration_sql.SETTING_TRENDS,
    exploration.setting_life_histogram: exploration_sql.SETTING_LIFE_COUNTS,
    exploration.pivot_sensor_trajectories: exploration_sql.SENSOR_MATRICES,
    exploration.pivot_sensor_pages: exploration_sql.SENSOR_MATRIX_PAGES,
    exploration.sensor_wear_curves: exploration_sql.WEAR_CURVES,
    exploration.operating_mode_profile: exploration_sql.OPERATING_MODE_PROFILE,
    features.smooth_sensors: features_sql.SMOOTHED_SENSORS,
    features.build_model_features: features_sql.EXTENDED_FEATURES,
    features.apply_per_unit: features_sql.SLOW_SENSOR_TREND,
    features.slow_sensor_trend: features_sql.SLOW_SENSOR_TREND,
    evaluation.mean_baseline: evaluation_sql.MEAN_BASELINE,
    evaluation.evaluate_validation: evaluation_sql.VALIDATION_ERRORS,
    evaluation.evaluate_test: evaluation_sql.TEST_ERRORS,
    evaluation.compare_models: evaluation_sql.MODEL_RANKING,
    evaluation.median_percent_error: evaluation_sql.MEDIAN_PERCENT_ERRORS,
    evaluation.attach_predictions: evaluation_sql.ATTACHED_PREDICTIONS,
    evaluation.residual_stats_by_file: evaluation_sql.RESIDUALS_BY_FILE,
    evaluation.residuals_by_cycle: evaluation_sql.RESIDUALS_BY_CYCLE,
    evaluation.residuals_by_decile: evaluation_sql.RESIDUALS_BY_DECILE,
    evaluation.residual_series: evaluation_sql.NUMBERED_RESIDUALS,
    evaluation.truncated_rmse: evaluation_sql.ERRORS_BEFORE_MEDIAN_LENGTH,
    evaluation.flag_maintenance: evaluation_sql.DUE_UNITS,
    evaluation.maintenance_policy_outcomes: evaluation_sql.POLICY_OUTCOMES,
    evaluation.best_trials: evaluation_sql.BEST_TRIALS,
    evaluation.trial_learning_curves: evaluation_sql.LOGGED_LEARNING_CURVES,
    evaluation.trial_best_rounds: evaluation_sql.BEST_BOOSTING_ROUNDS,
    monitoring.decode_captures: monitoring_sql.DECODED_CALLS,
    monitoring.capture_stream: monitoring_sql.LOGGED_CALLS,
    monitoring.suggest_baseline: monitoring_sql.BASELINE_PROFILE,
    monitoring.monitor_hourly_constraints: monitoring_sql.HOURLY_VIOLATIONS,
    monitoring.monitor_hourly_drift: monitoring_sql.HOURLY_DRIFT,
    monitoring.monitor_drift_alerts: monitoring_sql.DRIFT_ALERTS,
    monitoring.detect_file_drift: monitoring_sql.FILE_DRIFT,
    monitoring.flatten_baseline_reports: monitoring_sql.BASELINE_ENTRIES,
    monitoring.list_violations: monitoring_sql.REPORTED_VIOLATIONS,
    monitoring.violation_alerts: monitoring_sql.HOURLY_ALERTS,
    live.dedupe_reading_stream: live_sql.UNIQUE_READINGS,
    live.smooth_sensors_stream: live_sql.CURRENT_SMOOTHED_SENSORS,
    live.dashboard_stream: live_sql.CUMULATIVE_DISTRIBUTIONS,
    live.maintenance_watchlist_stream: live_sql.WATCHLIST,
}


@pytest.mark.parametrize("tables", ["odd_dir", "fleet_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        lake.curate_incremental,
        lake.run_lake_workflow,
        exploration.describe_readings,
        exploration.observed_length_stats,
        evaluation.mean_baseline,
        monitoring.monitor_hourly_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_query_handles_empty_tables(spark, tmp_path, query):
    for table in TABLE_SCHEMAS:
        append_part_file(tmp_path, table, [])
    assert_matches_sql(query(spark, str(tmp_path)), REFERENCE_SQL[query], tmp_path)
