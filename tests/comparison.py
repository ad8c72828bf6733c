"""List the jobs with exact expected results and compare their output to a SQL or brute-force reference."""

import json
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache

import pyarrow as pa

from harvestcast.definitions import build_sql_definition
from harvestcast.jobs import JOBS
from tests.brute_force import ExpectedResults
from tests.support import assert_same_rows, collect_rows, run_sql

JOBS_WITH_SAME_NAME_SQL = """
    monthly_windows current_prices current_weather price_weather_wide daily_series forward_fill lag_features
    rolling_means lead_targets calendar_features feature_table validation_report duplicate_key_counts
    feature_null_profile monthly_coverage gap_backfill_plan modeling_frame holdout_split walk_forward_splits
    training_readiness split_date_ranges baseline_forecasts baseline_fold_metrics baseline_ranking
    median_imputation export_scoring_input latest_snapshot actual_vs_pred mape_by_run monitor_overall_mape
    latest_labelled_mape recent_comparisons recent_run_dates usable_actuals drift_drill
    live_error_vs_persistence mape_by_model_version register_monitoring_tables drift_alarm daily_alarm_states
    latest_approved_model retraining_requests apply_version_decisions calendar_baseline_metrics
""".split()
SQL_REFERENCE_BY_JOB = {name: name for name in JOBS_WITH_SAME_NAME_SQL} | {
    "stream_drift_alarm": "alarm_transitions",
    "stream_run_mape": "run_errors_with_status",
}
BRUTE_FORCE_JOBS = """
    refresh_features daily_cycle daily_transform_run build_datasets stream_clean_prices stream_clean_weather
    ingest_prices ingest_weather ingest_run_summary backfill_prices backfill_weather raw_zone_scan
    clean_label_text name_dictionary resolve_products price_observations weather_observations
    untranslated_names expected_series clean_prices clean_weather feature_schema upsert_prices upsert_weather
    parse_scoring_requests daily_scoring stream_scoring evaluate_saved_model recursive_week_forecast
    parse_prediction_files curation_audit curate_predictions publish_curated_runs pending_version_review
    batch_inference_run validation_findings
""".split()
EXACT_JOBS = [*BRUTE_FORCE_JOBS, *SQL_REFERENCE_BY_JOB]

get_expected_results = cache(ExpectedResults)


def submit_jobs(
    pool: ThreadPoolExecutor, spark, data_dir: str, job_names=EXACT_JOBS
) -> dict[str, Future]:
    """Submit jobs concurrently to cut test time, since query planning dominates the runtime of small jobs."""
    return {
        name: pool.submit(lambda job=JOBS[name]: job(spark, data_dir).toArrow())
        for name in job_names
    }


def check_result(job_name: str, result: pa.Table, data_dir: str) -> None:
    if job_name in SQL_REFERENCE_BY_JOB:
        expected = run_sql(
            build_sql_definition(SQL_REFERENCE_BY_JOB[job_name]), data_dir
        )
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
        return
    rows = collect_rows(result)
    for row in rows:
        if row.get("envelope"):
            row["envelope"] = json.dumps(json.loads(row["envelope"]), sort_keys=True)
    assert_same_rows(rows, list(getattr(get_expected_results(data_dir), job_name)))
