"""Registry of the jobs exposed by the CLI, keyed by name."""

from harvestcast.plans import (
    alarms,
    all_products,
    calendar_backtest,
    cleaning,
    curation,
    cycle,
    features,
    history,
    ingestion,
    modeling,
    monitoring,
    quality,
    registration,
    release,
    retraining_loop,
    scoring,
    training,
    transform,
)
from harvestcast.streaming import cleaning as live_cleaning
from harvestcast.streaming import features as live_features
from harvestcast.streaming import monitoring as live_monitoring
from harvestcast.streaming import scoring as live_scoring

JOBS = {
    job.__name__: job
    for job in (
        ingestion.ingest_prices,
        ingestion.ingest_weather,
        ingestion.ingest_run_summary,
        ingestion.monthly_windows,
        ingestion.backfill_prices,
        ingestion.backfill_weather,
        cleaning.raw_zone_scan,
        cleaning.clean_label_text,
        cleaning.name_dictionary,
        cleaning.resolve_products,
        cleaning.price_observations,
        cleaning.weather_observations,
        cleaning.untranslated_names,
        cleaning.expected_series,
        cleaning.clean_prices,
        cleaning.clean_weather,
        transform.build_datasets,
        transform.daily_transform_run,
        transform.feature_schema,
        history.current_prices,
        history.current_weather,
        history.upsert_prices,
        history.upsert_weather,
        history.refresh_features,
        features.price_weather_wide,
        features.daily_series,
        features.forward_fill,
        features.lag_features,
        features.rolling_means,
        features.lead_targets,
        features.calendar_features,
        features.feature_table,
        quality.validation_report,
        quality.duplicate_key_counts,
        quality.feature_null_profile,
        quality.monthly_coverage,
        quality.gap_backfill_plan,
        quality.approx_key_counts,
        modeling.modeling_frame,
        modeling.holdout_split,
        modeling.walk_forward_splits,
        modeling.training_readiness,
        modeling.split_date_ranges,
        modeling.baseline_forecasts,
        modeling.baseline_fold_metrics,
        modeling.baseline_ranking,
        modeling.median_imputation,
        modeling.approx_training_medians,
        scoring.export_scoring_input,
        scoring.parse_scoring_requests,
        scoring.daily_scoring,
        scoring.recursive_week_forecast,
        curation.parse_prediction_files,
        curation.curation_audit,
        curation.curate_predictions,
        curation.publish_curated_runs,
        curation.latest_snapshot,
        monitoring.actual_vs_pred,
        monitoring.mape_by_run,
        monitoring.monitor_overall_mape,
        monitoring.latest_labelled_mape,
        monitoring.recent_comparisons,
        monitoring.recent_run_dates,
        monitoring.usable_actuals,
        monitoring.drift_drill,
        monitoring.live_error_vs_persistence,
        monitoring.mape_by_model_version,
        monitoring.approx_error_quantiles,
        monitoring.register_monitoring_tables,
        alarms.drift_alarm,
        alarms.daily_alarm_states,
        cycle.daily_cycle,
        live_cleaning.stream_clean_prices,
        live_cleaning.stream_clean_weather,
        live_features.stream_features,
        live_features.stream_raw_to_features,
        live_scoring.stream_scoring,
        live_monitoring.stream_run_mape,
        live_monitoring.stream_drift_alarm,
        registration.latest_approved_model,
        registration.evaluate_saved_model,
        registration.pending_version_review,
        registration.shadow_version_review,
        registration.train_evaluate_register,
        registration.retrain_on_drift,
        training.train_models,
        training.train_with_regressor,
        training.select_regressor,
        training.model_backtest,
        calendar_backtest.calendar_baseline_metrics,
        calendar_backtest.calendar_backtest,
        training.per_market_models,
        training.score_with_saved_model,
        training.single_target_forest,
        training.holdout_forecasts,
        training.boosting_error_curve,
        all_products.forecast_all_products,
        all_products.publish_all_products,
        quality.validation_findings,
        alarms.retraining_requests,
        registration.apply_version_decisions,
        release.batch_inference_run,
        release.release_new_version,
        release.release_with_regressor,
        retraining_loop.advance_retraining_loop,
        retraining_loop.approved_retraining_loop,
    )
}
