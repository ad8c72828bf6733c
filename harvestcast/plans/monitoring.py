"""Prediction error monitoring for production forecasts."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import MONTH_PARTITION_COLUMNS, DAY_KEY, RUN_KEY, price_column
from harvestcast.config import MAPE_THRESHOLD, FeatureConfig
from harvestcast.functions.values import month_partition_columns
from harvestcast.operators import monitoring, pruning
from harvestcast.operators.curation import forecasts_to_curated
from harvestcast.plans.features import (
    load_filled_days,
    compute_history_bounds,
    load_outcomes,
    load_stored_outcomes,
)
from harvestcast.plans.history import load_stored_history
from harvestcast.session import cached, run_concurrently
from harvestcast.sources.catalog import (
    ACTUALS_TABLE,
    PREDICTIONS_TABLE,
    MonitoringCatalog,
)
from harvestcast.sources.datasets import (
    partition_name,
    replace_partitions,
    write_report,
)
from harvestcast.sources.files import Location, Scratch, resolve_output_folder
from harvestcast.sources.metrics import publish_errors
from harvestcast.sources.tables import read_table


def load_stored_forecasts(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Load the `forecasts` table and convert it to the curated schema."""
    return forecasts_to_curated(
        read_table(spark, data_dir, "forecasts"), config.tracked_keys
    )


def actual_vs_pred(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Join each stored prediction to the actual next-day price."""
    curated_df = load_stored_forecasts(spark, data_dir, config)
    actuals_df = load_outcomes(spark, data_dir, curated_df, config)
    return monitoring.join_actuals_to_predictions(
        actuals_df, curated_df, config.tracked_keys
    )


def mape_by_run(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute the mean absolute percentage error (MAPE) of each run, per product and overall."""
    return monitoring.mape_by_run(actual_vs_pred(spark, data_dir, config))


def _compare_latest_runs(
    scratch: Scratch,
    curated_df: DataFrame,
    data_dir: str | None,
    history_dir: str | None,
    config: FeatureConfig,
) -> DataFrame:
    """Join the latest runs to their actuals, using the calendar bounds to prune all other runs."""
    spark = curated_df.sparkSession
    if history_dir is None:
        bounds_df = scratch.table(compute_history_bounds(spark, data_dir))
        latest_runs_df = scratch.table(
            pruning.get_candidate_latest_runs(curated_df, bounds_df)
        )
        actuals_df = load_outcomes(spark, data_dir, latest_runs_df, config, bounds_df)
    else:
        prices_df, calendars_df = load_stored_history(spark, history_dir)
        latest_runs_df = scratch.table(
            pruning.get_candidate_latest_runs(
                curated_df, pruning.calendars_to_bounds(calendars_df)
            )
        )
        actuals_df = load_stored_outcomes(prices_df, latest_runs_df, config)
    return monitoring.join_actuals_to_predictions(
        actuals_df, latest_runs_df, config.tracked_keys
    )


def monitor_overall_mape(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    namespace: str | None = None,
    measured_at: datetime | None = None,
    config: FeatureConfig = FeatureConfig(),
    history_dir: str | None = None,
) -> DataFrame:
    """Publish the overall MAPE of each market's latest run as a metric data point.

    With `history_dir` (the output of the two upserts), actuals come from the upserted tables, and only the months
    of the latest runs are read. The input tables have no calendar summary, so they need one extra narrow scan.
    With `namespace`, the registered tables are read after their partitions are refreshed.

    Directories are re-listed on every call. A run without actuals is skipped and publishes nothing. A second
    measurement on the same day is published if its value has changed.
    """
    output_path = resolve_output_folder(spark, output_dir)
    with Scratch(spark) as scratch:
        if namespace is None:
            curated_df = load_stored_forecasts(spark, data_dir, config)
            comparison_df = _compare_latest_runs(
                scratch, curated_df, data_dir, history_dir, config
            )
        else:
            catalog = MonitoringCatalog(spark, namespace)
            curated_df = forecasts_to_curated(
                catalog.refreshed(PREDICTIONS_TABLE), config.tracked_keys
            )
            comparison_df = monitoring.join_actuals_to_predictions(
                catalog.refreshed(ACTUALS_TABLE), curated_df, config.tracked_keys
            )
        latest_mape_df = monitoring.get_latest_run_mape(
            monitoring.mape_by_run(comparison_df), curated_df
        )
        report_df = write_report(latest_mape_df, output_path, "latest_run_mape")
    publish_errors(report_df, measured_at or datetime.now(UTC), output_path)
    return report_df


def latest_labelled_mape(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MAPE_THRESHOLD,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return the MAPE of each market's latest run that has actuals."""
    run_mape_df = mape_by_run(spark, data_dir, config)
    curated_df = load_stored_forecasts(spark, data_dir, config)
    return monitoring.get_latest_labelled_mape(run_mape_df, curated_df, threshold)


def recent_comparisons(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return each market's latest actual-versus-predicted rows."""
    return monitoring.top_n_per_market(
        actual_vs_pred(spark, data_dir, config), count, "date", "run_date"
    )


def recent_run_dates(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """List each market's latest runs that have matching feature rows."""
    runs_df = (
        actual_vs_pred(spark, data_dir, config)
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("row_count"))
    )
    return monitoring.top_n_per_market(runs_df, count, "run_date")


def usable_actuals(
    spark: SparkSession,
    data_dir: str,
    count: int = 20,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return each market's latest rows whose actuals are all valid for computing percentage errors."""
    return monitoring.get_latest_usable_actuals(
        actual_vs_pred(spark, data_dir, config), count
    )


def drift_drill(
    spark: SparkSession,
    data_dir: str,
    factor: float = 5.0,
    threshold: float = MAPE_THRESHOLD,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Test the drift alert by scaling one run's actuals by `factor` in a simulation; nothing is written."""
    return monitoring.simulate_drift(
        actual_vs_pred(spark, data_dir, config), factor, threshold
    )


def live_error_vs_persistence(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compare production forecasts with a persistence baseline that repeats today's price."""
    curated_df = load_stored_forecasts(spark, data_dir, config)
    actuals_df = load_outcomes(spark, data_dir, curated_df, config)
    price_columns = [price_column(key) for key in config.tracked_keys]
    return monitoring.compare_with_persistence(
        monitoring.join_actuals_to_predictions(
            actuals_df, curated_df, config.tracked_keys, price_columns
        )
    )


def mape_by_model_version(
    spark: SparkSession,
    data_dir: str,
    threshold: float = MAPE_THRESHOLD,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Attribute each run's MAPE to the model version active that day, to show whether retraining helped."""
    versions_df = read_table(spark, data_dir, "model_versions")
    return monitoring.compute_mape_by_model_version(
        mape_by_run(spark, data_dir, config), versions_df, threshold
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Estimate median and tail errors across markets, to distinguish widespread drift from outlier markets."""
    return monitoring.compute_error_quantiles(actual_vs_pred(spark, data_dir, config))


def _register_table(
    catalog: MonitoringCatalog,
    table_name: str,
    df: DataFrame,
    partition_by: list[str],
    date_column: str,
    base_path: str,
) -> DataFrame:
    """Write the closed partitions, register the table, add the latest (open) partition and return partition stats."""
    path = f"{base_path}/{table_name}"
    partition_expr = partition_name(partition_by)
    with cached(df):
        latest_partition = df.agg(
            F.max_by(partition_expr, F.struct(*partition_by))
        ).first()[0]
        replace_partitions(
            df.filter(partition_expr != latest_partition), path, partition_by
        )
        catalog.create_table(table_name, df.schema, partition_by, path)
        replace_partitions(
            df.filter(partition_expr == latest_partition), path, partition_by
        )
    by_partition = catalog.refreshed(table_name).groupBy(
        F.lit(table_name).alias("table_name"), partition_expr.alias("partition_name")
    )
    return by_partition.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("market_id").alias("market_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )


def register_monitoring_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    namespace: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Register actuals and predictions as partitioned SQL tables with a view that compares them.

    The default namespace is derived from a hash of the output path. Returns stats for each visible partition.
    """
    base_path = Location(
        spark, f"{resolve_output_folder(spark, output_dir)}/monitoring"
    ).qualified()
    catalog = MonitoringCatalog(
        spark,
        namespace
        or f"monitoring_{hashlib.sha256(base_path.encode()).hexdigest()[:12]}",
    )
    catalog.create_namespace(base_path)
    actuals_df = (
        load_filled_days(spark, data_dir, config)
        .select(*DAY_KEY, *config.targets)
        .withColumns(month_partition_columns())
    )
    forecasts_df = read_table(spark, data_dir, "forecasts")
    actuals_stats_df, predictions_stats_df = run_concurrently(
        spark,
        lambda: _register_table(
            catalog,
            ACTUALS_TABLE,
            actuals_df,
            MONTH_PARTITION_COLUMNS,
            "date",
            base_path,
        ),
        lambda: _register_table(
            catalog,
            PREDICTIONS_TABLE,
            forecasts_df,
            ["run_date"],
            "feature_date",
            base_path,
        ),
    )
    catalog.create_comparison_view(config.tracked_keys)
    return actuals_stats_df.union(predictions_stats_df)
