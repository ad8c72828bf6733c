"""Data quality checks and profiling for the history and feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import DAY_KEY, PRICE_KEY, PRICE_PREFIX, price_column
from harvestcast.config import FeatureConfig
from harvestcast.functions.values import month_partition_columns
from harvestcast.operators import features, layout, quality, series
from harvestcast.plans.features import (
    load_current_history,
    load_flat_features,
    forward_fill,
)
from harvestcast.session import get_initial_shuffle_partitions
from harvestcast.sources.datasets import replace_dataset, write_report
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.tables import read_table

REQUIRED_CALENDAR_COLUMNS = ("year", "month", "day_of_week", "is_weekend")


def _materialize_history(
    scratch: Scratch, spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    prices_df, weather_df = load_current_history(spark, data_dir)
    return scratch.tables(
        prices_df.select(*PRICE_KEY, "product_key", "price_mid"), weather_df
    )


def _build_validation_report(
    data_dir: str, prices_df: DataFrame, weather_df: DataFrame, config: FeatureConfig
) -> DataFrame:
    markets_df = read_table(prices_df.sparkSession, data_dir, "price_history").select(
        "market_id"
    )
    markets_df = markets_df.union(
        read_table(prices_df.sparkSession, data_dir, "weather_history").select(
            "market_id"
        )
    )
    observed_days_df = features.price_weather_wide(prices_df, weather_df).select(
        *DAY_KEY
    )
    # Key-only rows shuffle as a few bytes each, so size-based coalescing would make each task sort and count millions.
    repartitioned_df = observed_days_df.repartition(
        get_initial_shuffle_partitions(prices_df.sparkSession), "market_id"
    )
    calendar_df = features.densify(repartitioned_df).withColumns(
        month_partition_columns()
    )
    listed_columns_df = prices_df.select(
        "market_id", F.concat(F.lit(PRICE_PREFIX), "product_key").alias("name")
    ).distinct()
    feature_columns_df = listed_columns_df.join(
        observed_days_df.select("market_id").distinct(), "market_id"
    )
    required_columns = [price_column(key) for key in config.tracked_keys]
    return quality.validation_report(
        markets_df,
        prices_df,
        weather_df,
        calendar_df,
        feature_columns_df,
        listed_columns_df,
        required_columns,
    )


def validation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Run data quality checks on each market's prices, weather and features, and write the report."""
    with Scratch(spark) as scratch:
        report_df = _build_validation_report(
            data_dir, *_materialize_history(scratch, spark, data_dir), config
        )
        return write_report(
            report_df, resolve_output_folder(spark, output_dir), "validation_report"
        )


def validation_findings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    required_columns: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Report each market's required, missing or invalidly named feature columns, with their null counts.

    Only the products that a market lists count as present. By default the weather, the tracked
    prices and targets and four calendar columns are required.
    """
    output_path = resolve_output_folder(spark, output_dir)
    required = required_columns or [
        *config.base_columns,
        *config.targets,
        *REQUIRED_CALENDAR_COLUMNS,
    ]
    with Scratch(spark) as scratch:
        prices_df, weather_df = _materialize_history(scratch, spark, data_dir)
        null_counts_df, market_checks_df = scratch.tables(
            layout.count_nulls(
                series.series_features(
                    series.daily_series(prices_df, weather_df, ()), config
                )
            ),
            _build_validation_report(data_dir, prices_df, weather_df, config).filter(
                "dataset = 'features' AND check_name = 'row_count'"
            ),
        )
        write_report(
            market_checks_df.filter("NOT passed").select("market_id"),
            output_path,
            "markets_without_calendar",
        )
        findings_df = quality.column_findings(null_counts_df, required).join(
            market_checks_df.select("market_id", "market_status"), "market_id"
        )
        stored_findings_df = replace_dataset(
            findings_df, f"{output_path}/validation_findings"
        )
    write_report(
        quality.findings_report(stored_findings_df), output_path, "validation_findings"
    )
    return stored_findings_df


def duplicate_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each market's duplicate price and weather keys caused by repeated fetches or loads."""

    def count_duplicates(
        table_name: str, key_columns: list[str], id_column: str
    ) -> DataFrame:
        return quality.duplicate_key_counts(
            read_table(spark, data_dir, table_name), table_name, key_columns, id_column
        )

    price_counts_df = count_duplicates(
        "price_history", ["product_id", "obs_date"], "quote_id"
    )
    return price_counts_df.union(
        count_duplicates("weather_history", ["obs_date"], "reading_id")
    )


def feature_null_profile(
    spark: SparkSession,
    data_dir: str | None,
    features_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Count the nulls remaining in each feature column after forward filling."""
    features_df = load_flat_features(spark, data_dir, config, features_dir)
    if not layout.has_nested_series(features_df):
        return quality.null_profile(features_df)
    null_counts_df = layout.count_nulls(layout.to_long(features_df)).filter(
        "null_count > 0"
    )
    return null_counts_df.withColumn("null_share", F.expr("null_count / row_count"))


def monthly_coverage(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Count the observed, filled and missing days per series and month."""
    return series.compute_monthly_coverage(forward_fill(spark, data_dir, config))


def gap_backfill_plan(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build monthly backfill windows for gaps that exceed the forward-fill limit."""
    return series.find_gap_windows(
        *load_current_history(spark, data_dir), config.fill_limit
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct markets, products and keys per month of the price history, in one scan."""
    return quality.approx_key_counts(read_table(spark, data_dir, "price_history"))
