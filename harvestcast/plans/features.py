"""Jobs that compute daily series and model features from the price and weather history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import (
    MONTH_PARTITION_COLUMNS,
    DAY_KEY,
    SERIES_DAY_KEY,
    price_column,
    target_column,
)
from harvestcast.config import FeatureConfig
from harvestcast.functions.series import calendar_parts
from harvestcast.functions.values import month_partition_columns
from harvestcast.operators import features, observations, pruning, series
from harvestcast.plans.history import current_prices, current_weather
from harvestcast.sources.datasets import (
    filter_to_partitions,
    get_partition_names,
    replace_dataset,
)
from harvestcast.sources.features import read_features
from harvestcast.sources.files import resolve_output_folder
from harvestcast.sources.tables import read_table


def load_current_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the current version of each price and weather observation in the history."""
    return current_prices(spark, data_dir), current_weather(spark, data_dir)


def load_filled_days(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Load the targets and forward-filled base values per market and day, without derived features."""
    return features.filled_days(*load_current_history(spark, data_dir), config)


def _read_raw_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "price_history"), read_table(
        spark, data_dir, "weather_history"
    )


def compute_history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's first and last calendar date in one column-pruned scan of the history."""
    return pruning.calendar_bounds(*_read_raw_history(spark, data_dir))


def _load_history_for_spans(
    spark: SparkSession, data_dir: str, requested_spans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Load the current price and weather observations within `requested_spans`.

    The spans (one row per market) are materialized first so that Spark knows their size. As long as
    they are small enough to broadcast, other dates are filtered out in the scan stage.
    """
    spans = replace_dataset(requested_spans, resolve_output_folder(spark, None))
    start_date, end_date = spans.agg(F.min("first_day"), F.max("last_day")).first()
    prices, weather = (
        pruning.filter_to_spans(
            df.filter(F.col("obs_date").between(start_date, end_date)), spans
        )
        for df in _read_raw_history(spark, data_dir)
    )
    return observations.current_prices(prices), observations.current_weather(
        pruning.add_cutoff_placeholders(weather, spans)
    )


def load_latest_history(
    spark: SparkSession, data_dir: str, lookback_days: int
) -> tuple[DataFrame, DataFrame]:
    """Load current prices and weather covering at least each market's last `lookback_days` calendar days."""
    return _load_history_for_spans(
        spark,
        data_dir,
        pruning.get_trailing_spans(
            compute_history_bounds(spark, data_dir), lookback_days
        ),
    )


def load_outcomes(
    spark: SparkSession,
    data_dir: str,
    days: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Load the `load_filled_days` rows for the given (market_id, date) keys; others may be missing or incomplete.

    For repeated calls, materialize the result of `compute_history_bounds` and pass it as `bounds`.
    """
    history_bounds = (
        compute_history_bounds(spark, data_dir) if bounds is None else bounds
    )
    spans = pruning.get_spans_around_days(
        history_bounds, days, config.fill_limit, config.horizon
    )
    return features.filled_days(
        *_load_history_for_spans(spark, data_dir, spans), config
    )


def load_stored_outcomes(
    prices: DataFrame, days: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Load targets for the given (market_id, date) keys, reading only the required monthly price partitions."""
    target_dates = days.select(
        "market_id", F.date_add("date", config.horizon).alias("date")
    ).distinct()
    pruned_prices = filter_to_partitions(
        prices,
        MONTH_PARTITION_COLUMNS,
        get_partition_names(
            target_dates.withColumns(month_partition_columns()), MONTH_PARTITION_COLUMNS
        ),
    )
    actuals = features.pivot_prices(
        pruned_prices.join(target_dates, DAY_KEY, "left_semi"), config.tracked_keys
    )
    targets = (
        F.col(price_column(key)).alias(target_column(key))
        for key in config.tracked_keys
    )
    feature_date = F.date_sub("date", config.horizon).alias("date")
    return target_dates.join(actuals, DAY_KEY, "left").select(
        "market_id", feature_date, *targets
    )


def load_latest_features(
    spark: SparkSession,
    data_dir: str | None,
    lookback_days: int,
    config: FeatureConfig,
    features_dir: str | None = None,
) -> DataFrame:
    """Load each market's latest feature rows, numbered by `row_id`, or all rows if `lookback_days` <= 0."""
    if features_dir is None and lookback_days > 0:
        table = features.feature_table(
            *load_latest_history(spark, data_dir, lookback_days + config.memory_days),
            config,
        )
    else:
        table = load_flat_features(spark, data_dir, config, features_dir)
    return features.get_latest_days(features.drop_targets(table), lookback_days)


def load_flat_features(
    spark: SparkSession,
    data_dir: str | None,
    config: FeatureConfig = FeatureConfig(),
    features_dir: str | None = None,
    targets: Sequence[str] = (),
) -> DataFrame:
    """Read the wide feature table from `features_dir`, flattening `targets`, or else build it from the history."""
    if features_dir is not None:
        return read_features(spark, features_dir, targets)
    return features.feature_table(*load_current_history(spark, data_dir), config)


def price_weather_wide(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Pivot the tracked prices into columns and combine them with the daily weather."""
    return features.price_weather_wide(
        *load_current_history(spark, data_dir), config.tracked_keys
    )


def daily_series(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Align each market's price and weather series to a continuous daily calendar, in long format."""
    return series.daily_series(
        *load_current_history(spark, data_dir), config.tracked_keys
    )


def forward_fill(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Forward-fill each series up to the fill limit, and flag the days that were missing."""
    return series.forward_fill(
        daily_series(spark, data_dir, config), config.fill_limit
    ).drop("raw_value")


def lag_features(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute lag features from each series' forward-filled values."""
    series_features = series.series_features(
        daily_series(spark, data_dir, config), config
    )
    return series_features.select(*SERIES_DAY_KEY, *(f"lag_{n}" for n in config.lags))


def rolling_means(
    spark: SparkSession, data_dir: str, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Compute trailing rolling means of each series' forward-filled values."""
    series_features = series.series_features(
        daily_series(spark, data_dir, config), config
    )
    return series_features.select(
        *SERIES_DAY_KEY, *(f"rolling_mean_{n}" for n in config.windows)
    )


def lead_targets(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (1, 7),
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Label every price series with the observed (unfilled) price at each horizon."""
    return series.lead_targets(daily_series(spark, data_dir, config), horizons)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features for every day in each market's date range."""
    days = features.price_weather_wide(*load_current_history(spark, data_dir)).select(
        *DAY_KEY
    )
    return features.densify(days).withColumns(calendar_parts())


def store_features(
    spark: SparkSession, data_dir: str, path: str, config: FeatureConfig
) -> DataFrame:
    """Overwrite the flat feature table at `path`, partitioned by year and month."""
    return replace_dataset(
        load_flat_features(spark, data_dir, config), path, MONTH_PARTITION_COLUMNS
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write the wide daily table of model inputs and targets, and return it with the inputs packed."""
    stored_features = store_features(
        spark,
        data_dir,
        f"{resolve_output_folder(spark, output_dir)}/feature_table",
        config,
    )
    return features.pack_inputs(stored_features, DAY_KEY, config)
