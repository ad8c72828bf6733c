"""Build the wide feature table for tracked products, with one row per market and calendar day.

Prices are pivoted before any window function is applied, so each market is reduced to one row per
day before its rows are shuffled into a single partition.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import (
    CALENDAR_COLUMNS,
    DAY_KEY,
    WEATHER_COLUMNS,
    TARGET_PREFIX,
    TRACKED_PRODUCT_KEYS,
    price_column,
    target_column,
)
from harvestcast.config import FeatureConfig
from harvestcast.functions.series import (
    DailyWindow,
    calendar_parts,
    epoch_day_range,
    missing_flag,
)

MARKET_WINDOW = DailyWindow(["market_id"])


def pivot_prices(
    prices: DataFrame, keys: Sequence[str] = TRACKED_PRODUCT_KEYS
) -> DataFrame:
    """Pivot prices to one column per key, for each market and day that has any price.

    If several products share a key, the one with the highest product id is used.
    """
    columns = [
        F.max_by(
            "price_mid", F.when(F.col("product_key") == key, F.col("product_id"))
        ).alias(price_column(key))
        for key in keys
    ]
    return (
        prices.dropna(subset=["product_key", "price_mid"])
        .groupBy(*DAY_KEY)
        .agg(*columns)
    )


def price_weather_wide(
    prices: DataFrame, weather: DataFrame, keys: Sequence[str] = TRACKED_PRODUCT_KEYS
) -> DataFrame:
    """Full outer join weather and pivoted prices on market and date."""
    return weather.select(*DAY_KEY, *WEATHER_COLUMNS).join(
        pivot_prices(prices, keys), DAY_KEY, "full"
    )


def densify(wide_df: DataFrame) -> DataFrame:
    """Add a row of nulls for every missing date between a market's first and last date."""
    next_date = F.lead("date").over(Window.partitionBy("market_id").orderBy("date"))
    days = wide_df.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), "date")
    ).withColumn("day", F.explode(epoch_day_range("date", "until")))
    values = [
        f"if(day = observed_day, `{name}`, NULL) AS `{name}`"
        for name in wide_df.columns
        if name not in DAY_KEY
    ]
    return days.withColumn("observed_day", F.unix_date("date")).selectExpr(
        "market_id", "date_from_unix_date(day) AS date", *values
    )


def filled_days(
    prices: DataFrame, weather: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the base features: forward-filled values, missing indicators, and targets from unfilled prices."""
    columns = {
        base: MARKET_WINDOW.filled(base, config.fill_limit)
        for base in config.base_columns
    }
    columns |= {
        f"{base}_was_missing": missing_flag(base) for base in config.base_columns
    }
    for key in config.tracked_keys:
        columns[target_column(key)] = MARKET_WINDOW.later(
            price_column(key), config.horizon
        )
    return densify(
        price_weather_wide(prices, weather, config.tracked_keys)
    ).withColumns(columns)


def feature_table(
    prices: DataFrame, weather: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the feature table with all model inputs and targets as flat columns."""
    columns = calendar_parts()
    for base in config.base_columns:
        columns |= {
            f"{base}_lag_{n}": MARKET_WINDOW.earlier(base, n) for n in config.lags
        }
        columns |= {
            f"{base}_rolling_mean_{n}": MARKET_WINDOW.trailing_mean(base, n)
            for n in config.windows
        }
    features = filled_days(prices, weather, config).withColumns(columns)
    return features.selectExpr(*DAY_KEY, *config.inputs, *config.targets)


def pack_inputs(
    rows: DataFrame,
    leading_columns: Sequence[str],
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Pack the derived inputs into four arrays, keeping `leading_columns`, base columns and any targets."""
    groups = {
        "missing_flags": (config.flag_columns, "int"),
        "lag_values": (config.lag_columns, "double"),
        "rolling_values": (config.rolling_columns, "double"),
        "calendar_values": (CALENDAR_COLUMNS, "int"),
    }
    arrays = [
        f"CAST(array({', '.join(cols)}) AS array<{dtype}>) AS {group}"
        for group, (cols, dtype) in groups.items()
    ]
    targets = [name for name in rows.columns if name.startswith(TARGET_PREFIX)]
    return rows.selectExpr(*leading_columns, *config.base_columns, *arrays, *targets)


def get_latest_days(features: DataFrame, lookback_days: int) -> DataFrame:
    """Return each market's latest days with a zero-based `row_id`. A lookback of 0 or less keeps all rows."""
    market_window = Window.partitionBy("market_id")
    if lookback_days > 0:
        # There is one row per market and day, so ranking first lets each task drop old days before the shuffle.
        ranked = features.withColumn(
            "recency", F.row_number().over(market_window.orderBy(F.desc("date")))
        )
        recent = ranked.filter(F.col("recency") <= lookback_days)
        with_age = recent.withColumn(
            "age", F.datediff(F.max("date").over(market_window), "date")
        )
        features = with_age.filter(F.col("age") < lookback_days).drop("recency", "age")
    return features.withColumn(
        "row_id", F.row_number().over(market_window.orderBy("date")).cast("bigint") - 1
    )


def since(features: DataFrame, first_day: date) -> DataFrame:
    """Return rows on or after `first_day`, also filtering on year and month to enable partition pruning."""
    partition_filter = (
        F.col("year") * 12 + F.col("month") >= first_day.year * 12 + first_day.month
    )
    return features.filter(partition_filter & (F.col("date") >= first_day))


def drop_targets(features: DataFrame) -> DataFrame:
    """Drop the target columns, which contain future values."""
    return features.drop(
        *(name for name in features.columns if name.startswith(TARGET_PREFIX))
    )
