"""Build daily time series in long format: one row per market, series and calendar day.

Data is partitioned by market and series, so a market with many products is distributed across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import (
    MONTH_PARTITION_COLUMNS,
    DAY_KEY,
    WEATHER_COLUMNS,
    PRICE_PREFIX,
    SERIES_DAY_KEY,
    SERIES_KEY,
    TRACKED_PRODUCT_KEYS,
    base_columns,
)
from harvestcast.config import FeatureConfig
from harvestcast.functions.series import (
    DailyWindow,
    epoch_day_range,
    missing_flag,
    split_range_by_month,
)
from harvestcast.functions.values import explode_columns
from harvestcast.operators.joins import join_lookup

SERIES_WINDOW = DailyWindow(SERIES_KEY)


def _is_price_series() -> Column:
    return F.col("series").startswith(PRICE_PREFIX)


def _to_price_series(prices: DataFrame) -> DataFrame:
    series_columns = {
        "series": F.concat(F.lit(PRICE_PREFIX), "product_key"),
        "raw_value": F.col("price_mid"),
    }
    return prices.dropna(subset="product_key").withColumns(series_columns)


def _to_weather_series(weather: DataFrame) -> DataFrame:
    return weather.select(
        *DAY_KEY, explode_columns(WEATHER_COLUMNS).alias("series", "raw_value")
    )


def get_series_values(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the nullable `raw_value` of every series for each day that has a row.

    If products share a key, use the highest product ID with a non-null price.
    """
    priced_product_id = F.when(F.col("raw_value").isNotNull(), F.col("product_id"))
    by_key = _to_price_series(prices).groupBy(*DAY_KEY, "series")
    return by_key.agg(
        F.max_by("raw_value", priced_product_id).alias("raw_value")
    ).unionByName(_to_weather_series(weather))


def get_values_with_provenance(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the non-null `get_series_values` rows for clean tables, with their source file and record count."""
    provenance_columns = ["latest_source_key", "source_record_count"]
    source_row = F.max_by(
        F.struct("raw_value", *provenance_columns), "product_id"
    ).alias("supplier")
    by_key = (
        _to_price_series(prices)
        .dropna(subset="raw_value")
        .groupBy(*DAY_KEY, "series")
        .agg(source_row)
    )
    readings = weather.select(
        *DAY_KEY,
        explode_columns(WEATHER_COLUMNS).alias("series", "raw_value"),
        *provenance_columns,
    )
    return by_key.select(*DAY_KEY, "series", "supplier.*").union(
        readings.dropna(subset="raw_value")
    )


def _compute_monthly_extents(
    df: DataFrame, valid_date: Column, keys: Sequence[str]
) -> DataFrame:
    bounds = F.min(valid_date).alias("first_date"), F.max(valid_date).alias("last_date")
    return df.groupBy("market_id", *keys, *MONTH_PARTITION_COLUMNS).agg(*bounds)


def price_months(prices: DataFrame, *keys: str) -> DataFrame:
    """Return the first and last date with a product key and a price per market, `keys` and month; null if none."""
    return _compute_monthly_extents(
        prices,
        F.when(F.isnotnull("product_key") & F.isnotnull("price_mid"), F.col("date")),
        keys,
    )


def weather_months(weather: DataFrame) -> DataFrame:
    """Return the first and last date with a weather reading per market and month."""
    return _compute_monthly_extents(weather, F.col("date"), ())


def compute_series_extents(prices: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the date range each series contributes to its market's calendar, and its non-null count (`observed`).

    The date range considers all weather rows, but only price rows with a non-null value.
    """
    series_rows = (
        _to_price_series(prices)
        .select(*SERIES_DAY_KEY, "raw_value")
        .unionByName(_to_weather_series(weather))
    )
    valid_date = F.when(
        F.col("raw_value").isNotNull() | ~_is_price_series(), F.col("date")
    )
    extent = F.struct(
        F.min(valid_date).alias("first_date"),
        F.max(valid_date).alias("last_date"),
        F.count("raw_value").alias("observed"),
    )
    # Spark reuses the aggregation only if its plan is identical for all consumers. The generator blocks
    # column pruning, and the explicit null filter matches the one a join would infer for some consumers.
    packed = (
        series_rows.filter("market_id IS NOT NULL")
        .groupBy(*SERIES_KEY)
        .agg(F.array(extent).alias("extent"))
    )
    return packed.select(*SERIES_KEY, F.inline_outer("extent"))


def compute_market_calendars(extents: DataFrame) -> DataFrame:
    """Compute each market's `first_date` and `last_date` across all its series."""
    bounds = F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )
    return extents.groupBy("market_id").agg(*bounds).dropna()


def build_series_spans(
    calendars: DataFrame, market_series: DataFrame, common_series: Sequence[str]
) -> DataFrame:
    """Join each market's calendar bounds to its market-specific series and the series common to all markets."""
    series_names = F.explode(
        F.array_append(F.lit(list(common_series)), F.col("series"))
    )
    return join_lookup(
        market_series.select("market_id", series_names.alias("series")).distinct(),
        calendars,
        "market_id",
    )


def _with_next_observation_date(values: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `next_date`, the date of the next observation in the same series.

    Two null sentinel rows just outside each span mark its boundaries. `values` must lie within `spans`.
    """
    sentinels = spans.select(
        *SERIES_KEY,
        F.explode(
            F.array(F.date_sub("first_date", 1), F.date_add("last_date", 1))
        ).alias("date"),
    )
    padded = values.dropna(subset="raw_value").unionByName(
        sentinels, allowMissingColumns=True
    )
    return padded.withColumn(
        "next_date",
        F.lead("date").over(Window.partitionBy(*SERIES_KEY).orderBy("date")),
    )


def densify_series(values: DataFrame, spans: DataFrame) -> DataFrame:
    """Expand each series to one row per day of its span.

    Missing dates are exploded from the preceding observation, so they are never shuffled or
    joined, and the output is already partitioned for the feature windows.
    """
    start_date = F.expr("if(raw_value IS NULL, date_add(date, 1), date)")
    days = _with_next_observation_date(values, spans).withColumn(
        "day", F.explode(epoch_day_range(start_date, F.date_sub("next_date", 1)))
    )
    return days.select(
        *SERIES_KEY,
        F.date_from_unix_date("day").alias("date"),
        F.when(F.col("day") == F.unix_date("date"), F.col("raw_value")).alias(
            "raw_value"
        ),
    )


def build_history_spans(
    prices: DataFrame,
    weather: DataFrame,
    tracked_keys: Sequence[str] = TRACKED_PRODUCT_KEYS,
) -> DataFrame:
    """Build spans for the weather measures, the tracked products and each market's other products."""
    extents = compute_series_extents(prices, weather)
    return build_series_spans(
        compute_market_calendars(extents), extents, base_columns(tracked_keys)
    )


def daily_series(
    prices: DataFrame,
    weather: DataFrame,
    tracked_keys: Sequence[str] = TRACKED_PRODUCT_KEYS,
) -> DataFrame:
    """Build dense daily series over each market's calendar, leaving missing values null."""
    return densify_series(
        get_series_values(prices, weather),
        build_history_spans(prices, weather, tracked_keys),
    )


def forward_fill(daily: DataFrame, limit: int) -> DataFrame:
    """Add `filled_value`, forward-filled for at most `limit` days, and the `was_missing` flag."""
    return daily.withColumns(
        {
            "filled_value": SERIES_WINDOW.filled("raw_value", limit),
            "was_missing": missing_flag("raw_value"),
        }
    )


def series_features(
    daily: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build lag and rolling mean features from forward-filled values, and targets from unfilled prices."""
    features = {
        f"lag_{n}": SERIES_WINDOW.earlier("filled_value", n) for n in config.lags
    }
    features |= {
        f"rolling_mean_{n}": SERIES_WINDOW.trailing_mean("filled_value", n)
        for n in config.windows
    }
    features["target_next_day"] = F.when(
        _is_price_series(), SERIES_WINDOW.later("raw_value", config.horizon)
    )
    return (
        forward_fill(daily, config.fill_limit)
        .withColumns(features)
        .select(*SERIES_DAY_KEY, *config.series_fields)
    )


def lead_targets(daily: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Build one target per price row and horizon: the actual price observed that many days later."""
    leads = daily.filter(_is_price_series()).withColumns(
        {f"in_{n}": SERIES_WINDOW.later("raw_value", n) for n in horizons}
    )
    target_structs = [
        F.struct(
            F.lit(n).alias("horizon_days"),
            F.date_add("date", n).alias("target_date"),
            F.col(f"in_{n}").alias("target_value"),
        )
        for n in horizons
    ]
    return leads.select(*SERIES_DAY_KEY, F.inline(F.array(*target_structs)))


def compute_monthly_coverage(filled: DataFrame) -> DataFrame:
    """Count observed, forward-filled and empty days per series and month."""
    is_observed = F.col("was_missing") == 0
    is_empty = F.col("filled_value").isNull()
    return filled.groupBy(
        *SERIES_KEY, F.trunc("date", "month").alias("month_start")
    ).agg(
        F.count("*").cast("int").alias("calendar_days"),
        F.count_if(is_observed).cast("int").alias("observed_days"),
        F.count_if(~is_observed & ~is_empty).cast("int").alias("filled_days"),
        F.count_if(is_empty).cast("int").alias("empty_days"),
        (F.count_if(is_observed) / F.count("*")).alias("coverage"),
        F.max(F.when(is_observed, F.col("date"))).alias("last_observed"),
    )


def find_gap_windows(
    prices: DataFrame, weather: DataFrame, fill_limit: int
) -> DataFrame:
    """Find gaps longer than `fill_limit` days in series with at least one observation, split by month."""
    extents = compute_series_extents(prices, weather)
    spans = join_lookup(
        extents.filter("observed > 0").select(*SERIES_KEY),
        compute_market_calendars(extents),
        "market_id",
    )
    gaps = _with_next_observation_date(
        get_series_values(prices, weather), spans
    ).select(
        *SERIES_KEY,
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("next_date", 1).alias("gap_end"),
        (F.datediff("next_date", "date") - 1).alias("gap_days"),
    )
    windows = gaps.filter(F.col("gap_days") > fill_limit).select(
        "*", F.inline(split_range_by_month("gap_start", "gap_end"))
    )
    return windows.select(
        *SERIES_KEY, "from_date", "to_date", "gap_start", "gap_end", "gap_days"
    )
