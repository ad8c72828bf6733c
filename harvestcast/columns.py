"""Column names and naming conventions shared by all tables."""

from collections.abc import Iterable

WEATHER_COLUMNS = (
    "temperature_2m_mean",
    "precipitation_sum",
    "relative_humidity_2m_mean",
)
TRACKED_PRODUCT_KEYS = ("basil", "cabbage", "garlic", "long_bean", "mango")
CALENDAR_COLUMNS = (
    "year",
    "month",
    "day_of_month",
    "day_of_week",
    "week_of_year",
    "day_of_year",
    "quarter",
    "is_weekend",
)

PRICE_PREFIX = "price_"
TARGET_PREFIX = "target_next_day_"
OVERALL_SERIES = "overall"
OTHER_INPUTS = "other_series"
OTHER_TARGETS = TARGET_PREFIX + OTHER_INPUTS
# Replaces the target columns when targets vary by market. Holds a row's (target, actual) pairs if all are known.
OWN_LABELS = "own_labels"

DAY_KEY = ["market_id", "date"]
PRICE_KEY = ["market_id", "product_id", "date"]
SERIES_KEY = ["market_id", "series"]
SERIES_DAY_KEY = ["market_id", "series", "date"]
RUN_KEY = ["market_id", "run_date"]
MONTH_PARTITION_COLUMNS = ["year", "month"]


def price_column(key: str) -> str:
    """Return the price column name for a product key."""
    return PRICE_PREFIX + key


def target_column(key: str) -> str:
    """Return the forecast target column name for a product key."""
    return TARGET_PREFIX + price_column(key)


def prediction_column(key: str) -> str:
    """Return the prediction column name for a product key."""
    return target_column(key) + "_pred"


def base_columns(keys: Iterable[str]) -> list[str]:
    """Return the weather columns followed by the price columns for the given product keys."""
    return [*WEATHER_COLUMNS, *map(price_column, keys)]
