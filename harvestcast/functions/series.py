"""Column expressions for gapless daily time series and date ranges."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


class DailyWindow:
    """Window expressions for series that have exactly one row per calendar day.

    All expressions use the same partitioning and ordering, so together they need one shuffle and one sort.
    Each partition has one row per day, so its size is bounded by the date range regardless of market size.
    """

    def __init__(self, keys: Sequence[str]) -> None:
        self._order = f"PARTITION BY {', '.join(keys)} ORDER BY date"

    def filled(self, column: str, limit: int) -> Column:
        """Forward-fill nulls with the latest non-null value from the previous `limit` days."""
        over_clause = f"OVER ({self._order} ROWS UNBOUNDED PRECEDING)"
        age_days = (
            f"datediff(date, max(if(`{column}` IS NULL, NULL, date)) {over_clause})"
        )
        return F.expr(
            f"if({age_days} <= {limit}, last(`{column}`, true) {over_clause}, NULL)"
        )

    def earlier(self, column: str, days: int) -> Column:
        """Return the lagged value from exactly `days` days earlier."""
        return F.expr(f"lag(`{column}`, {days}) OVER ({self._order})")

    def later(self, column: str, days: int) -> Column:
        """Return the lead value from exactly `days` days later."""
        return F.expr(f"lead(`{column}`, {days}) OVER ({self._order})")

    def trailing_mean(self, column: str, days: int) -> Column:
        """Return the rolling mean over the current day and the previous `days - 1` days, ignoring nulls."""
        return F.expr(f"avg(`{column}`) OVER ({self._order} ROWS {days - 1} PRECEDING)")


def missing_flag(column: str) -> Column:
    """Return 1 where the column is null, otherwise 0."""
    return F.expr(f"CAST(`{column}` IS NULL AS TINYINT)")


def calendar_parts(date_column: str = "date") -> dict[str, Column]:
    """Return the eight calendar features, using ISO weeks, calendar years and Monday as day 0."""
    return {
        "year": F.year(date_column),
        "month": F.month(date_column),
        "day_of_month": F.dayofmonth(date_column),
        "day_of_week": F.weekday(date_column),
        "week_of_year": F.weekofyear(date_column),
        "day_of_year": F.dayofyear(date_column),
        "quarter": F.quarter(date_column),
        "is_weekend": (F.weekday(date_column) >= 5).cast("tinyint"),
    }


def epoch_day_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the Unix epoch days from `start_date` to `end_date` inclusive, or null if the range is reversed."""
    start_day = F.unix_date(start_date)
    end_day = F.unix_date(end_date)
    return F.when(start_day <= end_day, F.sequence(start_day, end_day))


def split_range_by_month(start_date: Column | str, end_date: Column | str) -> Column:
    """Split an ascending, inclusive date range into monthly (window_no, from_date, to_date) structs."""
    first_month = F.trunc(start_date, "month")
    max_month_offset = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )

    def build_window(offset: Column) -> Column:
        month_start = F.add_months(first_month, offset)
        return F.struct(
            (offset + 1).alias("window_no"),
            F.greatest(start_date, month_start).alias("from_date"),
            F.least(end_date, F.last_day(month_start)).alias("to_date"),
        )

    return F.transform(F.sequence(F.lit(0), max_month_offset), build_window)
