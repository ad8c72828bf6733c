"""Plan backfill requests by month and track their progress."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.series import split_range_by_month
from harvestcast.functions.values import parse_date_strict


def _distinct_product_ids() -> Column:
    """Return a run's distinct product IDs in order of first occurrence."""
    product_ids = F.transform(
        F.split("product_ids", ","), lambda product_id: F.trim(product_id)
    )
    return F.array_distinct(F.array_remove(product_ids, ""))


def _with_date_range(runs: DataFrame) -> DataFrame:
    return runs.withColumns(
        {
            "first_day": parse_date_strict(F.col("start_date")),
            "last_day": parse_date_strict(F.col("end_date")),
        }
    )


def monthly_windows(runs: DataFrame) -> DataFrame:
    """Explode each valid run into one row per calendar month it overlaps, with window_no, from_date and to_date."""
    valid_runs = _with_date_range(runs).filter("first_day <= last_day")
    return valid_runs.select(
        *runs.columns, F.inline(split_range_by_month("first_day", "last_day"))
    )


def find_rejected_runs(runs: DataFrame, needs_products: bool = False) -> DataFrame:
    """Return the runs that cannot be planned, with the rejection `reason`."""
    reason = F.when(
        F.expr("first_day IS NULL OR last_day IS NULL"), "invalid_date"
    ).when(F.expr("first_day > last_day"), "reversed_range")
    if needs_products:
        reason = reason.when(F.get(_distinct_product_ids(), 0).isNull(), "no_products")
    return (
        _with_date_range(runs)
        .select(*runs.columns, reason.alias("reason"))
        .dropna(subset="reason")
    )


def build_price_requests(runs: DataFrame) -> DataFrame:
    """Build one request per monthly window and product, numbered by window and then by product."""
    windows = monthly_windows(runs.withColumn("products", _distinct_product_ids()))
    return windows.select(
        "*", F.posexplode("products").alias("place", "product_id")
    ).select(
        "run_id",
        F.expr("(window_no - 1) * size(products) + place + 1").alias("request_no"),
        "market_id",
        "product_id",
        "from_date",
        "to_date",
    )


def compute_request_states(
    requests: DataFrame,
    outcomes: DataFrame,
    request_key: Sequence[str],
    detail_columns: Sequence[str],
) -> DataFrame:
    """Add each request's attempt count, state and the `detail_columns` of its latest successful attempt."""
    success = F.when(
        F.col("status") == "saved",
        F.struct("fetched_at", "attempt_id", *detail_columns),
    )
    attempt_summary = outcomes.groupBy(*request_key).agg(
        F.count("*").alias("tries"), F.max(success).alias("success")
    )
    state = F.when(F.col("success").isNotNull(), "saved").when(
        F.col("tries").isNull(), "pending"
    )
    return requests.join(attempt_summary, list(request_key), "left").select(
        *requests.columns,
        F.coalesce("tries", F.lit(0)).alias("attempts"),
        state.otherwise("failed").alias("state"),
        *(f"success.{name}" for name in detail_columns),
    )
