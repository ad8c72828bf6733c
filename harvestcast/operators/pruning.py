"""Prune history to the date range a job needs, before deduplication.

A market's calendar runs from its first to its last valid observation, but validity is only known after
deduplication. A narrow aggregation finds the days guaranteed to have a valid observation, which is
enough to prune the history without changing the calendar bounds.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.values import finite_or_null
from harvestcast.operators.joins import join_lookup


def calendar_bounds(price_history: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Compute each market's guaranteed (`*_sure`) and possible (`*_may`) calendar bounds.

    A day is guaranteed if it has weather, or a product with a key and a price in every fetch. Comparing
    the maximum product hashes of valid and invalid rows detects such a product without grouping by product.
    """
    is_valid = (
        F.col("product_key").isNotNull()
        & F.coalesce(
            finite_or_null("price_min"), finite_or_null("price_max")
        ).isNotNull()
    )
    max_valid_hash, max_invalid_hash = (
        F.max(F.when(cond, F.xxhash64("product_id", "obs_date")))
        for cond in (is_valid, ~is_valid)
    )
    price_days = (
        price_history.dropna(subset="product_id")
        .groupBy("market_id", "obs_date")
        .agg(
            F.when(
                max_valid_hash.isNotNull(),
                max_invalid_hash.isNull() | (max_valid_hash > max_invalid_hash),
            ).alias("sure")
        )
    )
    days = price_days.unionByName(
        weather_history.select("market_id", "obs_date", F.lit(True).alias("sure"))
    ).dropna()
    guaranteed_date = F.when(F.col("sure"), F.col("obs_date"))
    return days.groupBy("market_id").agg(
        F.min(guaranteed_date).alias("first_sure"),
        F.max(guaranteed_date).alias("last_sure"),
        F.min("obs_date").alias("first_may"),
        F.max("obs_date").alias("last_may"),
    )


def get_candidate_latest_runs(curated: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return rows from the runs that could be their market's latest run overlapping its calendar.

    Candidates are the latest run guaranteed to overlap and any later run that might.
    """
    in_bounds = join_lookup(curated, bounds, "market_id").filter(
        "date BETWEEN first_may AND last_may"
    )
    latest_guaranteed_run = F.expr(
        "max(if(date BETWEEN first_sure AND last_sure, run_date, NULL)) AS sure_run"
    )
    with_run_cutoff = join_lookup(
        in_bounds,
        in_bounds.groupBy("market_id").agg(latest_guaranteed_run),
        "market_id",
    )
    return with_run_cutoff.filter("sure_run IS NULL OR run_date >= sure_run").select(
        curated.columns
    )


def calendars_to_bounds(calendars: DataFrame) -> DataFrame:
    """Convert known calendars to the schema returned by `calendar_bounds`."""
    return calendars.selectExpr(
        "market_id",
        *(
            f"{bound}_date AS {bound}_{certainty}"
            for certainty in ("sure", "may")
            for bound in ("first", "last")
        ),
    )


def get_spans_around_days(
    bounds: DataFrame, days: DataFrame, before: int, after: int
) -> DataFrame:
    """Return spans covering each market's `days`, padded by `before` and `after` days."""
    requested_ranges = days.groupBy("market_id").agg(
        F.date_sub(F.min("date"), before).alias("first_wanted"),
        F.date_add(F.max("date"), after).alias("last_wanted"),
    )
    return _build_spans(bounds.join(requested_ranges, "market_id"))


def get_trailing_spans(bounds: DataFrame, days: int) -> DataFrame:
    """Return spans covering at least the last `days` days of each calendar."""
    return _build_spans(
        bounds.withColumns(
            {
                "first_wanted": F.date_sub("last_sure", days),
                "last_wanted": F.col("last_may"),
            }
        )
    )


def _build_spans(requested_ranges: DataFrame) -> DataFrame:
    """Build spans with cutoffs (`cuts`) inside the guaranteed bounds, falling back to the widest possible bounds."""
    start = F.least("first_wanted", "last_sure")
    end = F.greatest("last_wanted", "first_sure")
    start_cutoff = F.when(start >= F.col("first_sure"), start)
    end_cutoff = F.when(end <= F.col("last_sure"), end)
    return requested_ranges.select(
        "market_id",
        F.coalesce(start_cutoff, "first_may").alias("first_day"),
        F.coalesce(end_cutoff, "last_may").alias("last_day"),
        F.array_compact(F.array(start_cutoff, end_cutoff)).alias("cuts"),
    )


def filter_to_spans(history: DataFrame, spans: DataFrame) -> DataFrame:
    """Filter history to the rows within their market's span."""
    in_span = F.col("obs_date").between(F.col("first_day"), F.col("last_day"))
    return history.join(spans, "market_id").filter(in_span).select(history.columns)


def add_cutoff_placeholders(weather_history: DataFrame, spans: DataFrame) -> DataFrame:
    """Extend the calendar to each cutoff with a null reading, which any real reading supersedes in deduplication."""
    cutoff_dates = spans.select("market_id", F.explode("cuts").alias("obs_date"))
    placeholders = cutoff_dates.withColumn(
        "fetched_at_utc", F.lit("0001-01-01T00:00:00Z").cast("timestamp")
    )
    return weather_history.unionByName(placeholders, allowMissingColumns=True)
