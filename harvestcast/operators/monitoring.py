"""Model monitoring: compare stored predictions with actual prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import (
    DAY_KEY,
    OVERALL_SERIES,
    RUN_KEY,
    TRACKED_PRODUCT_KEYS,
    prediction_column,
    target_column,
)
from harvestcast.config import MAPE_THRESHOLD
from harvestcast.functions.values import mean_ignoring_nulls, to_utc_date
from harvestcast.operators.evaluation import TIE_DECIMALS, mae, rmse
from harvestcast.operators.layout import market_targets
from harvestcast.operators.scoring import APPROVED

# Limits the relative rank error of `percentile_approx` to 1/2000.
QUANTILE_ACCURACY = 2_000
TOTAL_PREFIXES = ("sum_", "count_")


def get_compared_keys(df: DataFrame, prefix: str = "actual_") -> list[str]:
    """Return the product keys that have a column with the given prefix."""
    return [name.removeprefix(prefix) for name in df.columns if name.startswith(prefix)]


def join_actuals_to_predictions(
    features: DataFrame,
    curated: DataFrame,
    keys: Sequence[str] = TRACKED_PRODUCT_KEYS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join predictions within their market's calendar to actuals, also selecting `extra_columns`."""
    comparison_exprs = [
        expression
        for key in keys
        for expression in (
            f"{target_column(key)} AS actual_{key}",
            f"{prediction_column(key)} AS pred_{key}",
        )
    ]
    return curated.join(features, DAY_KEY).selectExpr(
        *RUN_KEY, "date", *comparison_exprs, *extra_columns
    )


def _relative_error(key: str) -> Column:
    """Return the absolute relative error, or null if the actual is zero or either value is null."""
    return F.expr(f"abs(try_divide(actual_{key} - pred_{key}, actual_{key}))")


def _has_usable_actuals(comparison: DataFrame) -> Column:
    return F.expr(
        " AND ".join(f"actual_{key} <> 0" for key in get_compared_keys(comparison))
    )


def compute_error_totals(
    comparison: DataFrame, group_keys: Sequence[str] = RUN_KEY, *extra_aggs: Column
) -> DataFrame:
    """Sum and count relative errors per group. Totals are additive across disjoint sets of rows."""
    aggs = [F.count("*").alias("row_count"), *extra_aggs]
    for key in get_compared_keys(comparison):
        aggs += [
            F.sum(_relative_error(key)).alias(f"sum_{key}"),
            F.count(_relative_error(key)).alias(f"count_{key}"),
        ]
    return comparison.groupBy(*group_keys).agg(*aggs)


def merge_error_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of partial error totals by market and run."""
    total_columns = [
        "row_count",
        *(name for name in left.columns if name.startswith(TOTAL_PREFIXES)),
    ]
    return (
        left.unionByName(right)
        .groupBy(*RUN_KEY)
        .agg(*(F.sum(name).alias(name) for name in total_columns))
    )


def with_mapes(totals: DataFrame) -> DataFrame:
    """Add each product's mean absolute percentage error (MAPE), and their unweighted mean as `overall_mape`."""
    keys = get_compared_keys(totals, "sum_")
    mapes = {
        f"mape_{key}": F.expr(f"100 * try_divide(sum_{key}, count_{key})")
        for key in keys
    }
    return totals.withColumns(mapes).withColumn(
        "overall_mape", mean_ignoring_nulls(*mapes)
    )


def drop_error_totals(runs: DataFrame) -> DataFrame:
    """Drop the intermediate sum and count columns used to compute MAPE."""
    return runs.drop(
        *(name for name in runs.columns if name.startswith(TOTAL_PREFIXES))
    )


def mape_by_run(comparison: DataFrame) -> DataFrame:
    """Compute per-product and overall MAPE for each market and run."""
    return drop_error_totals(with_mapes(compute_error_totals(comparison)))


def join_market_outcomes(features: DataFrame, curated: DataFrame) -> DataFrame:
    """Replace the curated `predictions` map with `outcomes`: (target, actual, prediction) structs sorted by target."""
    daily_actuals = features.select(
        *DAY_KEY, F.map_from_entries(market_targets(features)).alias("actuals")
    )
    wrapped_predictions = F.transform_values(
        "predictions", lambda _, value: F.array(value)
    )

    def build_outcome(
        target: Column, wrapped_prediction: Column, actual: Column
    ) -> Column:
        fields = (
            target.alias("target"),
            actual.alias("actual"),
            wrapped_prediction[0].alias("prediction"),
        )
        return F.when(wrapped_prediction.isNotNull(), F.struct(*fields))

    outcomes = F.sort_array(
        F.array_compact(
            F.map_values(F.map_zip_with(wrapped_predictions, "actuals", build_outcome))
        )
    )
    return curated.join(daily_actuals, DAY_KEY).select(
        *curated.drop("predictions").columns, outcomes.alias("outcomes")
    )


def compute_market_overall_mape(comparison: DataFrame) -> DataFrame:
    """Compute each run's `overall_mape` across all targets in its `outcomes`."""
    by_target = comparison.select(*RUN_KEY, F.inline("outcomes")).groupBy(
        *RUN_KEY, "target"
    )
    mapes = by_target.agg(
        F.expr("100 * avg(abs(try_divide(actual - prediction, actual))) AS mape")
    )
    return mapes.groupBy(*RUN_KEY).agg(F.avg("mape").alias("overall_mape"))


def publish_status() -> Column:
    """Return a run's publish status: `skipped` if `overall_mape` is null, otherwise `published`."""
    return F.expr("if(overall_mape IS NULL, 'skipped', 'published')")


def top_n_per_market(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """Return each market's top `n` rows by descending `order_by`, with the 1-based row number as `recency`."""
    recency = F.row_number().over(
        Window.partitionBy("market_id").orderBy(*map(F.desc, order_by))
    )
    other_columns = [
        name for name in df.columns if name not in ("market_id", *order_by)
    ]
    return df.select(
        "market_id", recency.alias("recency"), *order_by, *other_columns
    ).filter(F.col("recency") <= n)


def get_latest_run_mape(runs: DataFrame, curated: DataFrame) -> DataFrame:
    """Return the latest compared run's MAPE values, which may be null, for each market with predictions."""
    latest_runs = top_n_per_market(runs, 1, "run_date").drop("recency", "row_count")
    markets = curated.select("market_id").distinct()
    return markets.join(latest_runs, "market_id", "left").withColumn(
        "status", publish_status()
    )


def get_latest_labelled_mape(
    runs: DataFrame, curated: DataFrame, threshold: float = MAPE_THRESHOLD
) -> DataFrame:
    """Return the MAPE of each market's latest labelled run and its lag in days behind the market's latest run."""
    non_null_mapes = F.array_compact(
        F.array(*(f"mape_{key}" for key in get_compared_keys(runs, "mape_")))
    )
    latest_runs = curated.groupBy("market_id").agg(
        F.max("run_date").alias("newest_run")
    )
    return (
        top_n_per_market(runs.dropna(subset="overall_mape"), 1, "run_date")
        .join(latest_runs, "market_id")
        .select(
            *RUN_KEY,
            "overall_mape",
            F.size(non_null_mapes).alias("target_count"),
            F.datediff("newest_run", "run_date").alias("days_behind"),
            (F.col("overall_mape") > threshold).alias("breaches"),
        )
    )


def get_latest_usable_actuals(comparison: DataFrame, n: int) -> DataFrame:
    """Return each market's latest `n` rows whose actuals are all non-null and non-zero."""
    actual_columns = [f"actual_{key}" for key in get_compared_keys(comparison)]
    usable_actuals = comparison.filter(_has_usable_actuals(comparison)).select(
        *RUN_KEY, "date", *actual_columns
    )
    return top_n_per_market(usable_actuals, n, "run_date", "date")


def scale_actuals(comparison: DataFrame, condition: Column, factor: float) -> DataFrame:
    """Multiply actuals by `factor` in the rows matching `condition`, for what-if analysis."""
    multiplier = F.when(condition, float(factor)).otherwise(1.0)
    return comparison.withColumns(
        {
            f"actual_{k}": F.col(f"actual_{k}") * multiplier
            for k in get_compared_keys(comparison)
        }
    )


def simulate_drift(
    comparison: DataFrame, factor: float, threshold: float = MAPE_THRESHOLD
) -> DataFrame:
    """Compute MAPE before and after scaling actuals, for each market's latest run with a usable row."""
    scenarios = comparison.withColumn("injected", F.explode(F.lit([False, True])))
    has_usable_row = F.bool_or("usable").alias("usable")
    scaled = scale_actuals(
        scenarios.withColumn("usable", _has_usable_actuals(comparison)),
        F.col("injected"),
        factor,
    )
    runs = with_mapes(
        compute_error_totals(scaled, [*RUN_KEY, "injected"], has_usable_row)
    ).filter("usable")
    renames = {
        f"mape_{key}": target_column(key) for key in get_compared_keys(comparison)
    } | {"overall_mape": OVERALL_SERIES}
    mapes = runs.withColumnsRenamed(renames).unpivot(
        [*RUN_KEY, "injected"], list(renames.values()), "target", "mape"
    )
    latest_mapes = mapes.groupBy("market_id", "target").agg(
        F.max("run_date").alias("run_date"),
        F.max_by("mape", F.when(~F.col("injected"), F.col("run_date"))).alias(
            "baseline_mape"
        ),
        F.max_by("mape", F.when(F.col("injected"), F.col("run_date"))).alias(
            "injected_mape"
        ),
    )
    return latest_mapes.withColumns(
        {
            f"{scenario}_breaches": F.coalesce(
                F.col(f"{scenario}_mape") > threshold, F.lit(False)
            )
            for scenario in ("baseline", "injected")
        }
    )


def compare_with_persistence(comparison: DataFrame) -> DataFrame:
    """Compare the errors of each day's latest prediction with a persistence baseline (that day's price).

    `comparison` must also include the forward-filled `price_<key>` columns.
    """
    target_structs = [
        F.expr(
            f"struct('{target_column(k)}' AS target, actual_{k} AS actual, pred_{k} AS model, price_{k} AS naive)"
        )
        for k in get_compared_keys(comparison)
    ]
    latest_per_day = comparison.groupBy(*DAY_KEY).agg(
        F.max_by(F.array(*target_structs), "run_date").alias("cases")
    )
    metrics = (
        latest_per_day.select("market_id", F.inline("cases"))
        .dropna()
        .groupBy("market_id", "target")
        .agg(
            F.count("*").alias("day_count"),
            mae("model").alias("model_mae"),
            rmse("model").alias("model_rmse"),
            mae("naive").alias("naive_mae"),
            rmse("naive").alias("naive_rmse"),
        )
    )
    return metrics.withColumn(
        "model_wins",
        F.round("model_mae", TIE_DECIMALS) < F.round("naive_mae", TIE_DECIMALS),
    )


def compute_mape_by_model_version(
    runs: DataFrame, versions: DataFrame, threshold: float = MAPE_THRESHOLD
) -> DataFrame:
    """Aggregate run MAPE by the approved model version that was active at the start of each run date.

    The as-of join unions runs and version changes into one timeline with at most two rows per
    market and day, which avoids joining every run to every version.
    """
    version_changes = (
        versions.filter(F.col("approval_status") == APPROVED)
        .groupBy(
            "market_id", F.date_add(to_utc_date("created_at"), 1).alias("run_date")
        )
        .agg(
            F.max(F.struct("created_at", "version_no"))["version_no"].alias(
                "version_no"
            )
        )
    )
    timeline = runs.select(*RUN_KEY, "overall_mape").unionByName(
        version_changes, allowMissingColumns=True
    )
    active_version = F.last("version_no", ignorenulls=True).over(
        Window.partitionBy("market_id").orderBy("run_date")
    )
    return (
        timeline.withColumn("version_no", active_version)
        .dropna()
        .groupBy("market_id", "version_no")
        .agg(
            F.count("*").alias("run_count"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            F.avg("overall_mape").alias("mean_mape"),
            F.max("overall_mape").alias("worst_mape"),
            F.count_if(F.col("overall_mape") > threshold).alias("breaching_runs"),
        )
    )


def compute_error_quantiles(comparison: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 percentage errors per run date and target, across all markets."""
    keys = get_compared_keys(comparison)
    errors = comparison.select(
        "run_date", *((100 * _relative_error(k)).alias(target_column(k)) for k in keys)
    )
    quantiles = (
        errors.unpivot("run_date", None, "target", "error")
        .dropna(subset="error")
        .groupBy("run_date", "target")
        .agg(
            F.count("*").alias("error_count"),
            F.percentile_approx("error", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "q"
            ),
        )
    )
    return quantiles.selectExpr(
        "run_date", "target", "error_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )
