"""Shadow evaluation of challenger models against champions, on days outside both models' training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.values import to_utc_date
from harvestcast.operators.evaluation import TIE_DECIMALS, mae


def pair_challengers_with_champions(
    challengers: DataFrame, champions: DataFrame
) -> DataFrame:
    """Join each challenger to its market's champion, if any. `since` is the first date on which both exist."""
    champion_versions = champions.selectExpr(
        "market_id",
        "package_id AS package_in_use",
        "version_no AS version_in_use",
        "created_at AS other_created_at",
    )
    since = to_utc_date(F.greatest("created_at", "other_created_at")).alias("since")
    paired = challengers.join(champion_versions, "market_id", "left")
    return paired.select(
        "package_id",
        "market_id",
        "version_no",
        "package_in_use",
        "version_in_use",
        since,
    )


def filter_evaluation_days(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep the days on or after the earliest `since` date among each market's model pairs."""
    start_dates = pairs.groupBy("market_id").agg(F.min("since").alias("since"))
    return days.join(start_dates, "market_id").filter("date >= since").drop("since")


def compute_daily_mae(scored: DataFrame) -> DataFrame:
    """Compute each version's daily MAE across targets as `miss`, or null if any prediction is missing."""
    has_all_predictions = F.count("prediction") == F.count("*")
    return scored.groupBy("package_id", "date").agg(
        F.when(has_all_predictions, mae("prediction")).alias("miss")
    )


def compare_shadow_errors(pairs: DataFrame, daily_errors: DataFrame) -> DataFrame:
    """Compare each pair's mean daily MAE over its evaluation days. A mean is null if any daily error is null."""

    def mean_if_complete(error_column: str) -> Column:
        return F.when(F.count(error_column) == F.count("*"), F.avg(error_column))

    def is_lower(challenger_column: str, champion_column: str) -> Column:
        return F.round(challenger_column, TIE_DECIMALS) < F.round(
            champion_column, TIE_DECIMALS
        )

    champion_errors = daily_errors.selectExpr(
        "package_id AS package_in_use", "date", "miss AS miss_in_use"
    )
    paired_errors = (
        pairs.join(daily_errors, "package_id")
        .filter("date >= since")
        .join(champion_errors, ["package_in_use", "date"], "left")
    )
    metrics = paired_errors.groupBy("package_id").agg(
        F.count("*").alias("unseen_days"),
        F.count_if(is_lower("miss", "miss_in_use")).alias("better_days"),
        mean_if_complete("miss").alias("mae"),
        mean_if_complete("miss_in_use").alias("mae_in_use"),
    )
    comparison = pairs.drop("package_in_use").join(metrics, "package_id", "left")
    return comparison.fillna(0, ["unseen_days", "better_days"]).withColumn(
        "improves", is_lower("mae", "mae_in_use")
    )
