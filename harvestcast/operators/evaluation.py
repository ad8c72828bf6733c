"""Naive baselines, error metrics and model ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import DAY_KEY, OVERALL_SERIES
from harvestcast.config import SplitConfig
from harvestcast.functions.values import explode_columns
from harvestcast.operators.splits import walk_forward_splits

LEARNED_MODEL = "gbt"
BASELINES = ["persistence", "seasonal_naive"]
FOLD_COLUMNS = ["market_id", "fold", "train_rows", "validation_rows"]
RANKING_SCHEMA = (
    "market_id bigint, "
    "ranking array<struct<target: string, model: string, mean_mae: double, mean_rmse: double, is_winner: boolean>>"
)
# Round errors to this many decimals when ranking, so floating-point summation order doesn't decide ties.
TIE_DECIMALS = 9


def mae(prediction_column: str) -> Column:
    """Return the mean absolute error of a column against `actual`."""
    return F.avg(F.abs(F.col("actual") - F.col(prediction_column)))


def rmse(prediction_column: str) -> Column:
    """Return the RMSE against `actual`, clamped to at least the MAE to guard against floating-point error."""
    error = F.col("actual") - F.col(prediction_column)
    return F.greatest(F.sqrt(F.avg(error * error)), mae(prediction_column))


def compute_error_metrics(
    predictions: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Compute MAE and RMSE of `prediction` per group and target, plus their unweighted means as 'overall'.

    A null prediction makes both its target's metrics and the overall metrics null.
    """
    is_complete = F.count("prediction") == F.count("*")
    per_target = predictions.groupBy(*group_columns, "target").agg(
        F.when(is_complete, mae("prediction")).alias("mae"),
        F.when(is_complete, rmse("prediction")).alias("rmse"),
    )
    with_overall = per_target.withColumn(
        "target", F.explode(F.array("target", F.lit(OVERALL_SERIES)))
    )
    return with_overall.groupBy(*group_columns, "target").agg(
        F.when(F.count("mae") == F.count("*"), F.avg("mae")).alias("mae"),
        F.when(
            F.count("mae") == F.count("*"), F.greatest(F.avg("rmse"), F.avg("mae"))
        ).alias("rmse"),
    )


def build_baseline_forecasts(
    labelled: DataFrame, targets: Sequence[str], config: SplitConfig
) -> DataFrame:
    """Build persistence and seasonal naive forecasts for each validation row and target.

    Lags are counted in labelled rows: one for persistence and `config.season` for seasonal naive.
    """
    market_window = Window.partitionBy("market_id").orderBy("date")

    def forecast(target: str) -> Column:
        previous = F.lag(target).over(market_window)
        return F.struct(
            F.lit(target).alias("target"),
            F.col(target).alias("actual"),
            previous.alias("persistence"),
            F.coalesce(
                F.lag(target, config.season).over(market_window), previous
            ).alias("seasonal_naive"),
        )

    df = labelled.select(
        *DAY_KEY,
        "row_no",
        "labelled_rows",
        F.array(*map(forecast, targets)).alias("forecasts"),
    )
    validation = walk_forward_splits(df, config).filter("role = 'validation'")
    return validation.select(*FOLD_COLUMNS, "date", F.inline("forecasts"))


def compute_baseline_fold_metrics(
    labelled: DataFrame, targets: Sequence[str], config: SplitConfig
) -> DataFrame:
    """Compute error metrics for both baselines per market, fold and target."""
    forecasts = build_baseline_forecasts(labelled, targets, config)
    predictions = forecasts.select(
        "*", explode_columns(BASELINES).alias("model", "prediction")
    )
    return compute_error_metrics(predictions, [*FOLD_COLUMNS, "model"]).select(
        "market_id",
        "fold",
        "model",
        "target",
        "train_rows",
        "validation_rows",
        "mae",
        "rmse",
    )


def rank_models(fold_metrics: DataFrame) -> DataFrame:
    """Rank models by mean MAE, then mean RMSE across folds. Ties favour the learned model over baselines."""
    summary = fold_metrics.groupBy("market_id", "target", "model").agg(
        F.count("*").cast("int").alias("fold_count"),
        F.avg("mae").alias("mean_mae"),
        F.greatest(F.avg("rmse"), F.avg("mae")).alias("mean_rmse"),
    )
    rank_window = Window.partitionBy("market_id", "target").orderBy(
        F.round("mean_mae", TIE_DECIMALS),
        F.round("mean_rmse", TIE_DECIMALS),
        F.array_position(F.lit(BASELINES), F.col("model")),
    )
    ranked = summary.withColumn("model_rank", F.row_number().over(rank_window))
    return ranked.withColumn("is_winner", F.col("model_rank") == 1)


def comparison_report(fold_metrics: DataFrame) -> DataFrame:
    """Build one report per market with fold sizes and metrics, the model ranking and the best model."""
    fold_entry = F.struct(
        "fold", "model", "target", "train_rows", "validation_rows", "mae", "rmse"
    )
    ranking_entry = F.struct(
        "target",
        "model_rank",
        "model",
        "fold_count",
        "mean_mae",
        "mean_rmse",
        "is_winner",
    )
    folds = fold_metrics.groupBy("market_id").agg(
        F.sort_array(F.collect_list(fold_entry)).alias("folds")
    )
    rankings = (
        rank_models(fold_metrics)
        .groupBy("market_id")
        .agg(
            F.max("fold_count").alias("fold_count"),
            F.max(
                F.when(
                    F.col("is_winner") & (F.col("target") == OVERALL_SERIES),
                    F.col("model"),
                )
            ).alias("winner"),
            F.sort_array(F.collect_list(ranking_entry)).alias("ranking"),
        )
    )
    return rankings.join(folds, "market_id")


def pivot_model_ranking(comparison: DataFrame) -> DataFrame:
    """Pivot a comparison report's ranking to one row per market and target, with model metrics and the `winner`."""

    def max_if(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    model = F.col("model")
    return (
        comparison.select("market_id", F.inline("ranking"))
        .groupBy("market_id", "target")
        .agg(
            *(
                max_if(~model.isin(BASELINES), f"mean_{metric}").alias(
                    f"backtest_{metric}"
                )
                for metric in ("mae", "rmse")
            ),
            *(
                max_if(model == baseline, "mean_mae").alias(f"{baseline}_mae")
                for baseline in BASELINES
            ),
            max_if(F.col("is_winner"), "model").alias("winner"),
        )
    )


def mark_best_tree_count(validation_curve: DataFrame) -> DataFrame:
    """Flag the `tree_count` with the lowest validation RMSE per target. Ties favour fewer trees."""
    rank_window = Window.partitionBy("target").orderBy("validation_rmse", "tree_count")
    return validation_curve.withColumn("is_best", F.row_number().over(rank_window) == 1)
