"""Training and backtesting the next-day price models.

Features are built from the price history, or read from the feature table at `features_dir` if given.
`targets` defaults to the tracked products. Per-market models use all of their market's series,
while global models use the flat columns shared across markets.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestcast.columns import DAY_KEY, OVERALL_SERIES
from harvestcast.config import BoostingConfig, FeatureConfig, SplitConfig
from harvestcast.learning import backtest, per_market, regressors, selection
from harvestcast.learning.learners import Learner, create_learner, load_model
from harvestcast.operators import evaluation, splits
from harvestcast.operators.features import get_latest_days, drop_targets
from harvestcast.plans.features import load_flat_features
from harvestcast.session import run_concurrently
from harvestcast.sources.datasets import (
    empty_dataset,
    read_report,
    replace_dataset,
    write_report,
)
from harvestcast.sources.drafts import draft_of
from harvestcast.sources.files import Scratch, resolve_output_folder

SMALL_FOREST_SPEC = "RandomForestRegressor:numTrees=10,maxDepth=4,seed=42"
CANDIDATE_SPECS = (
    SMALL_FOREST_SPEC,
    "LinearRegression:regParam=0.01",
    "LinearRegression:regParam=1.0",
)
METRICS_SCHEMA = (
    "market_id bigint, target string, train_rows bigint, validation_rows bigint, train_start date, train_end date, "
    "validation_start date, validation_end date, fold_count int, mae double, rmse double, winner string"
)
EVALUATION_SCHEMA = (
    "market_id bigint, target string, fold_count int, train_rows bigint, validation_rows bigint, mae double, "
    "rmse double, backtest_mae double, backtest_rmse double, persistence_mae double, seasonal_naive_mae double, "
    "winner string, date date, prediction double"
)
MODEL_SELECTION_SCHEMA = (
    "market_id bigint, target string, candidate_no int, model string, settings string, is_chosen boolean, "
    "fold_count int, mean_mae double, mean_rmse double, holdout_mae double, holdout_rmse double"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSet:
    """A materialized feature table with its input and target column names."""

    features: DataFrame
    inputs: list[str]
    targets: list[str]

    @classmethod
    def of(
        cls, scratch: Scratch, features: DataFrame, targets: Sequence[str] = ()
    ) -> "TrainingSet":
        targets = splits.resolve_targets(features, targets)
        inputs = splits.resolve_inputs(features, targets)
        return cls(scratch.table(features), inputs, targets)

    @property
    def labelled(self) -> DataFrame:
        return splits.labelled_rows(self.features, self.targets)

    def can_train(self, split: SplitConfig) -> bool:
        """Return whether any market has enough labelled rows, logging a warning if none does."""
        if (
            splits.count_labelled_rows(self.features, self.targets)
            .filter(splits.can_train(split))
            .isEmpty()
        ):
            log.warning(
                "No market has enough labelled rows, so earlier models stay as they are."
            )
            return False
        return True

    def save_final_model(self, learner: Learner, split: SplitConfig, path: str) -> None:
        """Fit and save the final model using all labelled rows from markets with enough data."""
        learner.save_fit(
            self.labelled.filter(splits.can_train(split)),
            self.inputs,
            self.targets,
            path,
        )


def _training_summary(
    metrics_df: DataFrame, data: TrainingSet, split: SplitConfig, learner: Learner
) -> DataFrame:
    settings = F.struct(
        *(
            F.lit(value).alias(name)
            for name, value in (asdict(split) | learner.settings).items()
        )
    )
    overall_df = metrics_df.filter(F.col("target") == OVERALL_SERIES).drop("target")
    return overall_df.withColumns(
        {
            "model": F.lit(learner.name),
            "trained_at_utc": F.current_timestamp(),
            "fitted_rows": F.col("train_rows") + F.col("validation_rows"),
            "targets": F.lit(data.targets),
            "inputs": F.lit(data.inputs),
            "settings": settings,
        }
    )


def _train_and_save(
    scratch: Scratch,
    data: TrainingSet,
    learner: Learner,
    split: SplitConfig,
    output: str,
    **extra_reports: DataFrame,
) -> bool:
    """Train a model and publish it together with its three reports and any `extra_reports`.

    Returns False without replacing them if no market can be trained.
    """
    spark = data.features.sparkSession
    labelled_df = data.labelled
    write_report(
        splits.markets_too_short(data.features, data.targets, split),
        output,
        "markets_too_short",
    )
    if not data.can_train(split):
        return False
    with draft_of(spark, output) as staging:
        errors_df, _ = run_concurrently(
            spark,
            lambda: scratch.table(
                backtest.split_errors(
                    labelled_df, data.inputs, data.targets, split, learner
                )
            ),
            lambda: data.save_final_model(learner, split, f"{staging.path}/model"),
        )
        folds_df = scratch.table(
            backtest.fold_metrics(
                labelled_df, errors_df, data.targets, split, learner.name
            )
        )
        comparison_df = write_report(
            evaluation.comparison_report(folds_df), staging.path, "comparison_report"
        )
        holdout_df = backtest.holdout_metrics(labelled_df, errors_df, split).join(
            comparison_df, "market_id", "left"
        )
        metrics_df = holdout_df.fillna({"fold_count": 0}).to(
            StructType.fromDDL(METRICS_SCHEMA)
        )
        metrics_df = write_report(metrics_df, staging.path, "metrics")
        write_report(
            _training_summary(metrics_df, data, split, learner),
            staging.path,
            "training_summary",
        )
        for name, report_df in extra_reports.items():
            write_report(report_df, staging.path, name)
        report_names = (
            "comparison_report",
            "metrics",
            "training_summary",
            *extra_reports,
        )
        staging.promote([*(f"reports/{name}" for name in report_names), "model"])
    return True


def train_models(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
    regressor: str | Estimator | None = None,
) -> DataFrame:
    """Backtest against the baselines, measure the holdout error, then fit and save the final models.

    Trains per-market boosted trees, or a global `regressor` if given. The trained model is saved even if a
    baseline outperforms it. Returns the holdout metrics, which are empty if no market can be trained.
    In that case, or if the run is interrupted, the existing models and their reports are preserved.
    """
    output = resolve_output_folder(spark, output_dir)
    learner = create_learner(regressor, boosting)
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        trained = _train_and_save(scratch, data, learner, split, output)
    return (
        read_report(spark, output, "metrics", METRICS_SCHEMA)
        if trained
        else empty_dataset(spark, METRICS_SCHEMA)
    )


def train_with_regressor(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    regressor: str | Estimator = SMALL_FOREST_SPEC,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Run the training pipeline with any MLlib regressor, then forecast each market's next day with the saved model.

    `regressor` is an estimator or a spec string such as `LinearRegression:regParam=0.1`. Returns, per market and
    target, the holdout error, the model and baseline backtest errors, the best model and the forecast.
    """
    output = resolve_output_folder(spark, output_dir)
    learner = create_learner(regressor)
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        if not _train_and_save(scratch, data, learner, split, output):
            return empty_dataset(spark, EVALUATION_SCHEMA)
        comparison_df = read_report(
            spark, output, "comparison_report", evaluation.RANKING_SCHEMA
        )
        scored_df = load_model(spark, f"{output}/model").score(
            get_latest_days(drop_targets(data.features), 1), ["date"]
        )
        results_df = (
            read_report(spark, output, "metrics", METRICS_SCHEMA)
            .drop("winner")
            .join(
                evaluation.pivot_model_ranking(comparison_df),
                ["market_id", "target"],
                "left",
            )
            .join(scored_df, "market_id")
            .withColumn("prediction", F.try_element_at("predictions", F.col("target")))
        )
        return replace_dataset(
            results_df.to(StructType.fromDDL(EVALUATION_SCHEMA)),
            f"{output}/regressor_forecasts",
        )


def select_regressor(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    candidates: Sequence[str] = CANDIDATE_SPECS,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Backtest several MLlib regressors on the folds before the holdout period, then train and save the best.

    Each candidate is a spec string such as `LinearRegression:regParam=0.1`. Returns every candidate's errors per
    market and target, plus the holdout errors of the selected one. Markets without a pre-holdout fold do not affect
    the selection and only have rows for the selected regressor. If no market has one, the first candidate is trained.
    """
    if not candidates:
        raise ValueError("Name at least one candidate.")
    output = resolve_output_folder(spark, output_dir)
    learners = [create_learner(candidate) for candidate in candidates]
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        folds_df = selection.earlier_folds(data.labelled, split)
        forecasts_df = scratch.table(
            selection.candidate_forecasts(folds_df, data.inputs, data.targets, learners)
        )
        errors_df = scratch.table(selection.mean_errors(forecasts_df))
        best_index = selection.best_candidate(errors_df)
        chosen = selection.Backtested(
            learners[best_index],
            forecasts_df.filter(F.col("candidate_no") == best_index),
        )
        metadata = {
            "model": F.get(
                F.lit([learner.name for learner in learners]), "candidate_no"
            ),
            "settings": F.get(
                F.lit([json.dumps(learner.settings) for learner in learners]),
                "candidate_no",
            ),
            "is_chosen": F.col("candidate_no") == best_index,
        }
        if not _train_and_save(
            scratch,
            data,
            chosen,
            split,
            output,
            regressor_choice=errors_df.withColumns(metadata),
        ):
            return empty_dataset(spark, MODEL_SELECTION_SCHEMA)
    holdout_df = read_report(spark, output, "metrics", METRICS_SCHEMA).selectExpr(
        "market_id",
        "target",
        f"{best_index} AS candidate_no",
        "mae AS holdout_mae",
        "rmse AS holdout_rmse",
    )
    backtest_df = read_report(spark, output, "regressor_choice", errors_df.schema)
    results_df = backtest_df.join(
        holdout_df, ["market_id", "target", "candidate_no"], "full"
    ).fillna({"fold_count": 0})
    return results_df.withColumns(metadata).to(
        StructType.fromDDL(MODEL_SELECTION_SCHEMA)
    )


def model_backtest(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
    regressor: str | Estimator | None = None,
) -> DataFrame:
    """Refit the model on every fold, compare it with both baselines and report the best model per market."""
    output = resolve_output_folder(spark, output_dir)
    learner = create_learner(regressor, boosting)
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        errors_df = backtest.split_errors(
            data.labelled, data.inputs, data.targets, split, learner
        )
        folds_df = scratch.table(
            backtest.fold_metrics(
                data.labelled, errors_df, data.targets, split, learner.name
            )
        )
        report_df = write_report(
            evaluation.comparison_report(folds_df), output, "comparison_report"
        )
    return report_df.select("market_id", F.inline("ranking")).select(
        "market_id",
        "target",
        "model",
        "fold_count",
        "mean_mae",
        "mean_rmse",
        "model_rank",
        "is_winner",
    )


def per_market_models(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit separate models on each market's training rows and forecast its holdout days."""
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        split_df = splits.holdout_split(data.labelled, split)
        forecasts_df = per_market.forecast_validation(
            split_df, data.inputs, data.targets, boosting
        )
        forecasts_df = forecasts_df.select(
            *DAY_KEY, "target", "train_rows", "actual", "prediction"
        )
        return replace_dataset(
            forecasts_df,
            f"{resolve_output_folder(spark, output_dir)}/per_market_forecasts",
        )


def score_with_saved_model(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    model_dir: str | None = None,
    lookback_days: int = 30,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Score each market's latest days with a saved model of any type.

    If `model_dir` is not given, boosted trees are fitted and saved first.
    """
    output = resolve_output_folder(spark, output_dir)
    features = load_flat_features(spark, data_dir, config, features_dir)
    with Scratch(spark) as scratch:
        if needs_training := model_dir is None:
            data = TrainingSet.of(scratch, features)
            features, model_dir = data.features, f"{output}/model"
            if data.can_train(split):
                with draft_of(spark, output) as staging:
                    data.save_final_model(
                        create_learner(None, boosting), split, f"{staging.path}/model"
                    )
                    staging.promote(["model"])
        latest_df = get_latest_days(drop_targets(features), lookback_days)
        scored_df = load_model(spark, model_dir, missing_ok=needs_training).score(
            latest_df, ["date", "row_id"]
        )
        forecasts_df = scored_df.select(
            "*", F.explode("predictions").alias("target", "prediction")
        ).select(
            *DAY_KEY,
            "target",
            "row_id",
            F.date_add("date", config.horizon).alias("forecast_date"),
            "prediction",
        )
        return replace_dataset(forecasts_df, f"{output}/saved_model_forecasts")


def holdout_forecasts(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
    regressor: Estimator | None = None,
) -> DataFrame:
    """Fit one model per target across all markets, and forecast the holdout days.

    `regressor` defaults to MLlib's gradient-boosted trees.
    """
    regressor = regressor or regressors.create_gbt_regressor(boosting)
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        split_df = splits.holdout_split(data.labelled, split)
        train_df = split_df.filter("role = 'train'")
        model = regressors.fit_regressors(
            train_df, data.inputs, data.targets, regressor
        )
        forecasts_df = model.forecast(split_df.filter("role = 'validation'"))
        return replace_dataset(
            forecasts_df,
            f"{resolve_output_folder(spark, output_dir)}/holdout_forecasts",
        )


def single_target_forest(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = ("target_next_day_price_basil",),
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    regressor: Estimator | None = None,
) -> DataFrame:
    """Forecast one target's holdout days with a random forest, or with another MLlib regressor.

    Unrequested targets are also excluded from the inputs. The `target` column is kept if there are multiple targets.
    """
    regressor = regressor or regressors.create_random_forest()
    forecasts_df = holdout_forecasts(
        spark,
        data_dir,
        output_dir,
        features_dir,
        targets,
        config,
        split,
        regressor=regressor,
    )
    return forecasts_df.drop("target") if len(targets) == 1 else forecasts_df


def boosting_error_curve(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    every: int = 25,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Compute the global models' training and validation error by tree count, in steps of `every` trees."""
    tree_counts = [*range(every, boosting.trees, every), boosting.trees]
    with Scratch(spark) as scratch:
        data = TrainingSet.of(
            scratch,
            load_flat_features(spark, data_dir, config, features_dir, targets),
            targets,
        )
        split_df = splits.holdout_split(data.labelled, split)
        train_df = split_df.filter("role = 'train'")
        regressor = regressors.create_gbt_regressor(boosting)
        model = regressors.fit_regressors(
            train_df, data.inputs, data.targets, regressor
        )
        curve_df = evaluation.mark_best_tree_count(
            model.staged_errors(split_df, tree_counts)
        )
        return write_report(
            curve_df, resolve_output_folder(spark, output_dir), "error_curve"
        )
