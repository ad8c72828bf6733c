"""Learners for training runs: per-market boosted trees, or any MLlib estimator pooled across markets.

Both types forecast the validation rows of chronological splits and save a final model. Saved models are
self-describing, so scoring needs only the model directory.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from typing import Any, Protocol

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.config import BoostingConfig
from harvestcast.errors import DataError
from harvestcast.learning import per_market, regressors
from harvestcast.learning.regressors import FittedRegressors
from harvestcast.operators.evaluation import LEARNED_MODEL
from harvestcast.session import run_concurrently
from harvestcast.sources.files import Location
from harvestcast.sources.registry import load_models, save_models

MODEL_SHORT_NAMES = {
    "RandomForestRegressor": "forest",
    "GBTRegressor": LEARNED_MODEL,
    "PooledGBTRegressor": LEARNED_MODEL,
}


class Learner(Protocol):
    @property
    def name(self) -> str:
        """Model name used in reports."""

    @property
    def settings(self) -> dict[str, Any]:
        """Training hyperparameters as plain Python values."""

    def forecast_splits(
        self, splits_df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
    ) -> DataFrame:
        """Fit a new model on each split's training rows only, and forecast its validation rows."""

    def save_fit(
        self,
        labelled_df: DataFrame,
        inputs: Sequence[str],
        targets: Sequence[str],
        path: str,
    ) -> None:
        """Fit on all rows and save the model to a new directory."""


class Model(Protocol):
    def score(
        self, features_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        """Return market_id, `passthrough_columns` and a `predictions` map per row. Fail on a missing input column."""


@dataclass(frozen=True)
class PerMarketTreeLearner:
    """Learner that fits separate boosted trees for each market."""

    config: BoostingConfig
    name: str = LEARNED_MODEL

    @property
    def settings(self) -> dict[str, Any]:
        return asdict(self.config)

    def forecast_splits(
        self, splits_df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
    ) -> DataFrame:
        return per_market.forecast_validation(splits_df, inputs, targets, self.config)

    def save_fit(
        self,
        labelled_df: DataFrame,
        inputs: Sequence[str],
        targets: Sequence[str],
        path: str,
    ) -> None:
        save_models(
            per_market.fit_models(labelled_df, inputs, targets, self.config), path
        )


def forecast_with_pooled_estimators(
    splits_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    estimators: Sequence[Estimator],
) -> list[DataFrame]:
    """Return each estimator's validation forecasts. Each split is preprocessed once for all estimators.

    Splits with the same `split_no` are pooled across markets, so there is one fit per fold.
    """

    def forecast_split(split_no: int) -> list[DataFrame]:
        fold_df = splits_df.filter(F.col("split_no") == split_no)
        passthrough_columns = ["train_rows", "validation_rows", "date"]
        models = regressors.fit_estimators(
            fold_df.filter("role = 'train'"), inputs, targets, estimators
        )
        return [
            model.forecast(fold_df.filter("role = 'validation'"), passthrough_columns)
            for model in models
        ]

    split_numbers = range((splits_df.agg(F.max("split_no")).first()[0] or 0) + 1)
    forecasts_by_split = run_concurrently(
        splits_df.sparkSession, *(partial(forecast_split, n) for n in split_numbers)
    )
    return [
        reduce(DataFrame.union, forecast_dfs)
        for forecast_dfs in zip(*forecasts_by_split, strict=True)
    ]


@dataclass(frozen=True)
class PooledEstimatorLearner:
    """Learner that fits one copy of an MLlib estimator per target on data pooled from all markets."""

    estimator: Estimator

    @property
    def name(self) -> str:
        class_name = type(self.estimator).__name__
        return (
            MODEL_SHORT_NAMES.get(class_name)
            or re.sub(
                "(?<=[a-z])(?=[A-Z])", "_", class_name.removesuffix("Regressor")
            ).lower()
        )

    @property
    def settings(self) -> dict[str, Any]:
        return regressors.get_estimator_params(self.estimator)

    def forecast_splits(
        self, splits_df: DataFrame, inputs: Sequence[str], targets: Sequence[str]
    ) -> DataFrame:
        return forecast_with_pooled_estimators(
            splits_df, inputs, targets, [self.estimator]
        )[0]

    def save_fit(
        self,
        labelled_df: DataFrame,
        inputs: Sequence[str],
        targets: Sequence[str],
        path: str,
    ) -> None:
        regressors.fit_regressors(labelled_df, inputs, targets, self.estimator).save(
            labelled_df.sparkSession, path
        )


def create_learner(
    regressor: str | Estimator | None,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> Learner:
    """Create a pooled learner from an estimator or spec string, or a per-market tree learner if `regressor` is None."""
    if regressor is None:
        return PerMarketTreeLearner(boosting_config)
    return PooledEstimatorLearner(
        regressors.parse_regressor_spec(regressor)
        if isinstance(regressor, str)
        else regressor
    )


@dataclass(frozen=True)
class PerMarketModel:
    """Saved per-market tree models. Markets without a model are not scored."""

    rows: DataFrame

    def score(
        self, features_df: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        return per_market.score_feature_rows(
            features_df, self.rows, passthrough_columns
        )


def load_model(spark: SparkSession, path: str, missing_ok: bool = False) -> Model:
    """Load the model at `path`, detecting its type. With `missing_ok`, a missing model yields no predictions."""
    if FittedRegressors.is_saved_at(spark, path):
        return FittedRegressors.load(spark, path)
    if not missing_ok and not Location(spark, path).exists():
        raise DataError(f"There is no model at {path}.")
    return PerMarketModel(load_models(spark, path, missing_ok))
