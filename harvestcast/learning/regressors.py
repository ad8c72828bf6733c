"""Train any MLlib estimator as a model shared by all markets, with one copy per target.

The estimator must read the `features` and `label` columns and write `prediction`, which are the MLlib defaults.
A pipeline or a hyperparameter search can therefore be used in place of a plain regressor.
"""

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from threading import Lock
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer, regression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import DAY_KEY
from harvestcast.config import BoostingConfig
from harvestcast.errors import DataError
from harvestcast.functions.values import to_double_array
from harvestcast.learning.pooled_boosting import PooledGBTRegressor
from harvestcast.operators.imputation import (
    build_imputed_array,
    fill_missing_sql,
    pooled_medians,
)
from harvestcast.operators.scoring import PREDICTIONS_TYPE, unpivot_by_target
from harvestcast.session import cached, run_concurrently
from harvestcast.sources.files import Location, get_shared_folder

LEARNING_CURVE_SCHEMA = (
    "target string, tree_count int, train_rows bigint, validation_rows bigint, "
    "train_rmse double, validation_rmse double"
)
ROWS_PER_TASK = 10_000
SMALL_TASKS, ROWS_PER_LARGE_TASK = 12, 250_000
LARGE_FIT_ROWS_PER_CORE = 50_000
LARGE_FIT_TARGETS = 2
LARGE_POOLED_FIT_TARGETS = 8
COLUMN_PARAMS = {
    "featuresCol": "features",
    "labelCol": "label",
    "predictionCol": "prediction",
}
MODEL_CARD_FILE = "model_card.json"

_large_fit_lock = Lock()


def create_gbt_regressor(config: BoostingConfig = BoostingConfig()) -> GBTRegressor:
    """Create an MLlib gradient-boosted tree regressor from the config. It has no L2 regularisation."""
    return PooledGBTRegressor(
        maxIter=config.trees,
        maxDepth=config.depth,
        maxBins=config.bins,
        stepSize=config.learning_rate,
        subsamplingRate=config.row_share,
        featureSubsetStrategy=str(float(config.input_share)),
        seed=config.seed,
    )


def create_random_forest(
    trees: int = 20, depth: int = 8, seed: int = 42
) -> RandomForestRegressor:
    """Create a random forest with enough bins to distinguish the markets' price levels."""
    return RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=64, minInstancesPerNode=5, seed=seed
    )


def parse_regressor_spec(text: str) -> Estimator:
    """Build a regressor from a spec such as `LinearRegression:regParam=0.1,loss=huber`."""

    def parse_value(raw_value: str) -> Any:
        try:
            return json.loads(raw_value)
        except ValueError:
            return raw_value

    name, _, raw_params = text.partition(":")
    estimator_cls = getattr(regression, name, None)
    if not (isinstance(estimator_cls, type) and issubclass(estimator_cls, Estimator)):
        raise ValueError(f"MLlib has no regressor named {name}.")
    params = (param.partition("=") for param in raw_params.split(",") if param)
    return estimator_cls(
        **{key.strip(): parse_value(value) for key, _, value in params}
    )


def get_estimator_params(estimator: Estimator) -> dict[str, Any]:
    """Return the estimator's class name and scalar parameters, excluding column names."""
    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    scalars = {
        name: params[name]
        for name in sorted(params)
        if isinstance(params[name], int | float | str)
    }
    return {"estimator": type(estimator).__name__} | {
        n: value for n, value in scalars.items() if not n.endswith("Col")
    }


@dataclass(frozen=True)
class FittedRegressors:
    """A fitted pipeline that depends only on MLlib, with each feature's fill value in feature order.

    The pipeline imputes and assembles the features. Each target then has a fitted regressor followed by a
    stage that renames its output to `<target>_pred`. A model fitted on empty input has no targets.
    """

    fill_values: dict[str, float]
    targets: list[str]
    settings: dict[str, Any]
    fitted_rows: int
    pipeline: PipelineModel

    def score(self, days: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Score feature rows from any market, returning market_id, `keep_columns` and a `predictions` map."""
        if missing := sorted(set(self.fill_values) - set(days.columns)):
            raise DataError(
                f"The rows to score lack these model inputs: {', '.join(missing)}."
            )
        input_df = days.select(
            F.struct("market_id", *keep_columns).alias("_kept"),
            *(f"`{name}`" for name in self.fill_values),
        )
        names = F.lit(self.targets).cast("array<string>")
        values = to_double_array(f"{t}_pred" for t in self.targets)
        predictions = F.map_from_arrays(names, values).cast(PREDICTIONS_TYPE)
        return self.pipeline.transform(input_df).select(
            "_kept.*", predictions.alias("predictions")
        )

    def score_entries(self, records_df: DataFrame) -> DataFrame:
        """Replace each record's (name, value) `inputs` with `predictions`, using fill values for missing features."""
        record = F.struct(*records_df.drop("inputs").columns).alias("_record")
        input_map_df = records_df.select(
            "market_id", record, F.map_from_entries("inputs").alias("_inputs")
        )
        values = (
            F.try_element_at("_inputs", F.lit(name)).alias(name)
            for name in self.fill_values
        )
        return self.score(
            input_map_df.select("market_id", "_record", *values), ["_record"]
        ).select("_record.*", "predictions")

    def forecast(
        self, rows: DataFrame, keep_columns: Sequence[str] = ("date",)
    ) -> DataFrame:
        """Return one row per labelled row and target, with the `actual` value and the `prediction`."""
        return unpivot_by_target(
            self.score(rows, [*keep_columns, *self.targets]), self.targets
        )

    def staged_errors(self, split: DataFrame, tree_counts: Sequence[int]) -> DataFrame:
        """Compute the pooled training and validation RMSE at each tree count. Boosted trees only."""
        spark, points = split.sparkSession, []
        vectors = split.select(
            "role",
            array_to_vector(build_imputed_array(self.fill_values)).alias("features"),
            *self.targets,
        )
        with cached(vectors) as examples:
            split_dfs = [
                examples.filter(examples["role"] == role)
                for role in ("train", "validation")
            ]
            row_counts = [df.count() for df in split_dfs]
            for target, model in zip(
                self.targets, self.pipeline.stages[2::2], strict=True
            ):
                eval_jobs = (
                    partial(
                        model.evaluateEachIteration,
                        _select_features_and_label(df, target),
                        "squared",
                    )
                    for df in split_dfs
                )
                losses = run_concurrently(spark, *eval_jobs)
                points += [
                    (
                        target,
                        n,
                        *row_counts,
                        *(math.sqrt(loss[n - 1]) for loss in losses),
                    )
                    for n in tree_counts
                ]
        return spark.createDataFrame(points, LEARNING_CURVE_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline in MLlib format, then write the JSON model card last. Nothing is pickled."""
        self.pipeline.save(f"{path}/pipeline")
        card = {
            "inputs": list(self.fill_values),
            "fill_values": list(self.fill_values.values()),
        }
        card |= {
            "targets": self.targets,
            "settings": self.settings,
            "fitted_rows": self.fitted_rows,
        }
        Location(spark, f"{path}/{MODEL_CARD_FILE}").write_text(
            json.dumps(card, indent=2)
        )

    @staticmethod
    def is_saved_at(spark: SparkSession, path: str) -> bool:
        return Location(spark, f"{path}/{MODEL_CARD_FILE}").exists()

    @staticmethod
    def card_at(spark: SparkSession, path: str) -> dict[str, Any]:
        """Read the saved model card without loading the pipeline."""
        return json.loads(Location(spark, f"{path}/{MODEL_CARD_FILE}").read_text())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedRegressors":
        card = cls.card_at(spark, path)
        fill_values = dict(
            zip(card.pop("inputs"), card.pop("fill_values"), strict=True)
        )
        return cls(fill_values, **card, pipeline=PipelineModel.load(f"{path}/pipeline"))


def _select_features_and_label(examples: DataFrame, target: str) -> DataFrame:
    return examples.selectExpr("features", f"double(`{target}`) AS label")


def _build_feature_stages(fill_values: dict[str, float]) -> list[Transformer]:
    impute_exprs = {
        f"_input_{i}": fill_missing_sql(name, value)
        for i, (name, value) in enumerate(fill_values.items())
    }
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in impute_exprs.items())
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
    ]


def _num_fit_partitions(row_count: int) -> int:
    """Choose the partition count, exceeding `SMALL_TASKS` only once the partitions are large.

    The count is independent of cluster size, so the cluster cannot affect the model. It is kept low because each
    task shuffles a histogram over every node, feature and bin at each tree level, regardless of its row count.
    """
    return min(
        math.ceil(row_count / ROWS_PER_TASK),
        max(SMALL_TASKS, math.ceil(row_count / ROWS_PER_LARGE_TASK)),
    )


@contextmanager
def _cached_with_shuffle_cleanup(vectors: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but also remove the upstream shuffle files, which otherwise remain until driver GC."""
    with cached(vectors):
        lineage = vectors.rdd
        yield vectors
    lineage.cleanShuffleDependencies(blocking=True)


def _fit_target(
    estimator: Estimator, examples: DataFrame, target: str
) -> list[Transformer]:
    param_map = {
        estimator.getParam(param): name
        for param, name in COLUMN_PARAMS.items()
        if estimator.hasParam(param)
    }
    model = estimator.copy(param_map).fit(_select_features_and_label(examples, target))
    output_columns = ", ".join(
        f"`{name}`"
        for name in model.transform(examples.select("features"))
        .drop("features")
        .columns
    )
    return [
        model,
        SQLTransformer(
            statement=f"SELECT * EXCEPT ({output_columns}), prediction AS `{target}_pred` FROM __THIS__"
        ),
    ]


def fit_regressors(
    train_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    regressor: Estimator,
) -> FittedRegressors:
    """Fit a copy of `regressor` per target, imputing missing features with their medians."""
    return fit_estimators(train_df, inputs, targets, [regressor])[0]


def fit_estimators(
    train_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    estimators: Sequence[Estimator],
) -> list[FittedRegressors]:
    """Fit several estimators as in `fit_regressors`, reusing the medians and the imputed rows.

    MLlib holds a copy of the data for each model being fitted. Small fits all run concurrently, while fits that
    saturate the cluster run sequentially in small batches of targets. Batches are larger when a copy takes only
    one byte per feature. Boosting truncates its lineage by checkpointing to the shared folder.
    """
    spark = train_df.sparkSession
    get_shared_folder(spark)
    medians_rdd = pooled_medians(train_df, inputs).rdd
    medians = {row.input_name: row for row in medians_rdd.collect()}
    medians_rdd.cleanShuffleDependencies(blocking=True)
    fill_values = {name: medians[name].median_value or 0.0 for name in inputs}
    row_count = medians[inputs[0]].value_count + medians[inputs[0]].null_count

    def build_model(
        estimator: Estimator, fitted_stages: Sequence[list[Transformer]]
    ) -> FittedRegressors:
        pipeline = PipelineModel(
            [*_build_feature_stages(fill_values), *chain(*fitted_stages)]
        )
        fitted_targets = list(targets) if fitted_stages else []
        return FittedRegressors(
            fill_values,
            fitted_targets,
            get_estimator_params(estimator),
            row_count,
            pipeline,
        )

    if row_count == 0:
        return [build_model(estimator, []) for estimator in estimators]
    sorted_df = train_df.repartition(
        _num_fit_partitions(row_count), *DAY_KEY
    ).sortWithinPartitions(*DAY_KEY)
    vectors = sorted_df.select(
        array_to_vector(build_imputed_array(fill_values)).alias("features"), *targets
    )
    is_large = (
        row_count > LARGE_FIT_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    is_pooled = all(
        isinstance(estimator, PooledGBTRegressor) and estimator.is_plain
        for estimator in estimators
    )
    max_concurrent_fits = LARGE_POOLED_FIT_TARGETS if is_pooled else LARGE_FIT_TARGETS
    with _large_fit_lock if is_large else nullcontext(), _cached_with_shuffle_cleanup(
        vectors
    ) as examples:
        fit_jobs = [
            partial(_fit_target, estimator, examples, target)
            for estimator in estimators
            for target in targets
        ]
        batches = batched(fit_jobs, max_concurrent_fits if is_large else len(fit_jobs))
        fitted_stages = [
            stages for batch in batches for stages in run_concurrently(spark, *batch)
        ]
    return [
        build_model(*args)
        for args in zip(estimators, batched(fitted_stages, len(targets)), strict=True)
    ]
