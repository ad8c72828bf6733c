"""Train a separate boosted-tree model for each market and target.

A single shuffle groups each fit's labelled rows into one task. There is one row per day, so group size is
bounded by the date range. That task only imputes and bins the features into a byte matrix. Trees are then
trained a few targets at a time in separate tasks that share this matrix, so a market with many products is
distributed across the cluster. All fits in a backtest run in the same two stages.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.columns import OTHER_INPUTS
from harvestcast.config import BoostingConfig
from harvestcast.errors import DataError
from harvestcast.functions.trees import MODEL_SCHEMA
from harvestcast.learning.binning import bin_edges, code_type, over_values, to_codes
from harvestcast.learning.boosting import Ensemble, as_lists, as_matrix, predict
from harvestcast.learning.grower import (
    PER_TARGET,
    START_SCHEMA,
    start_of_fit,
    trees_of,
    with_grown_trees,
)
from harvestcast.operators.layout import named_inputs, named_labels
from harvestcast.operators.row_streams import ddl_to_arrow_schema
from harvestcast.operators.scoring import score_entries
from harvestcast.session import get_task_count

FIT_KEY = ["market_id", "train_rows", "validation_rows"]
FIT_SCHEMA = (
    "market_id bigint, train_rows bigint, validation_rows bigint, date array<date>"
)
BINNED_SCHEMA = (
    f"{FIT_SCHEMA}, codes binary, feature_columns array<string>, fill_values array<double>, "
    f"edges array<array<double>>, targets array<string>, actuals array<array<double>>, {START_SCHEMA}"
)
TASKS_PER_CORE = 12


def _to_single_row_batch(values: list, schema: pa.Schema) -> pa.RecordBatch:
    """Build a single-row batch, wrapping arrays as list values without copying them."""
    columns = (
        (
            pa.ListArray.from_arrays([0, len(v)], v)
            if isinstance(v, pa.Array)
            else pa.array([v])
        )
        for v in values
    )
    return pa.record_batch(list(columns), schema.names).cast(schema)


def _bin_features(
    split_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    config: BoostingConfig,
) -> DataFrame:
    """Impute and bin the features, returning one row per fit.

    Medians and bin edges are computed from the training rows. A feature with no values becomes a constant.
    """
    schema = ddl_to_arrow_schema(BINNED_SCHEMA)

    def bin_group(group: pa.Table) -> pa.Table:
        rows = group.sort_by("date")
        train_rows = group["train_rows"][0].as_py()
        features = as_matrix(rows["inputs"])
        medians = np.ma.filled(
            np.ma.median(np.ma.masked_invalid(features[:train_rows]), axis=0), 0.0
        )
        imputed = np.where(np.isfinite(features), features, medians)
        edges = bin_edges(imputed[:train_rows], config.bins)
        codes = to_codes(imputed, edges)
        actuals = as_matrix(rows["actuals"]).T
        values = [
            *(rows[name][0] for name in FIT_KEY),
            rows["date"].combine_chunks(),
            codes.tobytes(),
            rows["input_names"][0].values,
            pa.array(medians),
            as_lists(edges),
            rows["target_names"][0].values,
            as_lists(actuals),
            *start_of_fit(codes[:train_rows], actuals[:, :train_rows].copy(), config),
        ]
        return pa.table(_to_single_row_batch(values, schema))

    is_first = F.col("row_no") == 0
    entries_df = split_df.select(
        *FIT_KEY,
        "date",
        "row_no",
        named_inputs(split_df, inputs).alias("named"),
        named_labels(targets).alias("labels"),
    )
    daily_df = entries_df.select(
        *FIT_KEY,
        "date",
        F.when(is_first, F.col("named.name")).alias("input_names"),
        F.when(is_first, F.col("labels.target")).alias("target_names"),
        F.col("named.value").alias("inputs"),
        F.col("labels.actual").alias("actuals"),
    )
    return daily_df.groupBy(*FIT_KEY).applyInArrow(bin_group, BINNED_SCHEMA)


def _fit_and_apply_trees(
    binned_df: DataFrame,
    build_row: Callable[[pa.StructScalar, np.ndarray, Ensemble], list],
    schema: str,
    config: BoostingConfig,
) -> DataFrame:
    """Train the trees and return one `build_row(fit, codes, trees)` row per fit and target group.

    The task count is set explicitly because Spark sizes tasks by bytes, and fits are small but compute-heavy.
    """
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fit in (row for batch in batches for row in batch.to_struct_array()):
            codes = np.frombuffer(
                fit["codes"].as_buffer(), code_type(config.bins)
            ).reshape(len(fit["date"]), -1)
            yield _to_single_row_batch(
                build_row(fit, codes, trees_of(fit, config)), arrow_schema
            )

    starts = F.explode(
        F.sequence(F.lit(1), F.size("targets"), F.lit(config.targets_per_task))
    )
    target_slices = {
        name: F.slice(name, "start", config.targets_per_task)
        for name in ("targets", "actuals", *PER_TARGET)
    }
    target_groups_df = binned_df.withColumn("start", starts).withColumns(target_slices)
    repartitioned_df = target_groups_df.repartition(
        get_task_count(binned_df.sparkSession, TASKS_PER_CORE)
    )
    return with_grown_trees(repartitioned_df, config).mapInArrow(
        process_batches, schema
    )


def forecast_validation(
    split_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit on each split's training rows and forecast its validation rows, one row per target.

    A split is identified by its market, `train_rows` and `validation_rows`.
    """

    def build_forecast_row(
        fit: pa.StructScalar, codes: np.ndarray, trees: Ensemble
    ) -> list:
        validation_start = fit["train_rows"].as_py()
        actual = as_matrix(fit["actuals"].values)[:, validation_start:]
        predicted = predict(codes[validation_start:], trees)
        target_columns = [fit["targets"].values, as_lists(actual), as_lists(predicted)]
        return [
            *(fit[name] for name in FIT_KEY),
            fit["date"].values[validation_start:],
            *target_columns,
        ]

    schema = f"{FIT_SCHEMA}, target array<string>, actual array<array<double>>, prediction array<array<double>>"
    binned_df = _bin_features(split_df, inputs, targets, config).drop(
        "feature_columns", "fill_values", "edges"
    )
    return (
        _fit_and_apply_trees(binned_df, build_forecast_row, schema, config)
        .select(
            *FIT_KEY, "date", F.inline(F.arrays_zip("target", "actual", "prediction"))
        )
        .select(
            *FIT_KEY, "target", F.inline(F.arrays_zip("date", "actual", "prediction"))
        )
        .select(*FIT_KEY, "date", "target", "actual", "prediction")
    )


def fit_models(
    labelled_df: DataFrame,
    inputs: Sequence[str],
    targets: Sequence[str],
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit each market's model on all its labelled rows. Return one row per target group, with features and settings."""

    def build_model_row(
        fit: pa.StructScalar, _codes: np.ndarray, binned_ensemble: Ensemble
    ) -> list:
        ensemble = over_values(binned_ensemble, as_matrix(fit["edges"].values))
        group_targets = fit["targets"].values
        target_names = pa.concat_arrays([group_targets] * config.trees)
        trees = pa.StructArray.from_arrays(
            [target_names, *map(as_lists, ensemble)], ["target_name", *ensemble._fields]
        )
        feature_metadata = fit["feature_columns"].values, fit["fill_values"].values
        return [
            fit["market_id"],
            fit["train_rows"],
            *feature_metadata,
            trees,
            group_targets,
        ]

    train_df = labelled_df.withColumns(
        {"train_rows": F.col("labelled_rows"), "validation_rows": F.lit(0)}
    )
    schema = (
        f"market_id bigint, fitted_rows bigint, {MODEL_SCHEMA}, targets array<string>"
    )
    models_df = _fit_and_apply_trees(
        _bin_features(train_df, inputs, targets, config),
        build_model_row,
        schema,
        config,
    )
    return models_df.withColumn("settings", F.lit(json.dumps(asdict(config))))


def score_feature_rows(
    features_df: DataFrame, models_df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Score feature rows with models from `fit_models`, returning `keep_columns` and a `predictions` map.

    Raises DataError if a flat table is missing a feature that a model requires. With market-specific series,
    a series that a market no longer has is imputed with its fill value.
    """
    inputs = []
    if OTHER_INPUTS not in features_df.columns:
        inputs = sorted(
            row[0]
            for row in models_df.select(F.explode("feature_columns"))
            .distinct()
            .collect()
        )
    if missing := sorted(set(inputs) - set(features_df.columns)):
        raise DataError(
            f"The rows to score lack these model inputs: {', '.join(missing)}."
        )
    return score_entries(
        features_df.select(
            "market_id",
            *keep_columns,
            named_inputs(features_df, inputs).alias("inputs"),
        ),
        models_df,
    )
