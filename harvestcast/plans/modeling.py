"""Jobs that build training data, train/validation splits and the naive baselines a model must outperform."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from harvestcast.columns import DAY_KEY
from harvestcast.config import FeatureConfig, SplitConfig
from harvestcast.errors import DataError
from harvestcast.operators import evaluation, imputation, splits
from harvestcast.operators.features import pack_inputs
from harvestcast.plans.features import (
    load_filled_days,
    load_flat_features,
    store_features,
)
from harvestcast.sources.datasets import replace_dataset, write_report
from harvestcast.sources.features import read_features
from harvestcast.sources.files import resolve_output_folder


def _load_labelled_days(
    spark: SparkSession, data_dir: str, config: FeatureConfig
) -> DataFrame:
    return splits.labelled_rows(
        load_filled_days(spark, data_dir, config), config.targets
    )


def _load_holdout_split(
    spark: SparkSession, data_dir: str, config: FeatureConfig, split: SplitConfig
) -> DataFrame:
    return splits.holdout_split(
        splits.labelled_rows(
            load_flat_features(spark, data_dir, config), config.targets
        ),
        split,
    )


def _materialize_labels(
    spark: SparkSession, data_dir: str, output: str, config: FeatureConfig
) -> DataFrame:
    return replace_dataset(
        load_filled_days(spark, data_dir, config).select(*DAY_KEY, *config.targets),
        f"{output}/labels",
    )


def modeling_frame(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    targets: Sequence[str] = (),
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Load the fully labelled rows of the feature table, building it first if `features_dir` is not given."""
    if features_dir is None:
        features_dir = f"{resolve_output_folder(spark, output_dir)}/feature_table"
        store_features(spark, data_dir, features_dir, config)
    features = read_features(spark, features_dir)
    targets = splits.resolve_targets(features, targets)
    splits.resolve_inputs(features, targets)
    if features.dropna(subset=targets).isEmpty():
        raise DataError("No day has a value for every target.")
    return pack_inputs(
        splits.labelled_rows(features, targets), [*DAY_KEY, "row_no"], config
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Split each market's labelled days chronologically into training and validation sets."""
    output = resolve_output_folder(spark, output_dir)
    labels = _materialize_labels(spark, data_dir, output, config)
    write_report(
        splits.markets_too_short(labels, config.targets, split),
        output,
        "markets_too_short",
    )
    return splits.holdout_split(
        splits.labelled_rows(labels, config.targets), split
    ).select(*DAY_KEY, "row_no", "role")


def walk_forward_splits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Build each market's expanding-window backtest folds, reporting markets that have none."""
    output = resolve_output_folder(spark, output_dir)
    labels = _materialize_labels(spark, data_dir, output, config)
    write_report(
        splits.find_markets_without_folds(labels, config.targets, split),
        output,
        "markets_without_folds",
    )
    folds = splits.walk_forward_splits(
        splits.labelled_rows(labels, config.targets), split
    )
    return folds.select("market_id", "fold", "date", "row_no", "role")


def training_readiness(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Report whether each market has enough labelled days, and which target has the fewest values."""
    return splits.assess_training_readiness(
        load_filled_days(spark, data_dir, config), config.targets, split
    )


def split_date_ranges(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Summarise the size and date range of every training and validation set."""
    return splits.get_split_date_ranges(
        _load_labelled_days(spark, data_dir, config), split
    )


def baseline_forecasts(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Generate persistence and seasonal naive forecasts for every backtest validation day."""
    forecasts = evaluation.build_baseline_forecasts(
        _load_labelled_days(spark, data_dir, config), config.targets, split
    )
    return forecasts.select(*DAY_KEY, "target", "fold", "actual", *evaluation.BASELINES)


def baseline_fold_metrics(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Compute MAE and RMSE for both baselines per market, fold and target, and overall."""
    return evaluation.compute_baseline_fold_metrics(
        _load_labelled_days(spark, data_dir, config), config.targets, split
    )


def baseline_ranking(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Average the baselines' errors over the folds and rank them."""
    return evaluation.rank_models(baseline_fold_metrics(spark, data_dir, config, split))


def median_imputation(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Impute missing inputs with medians computed from each market's own training rows."""
    nullable_columns = config.base_columns + config.lag_columns + config.rolling_columns
    imputed = imputation.impute_medians(
        _load_holdout_split(spark, data_dir, config, split).drop(*config.targets),
        nullable_columns,
    )
    return pack_inputs(imputed, [*DAY_KEY, "role"], config)


def approx_training_medians(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Compute each input's approximate median over all markets' training rows, for use in imputation."""
    training_rows = _load_holdout_split(spark, data_dir, config, split).filter(
        "role = 'train'"
    )
    return imputation.pooled_medians(training_rows, config.inputs)
