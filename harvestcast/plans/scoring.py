"""Scoring input preparation and batch scoring with each market's approved model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import DAY_KEY
from harvestcast.config import FeatureConfig
from harvestcast.functions.trees import MODEL_COLUMNS
from harvestcast.learning.serving import score_versions
from harvestcast.operators import features, scoring
from harvestcast.operators.features import get_latest_days, pack_inputs
from harvestcast.plans.features import load_latest_features, load_latest_history
from harvestcast.session import run_concurrently
from harvestcast.sources.datasets import (
    filter_to_partitions,
    get_partition_names,
    read_dataset,
    replace_partitions,
    write_report,
)
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.registry import ModelRegistry
from harvestcast.sources.scoring_files import (
    read_flat_inputs,
    write_raw_predictions,
    write_scoring_input,
)
from harvestcast.sources.tables import read_table, repartition_small_scan

RECORD_COLUMNS = ["request_id", "position", "market_id", "run_date", "date"]


def load_approved_models(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Load each market's active model and `version_no` from the registry if given, otherwise from `model_versions`."""
    if registry_dir is None:
        latest_approved_df = scoring.get_latest_approved(
            read_table(spark, data_dir, "model_versions")
        )
        return latest_approved_df.select("market_id", "version_no", *MODEL_COLUMNS)
    registry = ModelRegistry(spark, registry_dir)
    return registry.with_models(
        scoring.get_latest_approved(registry.versions()), "market_id", "version_no"
    )


def get_scoring_inputs(config: FeatureConfig, registry_dir: str | None) -> list[str]:
    """Return the available input columns: all inputs for registry models, base columns for `model_versions` models."""
    return config.base_columns if registry_dir is None else config.inputs


def export_scoring_input(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    features_dir: str | None = None,
    run_date: date = date(2025, 9, 1),
    lookback_days: int = 30,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Write each market's latest feature rows, without targets, as a payload with its manifest."""
    export_path = f"{resolve_output_folder(spark, output_dir)}/scoring_input"
    with Scratch(spark) as scratch:
        latest_features_df = scratch.table(
            load_latest_features(spark, data_dir, lookback_days, config, features_dir)
        )
        manifest_df = write_scoring_input(latest_features_df, run_date, export_path)
        exported_df = manifest_df.join(
            read_flat_inputs(latest_features_df, run_date, export_path), DAY_KEY
        )
    return pack_inputs(exported_df, ["market_id", "row_id", "run_date", "date"], config)


def parse_scoring_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Parse scoring requests in all supported formats into typed records, and report rejected requests."""
    requests_df = read_table(spark, data_dir, "scoring_requests")
    rejected_df = scoring.find_rejected_requests(requests_df, config.base_columns)
    write_report(
        rejected_df, resolve_output_folder(spark, output_dir), "rejected_requests"
    )
    return scoring.extract_request_records(requests_df, config.base_columns)


def daily_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Score all pending requests with each market's approved model, and write the prediction lines.

    The lines contain no keys, so the same predictions are also stored by request in `scored_records`.
    Both outputs overwrite only the `run_date` partitions that were scored.
    """
    output_path = resolve_output_folder(spark, output_dir)
    input_columns = get_scoring_inputs(config, registry_dir)
    requests_df = read_table(spark, data_dir, "scoring_requests")
    models_df = load_approved_models(spark, data_dir, registry_dir)
    records_df = scoring.to_input_entries(
        scoring.extract_request_records(
            repartition_small_scan(requests_df, "request_id"), input_columns
        ),
        input_columns,
    )
    with Scratch(spark) as scratch:
        scored_df, _ = run_concurrently(
            spark,
            lambda: scratch.table(
                score_versions(
                    records_df, models_df, scoring.estimate_request_load(requests_df)
                )
            ),
            lambda: write_report(
                scoring.find_unscored_requests(requests_df, models_df, input_columns),
                output_path,
                "unscored_requests",
            ),
        )
        run_date_partitions, *_ = run_concurrently(
            spark,
            lambda: get_partition_names(scored_df, ["run_date"]),
            lambda: replace_partitions(
                scored_df, f"{output_path}/scored_records", ["run_date"]
            ),
            lambda: write_raw_predictions(
                scoring.build_response_lines(scored_df),
                f"{output_path}/raw_predictions",
            ),
        )
    stored_df = filter_to_partitions(
        read_dataset(spark, f"{output_path}/scored_records", scored_df.schema),
        ["run_date"],
        run_date_partitions,
    )
    return stored_df.select(
        "*", F.explode("predictions").alias("target", "prediction")
    ).select(
        "request_id",
        "position",
        "target",
        "market_id",
        "run_date",
        "date",
        "version_no",
        "prediction",
    )


def recursive_week_forecast(
    spark: SparkSession,
    data_dir: str,
    steps: int = 7,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Forecast a week ahead by feeding each approved next-day model its own predictions."""
    latest_days_df = get_latest_days(
        features.filled_days(
            *load_latest_history(spark, data_dir, config.fill_limit), config
        ),
        1,
    )
    return scoring.forecast_recursively(
        latest_days_df,
        load_approved_models(spark, data_dir),
        steps,
        config.tracked_keys,
    )
