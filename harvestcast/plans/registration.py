"""Evaluation of registered model versions, and registration of new versions for approval."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import DAY_KEY, OVERALL_SERIES
from harvestcast.config import (
    MAPE_THRESHOLD,
    BoostingConfig,
    FeatureConfig,
    SplitConfig,
)
from harvestcast.functions.trees import MODEL_COLUMNS, MODEL_SCHEMA
from harvestcast.learning.learners import create_learner
from harvestcast.learning.per_market import FIT_KEY, fit_models
from harvestcast.learning.regressors import FittedRegressors
from harvestcast.learning.serving import score_versions, version_inputs
from harvestcast.operators import (
    approvals,
    decisions,
    layout,
    monitoring,
    scoring,
    shadow,
    splits,
)
from harvestcast.operators.features import get_latest_days
from harvestcast.plans.features import load_filled_days, load_flat_features
from harvestcast.plans.monitoring import load_stored_forecasts
from harvestcast.plans.training import TrainingSet
from harvestcast.sources.datasets import replace_dataset, write_json, write_report
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.registry import (
    TRIGGER_KEY,
    ModelRegistry,
    package_id,
    save_models,
)
from harvestcast.sources.tables import read_table

VERSION_KEY = ["package_id", "market_id", "version_no"]


def latest_approved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each market's latest approved version, and report the markets that have none."""
    versions_df = read_table(spark, data_dir, "model_versions").drop(
        "fill_values", "trees"
    )
    unapproved_markets_df = scoring.find_markets_without_approval(versions_df)
    write_report(
        unapproved_markets_df,
        resolve_output_folder(spark, output_dir),
        "markets_without_approval",
    )
    latest_approved_df = scoring.get_latest_approved(versions_df)
    return latest_approved_df.select(
        "market_id", "package_id", "version_no", "created_at", "feature_columns"
    )


def _build_evaluation_report(metrics_df: DataFrame) -> DataFrame:
    """Build one report row per evaluated model, listing its error metrics by target."""
    group_columns = [
        name for name in metrics_df.columns if name not in ("target", "mae", "rmse")
    ]
    metrics_expr = F.sort_array(F.collect_list(F.struct("target", "mae", "rmse")))
    report_df = metrics_df.groupBy(*group_columns).agg(metrics_expr.alias("metrics"))
    return report_df.withColumn(
        "targets", F.array_remove("metrics.target", OVERALL_SERIES)
    )


@dataclass(frozen=True)
class _SavedVersions:
    """Model versions from a stored registry or the `model_versions` table, with their evaluation data."""

    versions: DataFrame
    days: DataFrame
    inputs: list[str]
    targets: list[str]
    registry: ModelRegistry | None = None

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        data_dir: str,
        registry_dir: str | None,
        config: FeatureConfig,
    ) -> Self:
        if registry_dir is None:
            versions_df = read_table(spark, data_dir, "model_versions")
            return cls(
                versions_df,
                load_filled_days(spark, data_dir, config),
                config.base_columns,
                config.targets,
            )
        registry = ModelRegistry(spark, registry_dir)
        return cls(
            registry.versions(),
            load_flat_features(spark, data_dir, config),
            config.inputs,
            config.targets,
            registry,
        )

    @property
    def pending(self) -> DataFrame:
        return self.versions.filter(F.col("approval_status") == scoring.PENDING)

    @property
    def in_use(self) -> DataFrame:
        return scoring.get_latest_approved(self.versions)

    def models(self, versions_df: DataFrame) -> DataFrame:
        if self.registry is None:
            return versions_df.select(*VERSION_KEY, *MODEL_COLUMNS)
        return self.registry.with_models(versions_df, *VERSION_KEY)

    def score(
        self, features_df: DataFrame, models_df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        inputs_expr = layout.named_inputs(features_df, self.inputs).alias("inputs")
        return score_versions(
            features_df.select(*passthrough_columns, *self.targets, inputs_expr),
            models_df,
        )

    def holdout_errors(self, models_df: DataFrame, split: SplitConfig) -> DataFrame:
        split_df = splits.holdout_split(
            splits.labelled_rows(self.days, self.targets), split
        )
        scored_df = self.score(
            split_df.filter("role = 'validation'"), models_df, *FIT_KEY
        )
        return scoring.compute_model_errors(scored_df, VERSION_KEY, self.targets)


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Evaluate every registered version on its market's holdout set, and write the report for approvers.

    With `registry_dir`, versions are loaded from the stored registry, including shared MLlib models.
    """
    saved_versions = _SavedVersions.of(spark, data_dir, registry_dir, config)
    models_df = saved_versions.models(saved_versions.versions)
    metadata_df = saved_versions.versions.select("package_id", "approval_status").join(
        version_inputs(models_df), "package_id"
    )
    report_df = _build_evaluation_report(
        saved_versions.holdout_errors(models_df, split)
    ).join(metadata_df, "package_id")
    metrics_df = write_report(
        report_df, resolve_output_folder(spark, output_dir), "evaluation"
    ).select("*", F.inline("metrics"))
    return metrics_df.select(
        *VERSION_KEY, "target", "train_rows", "validation_rows", "mae", "rmse"
    )


def pending_version_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Compare each pending version's holdout error with the active version's, for approval review."""
    saved_versions = _SavedVersions.of(spark, data_dir, registry_dir, config)
    metrics_df = saved_versions.holdout_errors(
        saved_versions.models(
            saved_versions.pending.unionByName(saved_versions.in_use)
        ),
        split,
    )
    with Scratch(spark) as scratch:
        overall_metrics_df = scratch.table(
            metrics_df.filter(F.col("target") == OVERALL_SERIES)
        )
        review_df = approvals.version_review(
            saved_versions.pending, saved_versions.in_use, overall_metrics_df
        )
        return write_report(
            review_df,
            resolve_output_folder(spark, output_dir),
            "pending_version_review",
        )


def shadow_version_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Compare each pending version with the active version on the labelled days since both were created.

    Final models are also fitted on their holdout set, which biases holdout errors in favour of the newer model.
    The days used here are out of sample for both. Returns both overall errors and the number of days on which
    the pending version was better. These are null if there are no evaluation days.
    """
    saved_versions = _SavedVersions.of(spark, data_dir, registry_dir, config)
    with Scratch(spark) as scratch:
        pairs_df = scratch.table(
            shadow.pair_challengers_with_champions(
                saved_versions.pending, saved_versions.in_use
            )
        )
        evaluation_df = scratch.table(
            shadow.filter_evaluation_days(
                saved_versions.days.dropna(subset=saved_versions.targets), pairs_df
            )
        )
        models_df = saved_versions.models(
            saved_versions.pending.unionByName(
                saved_versions.in_use.join(pairs_df, "market_id", "left_semi")
            )
        )
        scored_df = scoring.unpivot_by_target(
            saved_versions.score(evaluation_df, models_df, *DAY_KEY),
            saved_versions.targets,
        )
        review_df = shadow.compare_shadow_errors(
            pairs_df, scratch.table(shadow.compute_daily_mae(scored_df))
        )
        return write_report(
            review_df, resolve_output_folder(spark, output_dir), "shadow_version_review"
        )


def _evaluate_saved_versions(
    version_rows_df: DataFrame,
    training_set: TrainingSet,
    split: SplitConfig,
    model_path: str,
) -> DataFrame:
    """Evaluate each saved version on the holdout split of the rows it was fitted on."""
    spark = version_rows_df.sparkSession
    validation_df = splits.holdout_split(version_rows_df, split).filter(
        "role = 'validation'"
    )
    inputs_expr = layout.named_inputs(validation_df, training_set.inputs).alias(
        "inputs"
    )
    records_df = validation_df.select(
        "package_id", *FIT_KEY, *training_set.targets, inputs_expr
    )

    def build_report(scored_df: DataFrame) -> DataFrame:
        metrics_df = scoring.compute_model_errors(
            scored_df, ["package_id", "market_id"], training_set.targets
        )
        return _build_evaluation_report(metrics_df).withColumn("in_sample", F.lit(True))

    if FittedRegressors.is_saved_at(spark, model_path):
        model = FittedRegressors.load(spark, model_path)
        return build_report(model.score_entries(records_df)).withColumn(
            "inputs", F.lit(list(model.fill_values))
        )
    models_df = spark.read.schema(
        f"package_id bigint, market_id bigint, {MODEL_SCHEMA}"
    ).parquet(model_path)
    model_inputs_df = models_df.groupBy("package_id").agg(
        F.first("feature_columns").alias("inputs")
    )
    return build_report(scoring.score_entries(records_df, models_df)).join(
        model_inputs_df, "package_id"
    )


def train_and_register_versions(
    registry: ModelRegistry,
    training_set: TrainingSet,
    triggers_df: DataFrame,
    split: SplitConfig,
    boosting: BoostingConfig,
    status: str = scoring.PENDING,
    regressor: str | Estimator | None = None,
) -> None:
    """Train, save, evaluate and register a version for each market trigger that has no version yet.

    A trigger is (market_id, trigger, created_at, labelled_rows), and its version is trained on the market's
    first `labelled_rows` labelled rows. Registration runs last, so a registered version always has a model
    and a report. Evaluation uses the saved model and rows it was fitted on, so the report is marked in-sample.
    With a `regressor`, the versions share one MLlib model, fitted on their combined rows.
    """
    with Scratch(triggers_df.sparkSession) as scratch:
        candidates_df = triggers_df.select(
            *TRIGGER_KEY,
            "created_at",
            "labelled_rows",
            package_id().alias("package_id"),
        )
        new_triggers_df = scratch.table(registry.unanswered(candidates_df))
        if new_triggers_df.isEmpty():
            return
        training_path = registry.new_training_folder()
        fit_keys_df = new_triggers_df.select("market_id", "labelled_rows").distinct()
        labelled_df = replace(
            training_set,
            features=training_set.features.join(
                new_triggers_df, "market_id", "left_semi"
            ),
        ).labelled
        fit_rows_df, version_rows_df = (
            labelled_df.drop("labelled_rows")
            .join(cutoffs_df, "market_id")
            .filter("row_no < labelled_rows")
            for cutoffs_df in (fit_keys_df, new_triggers_df)
        )
        model_path = f"{training_path}/model"
        shared_learner = None if regressor is None else create_learner(regressor)
        if shared_learner:
            shared_learner.save_fit(
                fit_rows_df, training_set.inputs, training_set.targets, model_path
            )
        else:
            packages_df = new_triggers_df.selectExpr(
                "market_id", "labelled_rows AS fitted_rows", "package_id"
            )
            models_df = fit_models(
                fit_rows_df, training_set.inputs, training_set.targets, boosting
            )
            save_models(
                models_df.join(packages_df, ["market_id", "fitted_rows"], "left"),
                model_path,
            )
        report_df = write_json(
            _evaluate_saved_versions(version_rows_df, training_set, split, model_path),
            f"{training_path}/evaluation",
        )

        overall_metrics_df = report_df.select("*", F.inline("metrics")).filter(
            F.col("target") == OVERALL_SERIES
        )
        entries_df = overall_metrics_df.join(
            new_triggers_df, ["package_id", "market_id"]
        ).select(
            *TRIGGER_KEY,
            "created_at",
            F.lit(model_path).alias("model_location"),
            F.lit(shared_learner and shared_learner.name)
            .cast("string")
            .alias("shared_model"),
            F.lit(f"{training_path}/evaluation").alias("report_location"),
            F.col("labelled_rows").alias("fitted_rows"),
            "validation_rows",
            "mae",
            "rmse",
        )
        registry.register(entries_df, status)


def train_and_register_all_markets(
    registry: ModelRegistry,
    training_set: TrainingSet,
    split: SplitConfig,
    boosting: BoostingConfig,
    trigger: str | None = None,
    created_at: datetime | None = None,
    status: str = scoring.PENDING,
    regressor: str | Estimator | None = None,
) -> DataFrame:
    """Train and register a version for every market with enough data; return their (market_id, trigger) keys."""
    trigger_prefix = (
        "" if regressor is None else f"{create_learner(regressor).name} on "
    )
    trigger_expr = (
        F.concat(F.lit(f"{trigger_prefix}labels through "), F.max("date"))
        if trigger is None
        else F.lit(trigger)
    )
    by_market = training_set.labelled.filter(splits.can_train(split)).groupBy(
        "market_id", "labelled_rows"
    )
    triggers_df = by_market.agg(
        trigger_expr.alias("trigger"),
        F.lit(created_at or datetime.now(UTC)).alias("created_at"),
    )
    triggers_df = replace_dataset(triggers_df, f"{registry.folder}/last_triggers")
    train_and_register_versions(
        registry, training_set, triggers_df, split, boosting, status, regressor
    )
    return triggers_df.select(*TRIGGER_KEY)


def record_decisions(
    spark: SparkSession, registry: ModelRegistry, data_dir: str, output_path: str
) -> None:
    """Apply approval decisions to pending versions, and report the decisions that are invalid or unused."""
    decisions_df = read_table(spark, data_dir, "approval_decisions")
    registry.settle(decisions_df)
    unused_df = decisions.find_unused_decisions(
        decisions_df, decisions.VERSION_SUBJECT, registry.versions()
    )
    write_report(unused_df, output_path, "unused_version_decisions")


def apply_version_decisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply approval decisions to the registry's pending versions, and return all versions with an `in_use` flag.

    Each version takes its market's first decision made at or after its creation. The latest approved version
    is the active one, so approving an older version does not replace it.
    """
    output_path = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, f"{output_path}/registry").adopt(data_dir)
    record_decisions(spark, registry, data_dir, output_path)
    active_df = scoring.get_latest_approved(registry.versions()).select(
        "package_id", F.lit(True).alias("in_use")
    )
    versions_df = (
        registry.versions()
        .join(active_df, "package_id", "left")
        .fillna({"in_use": False})
    )
    return versions_df.select(
        *VERSION_KEY,
        "created_at",
        "approval_status",
        "decision_id",
        "decided_at",
        "in_use",
    )


def train_evaluate_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features_dir: str | None = None,
    trigger: str | None = None,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
    regressor: str | Estimator | None = None,
) -> DataFrame:
    """Train and save each market's final model, evaluate the saved copy and register it for approval.

    Each `trigger` registers one version per market. It defaults to the model type and the market's last
    labelled date, so reruns without new labels are idempotent. With a `regressor`, the markets' versions
    share one MLlib model.
    """
    registry = ModelRegistry(
        spark, f"{resolve_output_folder(spark, output_dir)}/registry"
    ).adopt(data_dir)
    with Scratch(spark) as scratch:
        training_set = TrainingSet.of(
            scratch, load_flat_features(spark, data_dir, config, features_dir)
        )
        triggers_df = train_and_register_all_markets(
            registry, training_set, split, boosting, trigger, regressor=regressor
        )
    entries_df = (
        registry.versions()
        .join(triggers_df, TRIGGER_KEY)
        .withColumn("in_sample", F.lit(True))
    )
    return entries_df.select(
        "market_id",
        "version_no",
        "approval_status",
        "fitted_rows",
        "validation_rows",
        "in_sample",
        "mae",
        "rmse",
    )


def retrain_on_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = MAPE_THRESHOLD,
    config: FeatureConfig = FeatureConfig(),
    split: SplitConfig = SplitConfig(),
    boosting: BoostingConfig = BoostingConfig(),
    regressor: str | Estimator | None = None,
) -> DataFrame:
    """Retrain the markets whose latest MAPE breaches the threshold, and return the new forecasts.

    The new versions are pending approval, so the approved ones stay active. A breaching run triggers only one
    version, even across job reruns. With a `regressor`, the drifting markets share one MLlib model.
    """
    output_path = resolve_output_folder(spark, output_dir)
    registry = ModelRegistry(spark, f"{output_path}/registry").adopt(data_dir)
    curated_df = load_stored_forecasts(spark, data_dir, config)
    with Scratch(spark) as scratch:
        training_set = TrainingSet.of(
            scratch, load_flat_features(spark, data_dir, config)
        )
        run_mape_df = monitoring.mape_by_run(
            monitoring.join_actuals_to_predictions(
                training_set.features, curated_df, config.tracked_keys
            )
        )
        breaching_runs_df = monitoring.get_latest_labelled_mape(
            run_mape_df, curated_df, threshold
        ).filter("breaches")
        drifting_markets_df = breaching_runs_df.selectExpr(
            "market_id",
            "'drift in run ' || run_date AS trigger",
            "run_date AS trigger_run_date",
            "overall_mape AS trigger_mape",
        )
        drifting_markets_df = scratch.table(
            drifting_markets_df.join(
                splits.count_labelled_rows(training_set.features, training_set.targets),
                "market_id",
            )
        )
        write_report(
            drifting_markets_df.filter(~splits.can_train(split)),
            output_path,
            "drifting_markets_too_short",
        )
        triggers_df = drifting_markets_df.filter(splits.can_train(split))
        timestamped_triggers_df = triggers_df.withColumn(
            "created_at", F.current_timestamp()
        )
        train_and_register_versions(
            registry,
            training_set,
            timestamped_triggers_df,
            split,
            boosting,
            regressor=regressor,
        )

        version_columns = [
            "trigger_run_date",
            "trigger_mape",
            "fitted_rows",
            "version_no",
            "approval_status",
        ]
        models_df = registry.with_models(
            registry.versions().join(triggers_df, TRIGGER_KEY),
            "market_id",
            *version_columns,
        )
        scored_df = score_versions(
            scoring.to_input_entries(
                get_latest_days(training_set.features, 1), training_set.inputs
            ),
            models_df,
        )
        forecasts_df = scored_df.select(
            "*", F.explode("predictions").alias("target", "prediction")
        )
        forecasts_df = forecasts_df.select(
            "market_id", "target", *version_columns, "date", "prediction"
        )
        return replace_dataset(forecasts_df, f"{output_path}/retrained_forecasts")
