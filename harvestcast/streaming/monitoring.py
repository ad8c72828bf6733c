"""Streaming run error metrics and drift alarm. No watermark is used, so late rows are always included."""

import json
from dataclasses import asdict
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import MONTH_PARTITION_COLUMNS
from harvestcast.config import AlarmRule, FeatureConfig
from harvestcast.errors import DataError
from harvestcast.functions.values import month_partition_columns, to_utc_date
from harvestcast.operators import alarms, monitoring
from harvestcast.operators.curation import forecasts_to_curated
from harvestcast.plans.features import compute_history_bounds, load_outcomes
from harvestcast.sources.datasets import (
    empty_dataset,
    filter_to_partitions,
    get_partition_names,
)
from harvestcast.sources.files import Location, Scratch, resolve_output_folder
from harvestcast.sources.merged_table import MergedTable, upsert_by_keys
from harvestcast.sources.summarised_table import SummarisedTable
from harvestcast.sources.tables import read_table
from harvestcast.streaming.arrivals import (
    BACKLOG_BATCHES,
    for_each_batch,
    read_arrivals,
)

TRANSITION_SCHEMA = (
    "market_id bigint, period_start timestamp, previous_state string, state string, "
    "mean_value double, retrain_signal boolean, year int, month int"
)


def _add_run_error_metrics(totals: DataFrame) -> DataFrame:
    """Add the MAPE and status columns derived from the error totals."""
    return monitoring.with_mapes(totals).withColumn(
        "status", monitoring.publish_status()
    )


def stream_run_mape(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Update each run's MAPE as its predictions arrive.

    The table stores sums and counts, so the mean stays correct when a run spans several batches.
    A batch rewrites only its own run date partitions, and the full history is scanned at most once per job start.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_run_mape"
    keys = config.tracked_keys
    table = MergedTable(spark, f"{folder}/table", ["run_date"])
    scratch = Scratch(spark)
    get_bounds = cache(lambda: scratch.table(compute_history_bounds(spark, data_dir)))

    def compute_metrics(forecasts: DataFrame) -> DataFrame:
        curated = forecasts_to_curated(forecasts, keys)
        comparison = monitoring.join_actuals_to_predictions(
            load_outcomes(spark, data_dir, curated, config, get_bounds()), curated, keys
        )
        return _add_run_error_metrics(monitoring.compute_error_totals(comparison))

    def merge_batch(forecasts: DataFrame, batch_id: int) -> None:
        if batch_id >= table.batch_count:
            table.merge(
                compute_metrics(forecasts),
                lambda stored, batch: _add_run_error_metrics(
                    monitoring.merge_error_totals(stored, batch)
                ),
            )

    with scratch:
        for_each_batch(
            read_arrivals(
                spark, data_dir, "forecasts", "feature_date", folder, batches
            ),
            merge_batch,
            folder,
        )
        runs = (
            table.read()
            if table.batch_count
            else compute_metrics(read_table(spark, data_dir, "forecasts").limit(0))
        )
    return monitoring.drop_error_totals(runs)


def _validate_checkpoint_rule(
    spark: SparkSession, folder: str, rule: AlarmRule
) -> None:
    rule_file = Location(spark, f"{folder}/rule.json")
    expected_rule = asdict(rule)
    if not Location(spark, f"{folder}/checkpoint").exists():
        rule_file.write_text(json.dumps(expected_rule))
    elif not rule_file.exists() or json.loads(rule_file.read_text()) != expected_rule:
        raise DataError(
            f"The alarm state in {folder} was built under another rule; use a new output folder."
        )


def _replace_transitions(stored: DataFrame, restated: DataFrame) -> DataFrame:
    unchanged = stored.join(restated, ["market_id", "period_start"], "left_anti")
    return unchanged.unionByName(
        restated.filter("state <> previous_state").select(*stored.columns)
    )


def stream_drift_alarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
    rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Monitor the error metric stream and maintain a table of each market's alarm state transitions.

    Streaming state deduplicates by point and tracks the mean per market and period. Each batch emits only
    the periods that changed, and only the periods around them are reread and re-evaluated, so a late point
    can add, move or retract a transition at no more cost than an on-time one.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_alarm"
    _validate_checkpoint_rule(spark, folder, rule)
    periods = SummarisedTable(spark, f"{folder}/periods", alarms.period_counts)
    table = MergedTable(spark, f"{folder}/table", MONTH_PARTITION_COLUMNS).start_with(
        lambda: empty_dataset(spark, TRANSITION_SCHEMA)
    )
    partition_columns = month_partition_columns(to_utc_date(alarms.period_start(rule)))

    def merge_batch(means: DataFrame, _batch_id: int) -> None:
        with Scratch(spark) as scratch:
            changed = scratch.table(means.withColumns(partition_columns))
            periods.merge(changed, upsert_by_keys(["market_id", "period"]))
            months = scratch.table(
                alarms.months_around(changed, periods.summary(), rule)
            )
            nearby_periods = filter_to_partitions(
                periods.read(),
                MONTH_PARTITION_COLUMNS,
                get_partition_names(months, MONTH_PARTITION_COLUMNS),
            )
            restated = alarms.restated_states(
                nearby_periods.join(months, months.columns, "left_semi"), changed, rule
            )
            table.merge(
                restated.withColumns(partition_columns),
                _replace_transitions,
                deletes=True,
            )

    points = read_arrivals(
        spark, data_dir, "metric_points", "point_id", folder, batches
    )
    for_each_batch(
        alarms.period_means(alarms.watched_points(points, rule), rule),
        merge_batch,
        folder,
    )
    return table.read().drop(*MONTH_PARTITION_COLUMNS)
