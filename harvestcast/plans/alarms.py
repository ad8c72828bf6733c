"""Jobs that evaluate drift alarms on the published error metric."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.columns import MONTH_PARTITION_COLUMNS
from harvestcast.config import TWO_DAY_ALARM_RULE, AlarmRule
from harvestcast.functions.values import month_partition_columns, to_utc_date
from harvestcast.operators import alarms, decisions
from harvestcast.sources.datasets import (
    append_new,
    replace_dataset,
    write_json,
    write_report,
)
from harvestcast.sources.files import resolve_output_folder
from harvestcast.sources.merged_table import MergedTable, upsert_by_keys
from harvestcast.sources.tables import read_table

REQUEST_KEY = ["market_id", "requested_at"]


def drift_alarm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Evaluate the alarm for each period, and write an event whenever a market enters the alarm state."""
    output = resolve_output_folder(spark, output_dir)
    states = alarms.evaluate_alarm(
        read_table(spark, data_dir, "metric_points"), rule
    ).select(
        "market_id",
        "period_start",
        "point_count",
        "mean_value",
        "state",
        "previous_state",
        "retrain_signal",
    )
    stored_states = replace_dataset(states, f"{output}/alarm_states")
    write_json(alarms.retrain_events(stored_states), f"{output}/retrain_signals")
    return stored_states


def daily_alarm_states(
    spark: SparkSession, data_dir: str, rule: AlarmRule = TWO_DAY_ALARM_RULE
) -> DataFrame:
    """Evaluate the daily rule: two breaching days out of two, treating missing data as not breaching."""
    states = alarms.evaluate_alarm(read_table(spark, data_dir, "metric_points"), rule)
    day = to_utc_date("period_start").alias("date")
    return states.select(
        "market_id",
        day,
        "point_count",
        "mean_value",
        "breaching",
        "state",
        "retrain_signal",
    )


def retraining_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    timeout_seconds: int = 86_400,
    rule: AlarmRule = AlarmRule(),
) -> DataFrame:
    """Request approval for each retrain signal, and keep an audit log of approved, rejected and expired requests.

    A request opens when its alarm period ends and is resolved by the market's first decision within the timeout.
    Each approved request emits exactly one event to `start_retraining`, even across reruns.
    """
    output = resolve_output_folder(spark, output_dir)
    approval_decisions = read_table(spark, data_dir, "approval_decisions")
    signals = alarms.retrain_events(
        alarms.evaluate_alarm(read_table(spark, data_dir, "metric_points"), rule)
    )
    period_end = F.timestamp_seconds(
        F.unix_seconds("period_start") + rule.period_seconds
    )
    requests = signals.select(
        "market_id",
        period_end.alias("requested_at"),
        F.col("mean_value").alias("trigger_mape"),
    )
    outcomes = decisions.resolve_request_outcomes(
        requests, approval_decisions, timedelta(seconds=timeout_seconds)
    )

    table = MergedTable(spark, f"{output}/request_outcomes", MONTH_PARTITION_COLUMNS)
    table.merge(
        outcomes.withColumns(month_partition_columns(to_utc_date("requested_at"))),
        upsert_by_keys(REQUEST_KEY),
    )
    audit_log = table.read().drop(*MONTH_PARTITION_COLUMNS)
    append_new(
        audit_log.filter("status = 'approved'").drop("status"),
        f"{output}/start_retraining",
        REQUEST_KEY,
    )
    write_report(
        decisions.find_unused_decisions(
            approval_decisions, decisions.RETRAINING_SUBJECT, audit_log
        ),
        output,
        "unused_retraining_decisions",
    )
    return audit_log
