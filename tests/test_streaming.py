"""Tests that streaming results match batch results across restarts, replays and out-of-order data."""

import random

import pytest

from harvestcast import AlarmRule
from harvestcast.config import TWO_DAY_ALARM_RULE
from harvestcast.operators import pruning
from harvestcast.plans.alarms import drift_alarm
from harvestcast.streaming.monitoring import stream_drift_alarm, stream_run_mape
from tests.awkward import date_at_offset
from tests.support import (
    assert_same_rows,
    list_data_files,
    append_table_file,
    parse_utc,
    write_tables,
)

PERIOD_SCHEMA = "market_id long, period long, point_count long, mean_value double"
STREAMS = {
    "stream_clean_prices": ("raw_documents", "live_prices", 16),
    "stream_clean_weather": ("raw_documents", "live_weather", 16),
    "stream_scoring": ("scoring_requests", "live_scoring", 47),
    "stream_run_mape": ("forecasts", "live_run_mape", 0),
    "stream_drift_alarm": ("metric_points", "live_alarm", 0),
}


def test_stream_run_mape_scans_history_once_and_preserves_other_run_dates(
    spark, tmp_path, output, monkeypatch
):
    def append_forecast_run(day):
        append_table_file(
            tmp_path,
            "forecasts",
            [(1, date_at_offset(day), date_at_offset(day), *[10 + day] * 5, "g")],
        )

    original_bounds = pruning.calendar_bounds
    bounds_calls = []
    monkeypatch.setattr(
        pruning,
        "calendar_bounds",
        lambda *args: bounds_calls.append(1) or original_bounds(*args),
    )
    append_forecast_run(1)
    append_forecast_run(2)
    data_dir = write_tables(
        tmp_path,
        price_history=[
            (day, 1, "p", "basil", date_at_offset(day), 10, 10, None)
            for day in range(6)
        ],
    )
    stream_run_mape(spark, data_dir, str(output))
    initial_files = list_data_files(output / "live_run_mape/table")
    assert len(bounds_calls) == 1

    append_forecast_run(3)
    runs = stream_run_mape(spark, data_dir, str(output)).orderBy("run_date").collect()
    assert [run.overall_mape for run in runs] == pytest.approx([10, 20, 30])
    assert len(initial_files) == 2 and initial_files < list_data_files(
        output / "live_run_mape/table"
    )


def test_late_metric_point_retracts_transitions_even_in_later_months(
    spark, tmp_path, output
):
    def make_metric_point(point_id, timestamp, value):
        return point_id, 1, "OverallMAPE", parse_utc(timestamp), value

    append_table_file(
        tmp_path,
        "metric_points",
        [
            make_metric_point(n, f"2025-0{n}-01T00:00:00", value)
            for n, value in enumerate([5, 13, 5], 1)
        ],
    )
    transitions_df = stream_drift_alarm(spark, str(tmp_path), str(output))
    assert [row.state for row in transitions_df.orderBy("period_start").collect()] == [
        "OK",
        "ALARM",
        "OK",
    ]

    append_table_file(
        tmp_path, "metric_points", [make_metric_point(4, "2025-02-01T00:04:59", 11)]
    )
    append_table_file(
        tmp_path, "metric_points", [make_metric_point(5, "2025-02-01T00:00:00", None)]
    )
    assert [
        row.state
        for row in stream_drift_alarm(spark, str(tmp_path), str(output)).collect()
    ] == ["OK"]


@pytest.mark.parametrize(
    "rule", [TWO_DAY_ALARM_RULE, AlarmRule(period_seconds=7 * 86_400)]
)
def test_streaming_alarm_matches_batch_for_non_default_rules(spark, awkward, rule):
    stream_df = stream_drift_alarm(spark, awkward, batches=2, rule=rule)
    assert_same_rows(
        stream_df,
        drift_alarm(spark, awkward, rule=rule)
        .filter("state <> previous_state")
        .select(*stream_df.columns),
    )
