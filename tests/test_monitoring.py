"""Tests for forecast error monitoring, its SQL tables, alarm rules and approximate aggregations."""

import math
from datetime import timedelta

import numpy as np
import pytest

from harvestcast import AlarmRule
from harvestcast.operators import monitoring as errors
from harvestcast.plans import alarms, monitoring, quality
from tests.awkward import date_at_offset
from tests.brute_force import group_rows
from tests.support import (
    read_json_lines,
    load,
    collect_rows,
    sample_dir,
    parse_utc,
    write_tables,
)


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert min(values) <= estimate <= max(values)
    assert sum(value < estimate for value in values) <= math.ceil(
        (quantile + rank_error) * len(values)
    )
    assert sum(value > estimate for value in values) <= math.ceil(
        (1 - quantile + rank_error) * len(values)
    )


def test_mape_and_simulated_drift_match_worked_example(spark):
    comparison_df = spark.createDataFrame(
        [
            (1, date_at_offset(2), date_at_offset(0), 100.0, 90.0, 0.0, 4.0),
            (1, date_at_offset(2), date_at_offset(1), 50.0, 55.0, 5.0, 5.0),
            (1, date_at_offset(3), date_at_offset(2), None, 60.0, None, 5.0),
        ],
        "market_id bigint, run_date date, date date, actual_a double, pred_a double, actual_b double, pred_b double",
    )
    run_mape_df = errors.mape_by_run(comparison_df)
    assert [row[3:] for row in run_mape_df.orderBy("run_date").collect()] == [
        pytest.approx((10, 0, 5)),
        (None, None, None),
    ]
    assert (
        errors.get_latest_run_mape(run_mape_df, comparison_df).first().status
        == "skipped"
    )
    for factor, expected_mape in ((5, 80), (2, 50)):
        overall = (
            errors.simulate_drift(comparison_df, factor)
            .filter("target = 'overall'")
            .first()
        )
        assert overall[3:] == pytest.approx((5, expected_mape, False, True))


@pytest.mark.parametrize(
    ("missing", "states"),
    [
        ("ignore", "OK ALARM ALARM ALARM"),
        ("not_breaching", "OK OK ALARM OK OK OK OK OK"),
        ("breaching", "OK ALARM ALARM ALARM ALARM ALARM ALARM ALARM"),
        ("missing", "OK OK ALARM OK OK OK INSUFFICIENT_DATA OK"),
    ],
)
def test_two_of_three_alarm_states_for_each_missing_data_policy(
    spark, tmp_path, output, missing, states
):
    start = parse_utc("2025-01-01T00:00:00")
    mape_by_hour = {0: 9, 2: 9, 3: 5, 7: 9}
    data_dir = write_tables(
        tmp_path / "data",
        metric_points=[
            (h, 1, "OverallMAPE", start + timedelta(hours=h), v)
            for h, v in mape_by_hour.items()
        ],
    )
    result_df = alarms.drift_alarm(
        spark, data_dir, str(output), AlarmRule(3_600, 5.0, 2, 3, missing)
    )
    assert [
        row.state for row in result_df.orderBy("period_start").collect()
    ] == states.split()
    assert [
        event["previous_state"] for event in read_json_lines(output / "retrain_signals")
    ] == ["OK"]


def test_approx_key_counts_are_within_three_percent(spark):
    data_dir = sample_dir("sf0.01")
    rows = [
        row
        for row in load(data_dir, "price_history")
        if row["product_id"] is not None and row["obs_date"]
    ]
    rows_by_period = group_rows(
        [row | {"period": f"{row['obs_date']:%Y-%m}"} for row in rows], "period"
    ) | {"all": rows}
    estimates = collect_rows(quality.approx_key_counts(spark, data_dir))
    assert {row["period"]: row["row_count"] for row in estimates} == {
        period: len(period_rows) for period, period_rows in rows_by_period.items()
    }
    key_columns = {
        "markets": ["market_id"],
        "products": ["product_id"],
        "keys": ["market_id", "product_id", "obs_date"],
    }
    for estimate in estimates:
        for name, columns in key_columns.items():
            assert estimate[f"approx_{name}"] == pytest.approx(
                len(group_rows(rows_by_period[estimate["period"]], *columns)),
                rel=0.03,
                abs=2,
            )
