"""Tests for the release workflow (training, approval, scoring, monitoring) and job reruns with different input."""

import pytest

from harvestcast import BoostingConfig, FeatureConfig
from harvestcast.operators.features import get_latest_days
from harvestcast.plans import alarms
from harvestcast.plans.scoring import daily_scoring, export_scoring_input
from harvestcast.streaming.scoring import stream_scoring
from tests.awkward import TRACKED_PRODUCT_KEYS, make_edge_case_tables, date_at_offset
from tests.support import (
    read_json_lines,
    load,
    collect_rows,
    parse_utc,
    write_tables,
)

FAST_BOOSTING_CONFIG = BoostingConfig(trees=10, depth=3, learning_rate=0.5)
INPUTS = FeatureConfig().inputs
OLD_TIMESTAMP = parse_utc("2024-01-01T00:00:00")


def make_constant_prices(days_by_market: dict[int, int]) -> list[tuple]:
    """Build synthetic price history with a price of 10 for every market, tracked product and day."""
    rows = [
        (m, key, key, date_at_offset(day), 10, 10, OLD_TIMESTAMP)
        for m in days_by_market
        for key in TRACKED_PRODUCT_KEYS
        for day in range(days_by_market[m])
    ]
    return [(quote_id, *row) for quote_id, row in enumerate(rows)]


def test_each_approved_request_triggers_retraining_once(spark, awkward, output):
    for _ in range(2):
        audit_rows = collect_rows(
            alarms.retraining_requests(spark, awkward, str(output))
        )
    assert {row["status"] for row in audit_rows} == {"approved", "rejected", "expired"}
    assert len(audit_rows) == len(
        {(row["market_id"], row["requested_at"]) for row in audit_rows}
    )
    assert spark.read.parquet(str(output / "start_retraining")).count() == [
        r["status"] for r in audit_rows
    ].count("approved")
    unused_decisions = read_json_lines(output / "reports/unused_retraining_decisions")
    assert {row["reason"] for row in unused_decisions} == {
        "invalid_subject",
        "no_answer",
        "nothing_waiting",
    }
    assert not {row["decision_id"] for row in unused_decisions} & {
        row["decision_id"] for row in audit_rows
    }


def test_scoring_new_run_date_preserves_earlier_records(spark, tmp_path, output):
    for day in (1, 2, 2):
        requests = [
            (day, 1, date_at_offset(day), "application/json", '{"price_basil": 3}')
        ]
        data_dir = write_tables(
            tmp_path / str(day),
            scoring_requests=requests,
            model_versions=make_edge_case_tables()["model_versions"],
        )
        assert {
            row.run_date
            for row in daily_scoring(spark, data_dir, str(output)).collect()
        } == {date_at_offset(day)}
    assert sorted(
        row.request_id
        for row in spark.read.parquet(str(output / "scored_records")).collect()
    ) == [1, 2]
    assert len(read_json_lines(output / "raw_predictions")) == 2
