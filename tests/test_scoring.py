"""Tests for the files that scoring and curation exchange with external systems."""

from collections import Counter
from datetime import date

import pytest

from harvestcast import FeatureConfig
from harvestcast.plans import scoring
from tests.brute_force import group_rows
from tests.support import list_data_files, read_json_lines, collect_rows


def test_payload_matches_manifest_and_rerun_overwrites_only_its_run_date(
    spark, awkward, output
):
    payload_dir = output / "scoring_input/payload"
    scoring.export_scoring_input(
        spark, awkward, str(output), run_date=date(2025, 8, 31), lookback_days=1
    )
    initial_files = list_data_files(payload_dir)
    for lookback in (0, 30):
        scoring.export_scoring_input(
            spark, awkward, str(output), lookback_days=lookback
        )
    assert list_data_files(payload_dir / "run_date=2025-08-31") == initial_files

    manifest_df = spark.read.parquet(str(output / "scoring_input/manifest")).filter(
        "run_date = '2025-09-01'"
    )
    for market_id, rows in group_rows(
        collect_rows(manifest_df.orderBy("row_id")), "market_id"
    ).items():
        records = [
            line["instances"][0]
            for line in read_json_lines(
                payload_dir / f"run_date=2025-09-01/market_id={market_id}"
            )
        ]
        assert len(rows) <= 30 and [record["date"] for record in records] == [
            str(row["date"]) for row in rows
        ]
        assert all(
            list(record) == ["date", *FeatureConfig().inputs] for record in records
        )


def test_writes_one_line_per_scored_request_and_reports_unscored_reasons(
    spark, awkward, output
):
    for _ in range(2):
        scored_rows = collect_rows(
            scoring.daily_scoring(spark, awkward, str(output)).orderBy(
                "request_id", "position"
            )
        )
    for run_date, rows in group_rows(scored_rows, "run_date").items():
        lines = [
            line["predictions"]
            for line in read_json_lines(output / f"raw_predictions/run_date={run_date}")
        ]
        assert [records for records in lines if any(records)] == [
            [
                {row["target"]: row["prediction"] for row in record}
                for record in group_rows(request, "position").values()
            ]
            for request in group_rows(rows, "request_id").values()
        ]
    assert Counter(
        row["reason"] for row in read_json_lines(output / "reports/unscored_requests")
    ) == {
        "unsupported_content_type": 3,
        "invalid_json": 22,
        "not_object_or_array": 8,
        "no_records": 12,
        "no_approved_model": 2,
    }
