"""Tests for model version registration and the manual approval workflow."""

import math
from datetime import date
from pathlib import Path

import pytest

from harvestcast import BoostingConfig
from harvestcast.operators import scoring
from harvestcast.plans import registration
from harvestcast.sources.registry import ModelRegistry
from tests.awkward import TARGETS, date_at_offset
from tests.support import assert_same_rows, read_json_lines, load, collect_rows

FAST_BOOSTING_CONFIG = BoostingConfig(trees=10, depth=3, learning_rate=0.5)


def stop(*_):
    raise InterruptedError


def test_registration_is_idempotent_after_interrupted_training(
    spark, awkward, output, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(ModelRegistry, "register", stop)
        registration.train_evaluate_register(
            spark, awkward, str(output), boosting=FAST_BOOSTING_CONFIG
        )
    entries = collect_rows(
        registration.train_evaluate_register(
            spark, awkward, str(output), boosting=FAST_BOOSTING_CONFIG
        )
    )
    assert_same_rows(
        registration.train_evaluate_register(
            spark, awkward, str(output), boosting=FAST_BOOSTING_CONFIG
        ),
        entries,
    )

    assert {entry["market_id"]: entry["version_no"] for entry in entries} == {
        1: 6,
        2: 2,
    }
    assert all(
        e["approval_status"] == scoring.PENDING
        and e["in_sample"]
        and 0 <= e["mae"] <= e["rmse"]
        for e in entries
    )
    versions_df = ModelRegistry(spark, str(output / "registry")).versions()
    assert versions_df.count() == len(load(awkward, "model_versions")) + 2
    new_version = versions_df.dropna(subset="trigger").first()
    assert spark.read.parquet(new_version.model_location).count() == 2
    assert [
        (len(r["metrics"]), len(r["inputs"]))
        for r in read_json_lines(Path(new_version.report_location))
    ] == [(6, 80)] * 2


def test_only_drifting_markets_with_enough_rows_are_retrained_once(
    spark, awkward, output
):
    for _ in range(2):
        candidates = collect_rows(
            registration.retrain_on_drift(
                spark, awkward, str(output), boosting=FAST_BOOSTING_CONFIG
            )
        )
    assert sorted(
        (row["market_id"], row["version_no"], row["target"]) for row in candidates
    ) == [
        (market_id, version, target)
        for market_id, version in ((1, 6), (2, 2))
        for target in TARGETS
    ]
    assert all(
        row["trigger_mape"] > 12 and math.isfinite(row["prediction"])
        for row in candidates
    )
    assert {row["date"] for row in candidates} == {
        date_at_offset(109),
        date_at_offset(44),
    }
    assert {
        row["market_id"]
        for row in read_json_lines(output / "reports/drifting_markets_too_short")
    } == {3, 5}
    approved_df = scoring.get_latest_approved(
        ModelRegistry(spark, str(output / "registry")).versions()
    )
    assert approved_df.filter("trigger IS NOT NULL").isEmpty()
    assert registration.retrain_on_drift(spark, awkward, threshold=1e9).isEmpty()
