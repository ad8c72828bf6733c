"""Tests for task counts, shuffles and training data copies when fitting a global model across all markets."""

import time
from threading import Barrier

import pytest
from pyspark.ml.regression import LinearRegression

from harvestcast.learning import regressors
from harvestcast.session import run_concurrently


@pytest.fixture
def days(spark):
    target_exprs = (f"{n}D * id AS t{n}" for n in range(5))
    return spark.range(100).selectExpr(
        "id AS market_id", "DATE'2025-01-01' AS date", "id AS x", *target_exprs
    )


def test_partition_size_grows_before_partition_count(days, monkeypatch):
    partitions_per_fit = []
    monkeypatch.setattr(regressors, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(
        regressors,
        "_fit_target",
        lambda _, df, __: partitions_per_fit.append(df.rdd.glom().collect()) or [],
    )
    regressors.fit_regressors(days, ["x"], ["t1"], LinearRegression())
    assert (len(partitions_per_fit[0]), sum(map(len, partitions_per_fit[0]))) == (
        12,
        100,
    )
    assert [
        regressors._num_fit_partitions(num_rows) for num_rows in (3_000_000, 30_000_000)
    ] == [12, 120]


def test_large_fits_run_serially_with_two_concurrent_targets(spark, days, monkeypatch):
    running = []
    calls = []
    targets = [f"t{n}" for n in range(5)]

    def fake_fit_target(_estimator, _train_df, target):
        running.append(target)
        time.sleep(0.3)
        calls.append((target, len(running)))
        running.remove(target)
        return []

    monkeypatch.setattr(regressors, "LARGE_FIT_ROWS_PER_CORE", 0)
    monkeypatch.setattr(regressors, "_fit_target", fake_fit_target)
    run_concurrently(
        spark,
        *[lambda: regressors.fit_regressors(days, ["x"], targets, LinearRegression())]
        * 2,
    )
    assert sorted(target for target, _ in calls) == sorted(targets * 2)
    assert max(concurrency for _, concurrency in calls) == 2


def test_fit_cleans_up_training_data_shuffle(spark, days):
    shuffles = spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
    with regressors._cached_with_shuffle_cleanup(
        days.repartition(3, "market_id")
    ) as cached_df:
        assert len(cached_df.collect()) == 100
        latest_shuffle_id = max(map(int, shuffles.keys().mkString(" ").split()))
    assert not shuffles.contains(latest_shuffle_id)


def test_fit_cleans_up_median_imputation_shuffles(spark, days):
    def get_shuffle_ids():
        return set(
            spark.sparkContext._jsc.sc()
            .env()
            .mapOutputTracker()
            .shuffleStatuses()
            .keys()
            .mkString(" ")
            .split()
        )

    shuffle_ids_before = get_shuffle_ids()
    fitted = regressors.fit_regressors(
        days.repartition("market_id"), ["x"], ["t1"], LinearRegression()
    )
    assert (fitted.fitted_rows, fitted.fill_values) == (100, {"x": 49})
    assert get_shuffle_ids() <= shuffle_ids_before


def test_large_gbt_fits_run_all_targets_concurrently(days, monkeypatch):
    targets = [f"t{n}" for n in range(5)]
    barrier = Barrier(len(targets), timeout=20)
    arrival_indices = []
    monkeypatch.setattr(regressors, "LARGE_FIT_ROWS_PER_CORE", 0)
    monkeypatch.setattr(
        regressors,
        "_fit_target",
        lambda *_: arrival_indices.append(barrier.wait()) or [],
    )
    regressors.fit_regressors(days, ["x"], targets, regressors.create_gbt_regressor())
    assert sorted(arrival_indices) == [0, 1, 2, 3, 4]
