"""Tests for physical query plans and the behaviour required to scale to large clusters."""

import json
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from harvestcast.columns import MONTH_PARTITION_COLUMNS
from harvestcast.jobs import JOBS
from harvestcast.operators import features, observations, scoring
from harvestcast.sources import datasets
from harvestcast.sources.files import Location, Scratch, get_shared_folder
from harvestcast.sources.tables import read_table, repartition_small_scan
from tests.awkward import date_at_offset
from tests.support import collect_rows, parse_utc, write_tables

LAZY_JOBS = """
    ingest_run_summary clean_label_text resolve_products expected_series weather_observations rolling_means
    lead_targets gap_backfill_plan feature_null_profile baseline_ranking median_imputation curation_audit
    recursive_week_forecast drift_drill mape_by_model_version latest_labelled_mape daily_alarm_states
    raw_zone_scan price_observations untranslated_names current_prices current_weather price_weather_wide
    daily_series forward_fill lag_features calendar_features duplicate_key_counts monthly_coverage
    approx_key_counts training_readiness split_date_ranges baseline_forecasts baseline_fold_metrics
    actual_vs_pred mape_by_run recent_comparisons recent_run_dates usable_actuals live_error_vs_persistence
    approx_error_quantiles
""".split()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plans_are_jvm_only_with_equi_joins_and_partitioned_windows(
    spark, awkward, name
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(JOBS[name](spark, awkward))
    assert not any(
        operator in plan for operator in ("Python", "CartesianProduct", "Broadcast")
    )
    assert plan.count("windowspecdefinition(") == plan.count(
        "windowspecdefinition(market_id"
    )


def test_price_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, awkward
):
    post_shuffle, pre_shuffle = get_executed_plan(
        observations.current_prices(read_table(spark, awkward, "price_history"))
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle
    assert "IsNotNull(product_id), IsNotNull(obs_date)" in pre_shuffle


def test_calendars_and_series_lists_share_one_history_scan(spark, awkward):
    daily_df = JOBS["daily_series"](spark, awkward)
    daily_df.collect()
    final_plan = get_executed_plan(daily_df).split("== Initial Plan ==")[0]
    assert (
        final_plan.count("FileScan"),
        final_plan.count("partial_count(raw_value"),
    ) == (2, 1)


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    scan_df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(scan_df, "id") is scan_df


def test_skewed_market_with_large_model_is_scored_in_chunks_across_tasks(spark):
    records_df = spark.range(0, 3_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 100 + id, 4) AS market_id", "id AS x"
    )
    stump_expr = "struct('t' AS target_name, array(0) AS split_input, array(2D * n) AS threshold, array(0D, 1D) AS leaf)"
    models_df = spark.range(4, 5).selectExpr(
        "id AS market_id",
        "array('x') AS feature_columns",
        "array(0D) AS fill_values",
        f"transform(sequence(1, 1500), n -> {stump_expr}) AS trees",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        scored_df = scoring.score(
            records_df, models_df, ["x"], load=records_df, chunk_rows=100
        ).withColumn("task", F.spark_partition_id())
        rows = scored_df.collect()
    assert len(rows) == 2_000 and all(
        row.predictions == {"t": row.id // 2} for row in rows
    )
    assert len({row.task for row in rows}) > 3
    join_lines = [
        line
        for line in get_executed_plan(scored_df).splitlines()
        if "Join" in line or "inputs#" in line and "Project" in line
    ]
    assert "FlatMapCoGroupsInArrow" in get_executed_plan(scored_df) and not any(
        "trees" in line or "model#" in line for line in join_lines
    )


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("mape_by_run", (193, 211)),
        ("export_scoring_input", (334, 399)),
        ("recursive_week_forecast", (392, 399)),
    ],
)
def test_history_is_pruned_to_required_dates_before_pivot(
    spark, tmp_path, monkeypatch, name, needed
):
    prices = [
        (
            day,
            1,
            "p",
            "basil",
            date_at_offset(day),
            1,
            2,
            parse_utc("2024-01-01T00:00:00"),
        )
        for day in range(400)
    ]
    data_dir = write_tables(
        tmp_path,
        price_history=prices,
        forecasts=[
            (1, date_at_offset(211), date_at_offset(d), *[1] * 5, "g")
            for d in (200, 210)
        ],
    )
    original_pivot = features.pivot_prices
    pivot_input_rows = []
    monkeypatch.setattr(
        features,
        "pivot_prices",
        lambda df, keys: pivot_input_rows.extend(collect_rows(df))
        or original_pivot(df, keys),
    )
    JOBS[name](spark, data_dir)
    assert sorted(row["date"] for row in pivot_input_rows) == [
        date_at_offset(day) for day in range(needed[0], needed[1] + 1)
    ]


def test_partition_filter_prunes_other_months(spark, output):
    stored_df = datasets.replace_dataset(
        spark.range(3).selectExpr("id", "2025 AS year", "int(id + 1) AS month"),
        str(output),
        MONTH_PARTITION_COLUMNS,
    )
    for file in (output / "year=2025/month=2").glob("part-*"):
        file.write_text("made-up damage, which fails any scan that opens this file")
    assert [
        row.id
        for row in datasets.filter_to_partitions(
            stored_df, MONTH_PARTITION_COLUMNS, ["year=2025/month=3"]
        ).collect()
    ] == [2]


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with Scratch(spark) as scratch:
        file = scratch.table(spark.range(1)).inputFiles()[0]
        assert (
            spark.conf.get("spark.checkpoint.dir") in file
            and Location(spark, file).exists()
        )
    assert not Location(spark, file).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
