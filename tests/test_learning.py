"""Tests for trained models: holdout accuracy, data leakage, and saving and loading."""

from dataclasses import replace
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from harvestcast import BoostingConfig, DataError, SplitConfig
from harvestcast.definitions import build_sql_definition
from harvestcast.learning import per_market, regressors
from harvestcast.operators import imputation, scoring, splits
from harvestcast.plans import training
from harvestcast.sources.registry import load_models, save_models
from tests.brute_force import TARGETS, group_rows
from tests.support import (
    assert_same_rows,
    list_data_files,
    read_json_lines,
    collect_rows,
    run_sql,
    sample_dir,
)

FAST_BOOSTING_CONFIG = BoostingConfig(trees=20, depth=3, learning_rate=0.3)
INPUTS = ["signal", "noise", "gappy", "never"]
BOTH = ["target_next_day_a", "target_next_day_b"]


def make_synthetic_features(market_ids=(1, 2, 3), num_days=100):
    """Generate features with targets derived from `signal`, one partly null input and one all-null input."""
    market_pdfs = []
    for market_id in market_ids:
        rng = np.random.default_rng(market_id)
        signal = rng.uniform(0, 10, num_days)
        columns = {
            "market_id": market_id,
            "date": [date(2025, 1, 1) + timedelta(days=n) for n in range(num_days)],
            "signal": signal,
            "noise": rng.normal(size=num_days),
            "gappy": np.where(
                rng.random(num_days) < 0.3, np.nan, rng.normal(size=num_days)
            ),
            "never": np.nan,
            BOTH[0]: 3 * signal + 100,
            BOTH[1]: np.where(signal > 5, 50.0, 20.0),
        }
        market_pdfs.append(pd.DataFrame(columns))
    return pd.concat(market_pdfs, ignore_index=True)


def make_holdout_split(spark, features_pdf):
    features_df = spark.createDataFrame(
        pa.Table.from_pandas(features_pdf, preserve_index=False)
    )
    return splits.holdout_split(splits.labelled_rows(features_df, BOTH))


def mean_absolute_error(rows):
    return fmean(abs(row["actual"] - row["prediction"]) for row in rows)


@pytest.fixture
def features_dir(tmp_path):
    path = tmp_path / "features.parquet"
    pd.concat([make_synthetic_features(), make_synthetic_features([4], 43)]).to_parquet(
        path, index=False
    )
    return str(path)


@pytest.fixture(scope="module")
def training_mean_miss():
    """Return the holdout MAE on the sample data of a baseline that predicts each market's training mean."""
    modeling_pdf, split_pdf = (
        run_sql(build_sql_definition(name), sample_dir()).to_pandas()
        for name in ("modeling_frame", "holdout_split")
    )
    joined_pdf = modeling_pdf.merge(split_pdf).set_index("market_id")
    train_means = (
        joined_pdf[joined_pdf.role == "train"].groupby("market_id")[TARGETS].mean()
    )
    return (
        (joined_pdf[joined_pdf.role == "validation"][TARGETS] - train_means)
        .abs()
        .to_numpy()
        .mean()
    )


def test_per_market_forecasts_ignore_other_markets_and_validation_labels(spark):
    all_markets_df = per_market.forecast_validation(
        make_holdout_split(spark, make_synthetic_features()),
        INPUTS,
        BOTH,
        FAST_BOOSTING_CONFIG,
    )
    assert mean_absolute_error(collect_rows(all_markets_df)) < 1
    single_market_pdf = make_synthetic_features([2]).sample(frac=1, random_state=0)
    single_market_pdf.loc[single_market_pdf.index >= 80, BOTH] = -1.0
    single_market_pdf.loc[99, INPUTS] = 1e6
    forecasts_df = per_market.forecast_validation(
        make_holdout_split(spark, single_market_pdf), INPUTS, BOTH, FAST_BOOSTING_CONFIG
    )
    unchanged_filter = "market_id = 2 AND date < '2025-04-10'"
    assert_same_rows(
        forecasts_df.where(unchanged_filter).drop("actual"),
        all_markets_df.where(unchanged_filter).drop("actual"),
    )


def test_reloaded_models_reproduce_predictions_with_both_scorers(spark, tmp_path):
    split_df = make_holdout_split(spark, make_synthetic_features())
    expected_df = per_market.forecast_validation(
        split_df, INPUTS, BOTH, FAST_BOOSTING_CONFIG
    ).select("market_id", "date", "target", "prediction")
    train_df = split_df.where("role = 'train'")
    validation_df = split_df.where("role = 'validation'")
    save_models(
        per_market.fit_models(train_df, INPUTS, BOTH, FAST_BOOSTING_CONFIG),
        str(tmp_path / "model"),
    )
    models_df = load_models(spark, str(tmp_path / "model"))
    reordered_df = validation_df.select(*reversed(split_df.columns))
    for scored_df in (
        per_market.score_feature_rows(reordered_df, models_df, ["date"]),
        scoring.score(reordered_df, models_df, INPUTS[::-1]),
    ):
        assert_same_rows(
            scored_df.select(
                "market_id",
                "date",
                F.explode("predictions").alias("target", "prediction"),
            ),
            expected_df,
        )
    with pytest.raises(DataError, match="noise"):
        per_market.score_feature_rows(validation_df.drop("noise"), models_df, ["date"])

    imputed_df = imputation.impute_medians(
        split_df.withColumn("gap", F.isnull("gappy")), ["gappy"]
    ).where("gap")
    assert_same_rows(
        models_df.selectExpr("market_id", "fill_values[2] AS gappy"),
        imputed_df.select("market_id", "gappy").distinct(),
    )


def test_global_model_trains_on_all_partitions_without_validation_leakage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(regressors, "ROWS_PER_TASK", 100)
    features_pdf = make_synthetic_features()
    forecast_dfs = []
    for name in ("given", "spoiled"):
        features_pdf.to_parquet(tmp_path / name, index=False)
        holdout_df = training.holdout_forecasts(
            spark,
            None,
            None,
            str(tmp_path / name),
            boosting=replace(FAST_BOOSTING_CONFIG, trees=6),
        )
        forecast_dfs.append(holdout_df.where("date < '2025-04-10'"))
        features_pdf.loc[features_pdf.date >= date(2025, 3, 22), BOTH] = -1.0
        features_pdf.loc[features_pdf.date == date(2025, 4, 10), INPUTS] = 1e6
    assert mean_absolute_error(collect_rows(forecast_dfs[0])) < 1
    assert_same_rows(*(df.drop("actual") for df in forecast_dfs))


def test_error_curve_decreases_and_flags_one_best_tree_count(spark, features_dir):
    curve = collect_rows(
        training.boosting_error_curve(
            spark,
            None,
            features_dir=features_dir,
            every=8,
            boosting=FAST_BOOSTING_CONFIG,
        )
    )
    for points in group_rows(curve, "target").values():
        points.sort(key=lambda point: point["tree_count"])
        assert [
            (p["tree_count"], p["train_rows"], p["validation_rows"]) for p in points
        ] == [(n, 240, 60) for n in (8, 16, 20)]
        assert (
            points[0]["train_rmse"] > points[1]["train_rmse"] > points[2]["train_rmse"]
        )
        assert [p for p in points if p["is_best"]] == [
            min(points, key=lambda point: point["validation_rmse"])
        ]


@pytest.mark.parametrize(
    "make_regressor",
    [
        lambda: LinearRegression(regParam=1e-6),
        lambda: regressors.create_gbt_regressor(
            replace(FAST_BOOSTING_CONFIG, trees=3, depth=4)
        ),
    ],
)
def test_accepts_custom_regressor(spark, features_dir, make_regressor):
    forecasts_df = training.single_target_forest(
        spark, None, None, features_dir, BOTH[:1], regressor=make_regressor()
    )
    assert forecasts_df.columns == ["market_id", "date", "actual", "prediction"]
    assert mean_absolute_error(collect_rows(forecasts_df)) < 1


def test_inputs_exclude_targets_and_invalid_columns_raise(spark):
    features_df = spark.createDataFrame(make_synthetic_features([1], 3))
    assert (
        splits.resolve_inputs(splits.labelled_rows(features_df, BOTH[:1]), BOTH[:1])
        == INPUTS
    )
    with pytest.raises(DataError, match="target_next_day_c"):
        splits.resolve_targets(features_df, ["target_next_day_c"])
    with pytest.raises(DataError, match="no target"):
        splits.resolve_targets(features_df.drop(*BOTH))
    with pytest.raises(DataError, match="remark"):
        splits.resolve_inputs(features_df.withColumn("remark", F.lit("x")), BOTH)


def test_training_saves_models_and_reports_and_overwrites_on_rerun(
    spark, features_dir, output
):
    training.train_models(
        spark, None, str(output), features_dir, boosting=FAST_BOOSTING_CONFIG
    )
    metrics = collect_rows(
        training.train_models(
            spark,
            None,
            str(output),
            features_dir,
            BOTH[:1],
            boosting=FAST_BOOSTING_CONFIG,
        )
    )
    assert {(row["market_id"], row["target"]) for row in metrics} == {
        (m, t) for m in (1, 2, 3) for t in (BOTH[0], "overall")
    }
    assert {
        (r["train_rows"], r["validation_rows"], r["fold_count"], r["winner"])
        for r in metrics
    } == {(80, 20, 3, "gbt")}
    assert {(r["train_end"], r["validation_start"]) for r in metrics} == {
        (date(2025, 3, 21), date(2025, 3, 22))
    }

    models = collect_rows(spark.read.parquet(str(output / "model")))
    assert [
        (m["fitted_rows"], m["feature_columns"], m["targets"], len(m["trees"]))
        for m in models
    ] == [(100, INPUTS, BOTH[:1], 20)] * 3
    reports_dir = output / "reports"
    assert read_json_lines(reports_dir / "markets_too_short") == [
        {"market_id": 4, "labelled_rows": 43, "required_rows": 44}
    ]
    assert [
        summary["settings"]["trees"]
        for summary in read_json_lines(reports_dir / "training_summary")
    ] == [20] * 3
    for comparison in read_json_lines(reports_dir / "comparison_report"):
        gbt_folds = [
            fold
            for fold in comparison["folds"]
            if (fold["model"], fold["target"]) == ("gbt", "overall")
        ]
        assert [fold["train_rows"] for fold in gbt_folds] == [40, 60, 80]
        (overall,) = group_rows(metrics, "market_id", "target")[
            comparison["market_id"], "overall"
        ]
        assert gbt_folds[-1]["mae"] == overall["mae"]


def test_preserves_existing_models_when_no_market_has_enough_data(
    spark, features_dir, output
):
    training.train_models(
        spark, None, str(output), features_dir, boosting=FAST_BOOSTING_CONFIG
    )
    files_before = list_data_files(output / "model") | list_data_files(
        output / "reports/metrics"
    )
    strict_split_config = SplitConfig(min_training_rows=500)
    assert training.train_models(
        spark,
        None,
        str(output),
        features_dir,
        split=strict_split_config,
        boosting=FAST_BOOSTING_CONFIG,
    ).isEmpty()
    assert (
        list_data_files(output / "model") | list_data_files(output / "reports/metrics")
        == files_before
    )
    assert len(read_json_lines(output / "reports/markets_too_short")) == 4


def test_backtest_ranks_models_for_single_market_with_linear_trend(spark, tmp_path):
    prices_pdf = pd.DataFrame(
        {
            "date": pd.date_range("2025-01-01", periods=80).astype(str),
            "price": np.arange(100.0, 180.0),
        }
    )
    prices_pdf.assign(target_next_day_price=prices_pdf.price + 1).to_parquet(
        tmp_path / "one.parquet"
    )
    split_config = SplitConfig(validation_share=0.25, folds=2)
    ranking_df = training.model_backtest(
        spark,
        None,
        features_dir=str(tmp_path / "one.parquet"),
        split=split_config,
        boosting=FAST_BOOSTING_CONFIG,
    )
    first, second, third = (
        ranking_df.where("target = 'overall'").orderBy("model_rank").collect()
    )
    assert (
        first.model,
        first.fold_count,
        first.mean_mae,
        first.mean_rmse,
        first.is_winner,
    ) == (
        "persistence",
        2,
        1,
        1,
        True,
    )
    assert (second.model, second.mean_mae, second.mean_rmse) == ("seasonal_naive", 7, 7)
    assert third.model == "gbt" and third.mean_mae <= third.mean_rmse


def test_saved_models_score_latest_days_with_missing_inputs(spark, awkward, output):
    predictions = collect_rows(
        training.score_with_saved_model(
            spark, awkward, str(output), boosting=FAST_BOOSTING_CONFIG
        )
    )
    assert {
        market_id: len(rows)
        for market_id, rows in group_rows(predictions, "market_id").items()
    } == {1: 150, 2: 150}
    assert all(
        np.isfinite(row["prediction"])
        and (row["forecast_date"] - row["date"]).days == 1
        for row in predictions
    )
    assert_same_rows(
        training.score_with_saved_model(
            spark, awkward, model_dir=str(output / "model")
        ),
        predictions,
    )
