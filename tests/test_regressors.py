"""End-to-end tests for training MLlib regressors and scoring with the saved models."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import LinearRegression

from harvestcast import BoostingConfig, DataError, SplitConfig
from harvestcast.cli import build_parser, get_job_arguments
from harvestcast.learning import regressors
from harvestcast.learning.learners import create_learner, load_model
from harvestcast.plans import training
from harvestcast.sources.features import read_features
from tests.support import read_json_lines, collect_rows
from tests.test_learning import BOTH, INPUTS, make_synthetic_features

USED_INPUTS = INPUTS[:3]
STEP_TARGET = BOTH[1]


@pytest.fixture
def frame():
    """Synthetic features for markets with three folds, two folds and too little history for any fold."""
    return pd.concat(
        [
            make_synthetic_features([1, 2]),
            make_synthetic_features([3], 60),
            make_synthetic_features([4], 43),
        ]
    ).drop(columns="never")


@pytest.fixture
def features_dir(frame, tmp_path):
    frame.to_parquet(tmp_path / "features.parquet", index=False)
    return str(tmp_path / "features.parquet")


def predict_least_squares(train_pdf, test_pdf):
    """Return least-squares predictions, imputing missing values with the lower median of the training rows."""
    medians = train_pdf[USED_INPUTS].quantile(0.5, interpolation="lower")
    x_train, x_test = (
        pdf[USED_INPUTS].fillna(medians).assign(intercept=1.0).to_numpy()
        for pdf in (train_pdf, test_pdf)
    )
    return x_test @ np.linalg.lstsq(x_train, train_pdf[STEP_TARGET])[0]


def test_fold_holdout_and_final_models_use_their_own_training_rows(
    spark, frame, features_dir, output
):
    result_df = training.train_with_regressor(
        spark, None, str(output), features_dir, [STEP_TARGET], LinearRegression()
    )
    actual_pdf = (
        result_df.where(f"target = '{STEP_TARGET}'")
        .toPandas()
        .set_index("market_id")
        .sort_index()
    )

    features_pdf = frame[frame.market_id < 4].reset_index(drop=True)
    row_count = features_pdf.groupby("market_id").date.transform("size")
    row_no = features_pdf.groupby("market_id").cumcount()
    fold_size = np.maximum(14, row_count // 5)
    fold_maes = []
    for fold_offset in (1, 2, 3):
        start = (row_count - fold_offset * fold_size).where(
            lambda start_row: start_row >= 30
        )
        validation_pdf = features_pdf[(row_no >= start) & (row_no < start + fold_size)]
        errors = validation_pdf[STEP_TARGET] - predict_least_squares(
            features_pdf[row_no < start], validation_pdf
        )
        fold_maes.append(errors.abs().groupby(validation_pdf.market_id).mean())
    assert list(actual_pdf.fold_count) == [3, 3, 2] and set(actual_pdf.winner) == {
        "linear_regression"
    }
    assert list(actual_pdf.mae) == pytest.approx(list(fold_maes[0]))
    assert list(actual_pdf.backtest_mae) == pytest.approx(
        list(pd.concat(fold_maes, axis=1).mean(axis=1))
    )
    assert list(actual_pdf.prediction) == pytest.approx(
        predict_least_squares(features_pdf, features_pdf.groupby("market_id").tail(1))
    )

    assert [
        row["market_id"]
        for row in read_json_lines(output / "reports/markets_too_short")
    ] == [4]
    summaries = read_json_lines(output / "reports/training_summary")
    assert [summary["settings"]["estimator"] for summary in summaries] == [
        "LinearRegression"
    ] * 3
    model_card = json.loads((output / "model/model_card.json").read_text())
    assert (model_card["inputs"], model_card["targets"], model_card["fitted_rows"]) == (
        USED_INPUTS,
        [STEP_TARGET],
        260,
    )


def scaled_regression():
    return Pipeline(
        stages=[
            StandardScaler(inputCol="features", outputCol="scaled"),
            LinearRegression(featuresCol="scaled"),
        ]
    )


@pytest.mark.parametrize(
    "make_estimator",
    [lambda: regressors.create_random_forest(3, 3).setLabelCol("y"), scaled_regression],
)
def test_saved_model_reproduces_predictions_via_load_model_and_plain_mllib(
    spark, features_dir, tmp_path, make_estimator
):
    features_df = read_features(spark, features_dir)
    model_path = str(tmp_path / "model")
    model = regressors.fit_regressors(features_df, USED_INPUTS, BOTH, make_estimator())
    model.save(spark, model_path)
    expected_rows = collect_rows(
        model.score(features_df, ["date"]).orderBy("market_id", "date")
    )

    new_session = spark.newSession()
    loaded_model = load_model(new_session, model_path)
    input_df = new_session.read.parquet(features_dir).select(
        "date", "market_id", *USED_INPUTS[::-1]
    )
    assert (
        collect_rows(
            loaded_model.score(input_df.fillna(float("nan")), ["date"]).orderBy(
                "market_id", "date"
            )
        )
        == expected_rows
    )
    mllib_df = (
        PipelineModel.load(f"{model_path}/pipeline")
        .transform(input_df)
        .orderBy("market_id", "date")
        .select(f"{STEP_TARGET}_pred")
    )
    assert [row[0] for row in mllib_df.collect()] == [
        dict(row["predictions"])[STEP_TARGET] for row in expected_rows
    ]
    with pytest.raises(DataError, match="gappy"):
        loaded_model.score(input_df.drop("gappy"), ["date"])


def test_rerun_replaces_model_of_different_type_only_on_success(
    spark, features_dir, output, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def get_scored_market_ids():
        scored_df = training.score_with_saved_model(
            spark, None, None, features_dir, str(output / "model"), 1
        )
        return {row.market_id for row in scored_df.collect()}

    train_kwargs = {
        "features_dir": features_dir,
        "targets": [STEP_TARGET],
        "split": SplitConfig(folds=1),
    }
    with pytest.raises(DataError, match="no model"):
        get_scored_market_ids()
    training.train_models(
        spark,
        None,
        str(output),
        **train_kwargs,
        regressor="DecisionTreeRegressor:maxDepth=2",
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(training, "_training_summary", raise_interrupted)
        training.train_models(
            spark, None, str(output), **train_kwargs, boosting=BoostingConfig(trees=2)
        )
    high_min_rows_kwargs = train_kwargs | {"split": SplitConfig(min_training_rows=500)}
    assert training.train_with_regressor(
        spark, None, str(output), **high_min_rows_kwargs
    ).isEmpty()
    assert {row["winner"] for row in read_json_lines(output / "reports/metrics")} == {
        "decision_tree"
    }
    assert get_scored_market_ids() == {1, 2, 3, 4}

    training.train_models(
        spark, None, str(output), **train_kwargs, boosting=BoostingConfig(trees=2)
    )
    assert get_scored_market_ids() == {1, 2, 3}


def test_cli_parses_regressor_spec(spark):
    args = build_parser().parse_args(
        ["train_models", "--regressor", "LinearRegression:regParam=0.5,loss=huber"]
    )
    settings = create_learner(get_job_arguments(args)["regressor"]).settings
    assert (settings["estimator"], settings["regParam"], settings["loss"]) == (
        "LinearRegression",
        0.5,
        "huber",
    )
    with pytest.raises(ValueError, match="Oracle"):
        create_learner("Oracle")
