"""Tests that model selection uses only the validation folds preceding the holdout set."""

import numpy as np
import pandas as pd
import pytest

from harvestcast import SplitConfig
from harvestcast.cli import build_parser, get_job_arguments
from harvestcast.learning import regressors
from harvestcast.learning.learners import load_model
from harvestcast.plans import training
from tests.support import read_json_lines
from tests.test_learning import make_synthetic_features
from tests.test_regressors import STEP_TARGET, predict_least_squares

LINE = "LinearRegression"
TREE = "DecisionTreeRegressor:maxDepth=1"


def test_selection_uses_validation_folds_and_ignores_holdout(spark, tmp_path, output):
    # The target is a step function, which favours the tree, but is steeply linear in the holdout set.
    features_pdf = pd.concat(
        [make_synthetic_features([1, 2]), make_synthetic_features([3], 50)],
        ignore_index=True,
    ).drop(columns="never")
    row_no = features_pdf.groupby("market_id").cumcount()
    has_folds = features_pdf.market_id < 3
    features_pdf.loc[row_no >= 80, STEP_TARGET] = 1000 * features_pdf.signal
    features_pdf.to_parquet(
        features_dir := str(tmp_path / "features.parquet"), index=False
    )
    result_pdf = training.select_regressor(
        spark, None, str(output), features_dir, [STEP_TARGET], [LINE, TREE]
    ).toPandas()
    linear_pdf, tree_pdf = (
        group
        for _, group in result_pdf[result_pdf.target == STEP_TARGET]
        .sort_values("market_id")
        .groupby("candidate_no")
    )

    fold_maes = []
    for start in (40, 60):
        validation_pdf = features_pdf[has_folds & row_no.between(start, start + 19)]
        errors = validation_pdf[STEP_TARGET] - predict_least_squares(
            features_pdf[has_folds & (row_no < start)], validation_pdf
        )
        fold_maes.append(errors.abs().groupby(validation_pdf.market_id).mean())
    assert list(linear_pdf.mean_mae) == pytest.approx(np.mean(fold_maes, axis=0))
    assert not linear_pdf.is_chosen.any() and linear_pdf.holdout_mae.isna().all()
    assert (
        list(tree_pdf.market_id),
        list(tree_pdf.fold_count),
        set(tree_pdf.model),
    ) == ([1, 2, 3], [2, 2, 0], {"decision_tree"})
    assert tree_pdf.is_chosen.all() and list(tree_pdf.holdout_mae > 1000) == [
        True,
        True,
        False,
    ]

    assert (
        load_model(spark, str(output / "model")).settings["estimator"]
        == "DecisionTreeRegressor"
    )
    assert (
        len(read_json_lines(output / "reports/regressor_choice"))
        == (result_pdf.fold_count > 0).sum()
    )
    high_min_rows_split = SplitConfig(min_training_rows=500)
    assert training.select_regressor(
        spark, None, str(output), features_dir, [STEP_TARGET], split=high_min_rows_split
    ).isEmpty()


def test_candidates_share_fold_data_and_selected_regressor_fits_each_fold_once(
    spark, tmp_path, monkeypatch
):
    make_synthetic_features([1]).drop(columns="never").to_parquet(
        features_dir := str(tmp_path / "features.parquet"), index=False
    )
    median_calls = []
    fit_calls = []
    original_medians = regressors.pooled_medians
    original_fit = regressors._fit_target
    monkeypatch.setattr(
        regressors,
        "pooled_medians",
        lambda *args: median_calls.append(args) or original_medians(*args),
    )
    monkeypatch.setattr(
        regressors,
        "_fit_target",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    result_df = training.select_regressor(
        spark, None, str(tmp_path / "chosen"), features_dir, [STEP_TARGET], [LINE, TREE]
    )
    assert (len(median_calls), len(fit_calls)) == (4, 6)

    assert {row.model for row in result_df.where("is_chosen").collect()} == {
        "decision_tree"
    }
    training.train_models(
        spark,
        None,
        str(tmp_path / "named"),
        features_dir,
        [STEP_TARGET],
        regressor=TREE,
    )
    selection_report, training_report = (
        read_json_lines(tmp_path / name / "reports/comparison_report")
        for name in ("chosen", "named")
    )
    assert selection_report == training_report


def test_cli_parses_candidate_list(spark):
    args = build_parser().parse_args(["select_regressor", "--candidates", LINE, TREE])
    assert get_job_arguments(args)["candidates"] == [LINE, TREE]
    with pytest.raises(ValueError, match="candidate"):
        training.select_regressor(spark, None, candidates=[])
