"""Tests that pooled gradient boosting matches MLlib while avoiding its shuffles. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor

from harvestcast import BoostingConfig
from harvestcast.learning import regressors
from harvestcast.sources.files import Location, get_shared_folder

SMALL_BOOSTING_CONFIG = BoostingConfig(trees=4)


def make_training_df(spark, num_rows, cardinality, num_partitions):
    get_shared_folder(spark)
    rng = np.random.default_rng(num_rows)
    features = rng.integers(0, cardinality, (num_rows, 12)).astype(float)
    features[:, 0] = 5
    table = pa.table(
        {
            "x": list(features),
            "label": features[:, 1] * features[:, 2] + rng.normal(size=num_rows),
        }
    )
    df = (
        spark.createDataFrame(table)
        .repartition(num_partitions, "label")
        .sortWithinPartitions("label")
    )
    return df.select(array_to_vector("x").alias("features"), "label").localCheckpoint()


def to_mllib_estimator(estimator):
    return GBTRegressor(
        **{
            p.name: estimator.getOrDefault(p)
            for p in estimator.params
            if estimator.isSet(p)
        }
    )


def predictions(model, df):
    return model.transform(df).select("prediction").toArrow()["prediction"].to_numpy()


@pytest.mark.parametrize(
    ("rows", "values", "config"),
    [
        (300, 1000, replace(SMALL_BOOSTING_CONFIG, trees=22)),
        (
            400,
            1000,
            replace(
                SMALL_BOOSTING_CONFIG, bins=256, depth=2, row_share=1, input_share=1
            ),
        ),
        (60, 3, replace(SMALL_BOOSTING_CONFIG, row_share=0.3, input_share=0.1)),
        (30, 1, SMALL_BOOSTING_CONFIG),
        (1, 1000, SMALL_BOOSTING_CONFIG),
    ],
)
def test_single_partition_predictions_match_mllib_exactly(spark, rows, values, config):
    train_df = make_training_df(spark, rows, values, 1)
    estimator = regressors.create_gbt_regressor(config)
    assert np.array_equal(
        *(
            predictions(gbt.fit(train_df), train_df)
            for gbt in (estimator, to_mllib_estimator(estimator))
        )
    )


def test_multi_partition_model_matches_mllib_after_save_and_load(spark, tmp_path):
    train_df = make_training_df(spark, 60_000, 1000, 5)
    estimator = regressors.create_gbt_regressor(replace(SMALL_BOOSTING_CONFIG, depth=4))
    estimator.fit(train_df).save(str(tmp_path / "model"))
    loaded_model = GBTRegressionModel.load(str(tmp_path / "model"))
    assert np.allclose(
        predictions(loaded_model, train_df),
        predictions(to_mllib_estimator(estimator).fit(train_df), train_df),
        rtol=1e-9,
    )


def test_shuffle_count_does_not_grow_with_tree_count(spark):
    train_df = make_training_df(spark, 300, 1000, 3)
    jvm_context = spark.sparkContext._jsc.sc()

    def count_shuffles(num_trees):
        start_shuffle_id = jvm_context.newShuffleId()
        regressors.create_gbt_regressor(
            replace(SMALL_BOOSTING_CONFIG, trees=num_trees)
        ).fit(train_df)
        return jvm_context.newShuffleId() - start_shuffle_id

    assert count_shuffles(5) == count_shuffles(1)


def test_fit_cleans_up_checkpoints(spark):
    train_df = make_training_df(spark, 300, 1000, 2)
    checkpoint_dir = Location(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(checkpoint_dir.child_names())
    regressors.create_gbt_regressor(
        replace(SMALL_BOOSTING_CONFIG, trees=21, depth=1)
    ).fit(train_df)
    assert set(checkpoint_dir.child_names()) <= existing_checkpoints


def test_fit_respects_non_default_loss_type(spark):
    train_df = make_training_df(spark, 300, 1000, 1)
    estimator = regressors.create_gbt_regressor(
        replace(SMALL_BOOSTING_CONFIG, trees=2, depth=2)
    )
    estimator.setLossType("absolute")
    assert np.array_equal(
        *(
            predictions(gbt.fit(train_df), train_df)
            for gbt in (estimator, to_mllib_estimator(estimator))
        )
    )
