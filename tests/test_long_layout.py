"""Tests for unpivoting stored wide features to long format, with one row per series and day."""

from harvestcast import FeatureConfig
from harvestcast.operators import layout, series
from harvestcast.sources.datasets import replace_dataset
from tests.support import assert_same_rows


def test_unpivots_wide_features_without_higher_order_functions(spark, output):
    config = FeatureConfig()
    series_expr = f"explode(array('price_{config.tracked_keys[0]}', 'price_made_up_a', 'price_made_up_b')) AS series"
    daily_df = spark.range(10).selectExpr(
        "1L AS market_id", series_expr, "date_from_unix_date(int(id)) AS date", "id"
    )
    long_df = series.series_features(
        daily_df.selectExpr("*", "double(nullif(id, 4) + hash(series)) AS raw_value"),
        config,
    )
    unpivoted_df = layout.to_long(
        replace_dataset(layout.to_wide(long_df, config), str(output))
    )
    assert (
        "lambdafunction"
        not in unpivoted_df._jdf.queryExecution().optimizedPlan().toJSON().lower()
    )
    assert_same_rows(unpivoted_df, long_df)
