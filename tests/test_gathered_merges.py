"""Tests that merging clean tables requires only one shuffle."""

from functools import partial

from harvestcast.columns import MONTH_PARTITION_COLUMNS, DAY_KEY
from harvestcast.functions.values import month_partition_columns
from harvestcast.operators.observations import merge_clean
from harvestcast.sources import datasets
from harvestcast.sources.merged_table import MergedTable
from tests.support import assert_same_rows
from tests.test_scale import get_executed_plan


def test_merge_clean_output_is_written_without_second_shuffle(
    spark, output, monkeypatch
):
    def make_clean_df(source_key, record_count=1):
        return (
            spark.range(90)
            .selectExpr(
                "id % 2 AS market_id",
                "DATE'2025-01-01' + int(id) AS date",
                f"{record_count}L AS source_record_count",
                f"'{source_key}' AS latest_source_key",
                "TIMESTAMP'2025-06-01' AS fetched_at_utc",
            )
            .withColumns(month_partition_columns())
        )

    table = MergedTable(spark, str(output), MONTH_PARTITION_COLUMNS).start_with(
        lambda: make_clean_df("a")
    )
    plan = get_executed_plan(merge_clean(table.read(), make_clean_df("b"), DAY_KEY))
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(year") == 1
    monkeypatch.delattr(datasets, "replace_partitions")
    table.merge(make_clean_df("b"), partial(merge_clean, keys=DAY_KEY), gathers=True)
    assert_same_rows(table.read(), make_clean_df("b", 2))
