"""Tests for incremental merges: rewriting only affected partitions, exactly-once semantics and crash recovery."""

from datetime import date

import pytest

from harvestcast.columns import MONTH_PARTITION_COLUMNS
from harvestcast.plans import history
from harvestcast.sources.files import Location
from harvestcast.sources.merged_table import MergedTable
from tests.awkward import (
    make_edge_case_tables,
    date_at_offset,
    make_price_envelope,
    make_raw_document_rows,
)
from tests.brute_force import ExpectedResults
from tests.support import assert_same_rows, list_data_files, collect_rows, write_tables


def make_counters_df(spark, *rows):
    return spark.createDataFrame(rows, "month int, total bigint")


def add_up(stored, batch):
    return stored.union(batch).groupBy("month").sum("total").toDF("month", "total")


@pytest.mark.parametrize("marker", ["pending.json", "staged/1", "applied/1"])
def test_interrupted_merge_is_applied_exactly_once(spark, output, monkeypatch, marker):
    original_write_text = Location.write_text

    def fail_on_marker(location, text=""):
        if location.qualified().endswith(marker):
            raise InterruptedError
        original_write_text(location, text)

    table = MergedTable(spark, str(output), ["month"]).start_with(
        lambda: make_counters_df(spark, (1, 1), (2, 1))
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Location, "write_text", fail_on_marker)
        table.merge(make_counters_df(spark, (2, 10), (3, 10)), add_up)

    table = MergedTable(spark, str(output), ["month"])
    if table.batch_count == 1:
        table.merge(make_counters_df(spark, (2, 10), (3, 10)), add_up)
    assert sorted(map(tuple, table.read().collect())) == [(1, 1), (2, 11), (3, 10)]


def test_upsert_rewrites_only_affected_partitions_and_rerun_is_noop(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "data", price_history=make_edge_case_tables()["price_history"]
    )
    history.upsert_prices(spark, data_dir, str(output))
    files_before = list_data_files(output / "prices")

    write_tables(
        tmp_path / "data",
        raw_documents=make_raw_document_rows(
            [(1, make_price_envelope("P0", [(date(2025, 1, 9), 1, 2)]))]
        ),
    )
    merged = collect_rows(history.upsert_prices(spark, data_dir, str(output)))
    files_after = list_data_files(output / "prices")
    assert {file.parent for file in files_before ^ files_after} == {
        output / "prices/year=2025/month=1"
    }

    assert_same_rows(history.upsert_prices(spark, data_dir, str(output)), merged)
    assert list_data_files(output / "prices") == files_after


def test_incremental_refresh_matches_full_rebuild(spark, awkward, tmp_path, output):
    tables = make_edge_case_tables()
    first_batch = sorted(tables["raw_documents"])[:12]
    history.refresh_features(
        spark,
        write_tables(tmp_path / "early", **tables | {"raw_documents": first_batch}),
        str(output),
    )
    refreshed = collect_rows(history.refresh_features(spark, awkward, str(output)))

    expected = ExpectedResults(awkward)
    assert_same_rows(
        spark.read.parquet(str(output / "series_features")).drop(
            *MONTH_PARTITION_COLUMNS
        ),
        expected.rebuilt_features,
    )
    record_count = (
        spark.read.parquet(str(output / "prices"))
        .groupBy()
        .sum("source_record_count")
        .first()[0]
    )
    assert record_count == sum(
        row["source_record_count"] for row in expected.upsert_prices
    )

    files = list_data_files(output)
    assert_same_rows(history.refresh_features(spark, awkward, str(output)), refreshed)
    assert list_data_files(output) == files


def test_refresh_reads_history_from_unaffected_partitions(spark, tmp_path, output):
    # A synthetic correction on the first day of a month, and a price dated long after the history ends.
    late_arrivals = [
        (1, make_price_envelope("P0", [(day, 1, 2)], None, product_desc_en="Basil"))
        for day in (date(2025, 1, 1), date_at_offset(290))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **make_edge_case_tables()
        | {"raw_documents": make_raw_document_rows(late_arrivals)}
    )
    assert_same_rows(
        history.refresh_features(spark, data_dir, str(output)),
        list(ExpectedResults(data_dir).refresh_features),
    )
    stored = spark.read.parquet(str(output / "series_features")).drop(
        *MONTH_PARTITION_COLUMNS
    )
    assert_same_rows(stored, ExpectedResults(data_dir).rebuilt_features)
