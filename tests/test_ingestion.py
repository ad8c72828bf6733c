"""Tests for the raw zone output of the ingestion and backfill jobs."""

import json
from datetime import date

from harvestcast.plans import cleaning, ingestion
from harvestcast.sources.raw_zone import read_bundled_documents
from tests.awkward import make_edge_case_tables
from tests.support import (
    list_data_files,
    read_json_lines,
    collect_rows,
    parse_utc,
    write_tables,
)


def test_date_range_is_split_at_month_boundaries(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, backfill_runs=[(1, 1, "price", "A", "2022-01-15", "2022-03-02")]
    )
    windows = ingestion.monthly_windows(spark, data_dir).orderBy("window_no").collect()
    assert [(w.from_date, w.to_date) for w in windows] == [
        (date(2022, 1, 15), date(2022, 1, 31)),
        (date(2022, 2, 1), date(2022, 2, 28)),
        (date(2022, 3, 1), date(2022, 3, 2)),
    ]


def test_ingestion_is_idempotent_and_preserves_existing_files(
    spark, awkward, tmp_path, output
):
    partial_data_dir = write_tables(
        tmp_path / "half", fetch_log=make_edge_case_tables()["fetch_log"][:8]
    )
    ingestion.ingest_prices(spark, partial_data_dir, str(output))
    files_before = list_data_files(output / "raw_zone")
    for _ in range(2):
        outcomes_df = ingestion.ingest_prices(spark, awkward, str(output))

    assert files_before < list_data_files(output / "raw_zone")
    expected = [
        (f"market={r.market_id}/{r.object_key}", r.market_id, r.envelope)
        for r in outcomes_df.dropna().collect()
    ]
    raw_df = read_bundled_documents(spark, str(output / "raw_zone")).select(
        "source_key", "market_id", "file_text"
    )
    assert sorted(map(tuple, raw_df.collect())) == sorted(expected)
    assert (
        output / "raw_zone/source=price/year=2025/month=03/day=09/product_id=P0"
    ).is_dir()
    assert any(
        '"exact": 1.10, "big": 12345678901234567890123' in envelope
        for _, _, envelope in expected
    )


def test_cleaning_jobs_read_ingested_envelopes(spark, tmp_path, output):
    day = date(2022, 1, 1)
    fetched_at = parse_utc("2026-04-07T12:30:00")
    price_json = json.dumps(
        {"price_list": [{"date": "2022-01-01", "price_min": 10, "price_max": 12}]}
    )
    weather_json = json.dumps(
        {"daily": {"time": ["2022-01-01"], "temperature_2m_mean": [30.0]}}
    )
    attempts = [
        (
            1,
            1,
            5,
            "daily",
            "price",
            "A",
            None,
            None,
            None,
            day,
            day,
            fetched_at,
            200,
            price_json,
        ),
        (
            2,
            2,
            5,
            "daily",
            "weather",
            None,
            "1",
            "2",
            "UTC",
            day,
            day,
            fetched_at,
            200,
            weather_json,
        ),
    ]
    data_dir = write_tables(tmp_path / "data", fetch_log=attempts)
    raw_dir = str(output / "raw_zone")
    ingestion.ingest_prices(spark, data_dir, str(output))
    ingestion.ingest_weather(spark, data_dir, str(output))

    (price,) = cleaning.clean_prices(spark, None, raw_dir=raw_dir).collect()
    assert (
        price.market_id,
        price.product_id,
        price.price_mid,
        price.fetched_at_utc,
    ) == (
        5,
        "A",
        11,
        "2026-04-07T12:30:00Z",
    )
    (observation,) = cleaning.weather_observations(
        spark, None, raw_dir=raw_dir
    ).collect()
    assert (
        observation.market_id,
        observation.date,
        observation.temperature_2m_mean,
    ) == (5, day, 30)


def test_backfills_write_successful_responses_and_list_remaining_requests(
    spark, awkward, output
):
    for _ in range(2):
        requests = collect_rows(ingestion.backfill_prices(spark, awkward, str(output)))
    ingestion.backfill_weather(spark, awkward, str(output))

    assert len(read_json_lines(output / "raw_zone/source=price")) == 5
    assert len(read_json_lines(output / "raw_zone/source=weather")) == 4
    remaining = collect_rows(spark.read.parquet(str(output / "price_backfill/resume")))
    assert (
        len(requests) == 9
        and sorted(row["state"] for row in remaining) == ["failed"] + ["pending"] * 7
    )
    reasons = {
        row["run_id"]: row["reason"] for row in read_json_lines(output / "reports")
    }
    invalid_date_reasons = dict.fromkeys([15, 16, 17], "invalid_date")
    assert (
        reasons
        == {12: "no_products", 13: "no_products", 14: "reversed_range"}
        | invalid_date_reasons
    )
