"""Tests for raw zone directory trees: distributed file listing, ingestion and streaming reads."""

import json
import shutil
from datetime import date

import pytest

from harvestcast.columns import WEATHER_COLUMNS
from harvestcast.plans import cleaning, ingestion
from harvestcast.sources import file_trees
from harvestcast.streaming.cleaning import stream_clean_prices
from tests.awkward import date_at_offset, make_price_envelope
from tests.brute_force import pick
from tests.support import (
    assert_same_rows,
    read_json_lines,
    load,
    parse_utc,
    write_tables,
)

EARLY = "2025-01-01T00:00:00Z"
LATE = "2025-09-01T00:00:00Z"
LANDED_AT = parse_utc("2025-12-01T00:00:00")


def write_raw_files(raw_dir, files):
    for name, text in files.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_text(text, "utf-8")


def expected_features_with_lineage(expected):
    """Return the expected rows of a full feature build, each with the lineage of its cleaned source row."""
    lineage, lineage_columns = {}, ("latest_source_key", "source_record_count")
    for row in sorted(expected.keyed_prices, key=lambda row: row["product_id"]):
        if row["price_mid"] is not None:
            lineage[row["market_id"], f"price_{row['product_key']}", row["date"]] = (
                pick(row, *lineage_columns)
            )
    for row in expected.stream_clean_weather:
        lineage |= {
            (row["market_id"], m, row["date"]): pick(row, *lineage_columns)
            for m in WEATHER_COLUMNS
            if row[m] is not None
        }
    null_lineage = dict.fromkeys(lineage_columns)
    return [
        row | lineage.get((row["market_id"], row["series"], row["date"]), null_lineage)
        for row in expected.build_datasets
    ]


def make_price_attempt(attempt_id, product_id, day, price):
    """Build a fetch log row containing a synthetic response from the price provider."""
    body = json.dumps(
        {
            "price_list": [
                {
                    "date": str(date_at_offset(day)),
                    "price_min": price,
                    "price_max": price,
                }
            ]
        }
    )
    return (
        attempt_id,
        1,
        1,
        "daily",
        "price",
        product_id,
        None,
        None,
        None,
        date_at_offset(day),
        date_at_offset(day),
        LANDED_AT,
        200,
        body,
    )


def test_distributed_listing_matches_spark_without_listing_files_on_driver(
    spark, tmp_path, monkeypatch
):
    raw_dir = tmp_path / "a b+c%20"
    files = {
        f"market={n % 3}/day={n}/product=ü {n}/{n}.json": "x" * (n % 4)
        for n in range(40)
    }
    write_raw_files(
        raw_dir,
        files
        | {
            "notes.txt": "",
            "_temporary/1.json": "",
            "market=1/.2.json": "",
            "market=1/3.JSON": "",
        },
    )
    monkeypatch.setattr(file_trees, "FOLDERS_PER_PASS", 2)
    distributed_df = file_trees.read_file_tree(spark, str(raw_dir), "*.json")
    assert {row.path: row.file_text for row in distributed_df.collect()} == files
    listing_dirs = {name.rpartition("/")[0] for name in distributed_df.inputFiles()}
    assert 1 < len(listing_dirs) <= 4 and all(
        "/listing-" in directory for directory in listing_dirs
    )
    assert (
        "Python"
        not in distributed_df.select("path", "size")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    monkeypatch.setattr(file_trees, "ARROW_SCHEMES", {"file": "unknown"})
    native_df = file_trees.read_file_tree(spark, str(raw_dir), "*.json")
    assert len(native_df.inputFiles()) == len(files)
    assert_same_rows(native_df.drop("landed_at"), distributed_df.drop("landed_at"))


def test_ingested_files_reach_clean_table_across_stream_restart(
    spark, tmp_path, output
):
    raw_dir = output / "raw_zone"
    attempts = [make_price_attempt(n, "AB"[n % 2], n // 3, 10 + n) for n in range(12)]
    for logged_attempts in (attempts[5:], attempts):
        ingestion.ingest_prices(
            spark,
            write_tables(tmp_path / "data", fetch_log=logged_attempts),
            str(output),
        )
        write_raw_files(
            raw_dir,
            {
                f"market=2/{len(logged_attempts)}.json": make_price_envelope(
                    "A", [(date_at_offset(1), 1, 2)]
                ),
                "market=2/empty.json": "",
            },
        )
        stream_df = stream_clean_prices(
            spark, None, str(output), batches=1, raw_dir=str(raw_dir)
        )
    batch_df = cleaning.clean_prices(spark, None, raw_dir=str(raw_dir))
    assert_same_rows(
        *(
            df.withColumn("date", df.date.cast("date")).drop("fetched_at_utc")
            for df in (stream_df, batch_df)
        )
    )
    assert stream_df.groupBy().sum("source_record_count").first()[0] == 14
    assert [
        row["source_key"] for row in read_json_lines(output / "live_prices/reports")
    ] == ["market=2/empty.json"]
