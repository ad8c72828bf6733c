"""Incremental updates to the clean tables as raw files land in the `raw_documents` table or the `raw_dir` zone.

No watermark is used, because it would drop backfills. The stored table is the only state: each batch is
deduplicated and merged into the affected month partitions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from harvestcast.columns import MONTH_PARTITION_COLUMNS, DAY_KEY, PRICE_KEY
from harvestcast.operators import documents, observations
from harvestcast.plans.cleaning import name_dictionary
from harvestcast.session import cached
from harvestcast.sources.datasets import empty_dataset, write_report
from harvestcast.sources.files import resolve_output_folder
from harvestcast.sources.merged_table import MergedTable, upsert_by_keys
from harvestcast.sources.raw_zone import read_documents
from harvestcast.sources.tables import repartition_small_scan
from harvestcast.streaming.arrivals import (
    BACKLOG_BATCHES,
    follow_raw_zone,
    for_each_batch,
    read_arrivals,
)
from harvestcast.streaming.translation import catch_up_translated

CleanFn = Callable[[DataFrame], DataFrame]


def _read_raw_stream(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None,
    folder: str,
    batches: int,
) -> DataFrame:
    if raw_dir is None:
        return read_arrivals(
            spark, data_dir, "raw_documents", "landed_at", folder, batches
        )
    return follow_raw_zone(spark, raw_dir, folder, batches)


def _process_batch(
    table: MergedTable,
    folder: str,
    clean: CleanFn,
    keys: Sequence[str],
    files: DataFrame,
    step: int,
) -> None:
    if step < table.batch_count:
        return
    with cached(
        documents.scan_documents(repartition_small_scan(files, "source_key"))
    ) as scanned:
        write_report(
            documents.find_malformed_files(scanned),
            folder,
            f"malformed_files/batch={step}",
        )
        table.merge(
            clean(scanned), partial(observations.merge_clean, keys=keys), gathers=True
        )


def _run_stream_and_read_table(
    table: MergedTable, clean: CleanFn, stream: DataFrame
) -> DataFrame:
    if table.batch_count == 0:
        return empty_dataset(
            stream.sparkSession, clean(documents.scan_documents(stream)).schema
        )
    return table.read()


class _LivePrices:
    """A `TranslatedTables` implementation that maintains only the clean price table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self.prices = MergedTable(spark, f"{folder}/table", MONTH_PARTITION_COLUMNS)

    def has_taken(self, step: int) -> bool:
        return step < self.prices.batch_count

    def take(self, files: DataFrame, dictionary: DataFrame, step: int) -> None:
        _process_batch(
            self.prices,
            self._folder,
            partial(observations.clean_prices, dictionary=dictionary),
            PRICE_KEY,
            files,
            step,
        )

    def restate(self, prices: DataFrame, _dictionary: DataFrame, _step: int) -> None:
        self.prices.merge(prices, upsert_by_keys(PRICE_KEY))


def stream_clean_prices(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the clean price table, applying corrections however late they arrive.

    If the name dictionaries have changed since the last run, the stored rows are retranslated.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_prices"
    dictionary = name_dictionary(spark, data_dir, mapping_dir)
    sink = _LivePrices(spark, folder)
    stream = _read_raw_stream(spark, data_dir, raw_dir, folder, batches)
    catch_up_translated(
        sink,
        stream,
        partial(read_documents, spark, data_dir, raw_dir),
        dictionary,
        folder,
    )
    return _run_stream_and_read_table(
        sink.prices, partial(observations.clean_prices, dictionary=dictionary), stream
    )


def stream_clean_weather(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
    raw_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the clean weather table, including backfills of past dates."""
    folder = f"{resolve_output_folder(spark, output_dir)}/live_weather"
    table = MergedTable(spark, f"{folder}/table", MONTH_PARTITION_COLUMNS)
    stream = _read_raw_stream(spark, data_dir, raw_dir, folder, batches)
    for_each_batch(
        stream,
        partial(_process_batch, table, folder, observations.clean_weather, DAY_KEY),
        folder,
    )
    return _run_stream_and_read_table(table, observations.clean_weather, stream)
