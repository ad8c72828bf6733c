"""Jobs that deduplicate the price and weather history and update it incrementally from the raw zone.

The stored tables track which raw files have been merged. Later runs parse only new files and
rewrite only the affected monthly partitions, along with their per-market calendar summaries.
"""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from harvestcast.columns import MONTH_PARTITION_COLUMNS, DAY_KEY, PRICE_KEY
from harvestcast.config import FeatureConfig
from harvestcast.functions.values import month_partition_columns
from harvestcast.operators import documents, observations, refresh, series
from harvestcast.plans.cleaning import Step, name_dictionary
from harvestcast.session import run_concurrently
from harvestcast.sources import datasets
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.merged_table import MergedTable
from harvestcast.sources.raw_zone import read_documents
from harvestcast.sources.summarised_table import SummarisedTable
from harvestcast.sources.tables import read_table, repartition_small_scan


def current_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the price history to the current observation per market, product and day."""
    return observations.current_prices(
        repartition_small_scan(
            read_table(spark, data_dir, "price_history"), "market_id", "obs_date"
        )
    )


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the weather history to the current observation per market and day."""
    return observations.current_weather(read_table(spark, data_dir, "weather_history"))


def _open_price_table(
    spark: SparkSession, data_dir: str | None, output: str
) -> SummarisedTable:
    table = SummarisedTable(spark, f"{output}/prices", series.price_months)
    return table.start_with(
        lambda: observations.to_stored_history(current_prices(spark, data_dir))
    )


def _open_weather_table(
    spark: SparkSession, data_dir: str | None, output: str
) -> SummarisedTable:
    table = SummarisedTable(spark, f"{output}/weather", series.weather_months)
    return table.start_with(
        lambda: observations.to_stored_history(current_weather(spark, data_dir))
    )


def load_stored_history(
    spark: SparkSession, history_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the upserted prices from `history_dir`, and derive each market's calendar from the table summaries."""
    prices = _open_price_table(spark, None, history_dir)
    weather = _open_weather_table(spark, None, history_dir)
    return prices.read(), series.compute_market_calendars(
        prices.summary().union(weather.summary())
    )


def _upsert_new_files(
    table: MergedTable, files: DataFrame, clean: Step, keys: list[str]
) -> None:
    """Apply `clean` to the files not yet merged into the table, and upsert the result."""
    if (new_files := table.unmerged(files)) is not None:
        table.merge(
            clean(new_files), partial(observations.upsert, keys=keys), new_files
        )


def upsert_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Merge the raw zone's new and corrected prices into the stored price history."""
    table = _open_price_table(spark, data_dir, resolve_output_folder(spark, output_dir))
    files = read_documents(spark, data_dir, raw_dir)
    name_mappings = name_dictionary(spark, data_dir, mapping_dir)
    _upsert_new_files(
        table,
        files,
        lambda new_files: observations.price_updates(
            documents.scan_documents(new_files), name_mappings
        ),
        PRICE_KEY,
    )
    return table.read().drop(*MONTH_PARTITION_COLUMNS)


def upsert_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Merge the raw zone's new and corrected weather into the stored weather history."""
    table = _open_weather_table(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )
    files = read_documents(spark, data_dir, raw_dir)
    _upsert_new_files(
        table,
        files,
        lambda new_files: observations.clean_weather(
            documents.scan_documents(new_files)
        ),
        DAY_KEY,
    )
    return table.read().drop(*MONTH_PARTITION_COLUMNS)


def get_affected_months(scanned: DataFrame) -> list[str]:
    """Return the monthly partitions covering the observation dates in the scanned raw files."""
    price_dates = documents.price_observations(
        documents.extract_price_documents(scanned)
    ).select("date")
    dates = price_dates.union(documents.weather_observations(scanned).select("date"))
    return datasets.get_partition_names(
        dates.withColumns(month_partition_columns()), MONTH_PARTITION_COLUMNS
    )


def _compute_feature_changes(
    scratch: Scratch,
    stored_features: DataFrame,
    history: tuple[DataFrame, DataFrame],
    months: list[str],
    config: FeatureConfig,
) -> DataFrame:
    """Compute the changes needed to sync the stored features with price and weather updates in `months`.

    Other months are scanned only for each series' date bounds, which shuffles one row per series.
    """

    def read_series_values(partitions: Collection[str]) -> DataFrame:
        return series.get_series_values(
            *(
                datasets.filter_to_partitions(
                    table, MONTH_PARTITION_COLUMNS, partitions
                )
                for table in history
            )
        )

    changes = refresh.changed_days(
        datasets.filter_to_partitions(stored_features, MONTH_PARTITION_COLUMNS, months),
        read_series_values(months),
    )
    spans = series.build_history_spans(*history, config.tracked_keys)
    stale_rows = scratch.table(
        refresh.stale_rows(
            changes, refresh.stored_spans(stored_features), spans, config
        )
    )
    # New series need no context months, as they have no observations outside the affected months.
    context_months = datasets.get_partition_names(
        refresh.context_months(stale_rows.dropna(subset="old_first"), config),
        MONTH_PARTITION_COLUMNS,
    )
    return refresh.recompute(
        stale_rows, read_series_values({*months, *context_months}), config
    )


def refresh_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Ingest new raw files and recompute only the long-format feature rows that they can affect.

    The resulting `series_features` table matches a full rebuild. Returns the rows of the latest refresh,
    each with its change reason; they are also stored under `feature_changes` for downstream consumers.
    """
    output = resolve_output_folder(spark, output_dir)
    prices, weather = run_concurrently(
        spark,
        lambda: _open_price_table(spark, data_dir, output),
        lambda: _open_weather_table(spark, data_dir, output),
    )

    def build_all_features() -> DataFrame:
        daily_series = series.daily_series(
            prices.read(), weather.read(), config.tracked_keys
        )
        return series.series_features(daily_series, config).withColumns(
            month_partition_columns()
        )

    table = MergedTable(
        spark, f"{output}/series_features", MONTH_PARTITION_COLUMNS
    ).start_with(build_all_features)
    new_files = table.unmerged(read_documents(spark, data_dir, raw_dir))
    if new_files is not None:
        with Scratch(spark) as scratch:
            scanned = scratch.table(documents.scan_documents(new_files))
            build_price_updates = partial(
                observations.price_updates,
                dictionary=name_dictionary(spark, data_dir, mapping_dir),
            )
            months, *_ = run_concurrently(
                spark,
                lambda: get_affected_months(scanned),
                lambda: _upsert_new_files(
                    prices, scanned, build_price_updates, PRICE_KEY
                ),
                lambda: _upsert_new_files(
                    weather, scanned, observations.clean_weather, DAY_KEY
                ),
            )
            changes = _compute_feature_changes(
                scratch, table.read(), (prices.read(), weather.read()), months, config
            )
            changes = datasets.replace_dataset(
                changes, f"{output}/feature_changes/batch={table.batch_count}"
            )
            table.merge(
                changes, refresh.apply_changes, scanned, deletes=True, gathers=True
            )
    latest_batch_path = f"{output}/feature_changes/batch={table.batch_count - 1}"
    schema = (
        f"{table.read().drop(*MONTH_PARTITION_COLUMNS).schema.toDDL()}, reason string"
    )
    return datasets.read_dataset(spark, latest_batch_path, schema).filter(
        "reason <> 'removed'"
    )
