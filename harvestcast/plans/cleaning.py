"""Jobs that build the clean price and weather tables from raw files and name dictionaries.

Raw files are read from the `raw_documents` table, or from the `raw_dir` directory tree if given.
Dictionaries are read from the `mapping_files` table, or from `mapping_dir` if given.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from harvestcast.columns import MONTH_PARTITION_COLUMNS
from harvestcast.errors import DataError
from harvestcast.operators import dictionary, documents, observations
from harvestcast.session import run_concurrently
from harvestcast.sources.datasets import replace_dataset, write_report
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.raw_zone import (
    read_documents,
    read_mapping_files,
    require_json_files,
)

Step = Callable[[DataFrame], DataFrame]


def _scan_raw_documents(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None
) -> DataFrame:
    return documents.scan_documents(read_documents(spark, data_dir, raw_dir))


def raw_zone_scan(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None = None
) -> DataFrame:
    """Report each raw file's document type, fetch time and entry count."""
    files = require_json_files(read_documents(spark, data_dir, raw_dir))
    return documents.describe_documents(documents.scan_documents(files))


def clean_label_text(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None = None
) -> DataFrame:
    """Map each raw spelling of a label to its repaired and normalised form."""
    return documents.get_label_spellings(_scan_raw_documents(spark, data_dir, raw_dir))


def name_dictionary(
    spark: SparkSession, data_dir: str | None, mapping_dir: str | None = None
) -> DataFrame:
    """Read the CSV name dictionaries and apply them as overrides to the built-in defaults."""
    return dictionary.build_name_dictionary(
        read_mapping_files(spark, data_dir, mapping_dir)
    )


def resolve_products(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Resolve the product ID, English labels and series key of each price document."""
    price_documents = documents.extract_price_documents(
        _scan_raw_documents(spark, data_dir, raw_dir)
    )
    resolved = dictionary.resolve_products(
        price_documents, name_dictionary(spark, data_dir, mapping_dir)
    )
    return resolved.select(
        "source_key", "market_id", "product_id", *dictionary.LABEL_COLUMNS
    )


def price_observations(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None = None
) -> DataFrame:
    """Flatten price documents into typed observations without deduplicating."""
    prices = documents.price_observations(
        documents.extract_price_documents(_scan_raw_documents(spark, data_dir, raw_dir))
    )
    return prices.select(
        "source_key",
        "position",
        "market_id",
        "product_id",
        "date",
        *observations.PRICE_VALUE_COLUMNS,
        "fetched_at_utc",
    )


def weather_observations(
    spark: SparkSession, data_dir: str | None, raw_dir: str | None = None
) -> DataFrame:
    """Flatten the parallel arrays of weather documents into typed daily observations."""
    return documents.weather_observations(_scan_raw_documents(spark, data_dir, raw_dir))


def untranslated_names(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """List the labels missing from the dictionaries, with the amount of data each affects."""
    price_documents = documents.extract_price_documents(
        _scan_raw_documents(spark, data_dir, raw_dir)
    )
    return dictionary.find_untranslated_names(
        price_documents, name_dictionary(spark, data_dir, mapping_dir)
    )


def expected_series(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """List each market's expected price series: the union of observed and mapped products."""
    name_mappings = name_dictionary(spark, data_dir, mapping_dir)
    products = observations.get_observed_products(
        _scan_raw_documents(spark, data_dir, raw_dir), name_mappings
    )
    return dictionary.expected_series(products, name_mappings)


def _store_clean_table(
    files: DataFrame, flatten: Step, clean: Step, output: str, table_name: str
) -> DataFrame:
    """Parse the files once, report malformed ones and overwrite the table. Raise if there are no observations."""

    def write_table(scanned: DataFrame) -> DataFrame:
        if flatten(scanned).isEmpty():
            raise DataError(f"The raw zone holds no observation for {table_name}.")
        return replace_dataset(
            observations.format_for_export(clean(scanned)),
            f"{output}/{table_name}",
            MONTH_PARTITION_COLUMNS,
        )

    with Scratch(files.sparkSession) as scratch:
        scanned = scratch.table(documents.scan_documents(files))
        stored_table, _ = run_concurrently(
            files.sparkSession,
            lambda: write_table(scanned),
            lambda: write_report(
                documents.find_malformed_files(scanned), output, "malformed_files"
            ),
        )
    return stored_table


def clean_prices(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    mapping_dir: str | None = None,
) -> DataFrame:
    """Write the clean price table: one translated row per market, day and product."""
    return _store_clean_table(
        read_documents(spark, data_dir, raw_dir),
        lambda scanned: documents.price_observations(
            documents.extract_price_documents(scanned)
        ),
        lambda scanned: observations.clean_prices(
            scanned, name_dictionary(spark, data_dir, mapping_dir)
        ),
        resolve_output_folder(spark, output_dir),
        "clean_prices",
    )


def clean_weather(
    spark: SparkSession,
    data_dir: str | None,
    output_dir: str | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Write the clean weather table: one row per market and day."""
    return _store_clean_table(
        read_documents(spark, data_dir, raw_dir),
        documents.weather_observations,
        observations.clean_weather,
        resolve_output_folder(spark, output_dir),
        "clean_weather",
    )
