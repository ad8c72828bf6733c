"""Deduplicate observations across repeated fetches of the same day.

The entire row from the latest fetch is kept, and a null fetch time counts as the latest. Deduplication
uses an aggregation rather than a window, so that skewed keys are reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.columns import (
    MONTH_PARTITION_COLUMNS,
    DAY_KEY,
    WEATHER_COLUMNS,
    PRICE_KEY,
)
from harvestcast.functions.values import (
    finite_or_null,
    month_partition_columns,
    format_utc_timestamp,
)
from harvestcast.operators import documents
from harvestcast.operators.dictionary import LABEL_COLUMNS, resolve_products

PRICE_VALUE_COLUMNS = ["price_min", "price_max", "price_mid", "price_spread"]
WEATHER_VALUE_COLUMNS = [*WEATHER_COLUMNS, "latitude", "longitude", "timezone"]
PROVENANCE_COLUMNS = ["source_record_count", "latest_source_key", "fetched_at_utc"]
FILE_KEY = ["market_id", "product_id", "latest_source_key"]


def deduplicate_by_latest_fetch(
    df: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Per key the winning row's fetch time, tie-breaks and values, and the `source_record_count`.

    Rows that already carry a count add it up, so earlier winners can be reduced again.
    """
    sort_key = F.struct(
        F.isnull("fetched_at_utc").alias("undated"),
        "fetched_at_utc",
        *tie_breakers,
        *value_columns
    )
    record_count = (
        F.sum("source_record_count")
        if "source_record_count" in df.columns
        else F.count("*")
    )
    deduplicated = df.groupBy(*keys).agg(
        F.max(sort_key).alias("winner"), record_count.alias("source_record_count")
    )
    return deduplicated.select(*keys, "winner.*", "source_record_count").drop("undated")


def current_prices(history: DataFrame) -> DataFrame:
    """Return the latest price record per market, product and day from the price history."""
    keyed = history.withColumnRenamed("obs_date", "date").filter(
        "market_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL"
    )
    latest = deduplicate_by_latest_fetch(
        keyed,
        [*DAY_KEY, "product_id"],
        ["quote_id"],
        ["product_key", "price_min", "price_max"],
    )
    sanitized = latest.withColumns(
        {name: finite_or_null(name) for name in ("price_min", "price_max")}
    )
    return documents.with_mid_and_spread(sanitized).select(
        *PRICE_KEY,
        "product_key",
        *PRICE_VALUE_COLUMNS,
        "source_record_count",
        "fetched_at_utc"
    )


def current_weather(history: DataFrame) -> DataFrame:
    """Return the latest reading per market and day from the weather history."""
    keyed = history.withColumnRenamed("obs_date", "date").filter(
        "market_id IS NOT NULL AND date IS NOT NULL"
    )
    return deduplicate_by_latest_fetch(
        keyed, DAY_KEY, ["reading_id"], WEATHER_COLUMNS
    ).select(
        *DAY_KEY,
        *(finite_or_null(name).alias(name) for name in WEATHER_COLUMNS),
        "source_record_count",
        "fetched_at_utc"
    )


def _build_clean_table(
    observations: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    renamed = observations.withColumnRenamed("source_key", "latest_source_key")
    latest = deduplicate_by_latest_fetch(
        renamed, keys, ["latest_source_key", "position"], value_columns
    )
    return latest.select(*keys, *value_columns, *PROVENANCE_COLUMNS).withColumns(
        month_partition_columns()
    )


def _deduplicate_prices(
    price_docs: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate prices. Pass only the required `value_columns`: they are packed into a struct that Spark cannot prune."""
    return _build_clean_table(
        documents.price_observations(price_docs),
        [*DAY_KEY, "product_id"],
        value_columns,
    )


def _resolve_file_labels(price_docs: DataFrame, dictionary: DataFrame) -> DataFrame:
    resolved = resolve_products(price_docs, dictionary).withColumnRenamed(
        "source_key", "latest_source_key"
    )
    return resolved.select(*FILE_KEY, *LABEL_COLUMNS).dropDuplicates(FILE_KEY)


def clean_prices(scanned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return one translated price row per market, day and product from the scanned raw files.

    Deduplication runs on a narrow projection before each file's labels are joined. This reads
    `scanned` twice, so it should be materialized or cached.
    """
    price_docs = documents.extract_price_documents(scanned)
    labelled = _deduplicate_prices(price_docs, PRICE_VALUE_COLUMNS).join(
        _resolve_file_labels(price_docs, dictionary), FILE_KEY, "left"
    )
    return labelled.select(
        *DAY_KEY,
        "product_id",
        *LABEL_COLUMNS,
        *PRICE_VALUE_COLUMNS,
        *PROVENANCE_COLUMNS,
        *MONTH_PARTITION_COLUMNS
    )


def relabel_prices(
    prices: DataFrame, scanned: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the clean price rows that came from the scanned files, relabelled using `dictionary`.

    The raw files are required because clean rows don't record whether a file supplied its own English name.
    """
    labels = _resolve_file_labels(
        documents.extract_price_documents(scanned), dictionary
    )
    return prices.drop(*LABEL_COLUMNS).join(labels, FILE_KEY).select(prices.columns)


def _get_prices_with_series_key(
    scanned: DataFrame, dictionary: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    resolved = resolve_products(documents.extract_price_documents(scanned), dictionary)
    return _deduplicate_prices(resolved, ["product_name_en_key", *value_columns])


def price_updates(scanned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return clean prices from the scanned raw files in the price history schema."""
    prices = _get_prices_with_series_key(scanned, dictionary, PRICE_VALUE_COLUMNS)
    return prices.withColumnRenamed("product_name_en_key", "product_key").drop(
        "latest_source_key"
    )


def get_observed_products(scanned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the product and series key of every clean price row, without price or label columns."""
    return _get_prices_with_series_key(scanned, dictionary, [])


def clean_weather(scanned: DataFrame) -> DataFrame:
    """Return one weather row per market and day from the scanned raw files."""
    return _build_clean_table(
        documents.weather_observations(scanned), DAY_KEY, WEATHER_VALUE_COLUMNS
    )


def merge_clean(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge two clean tables built from disjoint files, as if all files had been cleaned together.

    The single shuffle also clusters rows by month to match the storage layout. A large month spans multiple tasks.
    """
    partition_keys = [*MONTH_PARTITION_COLUMNS, *keys]
    value_columns = [
        name
        for name in stored.columns
        if name not in (*partition_keys, *PROVENANCE_COLUMNS)
    ]
    combined = stored.unionByName(batch).repartitionByRange(*partition_keys)
    return deduplicate_by_latest_fetch(
        combined, partition_keys, ["latest_source_key"], value_columns
    ).select(*stored.columns)


def format_for_export(df: DataFrame) -> DataFrame:
    """Format dates as `YYYY-MM-DD` and fetch times as `YYYY-MM-DDTHH:MM:SSZ`."""
    return df.withColumns(
        {
            "date": F.col("date").cast("string"),
            "fetched_at_utc": F.concat(
                format_utc_timestamp("fetched_at_utc"), F.lit("Z")
            ),
        }
    )


def to_stored_history(current: DataFrame) -> DataFrame:
    """Convert current prices or weather to the stored history schema used by `upsert`."""
    return current.withColumns(
        {"outcome": F.lit("untouched"), **month_partition_columns()}
    )


def upsert(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert a batch into stored history, preferring the batch on equal fetch times. Both must be unique by key.

    `outcome` records the action taken by the last batch that contained the key: inserted, replaced or kept.
    """
    metadata_columns = ("source_record_count", "outcome", *MONTH_PARTITION_COLUMNS)
    value_columns = [
        name for name in stored.columns if name not in (*keys, *metadata_columns)
    ]
    existing = stored.select(
        *keys,
        F.struct(*value_columns).alias("old"),
        F.col("source_record_count").alias("had"),
        "outcome"
    )
    incoming = batch.select(
        *keys,
        F.struct(*value_columns).alias("new"),
        F.col("source_record_count").alias("got")
    )
    outcome = F.expr("""CASE WHEN new IS NULL THEN outcome
                WHEN old IS NULL THEN 'inserted'
                WHEN new.fetched_at_utc IS NULL OR new.fetched_at_utc >= old.fetched_at_utc THEN 'replaced'
                ELSE 'kept' END""")
    return (
        existing.join(incoming, list(keys), "full")
        .withColumn("outcome", outcome)
        .withColumn("winner", F.expr("if(new IS NULL OR outcome = 'kept', old, new)"))
        .selectExpr(
            *keys,
            "winner.*",
            "coalesce(had, 0) + coalesce(got, 0) AS source_record_count",
            "outcome"
        )
        .withColumns(month_partition_columns())
        .select(*stored.columns)
    )
