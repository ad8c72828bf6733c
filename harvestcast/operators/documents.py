"""Parse raw files with the envelope schema and flatten them into typed observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestcast.columns import WEATHER_COLUMNS
from harvestcast.functions.json_text import variant_to_string, parse_document
from harvestcast.functions.labels import clean_label, repair_encoding
from harvestcast.functions.values import (
    with_column_evaluated_once,
    parse_date,
    parse_number,
    parse_timestamp,
)

LABEL_FIELDS = (
    "product_id",
    "product_name",
    "product_desc_en",
    "category_name",
    "group_name",
    "unit",
)

# Fields read from price and weather envelopes. Leaf values are cast individually afterwards.
ENVELOPE_SCHEMA = f"""struct<
    source: string,
    fetched_at_utc: string,
    request: struct<params: struct<product_id: variant>>,
    raw_response: struct<
        {", ".join(f"{field}: variant" for field in LABEL_FIELDS)},
        price_list: array<struct<date: string, price_min: string, price_max: string>>,
        latitude: string,
        longitude: string,
        timezone: variant,
        daily: struct<{", ".join(f"{field}: array<string>" for field in ("time", *WEATHER_COLUMNS))}>
    >
>"""


def scan_documents(files: DataFrame) -> DataFrame:
    """Parse each raw file once and set its `status` to ignored, malformed, price, weather or other."""
    is_json = F.col("source_key").endswith(".json")
    envelope = parse_document(
        F.when(is_json & F.isnotnull("market_id"), F.col("file_text"))
    ).try_cast(ENVELOPE_SCHEMA)
    source = F.col("envelope.source")
    response = F.col("envelope.raw_response")
    is_known_source = source.isin("price", "weather")
    status = (
        F.when(~is_json, "ignored")
        .when(F.col("envelope").isNull(), "malformed")
        .when(is_known_source, source)
    )
    return with_column_evaluated_once(files, "envelope", envelope).select(
        "source_key",
        "market_id",
        "landed_at",
        status.otherwise("other").alias("status"),
        F.when(
            is_known_source, parse_timestamp(F.col("envelope.fetched_at_utc"))
        ).alias("fetched_at_utc"),
        variant_to_string(F.col("envelope.request.params.product_id")).alias(
            "requested_product_id"
        ),
        *(
            variant_to_string(response[field]).alias(field)
            for field in (*LABEL_FIELDS, "timezone")
        ),
        *(
            parse_number(response[field]).alias(field)
            for field in ("latitude", "longitude")
        ),
        response["price_list"].alias("price_list"),
        response["daily"].alias("daily"),
    )


def describe_documents(scanned: DataFrame) -> DataFrame:
    """Return each file's status, fetch time and entry count."""
    status = F.col("status")
    entry_count = F.when(
        status == "price", F.coalesce(F.array_size("price_list"), F.lit(0))
    ).when(status == "weather", F.coalesce(F.array_size("daily.time"), F.lit(0)))
    return scanned.select(
        "source_key",
        "market_id",
        "status",
        "fetched_at_utc",
        entry_count.alias("entry_count"),
    )


def find_malformed_files(scanned: DataFrame) -> DataFrame:
    """Return JSON files that aren't a single complete object or aren't in a valid market directory."""
    return scanned.filter("status = 'malformed'").select("source_key", "market_id")


def extract_price_documents(scanned: DataFrame) -> DataFrame:
    """Return price documents with cleaned labels, using the request's product id if the response has none."""
    return scanned.filter("status = 'price'").select(
        "source_key",
        "market_id",
        "fetched_at_utc",
        "price_list",
        F.coalesce(
            clean_label("product_id"), clean_label("requested_product_id")
        ).alias("product_id"),
        clean_label("product_desc_en").alias("product_desc_en"),
        *(
            clean_label(field).alias(f"{field}_th")
            for field in ("product_name", "category_name", "group_name", "unit")
        ),
    )


def get_label_spellings(scanned: DataFrame) -> DataFrame:
    """Return each distinct raw label spelling in the price documents with its cleaned value."""
    spellings = (
        scanned.filter("status = 'price'")
        .unpivot([], list(LABEL_FIELDS), "field", "raw_text")
        .dropna(subset="raw_text")
        .groupBy("field", "raw_text")
        .agg(F.count("*").alias("document_count"))
    )
    return spellings.select(
        "field",
        "raw_text",
        clean_label("raw_text").alias("clean_text"),
        (repair_encoding(F.col("raw_text")) != F.col("raw_text")).alias("was_repaired"),
        "document_count",
    )


def with_mid_and_spread(prices: DataFrame) -> DataFrame:
    """Add `price_mid` (the mean of the non-null bounds) and `price_spread` (max minus min)."""
    return prices.withColumns(
        {
            "price_mid": F.expr(
                "coalesce(price_min / 2 + price_max / 2, price_min, price_max)"
            ),
            "price_spread": F.expr("price_max - price_min"),
        }
    )


def price_observations(documents: DataFrame) -> DataFrame:
    """Explode price lists into one row per entry with a valid date and product id, keeping document columns."""
    price_list = F.when(F.col("product_id").isNotNull(), F.col("price_list"))
    entries = documents.select("*", F.posexplode(price_list).alias("position", "entry"))
    parsed = entries.withColumns(
        {
            "date": parse_date(F.col("entry.date")),
            "price_min": parse_number(F.col("entry.price_min")),
            "price_max": parse_number(F.col("entry.price_max")),
        }
    )
    return with_mid_and_spread(parsed.dropna(subset="date").drop("price_list", "entry"))


def weather_observations(scanned: DataFrame) -> DataFrame:
    """Explode weather documents into one row per valid date. Short or missing value arrays yield nulls."""
    documents = scanned.filter("status = 'weather'").withColumn(
        "timezone", clean_label("timezone")
    )
    days = documents.select("*", F.posexplode("daily.time").alias("position", "day"))
    return days.select(
        "source_key",
        "position",
        "market_id",
        parse_date(F.col("day")).alias("date"),
        *(
            parse_number(F.get(f"daily.{measure}", "position")).alias(measure)
            for measure in WEATHER_COLUMNS
        ),
        "latitude",
        "longitude",
        "timezone",
        "fetched_at_utc",
    ).dropna(subset="date")
