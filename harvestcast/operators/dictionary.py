"""Build the Thai-to-English name dictionary and use it to derive English labels and series keys."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import PRICE_PREFIX
from harvestcast.functions.csv_text import split_csv_fields, split_csv_records
from harvestcast.functions.labels import clean_label, to_series_key
from harvestcast.functions.values import (
    with_column_evaluated_once,
    strip_byte_order_mark,
)
from harvestcast.operators.joins import join_lookup

# Maps each dictionary kind to the label field it translates.
LABEL_FIELD_BY_KIND = {
    "product": "product_name",
    "category": "category_name",
    "group": "group_name",
    "unit": "unit",
}
LABEL_COLUMNS = [
    "product_name_th",
    "product_name_en",
    "product_name_en_key",
    "category_name_th",
    "category_name_en",
    "group_name_th",
    "group_name_en",
    "unit_th",
    "unit_en",
]
ENTRY_KEY = ["kind", "thai_name"]
ENTRY_SCHEMA = "kind string, thai_name string, english_name string"


def build_name_dictionary(mapping_files: DataFrame) -> DataFrame:
    """Parse the mapping CSVs into one entry per kind and Thai name.

    Custom files take precedence over built-in ones. Ties go to the last file by name, then the last row.
    """
    kind_matches = [
        F.when(F.col("file_name").rlike(f"(?i){kind}"), kind)
        for kind in ("category", "group", "unit")
    ]
    kind = F.coalesce(*kind_matches, F.lit("product"))
    csv_files = mapping_files.filter(F.col("file_name").endswith(".csv"))
    records = (
        with_column_evaluated_once(
            csv_files,
            "records",
            split_csv_records(strip_byte_order_mark(F.col("file_text"))),
        )
        .withColumn("header", split_csv_fields(F.get("records", 0)))
        .select(
            "file_name",
            "is_builtin",
            "header",
            F.posexplode("records").alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .withColumn("fields", split_csv_fields(F.col("record")))
    )
    name_columns = {
        column: clean_label(
            F.get("fields", F.array_position("header", column).cast("int") - 1)
        )
        for column in ("thai_name", "english_name")
    }
    entries = records.withColumns({"kind": kind, **name_columns}).dropna(
        subset=list(name_columns)
    )
    precedence = F.struct(
        ~F.col("is_builtin"), "file_name", "record_no", "english_name"
    )
    return (
        entries.groupBy("kind", "thai_name")
        .agg(F.max(precedence).alias("winner"))
        .select("kind", "thai_name", "winner.english_name", "winner.file_name")
    )


def resolve_products(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add English labels and the series key to price documents. Unmatched lookups return null.

    All four lookups join the same relation, so Spark builds it once and broadcasts it only if it
    is small enough.
    """
    translations = dictionary.groupBy("thai_name").agg(
        F.map_from_entries(F.collect_list(F.struct("kind", "english_name"))).alias(
            "english"
        )
    )
    for kind, label in LABEL_FIELD_BY_KIND.items():
        documents = (
            join_lookup(
                documents,
                translations.withColumnRenamed("thai_name", f"{label}_th"),
                f"{label}_th",
                "left",
            )
            .withColumn(f"{label}_en", F.try_element_at("english", F.lit(kind)))
            .drop("english")
        )
    name = F.coalesce(
        "product_desc_en", "product_name_en", "product_id", F.lit("unknown_product")
    )
    return documents.withColumns(
        {"product_name_en": name, "product_name_en_key": to_series_key(name)}
    )


def find_untranslated_names(documents: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return labels that have no dictionary entry of their kind, with document and market counts."""
    labels = documents.select(
        "source_key",
        "market_id",
        *(
            F.col(f"{label}_th").alias(kind)
            for kind, label in LABEL_FIELD_BY_KIND.items()
        ),
    ).unpivot(
        ["source_key", "market_id"], list(LABEL_FIELD_BY_KIND), "kind", "thai_name"
    )
    usage = (
        labels.dropna(subset="thai_name")
        .groupBy("kind", "thai_name")
        .agg(
            F.count("*").alias("document_count"),
            F.count_distinct("market_id").alias("market_count"),
            F.min("source_key").alias("first_source_key"),
        )
    )
    return usage.join(dictionary, ["kind", "thai_name"], "left_anti")


def find_changed_entries(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Return the kind and Thai name of every entry that was added, removed or updated."""
    entry_columns = [*ENTRY_KEY, "english_name"]
    counts = (
        previous.select(entry_columns)
        .union(current.select(entry_columns))
        .groupBy(entry_columns)
        .count()
    )
    return counts.filter("count = 1").select(ENTRY_KEY).distinct()


def filter_rows_by_entries(clean_prices: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct rows with a label that matches any of the given dictionary entries."""
    key_exprs = (
        f"struct('{kind}' AS kind, {label}_th AS thai_name)"
        for kind, label in LABEL_FIELD_BY_KIND.items()
    )
    labels = clean_prices.selectExpr("*", f"inline(array({', '.join(key_exprs)}))")
    return (
        labels.join(entries, ENTRY_KEY, "left_semi")
        .select(clean_prices.columns)
        .distinct()
    )


def get_mapped_keys(dictionary: DataFrame) -> DataFrame:
    """Return the distinct series `key` values for the products in the dictionary."""
    return (
        dictionary.filter("kind = 'product'")
        .select(to_series_key(F.col("english_name")).alias("key"))
        .distinct()
    )


def expected_series(clean_prices: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return each market's observed and dictionary-mapped price series, numbered in name order."""
    market_window = Window.partitionBy("market_id").orderBy("key")
    observed = clean_prices.groupBy(
        "market_id", F.col("product_name_en_key").alias("key")
    ).agg(F.count_distinct("product_id").alias("products"))
    # The dictionary is shared and doesn't grow with the number of markets, so its keys fit in one array.
    # Append them, with a product count of 0, to each market's first observed key.
    mapped_keys = (
        get_mapped_keys(dictionary)
        .agg(F.expr("collect_list(struct(key, 0L AS products))"))
        .scalar()
    )
    row_keys = F.array(F.struct("key", "products"))
    keys = (
        observed.withColumn("is_first", F.row_number().over(market_window) == 1)
        .withColumn("mapped", mapped_keys)
        .select(
            "market_id",
            F.inline(
                F.when(F.col("is_first"), F.concat(row_keys, "mapped")).otherwise(
                    row_keys
                )
            ),
        )
        .groupBy("market_id", "key")
        .agg(
            F.max("products").alias("product_count"),
            (F.min("products") == 0).alias("is_mapped"),
        )
    )
    return keys.select(
        "market_id",
        F.concat(F.lit(PRICE_PREFIX), "key").alias("series"),
        F.row_number().over(market_window).alias("position"),
        (F.col("product_count") > 0).alias("is_observed"),
        "is_mapped",
        "product_count",
    )
