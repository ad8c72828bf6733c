"""I/O for the raw zone and the name dictionaries, stored as tables or as directory trees.

A zone stores envelopes as individual files, in bundles, or both. A bundle is a Spark-written file with one
row of the raw document table per line, which avoids creating a small file per envelope.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.errors import DataError
from harvestcast.functions.values import to_utc_date
from harvestcast.session import apply_defaults
from harvestcast.sources.datasets import JSON_OPTIONS, append_new, empty_dataset
from harvestcast.sources.file_trees import (
    write_files_if_absent,
    read_file_tree,
    relative_path,
    is_accessible_from_executors,
    decode_file_uri,
)
from harvestcast.sources.files import Location
from harvestcast.sources.tables import SCHEMAS, read_table, repartition_small_scan

SINGLE_MARKET_ID = 1
BUNDLED_MARKER = "_BUNDLED"
BUNDLE_FOLDERS = ("source=price", "source=weather", "archive", "unnamed")
# Spark's JSON part file names, as a glob and as a regex.
BUNDLE_GLOB = "part-*c[0-9][0-9][0-9].json"
BUNDLE_NAME_PATTERN = r"(?:\A|/)part-[^/]*c\d{3}\.json\z"
# Paths that are valid on every file system, cannot escape the zone and are not hidden from listings.
SAFE_PATH_PATTERN = r"\A(?:[A-Za-z][\w=. -]{0,200}(?:/|\z))+\z"


def extract_partition_value(name: str) -> Column:
    """Extract the value of a `name=value` folder from a file's path, or an empty string if there is none."""
    return F.regexp_extract("path", rf"(?:\A|/){name}=([^/]*)/", 1)


def market_id_from_path() -> Column:
    """Parse the ID from a `market=<id>` folder: null if it is invalid, `SINGLE_MARKET_ID` if the folder is absent."""
    has_market_folder = F.col("path").rlike(r"(?:\A|/)market(?:_id)?=[^/]*/")
    return F.when(
        has_market_folder, extract_partition_value("market(?:_id)?").try_cast("bigint")
    ).otherwise(SINGLE_MARKET_ID)


def to_raw_documents(files: DataFrame) -> DataFrame:
    """Convert the files of a directory tree to rows of the raw document table."""
    with_market_id = files.withColumn("market_id", market_id_from_path())
    return with_market_id.selectExpr(
        "path AS source_key", "market_id", "landed_at", "file_text"
    )


def parse_bundle_lines(lines: DataFrame, zone: Location) -> DataFrame:
    """Parse bundle lines into raw documents. A line that isn't a valid row is kept as text with its file's metadata."""
    row = F.from_json("value", SCHEMAS["raw_documents"], JSON_OPTIONS)
    parsed = lines.select(
        "value",
        "_metadata",
        row.alias("row"),
        decode_file_uri("_metadata.file_path").alias("path"),
    )
    fallback = F.struct(
        "path", market_id_from_path(), "_metadata.file_modification_time", "value"
    )
    document = F.when(
        F.isnull("row.source_key"), fallback.cast(parsed.schema["row"].dataType)
    ).otherwise(F.col("row"))
    return parsed.withColumn("path", relative_path("path", zone)).select(
        F.inline(F.array(document))
    )


def read_documents(
    spark: SparkSession,
    data_dir: str | None,
    raw_dir: str | None = None,
    weather_dir: str | None = None,
) -> DataFrame:
    """Read one row per raw file, from `raw_dir` if given and otherwise from the `raw_documents` table.

    `raw_dir` is a directory tree of JSON files, such as a zone of landed envelopes. If weather files are
    stored separately from prices, `weather_dir` adds them, with source keys prefixed by `weather/`.
    """
    if weather_dir is not None:
        weather = read_documents(spark, None, weather_dir).withColumn(
            "source_key", F.expr("'weather/' || source_key")
        )
        return read_documents(spark, data_dir, raw_dir).unionByName(weather)
    if raw_dir is None:
        return repartition_small_scan(
            read_table(spark, data_dir, "raw_documents"), "source_key"
        )
    documents = to_raw_documents(read_file_tree(spark, raw_dir, "*.json"))
    if Location(spark, f"{raw_dir}/{BUNDLED_MARKER}").exists():
        key = F.col("source_key")
        is_bundle = F.substring_index(key, "/", 1).isin(*BUNDLE_FOLDERS) & key.rlike(
            BUNDLE_NAME_PATTERN
        )
        return documents.filter(~is_bundle).unionByName(
            read_bundled_documents(spark, raw_dir)
        )
    return documents


def require_json_files(documents: DataFrame) -> DataFrame:
    """Return the documents unchanged, or raise `DataError` if none of them is a JSON file."""
    if documents.filter(F.col("source_key").endswith(".json")).isEmpty():
        raise DataError("The raw zone holds no JSON file.")
    return documents


def read_mapping_files(
    spark: SparkSession, data_dir: str | None, mapping_dir: str | None = None
) -> DataFrame:
    """Read the dictionary files. If `mapping_dir` is given, its CSV files replace all but the table's built-in ones."""
    if data_dir is None:
        table = empty_dataset(spark, SCHEMAS["mapping_files"])
    else:
        table = read_table(spark, data_dir, "mapping_files")
    if mapping_dir is None:
        return table
    defaults = table.filter("is_builtin")
    if not Location(spark, mapping_dir).exists():
        return defaults
    files = read_file_tree(spark, mapping_dir, "*.csv").select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.lit(False).alias("is_builtin"),
        "file_text",
    )
    return defaults.unionByName(files)


def _saved_outcomes_to_documents(
    outcomes: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return outcomes.filter("status = 'saved'").select(
        F.format_string("market=%d/%s", "market_id", "object_key").alias("source_key"),
        "market_id",
        F.current_timestamp().alias("landed_at"),
        F.col("envelope").alias("file_text"),
        *extra_columns,
    )


def land_envelopes(outcomes: DataFrame, zone: str, source_kind: str) -> None:
    """Idempotently append saved envelopes as bundles, partitioned by source, fetch date and (for prices) product."""
    date = to_utc_date("fetched_at").cast("string")
    subpartitions = ["product_id"] if source_kind == "price" else []
    date_parts = (
        date.substr(1, 4).alias("year"),
        date.substr(6, 2).alias("month"),
        date.substr(9, 2).alias("day"),
    )
    documents = _saved_outcomes_to_documents(outcomes, *date_parts, *subpartitions)
    Location(outcomes.sparkSession, f"{zone}/{BUNDLED_MARKER}").write_text()
    path = f"{zone}/source={source_kind}"
    append_new(
        documents, path, ["source_key"], ["year", "month", "day"], subpartitions, "json"
    )


def land_archive(documents: DataFrame, zone: str, folder_name: str = "archive") -> None:
    """Idempotently append raw document rows as bundles under a single folder of the zone."""
    Location(documents.sparkSession, f"{zone}/{BUNDLED_MARKER}").write_text()
    append_new(documents, f"{zone}/{folder_name}", ["source_key"], file_format="json")


def land_files(outcomes: DataFrame, zone: str) -> None:
    """Idempotently write each saved envelope to its own file, using its source key as the path.

    Falls back to a bundle if the key is not a safe path or executors cannot access the file system.
    """
    root = Location(outcomes.sparkSession, zone)
    documents = _saved_outcomes_to_documents(outcomes)
    root.make_folder()
    can_write_file = F.col("source_key").rlike(SAFE_PATH_PATTERN) & F.lit(
        is_accessible_from_executors(root)
    )
    write_files_if_absent(
        documents.filter(can_write_file).withColumnRenamed("source_key", "path"), root
    )
    if not (documents_to_bundle := documents.filter(~can_write_file)).isEmpty():
        land_archive(documents_to_bundle, zone, "unnamed")


def read_bundled_documents(spark: SparkSession, zone: str) -> DataFrame:
    """Read all of a zone's bundles as a raw document table. Bundles are never stored in per-market folders."""
    root = Location(apply_defaults(spark), zone)
    folders = [
        f"{zone}/{name}"
        for name in BUNDLE_FOLDERS
        if Location(spark, f"{zone}/{name}").exists()
    ]
    if not folders:
        return empty_dataset(spark, SCHEMAS["raw_documents"])
    return parse_bundle_lines(
        spark.read.text(folders, recursiveFileLookup=True, pathGlobFilter=BUNDLE_GLOB),
        root,
    )
