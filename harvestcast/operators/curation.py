"""Convert an external scorer's unkeyed output files into dated predictions and publish them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.columns import (
    RUN_KEY,
    TRACKED_PRODUCT_KEYS,
    prediction_column,
    target_column,
)
from harvestcast.functions.json_text import parse_document
from harvestcast.functions.values import (
    finite_or_null,
    parse_number,
    format_utc_timestamp,
)
from harvestcast.operators.joins import join_lookup

RUN_COUNT_COLUMNS = [
    "manifest_rows",
    "output_files",
    "prediction_rows",
    "malformed_lines",
]


def is_output_file() -> Column:
    """Check whether a file is scorer output rather than a log, marker or leftover file."""
    return F.col("file_key").endswith(".out")


def is_orphan_file() -> Column:
    """Check whether a file has no associated run."""
    return F.isnull("market_id") | F.isnull("run_date")


def model_group() -> Column:
    """Return the model group name for a market."""
    return F.concat(F.lit("prices-"), "market_id").alias("model_group")


def parse_output_files(
    files: DataFrame, keys: Sequence[str] | None = TRACKED_PRODUCT_KEYS
) -> DataFrame:
    """Parse each file into its ordered `predictions` and its `malformed` line numbers.

    Both arrays are empty for non-output files. A prediction has one field per product in `keys`, or,
    if there are no keys, a `by_target` map of all its values.
    """
    targets = [target_column(key) for key in keys or ()]
    element_type = (
        f"struct<{', '.join(f'{t}: string' for t in targets)}>"
        if keys
        else "map<string, string>"
    )
    line_schema = f"struct<predictions: array<{element_type}>>"

    def parse_values(element: Column) -> list[Column]:
        if keys:
            return [parse_number(element[target]).alias(target) for target in targets]
        return [
            F.transform_values(element, lambda _, text: parse_number(text)).alias(
                "by_target"
            )
        ]

    def parse_line(text: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("line_no"),
            text.rlike(r"[^ \t\r]").alias("has_text"),
            parse_document(text).try_cast(line_schema).alias("content"),
        )

    def extract_predictions(line: Column) -> Column:
        return F.transform(
            F.coalesce(line["content"]["predictions"], F.array()),
            lambda element, position: F.struct(
                line["line_no"].alias("line_no"),
                position.alias("position"),
                *parse_values(element),
            ),
        )

    raw_lines = F.split(
        F.when(is_output_file(), F.col("file_text")).otherwise(""), "\n"
    )
    malformed = F.filter(
        "lines", lambda line: line["has_text"] & line["content"].isNull()
    )
    return files.withColumn("lines", F.transform(raw_lines, parse_line)).select(
        *files.drop("file_text").columns,
        F.flatten(F.transform("lines", extract_predictions)).alias("predictions"),
        malformed["line_no"].alias("malformed"),
    )


def malformed_lines(parsed_files: DataFrame) -> DataFrame:
    """Return the file and line number of every line that is neither blank nor a JSON object."""
    return parsed_files.select(
        *RUN_KEY, "file_key", F.explode_outer("malformed").alias("line_no")
    ).dropna(subset="line_no")


def range_partition_files(files: DataFrame) -> DataFrame:
    """Range-partition files by run and file key into roughly equal parts, with the partition ID in `stretch`.

    Partition boundaries are sampled, so materialise the result before reading it more than once.
    """
    return files.repartitionByRange(*RUN_KEY, "file_key").withColumn(
        "stretch", F.spark_partition_id()
    )


def _preceding_count(keys: Sequence[str], order_by: str) -> Column:
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum("count").over(preceding_window), F.lit(0))


def number_predictions(partitioned_files: DataFrame) -> DataFrame:
    """Return one row per prediction, with a per-run `prediction_no` ordered by file, line and position.

    Each partition (`stretch`) is numbered independently and then offset by the counts of the preceding
    partitions, so a run of any size stays distributed across tasks.
    """
    partition_keys = [*RUN_KEY, "stretch"]
    files = partitioned_files.withColumn("count", F.size("predictions.position"))
    partition_counts = files.groupBy(*partition_keys).agg(F.sum("count").alias("count"))
    partition_offsets = partition_counts.select(
        *partition_keys, _preceding_count(RUN_KEY, "stretch").alias("start")
    )
    files_with_offsets = files.withColumn(
        "offset", _preceding_count(partition_keys, "file_key")
    ).join(partition_offsets, partition_keys)
    exploded = files_with_offsets.select(
        "*", F.posexplode("predictions").alias("place", "prediction")
    )
    return exploded.select(
        *RUN_KEY,
        F.expr("start + offset + place AS prediction_no"),
        "file_key",
        "prediction.*",
    )


def audit_runs(manifests: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Return each run's counts and `status`: 'ok', or the first failed check that prevents curation."""
    file_counts = parsed_files.select(
        *RUN_KEY,
        is_output_file().cast("int").alias("output_files"),
        F.size("predictions.position").alias("prediction_rows"),
        F.size("malformed").alias("malformed_lines"),
    )
    counts = (
        manifests.select(*RUN_KEY, F.lit(1).alias("manifest_rows"))
        .unionByName(file_counts, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in RUN_COUNT_COLUMNS
            )
        )
    )
    status = F.expr("""CASE WHEN output_files = 0 THEN 'no_output'
                WHEN manifest_rows = 0 THEN 'no_manifest'
                WHEN malformed_lines > 0 THEN 'malformed'
                WHEN prediction_rows <> manifest_rows THEN 'count_mismatch'
                ELSE 'ok' END""")
    return counts.withColumn("status", status)


def curate_predictions(
    manifests: DataFrame,
    parsed_files: DataFrame,
    audit: DataFrame,
    keys: Sequence[str] | None = TRACKED_PRODUCT_KEYS,
) -> DataFrame:
    """Join each run's manifest rows to its predictions by position. Runs that failed the audit are excluded."""
    column_mapping = (
        {target_column(key): prediction_column(key) for key in keys}
        if keys
        else {"by_target": "predictions"}
    )
    valid_runs = audit.filter("status = 'ok'").select(*RUN_KEY)
    # A valid run has one prediction per day, so its non-empty files fit in one small partition.
    files = (
        parsed_files.filter(F.size("predictions") > 0)
        .join(valid_runs, RUN_KEY)
        .withColumn("stretch", F.lit(0))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*RUN_KEY).orderBy("row_id", "feature_date")
    )
    numbered_manifests = manifests.withColumn(
        "prediction_no", row_number.cast("bigint") - 1
    )
    return numbered_manifests.join(
        number_predictions(files), [*RUN_KEY, "prediction_no"]
    ).select(
        *RUN_KEY,
        F.col("feature_date").alias("date"),
        *(
            F.col(source_name).alias(output_name)
            for source_name, output_name in column_mapping.items()
        ),
        model_group(),
    )


def forecasts_to_curated(
    forecasts: DataFrame, keys: Sequence[str] = TRACKED_PRODUCT_KEYS
) -> DataFrame:
    """Convert stored forecasts to the curated schema: `date` is the feature date, and NaN becomes null."""
    prediction_columns = [
        finite_or_null(name).alias(name) for name in map(prediction_column, keys)
    ]
    return forecasts.select(
        *RUN_KEY,
        F.col("feature_date").alias("date"),
        *prediction_columns,
        "model_group",
    )


def replace_runs(stored: DataFrame, curated: DataFrame) -> DataFrame:
    """Upsert curated runs into the stored ones, replacing whole runs. An existing 'added' origin is preserved."""
    replaced_origins = (
        stored.filter("origin <> 'added'")
        .select(*RUN_KEY, F.lit("replaced").alias("origin"))
        .distinct()
    )
    upserts = curated.join(replaced_origins, RUN_KEY, "left").fillna(
        {"origin": "added"}
    )
    return stored.join(
        curated.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti"
    ).unionByName(upserts)


def with_is_latest(predictions: DataFrame) -> DataFrame:
    """Add an `is_latest` flag that marks the rows of each market's latest run."""
    latest_runs = predictions.groupBy("market_id").agg(
        F.max("run_date").alias("newest_run")
    )
    joined = join_lookup(predictions, latest_runs, "market_id")
    return joined.selectExpr(*predictions.columns, "run_date = newest_run AS is_latest")


def get_latest_run(predictions: DataFrame) -> DataFrame:
    """Return the rows of each market's latest run. Tasks discard older runs before the shuffle."""
    recency_rank = F.rank().over(
        Window.partitionBy("market_id").orderBy(F.desc("run_date"))
    )
    return (
        predictions.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .drop("recency")
    )


def build_snapshots(predictions: DataFrame) -> DataFrame:
    """Build one `document` per market and run, with entries sorted by date. Dates must be unique within a run."""
    entry = F.struct(
        "date",
        *(name for name in predictions.columns if name not in (*RUN_KEY, "date")),
    )
    sorted_entries = F.array_sort(
        F.collect_list(entry),
        lambda left, right: F.datediff(left["date"], right["date"]),
    )
    runs = (
        predictions.withColumn("date", F.col("date").cast("string"))
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("row_count"), sorted_entries.alias("data"))
    )
    generated_at = F.concat(
        format_utc_timestamp(F.current_timestamp()), F.lit("Z")
    ).alias("generated_at_utc")
    return runs.select(
        "market_id",
        F.struct("run_date", generated_at, "row_count", "data").alias("document"),
    )
