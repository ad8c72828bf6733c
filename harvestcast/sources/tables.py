"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from harvestcast.columns import WEATHER_COLUMNS
from harvestcast.errors import DataError
from harvestcast.functions.trees import MODEL_SCHEMA
from harvestcast.session import apply_defaults, scale_shuffle_partitions
from harvestcast.sources.files import Location

SCHEMAS = {
    "price_history": (
        "quote_id bigint, market_id bigint, product_id string, product_key string, obs_date date, "
        "price_min double, price_max double, fetched_at_utc timestamp"
    ),
    "weather_history": (
        "reading_id bigint, market_id bigint, obs_date date, "
        + "".join(f"{column} double, " for column in WEATHER_COLUMNS)
        + "fetched_at_utc timestamp"
    ),
    "raw_documents": "source_key string, market_id bigint, landed_at timestamp, file_text string",
    "mapping_files": "file_name string, is_builtin boolean, file_text string",
    "fetch_log": (
        "attempt_id bigint, run_id bigint, market_id bigint, run_kind string, source_kind string, "
        "product_id string, latitude string, longitude string, zone_name string, from_date date, "
        "to_date date, fetched_at timestamp, http_status_code int, response_text string"
    ),
    "backfill_runs": (
        "run_id bigint, market_id bigint, source_kind string, product_ids string, "
        "start_date string, end_date string"
    ),
    "model_versions": (
        "package_id bigint, market_id bigint, version_no int, created_at timestamp, "
        f"approval_status string, {MODEL_SCHEMA}"
    ),
    "scoring_requests": (
        "request_id bigint, market_id bigint, run_date date, content_type string, request_text string"
    ),
    "scoring_manifests": "market_id bigint, run_date date, row_id bigint, feature_date date",
    "prediction_files": "file_key string, market_id bigint, run_date date, file_text string",
    "metric_points": (
        "point_id bigint, market_id bigint, metric_name string, measured_at timestamp, metric_value double"
    ),
    "approval_decisions": (
        "decision_id bigint, market_id bigint, subject string, approved boolean, decided_at timestamp"
    ),
}


def table_path(data_dir: str | None, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a folder of them."""
    if data_dir is None:
        raise DataError(
            f"The job needs the {name} table, but no folder of input tables was given."
        )
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str | None, name: str) -> DataFrame:
    """Read an input table. `forecasts` has one column per product, so its schema is inferred from its files."""
    reader = apply_defaults(spark).read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
        scale_shuffle_partitions(
            spark, Location(spark, table_path(data_dir, name)).total_bytes()
        )
    return reader.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has far fewer splits than cores; otherwise return it unchanged.

    Spark creates at least as many input splits as there are cores once the files exceed a few
    megabytes per core, so this shuffle is only ever added to small inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() * 2 < num_cores
        else df
    )
