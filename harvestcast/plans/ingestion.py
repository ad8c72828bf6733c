"""Daily and backfill jobs that ingest provider responses into the raw zone.

All jobs append to `<output_dir>/raw_zone`. Appends are idempotent: reruns never duplicate an envelope.
The daily jobs also overwrite their attempts table, `price_attempts` or `weather_attempts`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.config import ProviderConfig
from harvestcast.operators import backfill, landing
from harvestcast.session import cached, run_concurrently
from harvestcast.sources.datasets import replace_dataset, write_report
from harvestcast.sources.files import resolve_output_folder
from harvestcast.sources.raw_zone import land_envelopes
from harvestcast.sources.tables import read_table

ATTEMPT_ID_COLUMNS = ["attempt_id", "run_id", "market_id"]


def _read_daily_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_log").filter("run_kind = 'daily'")


def _write_daily_responses(
    outcomes: DataFrame, detail_columns: list[str], source_kind: str, output: str
) -> DataFrame:
    """Parse each response once, then write envelopes before attempts so none is marked saved prematurely."""
    with cached(
        outcomes.select(
            *ATTEMPT_ID_COLUMNS, *detail_columns, "object_key", "envelope", "fetched_at"
        )
    ) as cached_outcomes:
        land_envelopes(cached_outcomes, f"{output}/raw_zone", source_kind)
        return replace_dataset(
            cached_outcomes.drop("fetched_at"), f"{output}/{source_kind}_attempts"
        )


def ingest_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: ProviderConfig = ProviderConfig(),
) -> DataFrame:
    """Ingest the daily price responses as envelopes, and record each attempt as saved or failed."""
    outcomes = landing.price_outcomes(_read_daily_attempts(spark, data_dir), provider)
    return _write_daily_responses(
        outcomes,
        ["product_id", "status"],
        "price",
        resolve_output_folder(spark, output_dir),
    )


def ingest_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: ProviderConfig = ProviderConfig(),
) -> DataFrame:
    """Ingest the daily weather responses as envelopes that include the request URL."""
    outcomes = landing.weather_outcomes(_read_daily_attempts(spark, data_dir), provider)
    return _write_daily_responses(
        outcomes,
        ["status", "request_url"],
        "weather",
        resolve_output_folder(spark, output_dir),
    )


def ingest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each daily run: saved and failed attempts, status code and products to refetch."""
    return landing.run_summary(_read_daily_attempts(spark, data_dir))


def monthly_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each requested backfill range into calendar months, reporting invalid ranges."""
    runs = read_table(spark, data_dir, "backfill_runs")
    write_report(
        backfill.find_rejected_runs(runs),
        resolve_output_folder(spark, output_dir),
        "rejected_runs",
    )
    windows = backfill.monthly_windows(runs)
    return windows.select(
        "run_id", "window_no", "market_id", "source_kind", "from_date", "to_date"
    )


def _read_backfill_inputs(
    spark: SparkSession, data_dir: str, source_kind: str
) -> tuple[DataFrame, DataFrame]:
    """Read one source's backfill runs, and the attempts that belong to them or are marked as backfills."""
    runs = read_table(spark, data_dir, "backfill_runs").filter(
        F.col("source_kind") == source_kind
    )
    requested_runs = runs.select("run_id", F.lit(True).alias("requested"))
    attempts = read_table(spark, data_dir, "fetch_log").join(
        requested_runs, "run_id", "left"
    )
    return runs, attempts.filter("requested OR run_kind = 'backfill'")


def _write_backfill_results(
    outcomes: DataFrame,
    states: DataFrame,
    rejected_runs: DataFrame,
    source_kind: str,
    output: str,
) -> DataFrame:
    """Write envelopes before request states, so no request leaves the resume list until its data is saved."""
    with cached(outcomes):
        land_envelopes(outcomes, f"{output}/raw_zone", source_kind)
        stored_states = replace_dataset(
            states, f"{output}/{source_kind}_backfill/requests"
        )
    run_concurrently(
        states.sparkSession,
        lambda: replace_dataset(
            stored_states.filter("state <> 'saved'"),
            f"{output}/{source_kind}_backfill/resume",
        ),
        lambda: write_report(rejected_runs, output, f"rejected_{source_kind}_runs"),
    )
    return stored_states


def backfill_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: ProviderConfig = ProviderConfig(),
) -> DataFrame:
    """Plan price backfills by month and product, ingest fetched responses and list outstanding requests."""
    runs, attempts = _read_backfill_inputs(spark, data_dir, "price")
    outcomes = landing.price_outcomes(attempts, provider)
    request_key = ["run_id", "product_id", "from_date", "to_date"]
    states = backfill.compute_request_states(
        backfill.build_price_requests(runs), outcomes, request_key, ["object_key"]
    )
    rejected_runs = backfill.find_rejected_runs(runs, needs_products=True)
    return _write_backfill_results(
        outcomes,
        states,
        rejected_runs,
        "price",
        resolve_output_folder(spark, output_dir),
    )


def backfill_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    provider: ProviderConfig = ProviderConfig(),
) -> DataFrame:
    """Plan weather backfills by month, ingest fetched responses and list outstanding requests."""
    runs, attempts = _read_backfill_inputs(spark, data_dir, "weather")
    outcomes = landing.weather_outcomes(attempts, provider)
    requests = backfill.monthly_windows(runs).select(
        "run_id", "window_no", "market_id", "from_date", "to_date"
    )
    request_key = ["run_id", "from_date", "to_date"]
    states = backfill.compute_request_states(
        requests, outcomes, request_key, ["request_url", "object_key"]
    )
    rejected_runs = backfill.find_rejected_runs(runs)
    return _write_backfill_results(
        outcomes,
        states,
        rejected_runs,
        "weather",
        resolve_output_folder(spark, output_dir),
    )
