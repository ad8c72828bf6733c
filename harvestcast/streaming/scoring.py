"""Streaming job that scores requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.config import FeatureConfig
from harvestcast.learning.serving import score_versions
from harvestcast.operators import scoring
from harvestcast.plans.scoring import (
    RECORD_COLUMNS,
    load_approved_models,
    get_scoring_inputs,
)
from harvestcast.sources.datasets import read_dataset, replace_partitions, write_report
from harvestcast.sources.files import Scratch, resolve_output_folder
from harvestcast.sources.tables import read_table
from harvestcast.streaming.arrivals import (
    BACKLOG_BATCHES,
    for_each_batch,
    read_arrivals,
)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKLOG_BATCHES,
    config: FeatureConfig = FeatureConfig(),
    registry_dir: str | None = None,
) -> DataFrame:
    """Score incoming requests with each market's approved model, and append the predictions by run date.

    The stream is stateless. Each batch writes its own partition under each run date and overwrites it
    on replay, so each record is stored exactly once across restarts.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/live_scoring"
    inputs = get_scoring_inputs(config, registry_dir)
    with Scratch(spark) as scratch:
        models = scratch.table(load_approved_models(spark, data_dir, registry_dir))

        def score_requests(requests: DataFrame) -> DataFrame:
            records = scoring.to_input_entries(
                scoring.extract_request_records(requests, inputs), inputs
            )
            scored = score_versions(
                records, models, scoring.estimate_request_load(requests)
            )
            return scored.select(
                *RECORD_COLUMNS,
                "version_no",
                *scoring.prediction_columns(config.tracked_keys),
            )

        def write_batch(requests: DataFrame, batch_id: int) -> None:
            predictions = score_requests(requests).withColumn("batch", F.lit(batch_id))
            replace_partitions(predictions, f"{folder}/table", ["run_date", "batch"])
            unscored = scoring.find_unscored_requests(requests, models, inputs)
            write_report(unscored, folder, f"unscored_requests/batch={batch_id}")

        for_each_batch(
            read_arrivals(
                spark, data_dir, "scoring_requests", "run_date", folder, batches
            ),
            write_batch,
            folder,
        )
        schema = score_requests(read_table(spark, data_dir, "scoring_requests")).schema
    return read_dataset(spark, f"{folder}/table", schema)
