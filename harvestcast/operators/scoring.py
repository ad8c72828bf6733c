"""Select each market's model, parse scoring requests and score records."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, MapType, StringType, StructType

from harvestcast.columns import (
    WEATHER_COLUMNS,
    OTHER_INPUTS,
    TRACKED_PRODUCT_KEYS,
    base_columns,
    prediction_column,
    price_column,
    target_column,
)
from harvestcast.functions.json_text import parse_document
from harvestcast.functions.trees import MODEL_COLUMNS, predictions
from harvestcast.functions.values import (
    with_column_evaluated_once,
    parse_date,
    parse_number,
)
from harvestcast.learning.scorer import predict_records
from harvestcast.operators.evaluation import compute_error_metrics
from harvestcast.operators.joins import join_lookup, join_lookup_no_broadcast
from harvestcast.operators.layout import named_inputs, named_labels

APPROVED = "Approved"
REJECTED = "Rejected"
PENDING = "PendingManualApproval"
REQUEST_COLUMNS = ["request_id", "market_id", "run_date"]
CHUNK_ROWS = 10_000
PREDICTIONS_TYPE = MapType(StringType(), DoubleType())


def get_latest_approved(versions: DataFrame) -> DataFrame:
    """Return each market's latest approved model version, by creation time and then version number."""
    version_struct = F.struct(
        *(name for name in versions.columns if name != "market_id")
    )
    latest_version = F.max_by(
        version_struct, F.struct("created_at", "version_no", "package_id")
    )
    approved = versions.where(F.col("approval_status") == APPROVED)
    return (
        approved.groupBy("market_id")
        .agg(latest_version.alias("newest"))
        .select("market_id", "newest.*")
    )


def find_markets_without_approval(versions: DataFrame) -> DataFrame:
    """Return the markets that have model versions but no approved version."""
    counts = versions.groupBy("market_id").agg(
        F.count("*").alias("version_count"),
        F.count_if(F.col("approval_status") == APPROVED).alias("approved"),
    )
    return counts.where("approved = 0").drop("approved")


def parse_requests(requests: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Parse each request into `elements`, with a rejection `reason` if it yields no records.

    A request body is `{"instances": [record, ...]}`, a top-level array of records or a single record.
    """
    record_schema = f"struct<date: string, {', '.join(f'`{name}`: string' for name in input_columns)}>"
    is_json = F.col("content_type").eqNullSafe("application/json")
    body = F.col("body")
    instances = F.try_variant_get(body, "$.instances", "variant")
    elements = (
        F.when(
            instances.isNotNull(),
            F.coalesce(instances.try_cast(f"array<{record_schema}>"), F.array()),
        )
        .when(
            body.try_cast("struct<date: string>").isNotNull(),
            F.array(body.try_cast(record_schema)),
        )
        .otherwise(body.try_cast(f"array<{record_schema}>"))
    )
    reason = (
        F.when(~is_json, "unsupported_content_type")
        .when(body.isNull(), "invalid_json")
        .when(F.col("elements").isNull(), "not_object_or_array")
        .when(F.size(F.array_compact("elements")) == 0, "no_records")
    )
    parsed = with_column_evaluated_once(
        requests, "body", parse_document(F.when(is_json, F.col("request_text")))
    )
    return with_column_evaluated_once(parsed, "elements", elements).select(
        *REQUEST_COLUMNS, "elements", reason.alias("reason")
    )


def extract_request_records(
    requests: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Explode valid requests into one typed row per record."""
    exploded = parse_requests(requests, input_columns).select(
        "*", F.posexplode("elements").alias("position", "record")
    )
    return exploded.where("record IS NOT NULL").select(
        "request_id",
        "position",
        "market_id",
        "run_date",
        parse_date(F.col("record.date")).alias("date"),
        *(parse_number(F.col("record")[name]).alias(name) for name in input_columns),
    )


def find_rejected_requests(
    requests: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Return the requests that yield no records, with the rejection reason."""
    return (
        parse_requests(requests, input_columns).dropna(subset="reason").drop("elements")
    )


def find_unscored_requests(
    requests: DataFrame, models: DataFrame, input_columns: Sequence[str]
) -> DataFrame:
    """Return the requests that are rejected or whose market has no approved model, with the reason."""
    served_markets = models.select("market_id", F.lit(True).alias("served"))
    reason = F.coalesce("reason", F.when(F.col("served").isNull(), "no_approved_model"))
    joined = join_lookup(
        parse_requests(requests, input_columns),
        served_markets.distinct(),
        "market_id",
        "left",
    )
    return joined.select(*REQUEST_COLUMNS, reason.alias("reason")).dropna(
        subset="reason"
    )


def score(
    records: DataFrame,
    models: DataFrame,
    input_columns: Sequence[str],
    load: DataFrame | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Score records using `input_columns` or their market-specific series as inputs; see `score_entries`."""
    return score_entries(
        to_input_entries(records, input_columns), models, load, chunk_rows
    )


def to_input_entries(records: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Pack each record's `input_columns` or market-specific series into an `inputs` column of (name, value) entries."""
    return records.withColumn("inputs", named_inputs(records, input_columns)).drop(
        *input_columns, OTHER_INPUTS
    )


def estimate_request_load(requests: DataFrame) -> DataFrame:
    """Return one row per potential record, estimated by counting opening braces instead of parsing the requests."""
    brace_count = F.regexp_count("request_text", F.lit(r"\{"))
    return requests.select(
        "market_id", F.explode(F.array_repeat(F.lit(True), brace_count))
    )


def score_entries(
    records: DataFrame,
    models: DataFrame,
    load: DataFrame | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Match records to their models and compute `predictions` from their (name, value) `inputs`.

    The join keys are `market_id` and any other columns that records and models share. Model rows that
    differ only in `MODEL_COLUMNS` are shards of one model, and produce one row with all targets.

    A model can be megabytes in size, so it is cogrouped with chunks of records instead of being joined
    to each record. A market gets one chunk per `chunk_rows` of its rows in `load`. Without `load` it
    gets a single chunk, which is suitable when the record count is bounded by the calendar length.
    """
    record_columns = records.drop("inputs").columns
    metadata_columns = models.drop(*MODEL_COLUMNS).columns
    join_keys = [name for name in metadata_columns if name in record_columns]
    if load is None:
        models_with_chunks = models.withColumn("chunks", F.lit(1))
    else:
        chunk_counts = load.groupBy("market_id").agg(
            F.ceil(F.count("*") / chunk_rows).cast("int").alias("chunks")
        )
        models_with_chunks = models.join(chunk_counts, "market_id")
    models_with_chunks = models_with_chunks.withColumn(
        "model_key", F.md5(F.to_json(F.struct(*metadata_columns)))
    )
    chunks = join_lookup_no_broadcast(
        records,
        models_with_chunks.select(*join_keys, "model_key", "chunks").distinct(),
        join_keys,
    ).select(
        F.col("model_key").alias("key"),
        F.pmod(F.hash(*record_columns), "chunks").alias("chunk"),
        F.struct(*record_columns).alias("record"),
        "inputs",
    )
    model_replicas = models_with_chunks.select(
        "model_key",
        F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("copy"),
        F.struct(*metadata_columns).alias("about"),
        F.struct(*MODEL_COLUMNS).alias("model"),
    )
    schema = StructType([chunks.schema["record"], model_replicas.schema["about"]]).add(
        "predictions", PREDICTIONS_TYPE
    )
    empty_result = to_arrow_schema(schema).empty_table()

    def score_chunk(chunk: pa.Table, model_shards: pa.Table) -> pa.Table:
        if not chunk.num_rows:
            return empty_result
        predicted = predict_records(
            model_shards["model"], chunk["inputs"].combine_chunks()
        )
        return pa.table(
            [
                chunk["record"],
                pa.repeat(model_shards["about"][0], len(chunk)),
                predicted,
            ],
            empty_result.schema.names,
        )

    cogrouped = chunks.groupBy("key", "chunk").cogroup(
        model_replicas.groupBy("model_key", "copy")
    )
    scored = cogrouped.applyInArrow(score_chunk, schema)
    return scored.select(
        "record.*",
        *(f"about.{name}" for name in metadata_columns if name not in join_keys),
        "predictions",
    )


def prediction_columns(keys: Sequence[str] = TRACKED_PRODUCT_KEYS) -> list[Column]:
    """Expand the `predictions` map into one output column per product; null where the model has no tree."""
    return [
        F.try_element_at("predictions", F.lit(target_column(k))).alias(
            prediction_column(k)
        )
        for k in keys
    ]


def build_response_lines(scored: DataFrame) -> DataFrame:
    """Build one JSON `line` per scored request, with predictions in the original record order."""
    records = F.collect_list(
        F.struct("position", F.map_entries("predictions").alias("entries"))
    )
    ordered_predictions = F.transform(
        F.sort_array(records), lambda record: F.map_from_entries(record["entries"])
    )
    line = F.to_json(F.struct(ordered_predictions.alias("predictions")))
    return scored.groupBy(*REQUEST_COLUMNS).agg(line.alias("line"))


def unpivot_by_target(scored: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Unpivot scored, labelled rows into one row per `target` with its `actual` and `prediction`."""
    labelled = scored.select("*", F.inline(named_labels(targets)))
    prediction = F.try_element_at("predictions", F.col("target"))
    return labelled.withColumn("prediction", prediction).drop("predictions", *targets)


def compute_model_errors(
    scored: DataFrame, model_key: Sequence[str], targets: Sequence[str]
) -> DataFrame:
    """Compute each model's per-target and overall error metrics on its scored validation rows."""
    return compute_error_metrics(
        unpivot_by_target(scored, targets),
        [*model_key, "train_rows", "validation_rows"],
    )


def forecast_recursively(
    last_days: DataFrame,
    models: DataFrame,
    steps: int,
    keys: Sequence[str] = TRACKED_PRODUCT_KEYS,
) -> DataFrame:
    """Forecast `steps` days ahead, feeding each step's predicted prices into the next with weather held constant.

    The recursion runs as a single `F.aggregate` within each market's row, so it needs one join regardless of `steps`.
    """

    def append_next_forecast(acc: Column, _step: Column) -> Column:
        previous_prices = F.element_at(acc, -1)
        prices = [
            F.try_element_at(previous_prices, F.lit(target_column(key))) for key in keys
        ]
        record = F.map_from_arrays(
            F.lit(base_columns(keys)), F.array(*WEATHER_COLUMNS, *prices)
        )
        return F.concat(acc, F.array(predictions(record)))

    targets = F.lit([target_column(key) for key in keys])
    initial_prices = F.map_from_arrays(targets, F.array(*map(price_column, keys)))
    forecasts = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        F.array(initial_prices).cast("array<map<string, double>>"),
        append_next_forecast,
    )
    exploded = last_days.join(models, "market_id").select(
        "*", F.posexplode(forecasts).alias("step", "predictions")
    )
    return (
        exploded.where("step > 0")
        .withColumn("target", F.explode(targets))
        .select(
            "market_id",
            "step",
            "target",
            F.date_add("date", "step").alias("forecast_date"),
            "version_no",
            F.try_element_at("predictions", F.col("target")).alias("prediction"),
        )
    )
