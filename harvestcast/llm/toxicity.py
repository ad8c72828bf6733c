"""Score document toxicity by comparing how well two zstandard dictionaries compress sliding windows of text."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm.frames import (
    make_batched_text_udf,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from harvestcast.llm.toxicity_model import MAX_ENTRIES, ToxicityModel, fit_model

TOXICITY_THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_toxic: int = 600,
    max_ordinary: int = 2_000,
    max_class_bytes: int = 10_000_000,
    max_entries: int = MAX_ENTRIES,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents listed in `labels` (doc_id, toxic 0 or 1).

    Documents are sampled in id hash order, up to `max_toxic` and `max_ordinary` documents and
    `max_class_bytes` of text per class. Null labels, null ids and empty texts are ignored. An id with
    conflicting labels is treated as toxic, and rows are deduplicated. The toxic dictionary is limited
    to `max_entries` stems, and a warning is logged if any are dropped.
    """
    doc_labels = (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .withColumn("lot", F.xxhash64("doc_id"))
    )
    toxic_labels, ordinary_labels = (
        doc_labels.filter(F.col("toxic") == label).orderBy("lot").limit(max_docs)
        for label, max_docs in ((1, max_toxic), (0, max_ordinary))
    )
    cumulative_window = (
        Window.partitionBy("toxic")
        .orderBy("lot", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(toxic_labels.union(ordinary_labels)), "doc_id")
        .filter(F.octet_length("text").between(1, max_class_bytes))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("lot").alias("lot"))
        .withColumn("bytes", F.sum(F.octet_length("text")).over(cumulative_window))
        .filter(F.col("bytes") <= max_class_bytes)
        .collect()
    )
    toxic, ordinary = (
        [row.text for row in sample if row.toxic == label] for label in (1, 0)
    )
    return fit_model(toxic, ordinary, max_entries)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `suspect_windows` columns, replacing any existing columns with these names.

    Only `text` is read, in a single pass with no truncation or shuffle. Null text is treated as empty,
    duplicate rows get identical scores, and an empty input gives an empty result.
    """
    return with_struct_fields(docs, _make_score_udf(model)(text_or_empty()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below `threshold`, with their columns unchanged."""
    score_col = unique_column_name(docs, "_score")
    return (
        docs.withColumn(score_col, _make_score_udf(model)(text_or_empty())["score"])
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def _make_score_udf(model: ToxicityModel) -> Callable:
    def make_batch_scorer() -> Callable[[pa.Array], list]:
        score = model.scorer()
        return lambda texts: list(score(texts.to_pylist()))

    return make_batched_text_udf(
        "score double, suspect_windows long", make_batch_scorer
    )
