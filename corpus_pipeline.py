"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of input tables. All stages but
the last preserve their input columns, regardless of name. Every stage processes text without
truncation, accepts nulls in any column, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.decontamination import drop_contaminated
from harvestcast.llm.frames import materialise, workspace
from harvestcast.llm.jobs import piece_model, toxicity_model
from harvestcast.llm.line_dedup import dedup_lines
from harvestcast.llm.near_dedup import drop_near_duplicates
from harvestcast.llm.pieces import encode_pieces
from harvestcast.llm.toxicity import drop_toxic
from harvestcast.sources.tables import read_table

STUB_MAX_REMOVED_RATIO = 0.8


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in `sf_dir`.

    Null text is scored as empty. Duplicate rows are kept or dropped together, and the drop threshold is inclusive.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update `n_chars`. Drop documents that become blank, but keep those already blank.

    Also drop a document if it and a single earlier document have 80 percent of their bytes in identical lines,
    because the next stage could no longer detect the remaining stub as a near duplicate. Each line is retained
    in the document with the lowest doc_id; duplicate rows are all kept.
    """
    deduped_df = dedup_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("given"))
    )
    is_modified = F.col("n_exact") + F.col("n_near") > 0
    columns = {name: F.col("given")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, text_length).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(
        ~is_modified
        | (
            F.col("text").rlike(r"\S")
            & (F.col("copied_share") < STUB_MAX_REMOVED_RATIO)
        )
    )
    return filtered_df.select(*(value.alias(name) for name, value in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80 percent overlap of five-word shingles.

    The lowest doc_id is kept, and identical rows are deduplicated. Documents with null text or no words are all kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and the drop threshold is inclusive.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids with byte offsets, appending the EOS token.

    Null or empty text yields only the EOS token. Every row is encoded, including duplicates; other columns are dropped.
    """
    encoded_df = encode_pieces(docs, piece_model(spark), add_eos=True)
    return encoded_df.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "offsets"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, passing results between them as Parquet in the shared directory."""
    *initial_stages, (_, last_filter), (_, encode_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark) as scratch:
        for _, stage in initial_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        docs = materialise(last_filter(spark, docs, sf_dir), "clean-corpus")
    return encode_stage(spark, docs, sf_dir)
