"""Job entry points that run the corpus operators on a folder of tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestcast.llm.chat_format import format_chats, pack_turn_records
from harvestcast.llm.conversation_repair import repair_conversations
from harvestcast.llm.decontamination import build_contamination_report
from harvestcast.llm.html_extraction import (
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from harvestcast.llm.line_dedup import dedup_lines
from harvestcast.llm.manifest import build_manifest
from harvestcast.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from harvestcast.llm.neighbours import build_index, find_nearest_neighbours
from harvestcast.llm.personal_data import BASE_PATTERNS, sanitise
from harvestcast.llm.pieces import encode_pieces, read_model_bytes
from harvestcast.llm.secret_scan import BASE_RULES, scan_secrets
from harvestcast.llm.spans import filter_spans_by_kind, format_spans
from harvestcast.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from harvestcast.llm.toxicity_model import ToxicityModel
from harvestcast.llm.warc import read_records, write_pages
from harvestcast.sources.files import resolve_output_folder
from harvestcast.sources.tables import read_table

DEFAULT_TOKENIZER_MODEL = "piece_bpe_32k.model"
HOLDOUT_CONDITION = "coalesce(crc32(cast(doc_id AS string)) % 3 = 1, false)"


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 3 of an earlier line, and count the removed lines per document."""
    return dedup_lines(read_texts(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on the pages that have semantic markup."""
    pages_df = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages_df, train_extractor(label_by_markup(pages_df))
    )
    return extracted_df.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read_texts(spark, data_dir), SimilarityConfig(shingle_words=4)
    ).drop("text_hash")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, holding out one third for evaluation."""
    return train_toxicity(
        read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(f"NOT {HOLDOUT_CONDITION}"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    return score_toxicity(
        read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        F.expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it contains."""
    return build_contamination_report(
        read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report each document's secrets as counts, spans and a digest. Reuse `ledger_dir` to scan only new texts."""
    findings_df = scan_secrets(
        read_texts(spark, data_dir), resolve_output_folder(spark, ledger_dir)
    )
    secrets = F.col("secrets")
    kinds = [rule.kind for rule in BASE_RULES]
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(secrets, kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans_by_kind(secrets, *kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and the words that disclose it, along with its text with both masked."""
    spans = F.col("private_spans")
    kinds = [pattern.kind for pattern in BASE_PATTERNS]
    base_spans = [filter_spans_by_kind(spans, kind) for kind in kinds]
    return sanitise(read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(kind_spans).cast("long").alias(f"n_{kind}")
            for kind, kind_spans in zip(kinds, base_spans, strict=True)
        ),
        F.sha2(format_spans(F.concat(*base_spans)), 256).alias("base_sha256"),
        format_spans(
            F.concat(
                *base_spans,
                filter_spans_by_kind(spans, "generalised"),
                filter_spans_by_kind(spans, "removed"),
            )
        ).alias("spans"),
        "sanitised_text",
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each embedding whose ID is a multiple of `query_every`."""
    index = build_index(read_table(spark, data_dir, "embeddings"))
    return find_nearest_neighbours(
        index, index.rows.filter(F.col("vec_id") % query_every == 0), k
    )


def piece_model(spark: SparkSession, model_path: str | None = None) -> bytes:
    """Load the SentencePiece model at `model_path`, or the default model from TOKENIZER_DIR."""
    return read_model_bytes(
        spark,
        model_path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_MODEL}",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count, digests of both results, and bytes spanned."""
    encoded_df = encode_pieces(
        read_texts(spark, data_dir),
        piece_model(spark, model_path),
        add_eos=True,
        decode=True,
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        (F.element_at("offsets", -1) - F.element_at("offsets", 1))
        .cast("long")
        .alias("spanned_bytes"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_chats(pack_turn_records(read_table(spark, data_dir, "conversations")))


def mended_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with minimum-cost edits, and report its validation errors and edit audit trail."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def corpus_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Merkle leaf and its inclusion proof for its source and the corpus."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in a new folder, then read them back and return the record metadata."""
    output_dir = resolve_output_folder(spark, archive_dir)
    write_pages(read_table(spark, data_dir, "pages"), output_dir)
    records_df = read_records(spark, output_dir)
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "status",
    )
