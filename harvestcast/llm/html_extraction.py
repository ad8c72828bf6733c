"""Extract the main text of web pages with a conditional random field over their leaf blocks.

The model trains on labelled (html, main_text) pairs. When manual labels are unavailable, weak labels can be
derived from pages whose semantic markup identifies the article. Each page is augmented with copies that omit
this markup, so the model generalises to sites without it. Synthetic pages cover layouts and element names
missing from a crawl's labelled pages.
"""

from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm.crf import LabelledSequence, LinearChainCRF, fit_crf
from harvestcast.llm.frames import (
    make_batched_text_udf,
    text_or_empty,
    with_struct_fields,
)
from harvestcast.llm.html_blocks import Page, parse_page
from harvestcast.llm.html_features import (
    HINT_PREFIX,
    PRIOR_WEIGHTS,
    extract_block_features,
    augment_page,
    label_blocks_from_markup,
)
from harvestcast.llm.html_practice import generate_synthetic_pages


def label_by_markup(
    pages_df: DataFrame, max_pages: int = 600, max_bytes: int = 16_000_000
) -> DataFrame:
    """Label a bounded sample of pages that have an <article> or <main> element, returning (html, main_text)."""

    def label_batch(html_batch: pa.Array) -> list:
        pages = map(parse_page, html_batch.to_pylist())
        return [
            [
                (
                    None
                    if (labels := label_blocks_from_markup(page)) is None
                    else _join_kept_blocks(page, labels)
                )
                for page in pages
            ]
        ]

    candidates_df = pages_df.select(text_or_empty("html").alias("html")).filter(
        F.col("html").rlike(r"<(?i:article|main)\b")
    )
    sample_df = _sample_pages(candidates_df, max_pages, max_bytes)
    return with_struct_fields(
        sample_df,
        make_batched_text_udf("main_text string", lambda: label_batch)("html"),
    ).dropna()


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 600,
    max_bytes: int = 16_000_000,
    n_synthetic_pages: int = 1_200,
) -> LinearChainCRF:
    """Fit the CRF on up to `max_pages` labelled pages and `max_bytes` of HTML, sampled in hash order.

    `main_text` holds the blocks to keep, one per line. Rows with nulls are dropped and the rest are
    deduplicated. Training uses untruncated pages, plus `n_synthetic_pages` generated ones.
    """
    sample_rows = _sample_pages(
        labelled_df.select("html", "main_text").dropna(), max_pages, max_bytes
    ).collect()
    sequences = [
        sequence
        for html, text in sorted(set(sample_rows))
        for sequence in _build_training_sequences(html, text)
    ]
    return fit_crf(
        sequences
        + [
            next(_build_training_sequences(*page))
            for page in generate_synthetic_pages(n_synthetic_pages)
        ],
        PRIOR_WEIGHTS,
        loose=(HINT_PREFIX,),
    )


def extract_main_text(pages_df: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Extract the main text from `html`, adding `text`, `n_chars`, `n_blocks` and `n_kept_blocks` columns.

    Blocks are joined with newlines in document order; a <br> ends a block. Existing columns with these names
    are replaced, all others pass through, and no shuffle is needed. Null or empty HTML produces empty
    text. Pages are parsed in full regardless of length or nesting depth, duplicate rows are preserved, and
    empty input produces an empty result.
    """

    def extract_batch(html_batch: pa.Array) -> list:
        rows = []
        for page in map(parse_page, html_batch.to_pylist()):
            keep_mask = model.decode(*extract_block_features(page))
            text = _join_kept_blocks(page, keep_mask)
            rows.append((text, len(text), len(keep_mask), sum(keep_mask)))
        return list(zip(*rows, strict=True))

    schema = "text string, n_chars long, n_blocks long, n_kept_blocks long"
    return with_struct_fields(
        pages_df,
        make_batched_text_udf(schema, lambda: extract_batch)(text_or_empty("html")),
    )


def _join_kept_blocks(page: Page, keep_mask: list[bool]) -> str:
    return "\n".join(block.text for block in compress(page.blocks, keep_mask))


def _sample_pages(pages_df: DataFrame, max_pages: int, max_bytes: int) -> DataFrame:
    """Sample pages deterministically using only hashes and sizes, so no task has to sort full pages."""
    hashed_df = pages_df.withColumn("lot", F.xxhash64(*pages_df.columns))
    sizes_df = (
        hashed_df.select("lot", F.octet_length("html").alias("bytes"))
        .filter(F.col("bytes") <= max_bytes)
        .distinct()
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("lot"))
    sampled_keys_df = (
        sizes_df.orderBy("lot")
        .limit(max_pages)
        .withColumn("bytes", cumulative_bytes)
        .filter(F.col("bytes") <= max_bytes)
    )
    return (
        hashed_df.join(F.broadcast(sampled_keys_df), "lot", "left_semi")
        .drop("lot")
        .distinct()
    )


def _build_training_sequences(html: str, main_text: str) -> Iterator[LabelledSequence]:
    """Yield a labelled block sequence for the original page, then one for each augmented variant."""
    page = parse_page(html)
    labels = [False] * len(page.blocks)
    block_texts = [block.text for block in page.blocks]
    target_texts = [" ".join(line.split()) for line in main_text.split("\n")]
    for start, _, size in SequenceMatcher(
        None, block_texts, target_texts, autojunk=False
    ).get_matching_blocks():
        labels[start : start + size] = [True] * size
    yield *extract_block_features(page), labels
    yield from (
        (*extract_block_features(variant), labels) for variant in augment_page(page)
    )
