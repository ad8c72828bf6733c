"""Remove exact and near-duplicate lines by edit distance, using only built-in Spark functions.

Candidates come from a partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). A line
that allows t edits is indexed by t + 1 disjoint segments. At least one segment must stay unchanged and near
its original offset, so probing a few substrings of each line finds every match:

1. Aggregate exact duplicates to their first occurrence.
2. Shuffle the hashed segments and probes of the distinct lines, and reread only lines that share a bucket.
3. Split skewed buckets of templated lines by re-segmenting at the positions where the lines differ.
4. Verify candidates with a semi join, which stops at a line's first match and never materialises the pairs.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestcast.functions.values import evaluate_once
from harvestcast.llm.edit_distance import MAX_DISTANCE_LIMIT, bounded_edit_distance
from harvestcast.llm.frames import (
    row_key,
    prepare_for_skew_join,
    materialise,
    text_or_empty,
    enrich_from_lookup,
    workspace,
)
from harvestcast.llm.line_templates import split_skewed_buckets
from harvestcast.llm.spans import utf32_length, utf32_slice, encode_utf32

LINE_ORDER_COLUMNS = ["doc_order", "line_no"]
MAX_DOC_ID = 2**63 - 1
HISTOGRAM_BINS = "0123456789ABCDEF"
MIN_CLASSES = 3


@dataclass(frozen=True)
class LineMatchConfig:
    """Thresholds for treating two lines as duplicates.

    Lines may differ by `n // min_segment - 1` edits, capped at `max_edits`, where n is the length of the
    shorter line. The defaults allow no edits below 24 characters, one from 24, two from 36 and three from 48.
    Index buckets with at least `crowded` lines are split as skewed, which affects performance but not results.
    """

    max_edits: int = 3
    min_segment: int = 12
    crowded: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_edits <= min(self.min_segment, MAX_DISTANCE_LIMIT)
            or min(self.min_segment, self.crowded) < 1
        ):
            raise ValueError(
                f"max_edits may exceed neither min_segment nor {MAX_DISTANCE_LIMIT}, and sizes must be positive."
            )

    def edits(self, length: Column) -> Column:
        return F.least(
            F.lit(self.max_edits), (length / self.min_segment).cast("int") - 1
        )

    def length_class(self, length: Column) -> Column:
        """Round the length down by less than 20% or one segment. Lines in a class share segment boundaries."""
        units = (length / self.min_segment).cast("int")
        step = F.call_function(
            "shiftleft", F.lit(1), F.greatest(F.log2(units).cast("int") - 2, F.lit(0))
        )
        return (units - units % step) * self.min_segment

    @property
    def probes(self) -> list[tuple[int, int]]:
        """The (segment, shift) pairs to probe.

        Segments are numbered inwards from alternating ends. The k-th from either end may shift by up to k.
        """
        return [
            (i, shift)
            for i in range(self.max_edits + 1)
            for shift in range(-(i // 2), i // 2 + 1)
        ]


def dedup_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Deduplicate lines in `text`, removing any that match an earlier line in (`doc_id`, line number) order.

    Returns all input rows and columns, plus `n_lines`, `n_exact` (exact duplicates removed), `n_near`
    (near duplicates removed) and `copied_share`. Existing columns with these names are overwritten.
    `copied_share` is the highest overlap with any one earlier document: the bytes removed as exact duplicates
    of its lines, divided by the size of the longer document. A value near 1 means the document was a copy
    and only a fragment remains.

    Lines are split on line feeds, and blank lines are always kept. Null and empty texts are unchanged and
    count as zero lines. Null ids sort last. Rows that share an id are ordered by line number alone, so
    duplicate rows don't remove each other's lines and get the same result. Lines are compared in full,
    regardless of length. Empty input returns an empty result.
    """
    duplicates = find_duplicate_lines(docs, config).withColumn(
        "key", F.struct("doc_id", "text_hash")
    )
    distinct_duplicates = duplicates.drop("doc_id", "text_hash").distinct()
    by_origin = distinct_duplicates.groupBy("key", "origin").agg(
        F.collect_list("line_no").alias("removed"),
        F.count_if("exact").alias("n_exact"),
        F.sum("share").alias("share"),
    )
    removals_by_doc = by_origin.groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_list("removed"))).alias("removed"),
        F.sum("n_exact").alias("n_exact"),
        F.max("share").alias("share"),
    )

    def apply_removals(removals: Column, lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removals["removed"]
        )
        return F.struct(
            F.coalesce(
                F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n"),
                F.col("text"),
            ).alias("text"),
            F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long")
            .alias("n_lines"),
            F.coalesce(removals["n_exact"], F.lit(0)).cast("long").alias("n_exact"),
            F.coalesce(
                F.array_size(removals["removed"]) - removals["n_exact"], F.lit(0)
            )
            .cast("long")
            .alias("n_near"),
            F.least(F.coalesce(removals["share"], F.lit(0.0)), F.lit(1.0)).alias(
                "copied_share"
            ),
        )

    return enrich_from_lookup(
        docs,
        row_key(),
        removals_by_doc,
        lambda removals: evaluate_once(
            F.split(text_or_empty(), "\n"),
            lambda lines: apply_removals(removals, lines),
        ),
    )


def find_duplicate_lines(
    docs: DataFrame, config: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Return the lines that `dedup_lines` removes: doc_id, text_hash, 0-based line_no and an `exact` flag.

    For exact duplicates, `origin` is the id of the document with the first occurrence. If that is a different
    document, `share` is the line's size as a fraction of the longer of the two texts.
    """
    lines = _explode_lines(docs)
    with workspace(docs.sparkSession) as scratch:
        distinct_lines = scratch.table(_aggregate_distinct_lines(lines, config))
        shared_buckets = scratch.table(_find_shared_buckets(distinct_lines, config))
        candidates = scratch.table(
            _with_char_histogram(
                lines.join(shared_buckets, LINE_ORDER_COLUMNS).dropDuplicates(
                    [*LINE_ORDER_COLUMNS, "text_hash"]
                )
            )
        )
        entries = candidates.select("*", F.inline("entries")).drop(
            "entries", "text_bytes"
        )
        entries = entries.withColumn("edits", config.edits(F.col("length")))
        entries = reduce(
            DataFrame.unionByName,
            split_skewed_buckets(scratch, entries, config.max_edits, config.crowded),
        )
        near_duplicates = (
            _with_earlier_match(entries, config)
            .select("doc_id", "text_hash", "line_no")
            .distinct()
        )

        origin_cols = F.struct(*LINE_ORDER_COLUMNS).alias("first"), F.col(
            "text_bytes"
        ).alias("origin_bytes")
        first_occurrences = distinct_lines.filter("own AND copies > 1").select(
            "hash_a", "hash_b", *origin_cols
        )
        hashed_lines = _with_hashes(lines).withColumn(
            "line_bytes", F.octet_length("line")
        )
        later_occurrences = hashed_lines.join(
            first_occurrences, ["hash_a", "hash_b"]
        ).filter(F.struct(*LINE_ORDER_COLUMNS) > F.col("first"))
        origin = F.col("first.doc_order")
        max_text_bytes = F.greatest("text_bytes", "origin_bytes")
        share = F.when(
            origin != F.col("doc_order"),
            (F.col("line_bytes") + 1) / (max_text_bytes + 1),
        )
        exact_duplicates = later_occurrences.select(
            *near_duplicates.columns,
            F.lit(True).alias("exact"),
            origin.alias("origin"),
            share.alias("share"),
        )
        duplicates = exact_duplicates.unionByName(
            near_duplicates.withColumn("exact", F.lit(False)), allowMissingColumns=True
        )
        return materialise(duplicates, "repeated-lines")


def _explode_lines(docs: DataFrame) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    keyed = keyed.withColumn("text_bytes", F.octet_length("text"))
    lines = keyed.select(
        "key.*",
        "text_bytes",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.filter(F.ltrim("line", F.lit(" \t\r")) != "").withColumn(
        "doc_order", F.coalesce("doc_id", F.lit(MAX_DOC_ID))
    )


def _with_hashes(lines: DataFrame) -> DataFrame:
    """Add two 64-bit hashes that identify each line; a single hash would collide in a large corpus."""
    return lines.withColumns(
        {"hash_a": F.xxhash64("line"), "hash_b": F.xxhash64(F.lit(1), "line")}
    )


def _aggregate_distinct_lines(lines: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return each distinct line's first occurrence, occurrence count and probe buckets, without its text.

    A line has one row for its `own` length class, and another for the class below if edits can shorten it that far.
    Common subexpressions are projected as columns to keep the generated code small enough for the JVM to compile.
    """
    length, length_class, edits, segment_size = map(
        F.col, ("length", "length_class", "edits", "size")
    )

    def hash_segment(segment: int, shift: int) -> Column:
        offset = segment // 2 * segment_size + shift
        segment_bytes = utf32_slice(
            F.col("wide"),
            length - offset - segment_size if segment % 2 else offset,
            segment_size,
        )
        return F.when(
            edits >= max(segment, 1),
            F.xxhash64(length_class, F.lit(segment), segment_bytes),
        )

    length_classes = F.array_distinct(
        F.array(
            *(
                config.length_class(length - deletions)
                for deletions in (0, config.max_edits)
            )
        )
    )
    buckets = F.array(*(hash_segment(*probe) for probe in config.probes)).alias(
        "buckets"
    )
    occurrence = F.struct(*LINE_ORDER_COLUMNS, "text_bytes", buckets)
    return (
        _with_hashes(lines)
        .withColumn("wide", encode_utf32(F.col("line")))
        .withColumn("length", utf32_length(F.col("wide")))
        .select("*", F.posexplode(length_classes).alias("class_no", "length_class"))
        .withColumn("edits", F.greatest(config.edits(length_class), F.lit(0)))
        .withColumn("size", (length_class / (edits + 1)).cast("int"))
        .select(
            "hash_a",
            "hash_b",
            (F.col("class_no") == 0).alias("own"),
            occurrence.alias("seen"),
        )
        .groupBy("hash_a", "hash_b", "own")
        .agg(F.min("seen").alias("first"), F.count("*").alias("copies"))
        .select("hash_a", "hash_b", "own", "copies", "first.*")
    )


def _find_shared_buckets(
    distinct_lines: DataFrame, config: LineMatchConfig
) -> DataFrame:
    """Return each candidate line's shared buckets, with their sizes and whether the line is indexed in them."""
    index_slots = [slot for slot, (_, shift) in enumerate(config.probes) if shift == 0]
    entries = (
        distinct_lines.select(
            *LINE_ORDER_COLUMNS, "own", F.posexplode("buckets").alias("slot", "bucket")
        )
        .filter(F.col("bucket").isNotNull())
        .select(
            *LINE_ORDER_COLUMNS,
            "bucket",
            (F.col("own") & F.col("slot").isin(index_slots)).alias("indexed"),
        )
    )
    bucket_sizes = entries.groupBy("bucket").agg(
        F.count("*").alias("crowd"), F.max("indexed").alias("is_segment")
    )
    shared_buckets = bucket_sizes.filter("crowd > 1 AND is_segment").drop("is_segment")
    candidates = entries.join(
        prepare_for_skew_join(shared_buckets, "bucket").hint("shuffle_hash"), "bucket"
    )
    return candidates.groupBy(*LINE_ORDER_COLUMNS).agg(
        F.collect_list(F.struct("bucket", "crowd", "indexed")).alias("entries")
    )


def _with_char_histogram(lines: DataFrame) -> DataFrame:
    """Add each line's length and a character histogram, binned by the last hex digit of the code point."""
    # Per-match regex overhead outweighs the per-character cost, so consume up to nine characters per match.
    last_digit_pattern = r"(?s)\G.{7}(.)" + r"(?:.{7}(.))?+" * 8
    digits = F.regexp_replace(
        F.hex(encode_utf32(F.col("line"))), last_digit_pattern, "$1$2$3$4$5$6$7$8$9"
    )

    def count_digits(text: Column) -> Column:
        return F.array(
            *(
                F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c)))
                for c in HISTOGRAM_BINS
            )
        )

    return lines.withColumns(
        {"length": F.length("line"), "histogram": evaluate_once(digits, count_digits)}
    )


def _cells(entries: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Sub-partition skewed buckets into cells so that any two matching lines still share a cell.

    Lines within t edits have equal character counts after deleting at most t characters from each. A line
    is therefore assigned to the cell of every histogram in its deletion neighbourhood. The histogram gains
    one character class for each fourfold increase in bucket size. Buckets with fewer than three classes are
    not split, since comparing the same pair in several cells would cost more than the split saves.
    """
    target_classes = (
        F.floor(F.log(4.0, F.col("crowd") / config.crowded)).cast("int") + 1
    )
    n_classes = F.col("classes")
    max_classes = F.lit(len(HISTOGRAM_BINS))

    def class_weight(class_id: Column) -> Column:
        return F.when(class_id > 0, F.shiftright(F.xxhash64(class_id), 34)).otherwise(0)

    weighted_counts = F.transform(
        "histogram", lambda count, i: count * class_weight(i % n_classes + 1)
    )
    fingerprint = F.aggregate(
        weighted_counts, F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    cells = (
        entries.withColumn(
            "classes",
            F.when(target_classes < MIN_CLASSES, 0).otherwise(
                F.least(target_classes, max_classes)
            ),
        )
        .withColumn("cell", F.when(n_classes > 0, fingerprint).otherwise(0))
        .withColumn("given_up", n_classes)
    )
    for _ in range(config.max_edits):
        cells = cells.withColumn(
            "given_up", F.explode(F.sequence(F.lit(0), "given_up"))
        )
        cells = cells.withColumn(
            "cell", F.col("cell") - class_weight(F.col("given_up"))
        )
    return cells


def _with_earlier_match(entries: DataFrame, config: LineMatchConfig) -> DataFrame:
    """Return the entries that match an earlier line within the allowed edit distance.

    Re-segmented buckets can contain mostly probes. To avoid probe-to-probe comparisons, these get a
    separate `lane` join key on the right side, which only indexed lines join against.
    """
    cells = _cells(entries, config)
    is_resegmented = F.col("recut")
    is_indexed = F.col("indexed")
    left_df = cells.withColumn(
        "lane",
        F.explode(F.sequence(F.lit(0), (is_resegmented & is_indexed).cast("int"))),
    )
    right_df = cells.withColumn("lane", (is_resegmented & ~is_indexed).cast("int"))
    left_col = lambda name: F.col(f"this.{name}")
    right_col = lambda name: F.col(f"other.{name}")
    allowed_edits = config.edits(F.least(left_col("length"), right_col("length")))
    length_diff = left_col("length") - right_col("length")
    histogram_diffs = (
        F.abs(left_col("histogram")[i] - right_col("histogram")[i])
        for i in range(len(HISTOGRAM_BINS))
    )
    join_conditions = [
        left_col("bucket") == right_col("bucket"),
        left_col("cell") == right_col("cell"),
        left_col("lane") == right_col("lane"),
        F.abs(length_diff) <= allowed_edits,
        F.struct(*map(right_col, LINE_ORDER_COLUMNS))
        < F.struct(*map(left_col, LINE_ORDER_COLUMNS)),
        (left_col("indexed") & (length_diff <= 0))
        | (right_col("indexed") & (length_diff >= 0)),
        reduce(operator.add, histogram_diffs, F.abs(length_diff)) <= 2 * allowed_edits,
        bounded_edit_distance(left_col("line"), right_col("line"), config.max_edits)
        <= allowed_edits,
    ]
    return left_df.alias("this").join(
        right_df.alias("other"), join_conditions, "left_semi"
    )
