"""Split skewed buckets of lines that share a template, such as log lines or addresses.

Equal-length segments mostly cover the template text, which is identical across lines. Any split of a line into
t + 1 segments finds all its matches, so a skewed bucket is re-segmented where its lines differ. Split points
are estimated from a sample of its lines; they affect performance but never the result.

An entry is a line in a `bucket` of size `crowd`, either `indexed` or probe-only. Any two matching lines share
a bucket that indexes the shorter one, both before and after re-segmentation.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.sources.files import Scratch

SAMPLE_LINES = 16
MAX_SPLIT_ROUNDS = 2
# A split must move at least a MIN_FREED fraction of the lines into buckets that are SHRINKAGE times smaller.
MIN_FREED, SHRINKAGE = 0.3, 8
END_OF_LINE_POSITION = 2**29


def split_skewed_buckets(
    scratch: Scratch, entries: DataFrame, max_edits: int, skew_threshold: int
) -> Iterator[DataFrame]:
    """Re-segment skewed buckets and yield DataFrames whose union replaces `entries`.

    Each entry carries its allowed `edits`, and re-segmented entries are flagged `recut`. A bucket is split only
    if that reduces the candidate pairs and moves enough lines into small buckets, which excludes buckets of
    near duplicates of one line. If a bucket mixes templates, each round splits off one of them.
    """
    entries = entries.withColumn("recut", F.lit(False))
    for _ in range(MAX_SPLIT_ROUNDS):
        skewed_entries = entries.filter(F.col("crowd") >= skew_threshold)
        split_points = scratch.table(_compute_split_points(skewed_entries, max_edits))
        if split_points.isEmpty():
            break
        segments = _pieces(skewed_entries.join(split_points, "bucket"), max_edits)
        segment_counts = scratch.table(
            _select_effective_segments(segments, skew_threshold)
        )
        if segment_counts.isEmpty():
            break
        yield entries.join(
            segment_counts.select("bucket").distinct(), "bucket", "left_anti"
        )
        shared_segments = segments.join(
            segment_counts.filter("holders > 1"), ["bucket", "piece"]
        )
        updated_cols = {
            "bucket": F.col("piece"),
            "crowd": F.col("holders"),
            "indexed": F.col("own"),
            "recut": F.lit(True),
        }
        entries = scratch.table(
            shared_segments.withColumns(updated_cols).select(entries.columns)
        )
    yield entries


def _compute_split_points(skewed_entries: DataFrame, max_edits: int) -> DataFrame:
    """Compute per-bucket split points (`cuts`) that evenly divide the positions where a typical line pair differs."""
    sampled = skewed_entries.filter(
        F.col("indexed") & (F.pmod(F.xxhash64("line"), F.col("crowd")) < SAMPLE_LINES)
    )
    chars, prev_chars, diff_positions, edits = map(
        F.col, ("letters", "others", "places", "edits")
    )

    def differs_at(pos: Column) -> Column:
        end_aligned_pos = pos + F.size(prev_chars) - F.size(chars)
        return ~chars[pos].eqNullSafe(F.get(prev_chars, pos)) & ~chars[pos].eqNullSafe(
            F.get(prev_chars, end_aligned_pos)
        )

    def median_split_point(index: int) -> Column:
        candidate = F.get(
            diff_positions, (F.size(diff_positions) * index / (edits + 1)).cast("int")
        )
        return F.median(F.coalesce(candidate, F.lit(END_OF_LINE_POSITION))).cast("int")

    prev_line = F.lag("line").over(Window.partitionBy("bucket").orderBy("line"))
    return (
        sampled.select(
            "bucket",
            "edits",
            F.split("line", "").alias("letters"),
            F.split(prev_line, "").alias("others"),
        )
        .filter(prev_chars.isNotNull())
        .select(
            "bucket",
            "edits",
            F.filter(F.sequence(F.lit(0), F.size(chars) - 1), differs_at).alias(
                "places"
            ),
        )
        .groupBy("bucket")
        .agg(
            F.array(
                F.lit(0),
                *map(median_split_point, range(1, max_edits + 1)),
                F.lit(END_OF_LINE_POSITION)
            ).alias("cuts")
        )
    )


def _pieces(skewed_entries: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into its new segments and probes, with a `piece` hash and an `own` flag if indexed.

    Some segment i is unchanged, with at most i edits before it and the rest after it, which bounds its shift.
    """
    probes = [
        (i, shift)
        for i in range(max_edits + 1)
        for shift in range(-min(i, max_edits - i), i + 1)
    ]
    probe_array = F.array(
        *(
            F.struct(F.lit(i).alias("segment"), F.lit(shift).alias("shift"))
            for i, shift in probes
        )
    )
    split_points, segment, shift = map(F.col, ("cuts", "segment", "shift"))
    segment_text = F.substring(
        "line",
        split_points[segment] + shift + 1,
        split_points[segment + 1] - split_points[segment],
    )
    return (
        skewed_entries.select("*", F.inline(probe_array))
        .filter((segment <= F.col("edits")) & (split_points[segment] + shift >= 0))
        .withColumns(
            {
                "piece": F.xxhash64("bucket", segment, segment_text),
                "own": F.col("indexed") & (shift == 0),
            }
        )
    )


def _select_effective_segments(segments: DataFrame, skew_threshold: int) -> DataFrame:
    """Return the entry count (`holders`) per indexed segment hash, for buckets worth splitting.

    A split must reduce the candidate pairs, and every segment must move enough lines into small buckets.
    """
    n_entries = F.col("holders")
    n_indexed = F.col("owners")
    count_aggs = F.count("*").alias("holders"), F.count_if("own").cast("double").alias(
        "owners"
    )
    segment_counts = (
        segments.groupBy("bucket", "crowd", "segment", "piece")
        .agg(*count_aggs)
        .filter(n_indexed > 0)
    )
    is_small = n_entries < F.greatest(F.lit(skew_threshold), F.col("crowd")) / SHRINKAGE
    segment_stats = segment_counts.groupBy("bucket", "crowd", "segment").agg(
        F.sum(n_entries * n_indexed).alias("pairs"),
        (F.sum(n_indexed * is_small.cast("int")) / F.sum(n_indexed)).alias("freed"),
    )
    bucket_stats = segment_stats.groupBy("bucket", "crowd").agg(
        F.sum("pairs").alias("pairs"), F.min("freed").alias("freed")
    )
    buckets_to_split = bucket_stats.filter(
        (F.col("pairs") < F.pow("crowd", 2)) & (F.col("freed") >= MIN_FREED)
    ).select("bucket")
    return segment_counts.join(buckets_to_split, "bucket").select(
        "bucket", "piece", "holders"
    )
