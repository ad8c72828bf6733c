"""Column expressions that find, format and replace text spans in time linear in the text length.

A span is a struct with `start` (inclusive) and `end` (exclusive) offsets in code points.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestcast.functions.values import evaluate_once

SCAN_CHUNK_SIZE = 64
UTF32_BOM = bytes.fromhex("0000feff")


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return zero followed by the running aggregate of an integer array (prefix sums by default).

    Appending to an array copies it, so the scan runs within small chunks and then across them.
    """

    def accumulate(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_chunks(items: Column) -> Column:
        def get_chunk(start: Column) -> Column:
            indices = F.sequence(
                start, F.least(start + SCAN_CHUNK_SIZE - 1, F.size(items))
            )
            return F.transform(indices, lambda i: F.coalesce(F.get(items, i), F.lit(0)))

        return F.transform(
            F.sequence(F.lit(0), F.size(items), F.lit(SCAN_CHUNK_SIZE)), get_chunk
        )

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(
                chunk, F.lit(0), lambda acc, item: combine(acc, item)
            ),
        )
        return evaluate_once(
            accumulate(chunk_totals, F.lit(0)),
            lambda prefixes: F.transform(
                chunks,
                lambda chunk, i: F.slice(
                    accumulate(chunk, prefixes[i]), 1, F.size(chunk)
                ),
            ),
        )

    return F.flatten(
        evaluate_once(evaluate_once(values, split_into_chunks), scan_chunks)
    )


def find_match_spans(text: Column, pattern: str, required_literal: str = "") -> Column:
    """Return the leftmost non-overlapping matches of a Java regex as (start, end, value) structs.

    The pattern must not match the empty string. Texts that do not contain `required_literal` are skipped.
    """
    empty_spans = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def locate_matches(matches: Column) -> Column:
        end_deltas = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )

        def build_spans(ends: Column) -> Column:
            return F.transform(
                matches,
                lambda match, i: F.struct(
                    (ends[i + 1] - F.length(match)).alias("start"),
                    ends[i + 1].alias("end"),
                    match.alias("value"),
                ),
            )

        return F.when(
            F.size(matches) > 0, evaluate_once(prefix_scan(end_deltas), build_spans)
        ).otherwise(empty_spans)

    spans = evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)
    return (
        F.when(text.contains(required_literal), spans).otherwise(empty_spans)
        if required_literal
        else spans
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32. At four bytes per code point, it can be measured and sliced without a scan."""
    return F.encode(text, "UTF-32")


def utf32_length(encoded: Column) -> Column:
    return F.shiftright(F.octet_length(encoded), 2)


def utf32_slice(encoded: Column, start: Column, length: Column) -> Column:
    return F.substring(encoded, 4 * start + 1, 4 * length)


def decode_utf32(encoded: Column) -> Column:
    """Invert `encode_utf32`. The decoder strips one leading BOM, so prepend one to preserve any in the text."""
    return F.decode(F.concat(F.lit(UTF32_BOM), encoded), "UTF-32")


def with_text_slicer(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Call `body` with a function that slices the text by (start, end) without scanning from the beginning."""
    return evaluate_once(
        encode_utf32(text),
        lambda encoded: body(
            lambda start, end: decode_utf32(utf32_slice(encoded, start, end - start))
        ),
    )


def running_max_end(spans: Column) -> Column:
    """For spans sorted by start, return the maximum end before each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], F.greatest)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. Spans must be sorted by start; nested spans are skipped."""

    def apply_replacements(
        slice_text: Callable[[Column, Column], Column], max_ends: Column
    ) -> Column:
        segments = F.transform(
            spans,
            lambda span, i: F.when(
                span["end"] > max_ends[i],
                F.concat(
                    slice_text(max_ends[i], F.greatest(span["start"], max_ends[i])),
                    span["replacement"],
                ),
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    rewritten = with_text_slicer(
        text,
        lambda slice_text: evaluate_once(
            running_max_end(spans),
            lambda max_ends: apply_replacements(slice_text, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans that have a `kind` field as a comma-separated list of kind:start:end."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))
