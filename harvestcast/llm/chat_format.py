"""Format chat records of various layouts as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harvestcast.functions.values import evaluate_once
from harvestcast.llm.chat_layouts import LAYOUTS, ChatLayout, LayoutReader
from harvestcast.llm.frames import (
    make_batched_text_udf,
    text_or_empty,
    with_struct_fields,
)
from harvestcast.llm.spans import prefix_scan, with_text_slicer

DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `divider`, text, `closing` and a newline.

    Roles and text are escaped by doubling each backslash and inserting one after the first character of
    any marker. The escaped text contains no markers, and removing the added backslashes restores the original.
    """

    opening: str = "<turn>"
    divider: str = "<says>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {marker[:1] for marker in self.markers}
        malformed = any(
            len(m) < 2 or "\\" in m or first_chars & set(m[1:]) for m in self.markers
        )
        if malformed or any(
            marker.startswith(other) for marker, other in permutations(self.markers, 2)
        ):
            raise ValueError(
                "Markers need two characters or more, no backslash, and must be unable to overlap."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def escape(self, text: Column) -> Column:
        marker_start_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in self.markers
        )
        return F.regexp_replace(
            F.replace(text, F.lit("\\"), F.lit("\\\\")), marker_start_pattern, r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column) -> Column:
        """Render (role, text) turns as `formatted` text, with `loss_spans` covering the text of `trained_roles`."""

        def render_turn(turn: Column) -> Column:
            return F.struct(
                F.concat(
                    F.lit(self.opening), self.escape(turn["role"]), F.lit(self.divider)
                ).alias("head"),
                self.escape(turn["text"]).alias("body"),
                turn["role"].isin(*self.trained_roles).alias("trained"),
            )

        def assemble_conversation(segments: Column) -> Column:
            turn_texts = F.transform(
                segments,
                lambda s: F.concat(s["head"], s["body"], F.lit(self.closing + "\n")),
            )

            def get_loss_span(segment: Column, offset: Column) -> Column:
                body_start = offset + F.length(segment["head"])
                span = F.struct(
                    body_start.alias("start"),
                    (body_start + F.length(segment["body"])).alias("end"),
                )
                return F.when(segment["trained"], span)

            spans = evaluate_once(
                prefix_scan(F.transform(turn_texts, lambda text: F.length(text))),
                lambda offsets: F.transform(
                    segments, lambda segment, i: get_loss_span(segment, offsets[i])
                ),
            )
            loss_spans = F.filter(spans, lambda span: span.isNotNull())
            return F.struct(
                F.array_join(turn_texts, "").alias("formatted"),
                loss_spans.alias("loss_spans"),
            )

        return evaluate_once(F.transform(turns, render_turn), assemble_conversation)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into (role, text) turns."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.opening) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        segments = F.filter(
            F.split(formatted, re.escape(self.closing + "\n")),
            lambda segment: segment != "",
        )
        return F.transform(
            segments,
            lambda segment: evaluate_once(
                F.split(segment, re.escape(self.divider)), parse_turn
            ),
        )

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate and unescape the text covered by the loss mask."""
        parts = with_text_slicer(
            formatted,
            lambda slice_text: F.transform(
                loss_spans, lambda s: slice_text(s["start"], s["end"])
            ),
        )
        return self.unescape(F.array_join(parts, ""))


def pack_turn_records(turns_df: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Pack (conv_id, turn, role, text) rows into JSON records, returning conv_id, part and record.

    Long conversations are split every `turns_per_part` turn numbers, so no task has to collect one in full.
    Concatenating the formatted parts in order gives the full formatted conversation. Rows are sorted by turn
    (nulls last), then by role and text. Duplicate rows become duplicate turns, null roles and text become empty
    strings, and rows with a null conv_id form one conversation. Other columns are ignored.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turn_struct = F.struct(
        turn.alias("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    part = F.call_function("div", turn, F.lit(turns_per_part)).alias("part")
    turns = F.sort_array(F.collect_list(turn_struct)).alias("turns")
    return turns_df.groupBy("conv_id", part).agg(
        F.to_json(F.struct(turns)).alias("record")
    )


def with_canonical_turns(
    records_df: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Add the `fingerprint`, detected `layout` and canonical `turns` of each JSON `record`.

    All three are null for null, empty or invalid JSON records. A record with an unknown layout gets only a
    fingerprint, so grouping by it shows which mappings are worth adding. Existing columns with these names
    are overwritten and all others are passed through.
    """

    def create_batch_parser() -> Callable[[pa.Array], list]:
        reader = LayoutReader(layouts)
        return lambda texts: list(
            zip(*map(reader.read, texts.to_pylist()), strict=True)
        )

    schema = "fingerprint string, layout string, turns array<struct<role:string,text:string>>"
    return with_struct_fields(
        records_df,
        make_batched_text_udf(schema, create_batch_parser)(text_or_empty("record")),
    )


def format_chats(
    records_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[ChatLayout] = LAYOUTS,
) -> DataFrame:
    """Add the `with_canonical_turns` columns, the `formatted` text, and its `loss_spans` as code point offsets.

    Loss spans cover the text of the trained roles, excluding markers. Both columns are null for records with
    no matching layout. Records are never truncated or deduplicated, and empty input gives an empty result.
    No shuffle is required.
    """
    return with_struct_fields(
        with_canonical_turns(records_df, layouts), template.render(F.col("turns"))
    )


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts and hash each conversation, to audit the output against its source.

    `turns_sha256` covers each turn's role and text, each followed by a newline; `loss_sha256` covers the text in
    the loss spans. SHA-256 needs a conversation's parts in order, so they are streamed through a single task.
    Parts with no matching layout have no text and are skipped; conversations with only such parts are omitted.
    """
    turns = template.parse(F.col("formatted"))
    turn_texts = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed_df = formatted_df.where(F.col("formatted").isNotNull()).select(
        F.col("conv_id").cast("long"),
        "part",
        F.size(turns).alias("n_turns"),
        F.array_join(turn_texts, "").alias("said"),
        template.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").alias("chars"),
    )
    schema = to_arrow_schema(StructType.fromDDL(DIGEST_SCHEMA))

    def hash_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["loss"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss"])
            formatted_chars += part["chars"]
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )
        return dict(zip(schema.names, values, strict=True))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        for rows in batched(
            (
                hash_conversation(*group)
                for group in groupby(parts, itemgetter("conv_id"))
            ),
            4096,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_df.mapInArrow(process_batches, DIGEST_SCHEMA)
