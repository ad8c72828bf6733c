"""Detect structural faults in conversations and repair them at minimum cost.

Each turn is encoded as a symbol for its role and fault. A task compresses its conversations' symbols into one
Re-Pair grammar and computes a transfer matrix per rule, so a recurring pattern is solved only once.

A single range-partitioned sort splits the turns into parts of bounded size, regardless of conversation length.
Most parts are whole conversations. For the rest, cross-part duplicates and boundary states are resolved using
only digests and matrices, and the parts are then repaired in parallel.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestcast.llm import turn_edits
from harvestcast.llm.frames import (
    content_digest,
    slice_bounds,
    prepare_for_skew_join,
    materialise,
    text_or_empty,
    workspace,
)
from harvestcast.llm.pair_grammar import PairGrammar
from harvestcast.llm.turn_edits import (
    BLANK,
    DUPLICATE,
    END_SYMBOL,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    TransitionMatrix,
)
from harvestcast.operators.row_streams import (
    RowIterator,
    ddl_to_arrow_schema,
    map_partition_rows,
)

TURNS_PER_PART = 4_096
SYMBOLS_PER_BATCH = 100_000
RULES_PER_GRAMMAR = 20_000
MAX_COUNT = 2**63 - 1
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"
VALID_ROLE_TRANSITIONS = {("s", "u"), ("u", "a"), ("a", "u")}
COUNT_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
FINDINGS_SCHEMA = "".join(f"{name} bigint, " for name in COUNT_COLUMNS) + "audit string"
PART_SCHEMA = (
    "conv_id bigint, part bigint, whole boolean, turns array<struct<turn: bigint, role: string, text: string>>, "
    "contents array<binary>, faults array<int>"
)
BOUNDARY_TURN_TYPE = "struct<turn: bigint, initial: string>"
CONTEXT_SCHEMA = f"repeats array<int>, entry int, exit int, before {BOUNDARY_TURN_TYPE}"

Part = dict[str, Any]


def _sort_turns(turns_df: DataFrame) -> DataFrame:
    """Sort the turns and assign each an increasing `place`. Sort keys are short because the driver samples them."""
    typed_df = turns_df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    text = F.col("text")
    sort_keys = ["conv_id", "turn", "role", "opening", "content"]
    keyed_df = typed_df.withColumns(
        {
            "opening": F.substring(text, 1, 16),
            "content": content_digest(
                F.concat(F.to_json(F.struct("conv_id", "role")), text)
            ),
            "salt": F.spark_partition_id(),
        }
    )
    fault = (
        F.when(~text.rlike(NON_WHITESPACE_PATTERN), BLANK)
        .when(text.rlike(SENTENCE_END_PATTERN), SOUND)
        .otherwise(TRUNCATED)
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys, "salt").sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.select(
        "conv_id",
        F.monotonically_increasing_id().alias("place"),
        F.struct("turn", "role", "text").alias("turn"),
        "content",
        fault.alias("fault"),
    )


def _split_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split conversations into parts and flag duplicates within each. Parts at a slice boundary are not marked `whole`."""
    schema = ddl_to_arrow_schema(PART_SCHEMA)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, turns_per_part)
            for batch in batches
            for start in range(0, len(batch), turns_per_part)
        ):
            runs = pc.run_end_encode(rows["conv_id"])
            offsets = np.append(0, runs.run_ends).astype(np.int32)
            is_duplicate = pc.index_in(
                rows["content"], rows["content"]
            ).to_numpy() < np.arange(len(rows))
            faults = np.maximum(
                rows["fault"].to_numpy(), np.where(is_duplicate, DUPLICATE, SOUND)
            )
            is_whole = (offsets[:-1] > 0) & (offsets[1:] < len(rows))
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values)
                for values in (rows["turn"], rows["content"], faults)
            )
            columns = [
                runs.values,
                rows["place"].take(offsets[:-1]),
                is_whole,
                *list_arrays,
            ]
            yield pa.record_batch(columns, schema.names).cast(schema)

    return _sort_turns(turns_df).mapInArrow(split_batches, PART_SCHEMA)


def _map_with_transfer_matrices(
    func: Callable[[Part, TransitionMatrix], Part],
    schema: str,
    costs: EditCosts,
    *context_cols: Column,
) -> Column:
    """Apply `func` to each part and its transfer matrix in an Arrow UDF. Turn text stays in the JVM."""
    result_type = pa.struct(ddl_to_arrow_schema(schema))

    def encode_symbols(part: Part) -> tuple[int, ...]:
        for position in part["repeats"] or ():
            part["faults"][position] = DUPLICATE
        return *map(turn_edits.symbol_of, part["initials"], part["faults"]), *(
            [END_SYMBOL] if part.get("is_last") else []
        )

    def evaluate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grammar = None
        for batch in batches:
            for start, end in slice_bounds(
                batch.field("faults").value_lengths().to_numpy(), SYMBOLS_PER_BATCH
            ):
                if grammar is None or len(grammar.rules) > RULES_PER_GRAMMAR:
                    grammar = PairGrammar(
                        turn_edits.build_terminal_matrices(costs), turn_edits.product
                    )
                parts = batch[start:end].to_pylist()
                yield pa.array(
                    list(
                        map(
                            func,
                            parts,
                            grammar.evaluate(list(map(encode_symbols, parts))),
                        )
                    ),
                    result_type,
                )

    initials = F.transform("turns.role", lambda role: F.substring(role, 1, 1)).alias(
        "initials"
    )
    return F.arrow_udf(evaluate_batches, schema)(
        F.struct(
            F.col("turns.turn").alias("numbers"), initials, "faults", *context_cols
        )
    )


def _summarise_part(part: Part, matrix: TransitionMatrix) -> Part:
    paths = [[(path.exit, path.cost) for path in entry_paths] for entry_paths in matrix]
    return {"ways": paths, "last": (part["numbers"][-1], part["initials"][-1])}


def _choose_exit_states(parts_backwards: RowIterator, costs: EditCosts) -> RowIterator:
    """For each entry state of a part, choose the exit state that minimises the remaining repair cost."""
    for _, conv_parts in groupby(parts_backwards, itemgetter("conv_id")):
        remaining_costs = [
            count * costs.insert for count in turn_edits.CLOSING_INSERT_COUNTS
        ]
        for reverse_index, part in enumerate(conv_parts):
            totals = [
                [
                    (path["cost"] + remaining_costs[path["exit"]], path["exit"])
                    for path in paths
                ]
                for paths in part["ways"]
            ]
            remaining_costs, exit_states = zip(
                *(min(options, key=itemgetter(0)) for options in totals), strict=True
            )
            yield part | {"exits": exit_states if reverse_index else None}


def _trace_optimal_states(parts: RowIterator) -> RowIterator:
    for _, conv_parts in groupby(parts, itemgetter("conv_id")):
        state, previous_turn = START, None
        for part in conv_parts:
            exit_state = part["exits"] and part["exits"][state]
            yield part | {"entry": state, "exit": exit_state, "before": previous_turn}
            state, previous_turn = exit_state, part["last"]


def _compute_part_contexts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute each part's cross-part duplicates (`repeats`), entry and exit states, and preceding turn (`before`)."""
    turns_df = parts.select(
        "part", F.posexplode(F.arrays_zip("contents", "faults")).alias("place", "turn")
    )
    turns_df = turns_df.filter(F.col("turn.faults") < DUPLICATE).select(
        "part", "place", F.col("turn.contents").alias("content")
    )
    first_seen_df = prepare_for_skew_join(
        turns_df.groupBy("content").agg(F.min("part").alias("first_part")), "content"
    )
    duplicates_df = turns_df.join(first_seen_df, "content").filter("part > first_part")
    flagged_df = parts.join(
        duplicates_df.groupBy("part").agg(F.collect_list("place").alias("repeats")),
        "part",
        "left",
    )

    summary_schema = (
        f"ways array<array<struct<exit: int, cost: bigint>>>, last {BOUNDARY_TURN_TYPE}"
    )
    summaries_df = flagged_df.withColumn(
        "outline",
        _map_with_transfer_matrices(
            _summarise_part, summary_schema, costs, F.col("repeats")
        ),
    )
    partitioned_df = summaries_df.select(
        "conv_id", "part", "repeats", "outline.*"
    ).repartition("conv_id")
    exit_states_df = map_partition_rows(
        partitioned_df.sortWithinPartitions(F.desc("part")),
        partial(_choose_exit_states, costs=costs),
        f"conv_id bigint, part bigint, repeats array<int>, exits array<int>, last {BOUNDARY_TURN_TYPE}",
    )
    return map_partition_rows(
        exit_states_df.sortWithinPartitions("part"),
        _trace_optimal_states,
        f"part bigint, {CONTEXT_SCHEMA}",
    )


def _compute_findings(part: Part, matrix: TransitionMatrix) -> Part:
    entry_state = part["entry"] or START
    previous_turn = part["before"]
    fault_counts = Counter(part["faults"])
    path = next(
        path
        for path in matrix[entry_state]
        if part["is_last"] or path.exit == part["exit"]
    )
    turn_numbers = [
        number
        for number in (previous_turn and previous_turn["turn"], *part["numbers"])
        if number is not None
    ]
    initials = (
        [previous_turn["initial"], *part["initials"]]
        if previous_turn
        else part["initials"]
    )
    return {
        "gaps": min(
            sum(b - a - 1 for a, b in pairwise(turn_numbers) if b > a), MAX_COUNT
        ),
        "blank": fault_counts[BLANK],
        "duplicate": fault_counts[DUPLICATE],
        "truncated": fault_counts[TRUNCATED],
        "illegal": sum(
            pair not in VALID_ROLE_TRANSITIONS for pair in pairwise(initials)
        ),
        "cost": path.cost,
        "audit": (audit := path.audit()),
        "plan": list(turn_edits.apply_audit(audit, part["initials"], entry_state)),
    }


def _repair_parts(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def build_repaired_turn(step: Column) -> Column:
        source_turn = F.get("turns", step["place"])
        role = F.coalesce(step["role"], source_turn["role"])
        text = F.coalesce(source_turn["text"], F.lit(""))
        return F.struct(
            source_turn["turn"].alias("turn"), role.alias("role"), text.alias("text")
        )

    schema = f"{FINDINGS_SCHEMA}, plan array<struct<place: int, role: string>>"
    context_cols = *map(F.col, ("repeats", "entry", "exit", "before")), F.isnull(
        "exit"
    ).alias("is_last")
    findings_df = parts.withColumn(
        "found",
        _map_with_transfer_matrices(_compute_findings, schema, costs, *context_cols),
    )
    repaired_turns = F.transform("found.plan", build_repaired_turn).alias("turns")
    return findings_df.select(
        "conv_id", "part", "whole", "found.*", repaired_turns
    ).drop("plan")


def repair_conversations(
    turns_df: DataFrame,
    costs: EditCosts = EditCosts(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Repair (conv_id, turn, role, text) rows. Return one row per part with its repaired `turns`, `audit` and counts.

    A conversation's parts are ordered by `part`, and their counts are additive. Each turn is assigned the first
    fault that applies: blank, duplicate (same role and text as an earlier turn), or truncated (not ending in
    `.`, `!` or `?`). Blank and duplicate turns are always removed. `gaps` counts skipped turn numbers, and
    `illegal` counts invalid role transitions. Roles are identified by their first character. Ties between
    equal-cost repairs go to the smallest audit. Inserted turns have empty text and a null turn number.

    Null roles and texts are treated as empty, null turn numbers sort first, and null ids form one conversation.
    Rows with the same turn number are ordered by role, text prefix and digest, so a repeated row counts as a
    duplicate. Texts of any length are checked in full, other columns are ignored, and empty input gives empty output.
    """
    with workspace(turns_df.sparkSession):
        parts = materialise(
            _split_into_parts(turns_df, turns_per_part), "conversation-parts"
        )
        contexts_df = materialise(
            _compute_part_contexts(parts.filter("NOT whole"), costs),
            "conversation-contexts",
        )
    whole_df = parts.filter("whole").select(
        "*", F.lit(None).cast(contexts_df.drop("part").schema).alias("context")
    )
    split_df = parts.filter("NOT whole").join(contexts_df, "part")
    return _repair_parts(whole_df.select("*", "context.*"), costs).union(
        _repair_parts(split_df, costs)
    )


def explode_repaired_turns(repaired_df: DataFrame) -> DataFrame:
    """Explode repaired parts into (conv_id, turn, role, text) rows, numbered consecutively from 0 and ready to format.

    `given_turn` is the original turn number, and `is_inserted` flags the empty turns added by the repair.
    A conversation with no remaining turns produces no rows. Offsets are a running sum over part sizes only, so
    a long conversation's turns are never shuffled to a single task.
    """
    split_df = repaired_df.filter("NOT whole")
    turn_count = F.size("turns")
    turn_offset = (
        F.sum(turn_count).over(Window.partitionBy("conv_id").orderBy("part"))
        - turn_count
    )
    with_offsets_df = split_df.join(
        split_df.select("part", turn_offset.alias("first_turn")), "part"
    )
    all_parts_df = (
        repaired_df.filter("whole")
        .withColumn("first_turn", F.lit(0))
        .unionByName(with_offsets_df)
    )
    return all_parts_df.select(
        "conv_id", "first_turn", F.posexplode("turns").alias("place", "said")
    ).selectExpr(
        "conv_id",
        "first_turn + place AS turn",
        "said.role",
        "said.text",
        "said.turn AS given_turn",
        "said.text = '' AS is_inserted",
    )


def _aggregate_parts(parts: RowIterator) -> RowIterator:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conv_parts:
            totals = {
                name: min(total + part[name], MAX_COUNT)
                for name, total in totals.items()
            }
            audits.append(part["audit"])
            if part["transcript"]:
                digest.update(separator + part["transcript"])
                separator = b"\n"
        yield totals | {
            "conv_id": conv_id,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }


def build_repair_report(repaired_df: DataFrame) -> DataFrame:
    """Return one row per conversation with its counts, audit, and the SHA-256 of its repaired `role:text` lines.

    The digest must be computed sequentially, so the parts of a long conversation stream through one task.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat(turn["role"], F.lit(":"), turn["text"])
    )
    parts = repaired_df.withColumn(
        "transcript", F.array_join(lines, "\n").cast("binary")
    ).drop("turns")
    digest = F.sha2("transcript", 256).alias("repaired_sha256")
    sorted_df = (
        parts.filter("NOT whole").repartition("conv_id").sortWithinPartitions("part")
    )
    aggregated_df = map_partition_rows(
        sorted_df,
        _aggregate_parts,
        f"conv_id bigint, {FINDINGS_SCHEMA}, repaired_sha256 string",
    )
    return (
        parts.filter("whole")
        .select("conv_id", *COUNT_COLUMNS, "audit", digest)
        .union(aggregated_df)
    )
