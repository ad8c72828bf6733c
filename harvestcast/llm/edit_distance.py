"""Banded bit-parallel edit distance as a column expression (Myers 1999; Hyyrö 2003)."""

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvestcast.functions.values import evaluate_once
from harvestcast.llm.spans import decode_utf32, utf32_length, utf32_slice, encode_utf32

MAX_DISTANCE_LIMIT = 14


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or `limit + 1` if it exceeds `limit`.

    The common prefix and suffix are stripped first, so the DP cost of a single edit is independent of line length.
    """
    if not 0 <= limit <= MAX_DISTANCE_LIMIT:
        raise ValueError(
            f"The band must fit an integer: choose a limit from 0 to {MAX_DISTANCE_LIMIT}."
        )
    return evaluate_once(
        encode_utf32(left),
        lambda left_utf32: evaluate_once(
            encode_utf32(right),
            lambda right_utf32: _wide_char_edit_distance(
                left_utf32, right_utf32, limit
            ),
        ),
    )


def _wide_char_edit_distance(left: Column, right: Column, limit: int) -> Column:
    min_length = F.least(utf32_length(left), utf32_length(right))

    def take_prefix(encoded: Column, count: Column) -> Column:
        return utf32_slice(encoded, F.lit(0), count)

    def take_suffix(encoded: Column, count: Column) -> Column:
        return utf32_slice(encoded, utf32_length(encoded) - count, count)

    def compute_trimmed_distance(
        prefix_length: Column, suffix_length: Column
    ) -> Column:
        def trim_and_split(encoded: Column) -> Column:
            # A shared trailing sentinel keeps the arrays non-empty without changing the distance.
            return F.split(
                F.concat(
                    decode_utf32(
                        utf32_slice(
                            encoded,
                            prefix_length,
                            utf32_length(encoded) - prefix_length - suffix_length,
                        )
                    ),
                    F.lit("."),
                ),
                "",
            )

        return evaluate_once(
            trim_and_split(left),
            lambda left_chars: evaluate_once(
                trim_and_split(right),
                lambda right_chars: _banded_edit_distance(
                    left_chars, right_chars, limit
                ),
            ),
        )

    distance = evaluate_once(
        _common_affix_length(left, right, min_length, take_prefix),
        lambda prefix_length: evaluate_once(
            _common_affix_length(left, right, min_length - prefix_length, take_suffix),
            lambda suffix_length: compute_trimmed_distance(
                prefix_length, suffix_length
            ),
        ),
    )
    return F.when(
        F.abs(utf32_length(left) - utf32_length(right)) <= limit, distance
    ).otherwise(limit + 1)


def _common_affix_length(
    left: Column,
    right: Column,
    max_length: Column,
    take_affix: Callable[[Column, Column], Column],
) -> Column:
    """Find the length of the common prefix or suffix, up to `max_length`, by binary search."""

    def extend_match(acc: Column, bit: Column) -> Column:
        candidate = acc + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= max_length)
            & (take_affix(left, candidate) == take_affix(right, candidate)),
            candidate,
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.log2(max_length + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        extend_match,
    )


def _banded_edit_distance(
    left_chars: Column, right_chars: Column, limit: int
) -> Column:
    """Compute the edit distance over a diagonal band of 2 * limit + 1 DP cells, with one bit per cell.

    `up` and `down` are bit vectors marking the cells with a vertical delta of +1 and -1. The distance
    is tracked along the diagonal that ends in the last cell, where it is non-decreasing.
    """
    width = 2 * limit + 1
    band_mask = (1 << width) - 1
    length_diff = F.size(left_chars) - F.size(right_chars)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def advance_band(state: Column, position: Column) -> Column:
        up, down = state["up"], state["down"]
        match_bits = (
            F.when(
                F.get(left_chars, position + (b - limit)) == right_chars[position],
                1 << b,
            ).otherwise(0)
            for b in range(width)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(up) + up)
                .bitwiseXOR(up)
                .bitwiseOR(match_mask)
                .bitwiseOR(down)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_positive = down.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(up))
            )
            shifted_diagonal = F.shiftright(diagonal_zero, 1)
            return make_state(
                diagonal_zero.bitwiseAND(up)
                .bitwiseOR(
                    F.bitwise_not(shifted_diagonal.bitwiseOR(horizontal_positive))
                )
                .bitwiseAND(band_mask),
                shifted_diagonal.bitwiseAND(horizontal_positive),
                state["distance"] + 1 - F.bit_get(diagonal_zero, length_diff + limit),
            )

        next_state = evaluate_once(
            evaluate_once(reduce(operator.add, match_bits), compute_diagonal_zero),
            compute_next_state,
        )
        return F.when(state["distance"] > limit, state).otherwise(next_state)

    initial_state = make_state(
        F.lit(band_mask >> limit << limit), F.lit(0), F.greatest(length_diff, F.lit(0))
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.size(right_chars) - 1), initial_state, advance_band
    )["distance"]
