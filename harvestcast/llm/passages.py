"""Tokenisation, overlapping passages of term ids, and sparse TF-IDF operations for a single batch."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from harvestcast.llm.frames import slice_bounds

PASSAGE_WORDS, PASSAGE_STEP = 64, 32
CHUNK_PASSAGES = 8192
GATHER_ROWS = 1024
STRIP = 32
SLICE_WORDS = 1 << 20
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens. The first and last tokens may be empty strings."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7f]", " "
    )
    validity, offsets, data = normalised.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(PUNCTUATION_TO_SPACE))
    return pc.ascii_split_whitespace(
        pa.Array.from_buffers(
            normalised.type, len(normalised), [validity, offsets, cleaned]
        )
    )


@dataclass(frozen=True)
class Passages:
    """Sparse passage-term matrix (COO), sorted by passage. Passage i starts at `starts[i]` in text `owners[i]`."""

    owners: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def weighted(self, idf: np.ndarray, unit_length: bool = False) -> "Passages":
        """Convert counts to TF-IDF weights using logarithmic term frequency."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.terms]
        if unit_length:
            weights /= np.sqrt(np.bincount(self.rows, weights**2)).astype(np.float32)[
                self.rows
            ]
        return Passages(self.owners, self.starts, self.rows, self.terms, weights)

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per term."""
        counts = np.bincount(self.rows, minlength=len(self.owners))
        return _weighted_sums(
            counts, self.terms, self.values, dense, max(counts.max(), 1)
        )

    def transposed_times(self, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Multiply the transpose by `dense` (one row per passage); return the terms present and their result rows."""
        order = np.argsort(
            self.terms.astype(np.min_scalar_type(self.terms.max(initial=0))),
            kind="stable",
        )
        counts = np.bincount(self.terms)
        terms = np.flatnonzero(counts)
        counts = counts[terms]
        indices = self.rows[order]
        weights = self.values[order]
        while True:
            dense = _weighted_sums(
                counts, indices, weights, dense, min(counts.max(initial=1), STRIP)
            )
            if len(dense) == len(terms):
                return terms, dense
            counts = -(-counts // STRIP)
            indices = np.arange(len(dense))
            weights = np.ones(len(dense), np.float32)


def count_passage_terms(texts: pa.ListArray) -> Iterator[Passages]:
    """Yield term counts in bounded chunks, for passages that overlap by half and cover every word."""
    sizes = texts.value_lengths().to_numpy()
    for slice_start, slice_end in slice_bounds(sizes, SLICE_WORDS):
        lengths = sizes[slice_start:slice_end]
        tokens = texts[slice_start:slice_end].flatten().to_numpy()
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(tokens, (0, PASSAGE_WORDS)), PASSAGE_WORDS
        )
        passage_counts = (
            np.maximum(-(-(lengths - PASSAGE_WORDS) // PASSAGE_STEP), 0) + 1
        )
        text_ids = np.repeat(np.arange(len(lengths)), passage_counts)
        starts = _places(passage_counts) * PASSAGE_STEP
        text_starts = np.cumsum(lengths) - lengths
        for i in range(0, len(text_ids), CHUNK_PASSAGES):
            chunk_text_ids = text_ids[i : i + CHUNK_PASSAGES]
            chunk_starts = starts[i : i + CHUNK_PASSAGES]
            passages = windows[text_starts[chunk_text_ids] + chunk_starts]
            passages[
                np.arange(PASSAGE_WORDS)
                >= (lengths[chunk_text_ids] - chunk_starts)[:, None]
            ] = 0
            passages.sort(axis=1)
            run_starts = np.flatnonzero(
                np.diff(passages, axis=1, prepend=np.int32(-1)) != 0
            )
            terms = passages.ravel()[run_starts]
            counts = np.diff(run_starts, append=passages.size)
            in_vocab = terms > 0
            yield Passages(
                chunk_text_ids + slice_start,
                chunk_starts,
                run_starts[in_vocab] // PASSAGE_WORDS,
                terms[in_vocab],
                counts[in_vocab],
            )


def _places(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _weighted_sums(
    counts: np.ndarray,
    indices: np.ndarray,
    weights: np.ndarray,
    dense: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return weighted sums of `dense[indices]`, one per block of `width` entries; each group starts a new block."""
    block_counts = np.maximum(-(-counts // width), 1)
    positions = np.repeat(
        (np.cumsum(block_counts) - block_counts) * width, counts
    ) + _places(counts)
    padded_indices = np.zeros((block_counts.sum(), width), np.intp)
    padded_weights = np.zeros((block_counts.sum(), 1, width), np.float32)
    padded_indices.reshape(-1)[positions], padded_weights.reshape(-1)[positions] = (
        indices,
        weights,
    )
    sums = np.empty((len(padded_indices), 1, dense.shape[1]), np.float32)
    step = GATHER_ROWS // width
    for i in range(0, len(padded_indices), step):
        np.matmul(
            padded_weights[i : i + step],
            dense.take(padded_indices[i : i + step], axis=0),
            out=sums[i : i + step],
        )
    return sums[:, 0]
