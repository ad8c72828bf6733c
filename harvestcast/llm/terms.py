"""Hash words to 64-bit integers and dictionary-encode texts against a benchmark's vocabulary.

A packed text is a single binary value with a few bytes per word, which avoids per-word conversion in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from harvestcast.llm.frames import to_bytes_array, slice_bounds
from harvestcast.llm.passages import split_words

WORD_BATCH_SIZE = 2**17


def hash_words(texts: pa.Array) -> pa.ListArray:
    """Return the word hashes of each text. Each distinct word is hashed only once per batch."""
    words = split_words(texts)
    flat_words = words.flatten()
    is_non_empty = pc.binary_length(flat_words).to_numpy() > 0
    encoded = flat_words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_array(encoded.dictionary)), np.uint64
    ).view(np.int64)
    offsets = np.append(0, np.cumsum(is_non_empty))[words.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), hashes[encoded.indices.to_numpy()[is_non_empty]]
    )


def lookup_positions(value_set: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the 1-based position of each value in `value_set`, or 0 if it is absent."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy() + 1


@dataclass(frozen=True)
class Vocabulary:
    """Maps each word to a code: its 1-based position in `hashes`, or 0 if it is out of vocabulary.

    Each code has its own term id until there are more than `max_terms`, after which term ids collide. Collisions
    only make cosine similarities less precise, because candidates are verified word by word.
    """

    hashes: pa.Array
    max_terms: int

    @property
    def count(self) -> int:
        return min(len(self.hashes), self.max_terms) + 1

    @property
    def of_code(self) -> np.ndarray:
        return np.append(0, np.arange(len(self.hashes)) % self.max_terms + 1)

    @property
    def _code_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.hashes))

    def packed(self, texts: pa.ListArray) -> pa.Array:
        """Pack each list of word hashes into a binary value of word codes."""
        codes = lookup_positions(self.hashes, texts.flatten()).astype(self._code_type)
        offsets = texts.offsets.to_numpy()
        byte_offsets = (offsets - offsets[0]) * codes.itemsize
        return pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(codes)],
        )

    def unpacked(
        self, texts: pa.Array, vocabulary: pa.Array | None = None
    ) -> Iterator[pa.ListArray]:
        """Unpack texts in bounded batches into lists of term ids, or of positions in a given `vocabulary` of hashes."""
        code_to_id = (
            self.of_code
            if vocabulary is None
            else np.append(0, lookup_positions(vocabulary, self.hashes))
        )
        code_to_id = code_to_id.astype(np.int32)
        sizes = pc.binary_length(texts).to_numpy() // self._code_type.itemsize
        for start, end in slice_bounds(sizes, WORD_BATCH_SIZE):
            codes = np.frombuffer(
                b"".join(to_bytes_array(texts[start:end])), self._code_type
            )
            yield pa.ListArray.from_arrays(
                np.append(0, np.cumsum(sizes[start:end])).astype(np.int32),
                code_to_id[codes],
            )
