"""SentencePiece encoding and decoding, with byte offsets from each piece into the original text.

Text is normalised here to record the source offset of every character. The sentencepiece library then
tokenises it with its own normalisation disabled, and piece boundaries are mapped back through that
alignment. The token ids are identical to the library's.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from harvestcast.llm.frames import (
    to_bytes_array,
    to_list_array,
    slice_bounds,
    make_batched_text_udf,
    text_or_empty,
    with_struct_fields,
)
from harvestcast.llm.piece_normaliser import (
    IDENTITY_NORMALISER_SPEC,
    SentencePieceNormaliser,
)

MAX_IDS_PER_SLICE = 500_000


def read_model_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a model file from any Hadoop-compatible filesystem. The bytes are shipped in task closures."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class PieceEncoder:
    """Encodes one text at a time into token ids and source offsets."""

    def __init__(
        self, model: bytes, add_bos: bool = False, add_eos: bool = False
    ) -> None:
        self._normaliser = SentencePieceNormaliser(model)
        self._segmenter = segmenter = SentencePieceProcessor(
            model_proto=model + IDENTITY_NORMALISER_SPEC
        )
        self._head = np.array([segmenter.bos_id()] * add_bos, np.int32)
        self._tail = np.array([segmenter.eos_id()] * add_eos, np.int32)
        pieces = segmenter.id_to_piece(list(range(len(segmenter))))
        fallback_bytes = np.array(
            [
                int(piece[1:-1], 16) if segmenter.is_byte(i) else -1
                for i, piece in enumerate(pieces)
            ]
        )
        self._continues = (fallback_bytes >= 0x80) & (fallback_bytes < 0xC0)
        self._widths = np.where(
            fallback_bytes < 0, [len(piece) for piece in pieces], ~self._continues
        )

    def encode(self, source: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return n token ids and n + 1 offsets, where piece i covers `source[offsets[i]:offsets[i + 1]]`."""
        text, char_offsets = self._normaliser.normalise(source)
        ids = self._segmenter.encode_as_numpy(text)
        widths = self._widths[ids]
        if len(unk_positions := np.flatnonzero(ids == self._segmenter.unk_id())):
            surface_forms = self._segmenter.encode(text.decode(), out_type=str)
            widths[unk_positions] = [len(surface_forms[pos]) for pos in unk_positions]
        offsets = char_offsets[
            np.append(np.cumsum(widths) - widths - self._continues[ids], widths.sum())
        ]
        return (
            np.concatenate([self._head, ids, self._tail], dtype=np.int32),
            np.concatenate(
                [offsets[: len(self._head)], offsets, offsets[::-1][: len(self._tail)]],
                dtype=np.int32,
            ),
        )


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    add_bos: bool = False,
    add_eos: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Tokenise `text` and add `ids` and `offsets` columns, plus the `decoded` text if `decode` is set.

    Piece i covers the UTF-8 bytes from `offsets[i]` up to `offsets[i + 1]`. BOS and EOS tokens have empty
    spans, and a source character split across several pieces is assigned to the last one. Existing columns
    with these names are replaced and all others are passed through. No shuffle is required.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Texts are never
    truncated, duplicate rows get identical results, and an empty input gives an empty result.
    """

    def make_batch_encoder() -> Callable[[pa.Array], list]:
        encoder = PieceEncoder(model, add_bos, add_eos)
        decoder = SentencePieceProcessor(model_proto=model)

        def encode_batch(texts: pa.Array) -> list:
            ids, offsets = map(
                list, zip(*map(encoder.encode, to_bytes_array(texts)), strict=True)
            )
            return [
                to_list_array(ids),
                to_list_array(offsets),
                *([_decode_batch(decoder, ids)] if decode else []),
            ]

        return encode_batch

    schema = "ids array<int>, offsets array<int>" + ", decoded string" * decode
    return with_struct_fields(
        docs, make_batched_text_udf(schema, make_batch_encoder)(text_or_empty())
    )


def decode_pieces(df: DataFrame, model: bytes) -> DataFrame:
    """Decode each row's `ids` into a `decoded` column, replacing any existing column with that name.

    An empty array decodes to an empty string. The result is null if the array is null or contains a
    null or an out-of-vocabulary id.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for start, end in slice_bounds(sizes, MAX_IDS_PER_SLICE):
                flat_ids = batch[start:end].flatten().fill_null(-1).to_numpy()
                sequences = [
                    flat_ids[a:b]
                    for a, b in pairwise(np.cumsum([0, *sizes[start:end]]))
                ]
                is_invalid = np.array(
                    [((ids < 0) | (ids >= len(decoder))).any() for ids in sequences]
                )
                texts = _decode_batch(
                    decoder,
                    [
                        ids[:0] if skip else ids
                        for ids, skip in zip(sequences, is_invalid, strict=True)
                    ],
                )
                yield pa.array(
                    texts,
                    pa.string(),
                    mask=is_invalid | batch[start:end].is_null().to_numpy(False),
                )

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("ids").cast("array<int>"))
    )


def _decode_batch(
    decoder: SentencePieceProcessor, sequences: list[np.ndarray]
) -> list[str]:
    return [decoder.decode(ids) if len(ids) else "" for ids in sequences]
