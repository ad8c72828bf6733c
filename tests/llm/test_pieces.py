import hashlib
import random
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from harvestcast.llm.jobs import piece_digests, piece_model
from harvestcast.llm.piece_normaliser import CHARACTER_MAP, read_fields
from harvestcast.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from tests.llm.corpus import documents
from tests.support import load, sample_dir

TEXT_FRAGMENTS = [
    "the",
    "Ａ",
    "ﬁ",
    "é",
    "e\u0301",
    "ｶﾞ",
    "㍿",
    "¨",
    " ",
    "  ",
    "\u3000",
    "\t",
    "\n",
    "\0",
    "\x01",
    "▁",
    "🧪",
    "<s>",
    "각",
]


def field(field_number: int, value: bytes) -> bytes:
    size = len(value)
    header = bytes([field_number << 3 | 2])
    while size >= 0x80:
        header = header + bytes([size & 0x7F | 0x80])
        size = size >> 7
    return header + bytes([size]) + value


def with_normalization_rules(
    model: bytes, rules: str | None, add_prefix: bool, trim: bool
) -> bytes:
    """Return the model with a precompiled SentencePiece character map and the given whitespace settings."""
    spec = (
        SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        if rules
        else field(CHARACTER_MAP, b"")
    )
    return model + field(
        3,
        field(CHARACTER_MAP, read_fields(spec)[CHARACTER_MAP][0])
        + bytes([0x18, add_prefix, 0x20, trim]),
    )


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    ("add_prefix", "trim"), [(True, False), (True, True), (False, True), (False, False)]
)
def test_token_ids_and_offsets_match_sentencepiece(spark, rules, add_prefix, trim):
    model = with_normalization_rules(piece_model(spark), rules, add_prefix, trim)
    if rules == "nfkc_cf":
        model += field(1, field(1, "Ａﬁ".encode()) + bytes([0x18, 4]))
    encoder = PieceEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    rng = random.Random(0)
    for size in [*range(12)] * 60:
        source = "".join(rng.choices(TEXT_FRAGMENTS, k=size)).encode()
        ids, offsets = encoder.encode(source)
        expected = reference.encode_as_offset_mapping(source)
        assert (ids.tolist(), list(pairwise(offsets.tolist()))) == (
            expected["ids"],
            expected["offsets"],
        ), source.decode()


def test_job_matches_sentencepiece_on_sample_data(spark):
    reference = SentencePieceProcessor(model_proto=piece_model(spark))
    expected = []
    for doc in load(sample_dir("sf0.01"), "documents"):
        ids = reference.encode(doc["text"], add_eos=True)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((doc["doc_id"], len(ids), *digests, len(doc["text"].encode())))
    assert sorted(
        map(tuple, piece_digests(spark, sample_dir("sf0.01")).collect())
    ) == sorted(expected)


def test_encode_decode_round_trip_handles_edge_cases(spark):
    model = piece_model(spark)
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (None, " 🧪\0"),
            (None, " 🧪\0"),
            (3, "long words " * 150_000),
        ],
        "ids",
        "_record",
    )
    rows = decode_pieces(
        encode_pieces(docs_df, model, add_bos=True, add_eos=True), model
    ).collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]
    assert (rows[0].ids, rows[0].offsets, rows[0]["_record"]) == (
        [1, 2],
        [0, 0, 0],
        "given",
    )
    assert all(
        len(row.offsets) == len(row.ids) + 1
        and row.offsets[-1] == len(row.decoded.encode())
        for row in rows
    )
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None],), ([-1],), ([32_000],), ([272],)], "ids array<int>"
    )
    assert [
        row.decoded for row in decode_pieces(ids_df, piece_model(spark)).collect()
    ] == [None, "", None, None, None, "the"]
