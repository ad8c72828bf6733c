"""All chat turns in these tests are synthetic."""

import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from harvestcast.llm.chat_format import (
    ChatTemplate,
    compute_conversation_digests,
    format_chats,
    pack_turn_records,
)
from harvestcast.llm.chat_layouts import LAYOUTS, ChatLayout, LayoutReader, TurnSpec
from harvestcast.llm.jobs import formatted_chats
from tests.support import load, sample_dir

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_digest_row(conv_id: int | None, turns: list[tuple[str, str]]) -> tuple:
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        hashlib.sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


@pytest.mark.parametrize(
    ("layout", "record"),
    [
        (
            "messages",
            {
                "id": 1,
                "messages": [
                    {"role": role, "content": text} for role, text in EXCHANGE
                ],
            },
        ),
        (
            "messages",
            {
                "messages": [
                    {"role": role, "content": [{"text": text}, {"url": "x"}]}
                    for role, text in EXCHANGE
                ]
            },
        ),
        ("bare_messages", [{"role": role, "content": text} for role, text in EXCHANGE]),
        (
            "speakers",
            {
                "conversations": [
                    {"from": "human", "value": "Hi"},
                    {"from": "gpt", "value": "Hello"},
                ]
            },
        ),
        (
            "parts",
            {
                "contents": [
                    {"role": "user", "parts": [{"text": "Hi"}]},
                    {"role": "model", "parts": [{"text": "Hello"}]},
                ]
            },
        ),
        (
            "instruction",
            {"instruction": "Hi", "input": "", "output": "Hello", "system": None},
        ),
        ("prompt", {"prompt": "Hi", "completion": "Hello"}),
        ("question", {"question": "Hi", "answer": "Hello"}),
    ],
)
def test_all_layouts_parse_to_same_turns(layout, record):
    assert LayoutReader(LAYOUTS).read(json.dumps(record))[1:] == (layout, EXCHANGE)


def test_parses_system_prompt_history_and_input_in_order():
    record = {
        "system": "Be brief",
        "history": [["Hi", "Hello"]],
        "instruction": "Add",
        "input": "1, 2",
        "output": 3,
    }
    turns = LayoutReader(LAYOUTS).read(json.dumps(record))[2]
    assert turns == [
        ("system", "Be brief"),
        *EXCHANGE,
        ("user", "Add\n\n1, 2"),
        ("assistant", "3"),
    ]


def test_fingerprint_depends_only_on_paths_and_selects_custom_layout():
    custom_layout = ChatLayout("nested", ("q.text",), (TurnSpec(("q.text",), "user"),))
    records = [
        '{"q": {"text": "a"}, "n": [1]}',
        '{"n": [2, 3], "q": {"text": "b"}}',
        '{"q": "a", "n": [1]}',
    ]
    first, second, third = map(LayoutReader([custom_layout]).read, records)
    assert first[0] == second[0] != third[0]
    assert (second[1:], third[1:]) == (("nested", [("user", "b")]), (None, None))


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|sep|>", "<|end|>")]
)
def test_round_trip_preserves_arbitrary_text(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        template.closing + "\n",
        "\\",
        "\\\\",
        "<",
        "<\\",
        "\n",
        "😀",
        "$1",
        "\ufeff",
        " ok",
        "",
    ]
    roles = ["user", "assistant", "assistant", "", template.divider + "\n"]
    chats = [
        [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 7)))
            for n in range(c % 11 + 1)
        ]
        for c in range(60)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    formatted_df = format_chats(
        pack_turn_records(spark.createDataFrame(rows, TURN_SCHEMA), turns_per_part=4),
        template,
    )
    actual = sorted(
        row[:5]
        for row in compute_conversation_digests(formatted_df, template).collect()
    )
    assert actual == [
        expected_digest_row(conv_id, chat) for conv_id, chat in enumerate(chats)
    ]
    for row in formatted_df.collect():
        assert [row.formatted.count(marker) for marker in template.markers] == [
            len(row.turns)
        ] * 3


def test_handles_edge_case_turn_rows(spark):
    long_text = "\\</turn>" * 200_000
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, -5, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, (None, 0, "assistant", long_text)], TURN_SCHEMA
    ).withColumn("part", F.lit("given"))
    actual = {
        row[:5]
        for row in compute_conversation_digests(
            format_chats(pack_turn_records(turns_df))
        ).collect()
    }
    assert actual == {
        expected_digest_row(1, [("", ""), *(("user", text) for text in "aabz")]),
        expected_digest_row(None, [("assistant", long_text)]),
    }
    assert (
        compute_conversation_digests(
            format_chats(pack_turn_records(turns_df.limit(0)))
        ).collect()
        == []
    )


def test_unparseable_records_are_kept_without_a_layout(spark):
    texts = [
        None,
        "",
        "{",
        "[" * 100_000,
        '{"other": 1}',
        '{"prompt": "\\ud800", "completion": "b"}',
    ]
    records_df = spark.createDataFrame(
        [(text, "given") for text in texts], "record string, turns string"
    )
    rows = format_chats(records_df).collect()
    assert [
        (bool(row.fingerprint), row.formatted, row.loss_spans) for row in rows[:5]
    ] == [
        *[(False, None, None)] * 4,
        (True, None, None),
    ]
    assert (
        rows[5].formatted
        == "<turn>user<says>\ufffd</turn>\n<turn>assistant<says>b</turn>\n"
    )
    assert [rows[5].formatted[start:end] for start, end in rows[5].loss_spans] == ["b"]


def test_digests_exclude_parts_without_a_layout(spark):
    rows = [
        (1, 0, '{"prompt": "Hi", "completion": "Hello"}'),
        (1, 1, "{"),
        (2, 0, None),
    ]
    formatted_df = format_chats(
        spark.createDataFrame(rows, "conv_id long, part long, record string")
    )
    assert [
        row[:5] for row in compute_conversation_digests(formatted_df).collect()
    ] == [expected_digest_row(1, EXCHANGE)]


def test_job_formats_every_sample_conversation(spark):
    chats = {}
    for row in sorted(
        load(sample_dir("sf0.01"), "conversations"), key=lambda row: row["turn"]
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = compute_conversation_digests(
        formatted_chats(spark, sample_dir("sf0.01"))
    ).collect()
    assert {row[:5] for row in actual} == {
        expected_digest_row(conv_id, turns) for conv_id, turns in chats.items()
    }


def test_rejects_markers_that_could_overlap():
    with pytest.raises(ValueError):
        ChatTemplate("###", ":#", "##!")
