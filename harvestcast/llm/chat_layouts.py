"""Detect a chat record's layout from the fingerprint of its field paths, and map it to canonical turns.

Paths are dot-separated field names, where `[]` selects every element of an array: `messages[].role`.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import xxhash

PATH_SEGMENT_PATTERN = re.compile(r"\[\]|[^.\[\]]+")
LONE_SURROGATE_PATTERN = re.compile("[\ud800-\udfff]")


@dataclass(frozen=True)
class TurnSpec:
    """Rule that builds one turn by joining the non-empty values at the `text` paths with a blank line.

    The role is read from `role_path` if set, otherwise it is `role`. An `optional` turn is skipped if it has no text.
    """

    text: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    optional: bool = False


@dataclass(frozen=True)
class ForEach:
    """Rule that applies the `turns` specs to each value at `path`, resolving their paths relative to that value."""

    path: str
    turns: tuple[TurnSpec, ...]


@dataclass(frozen=True)
class ChatLayout:
    """Mapping for records that have all `required` paths. `roles` maps source role names to canonical ones."""

    name: str
    required: tuple[str, ...]
    steps: tuple[TurnSpec | ForEach, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: Any) -> Iterator[tuple[str, str]]:
        for step in self.steps:
            items, specs = (
                (_get_values_at_path(record, step.path), step.turns)
                if isinstance(step, ForEach)
                else ([record], (step,))
            )
            for item in items:
                for spec in specs:
                    role = (
                        _text(item, (spec.role_path,)) if spec.role_path else spec.role
                    )
                    if (text := _text(item, spec.text)) or not spec.optional:
                        yield self.roles.get(role, role), text


# Layouts used by public chat and instruction datasets, most specific first.
SYSTEM_TURN = TurnSpec(("system", "system_prompt"), "system", optional=True)
MESSAGE_TURN = TurnSpec(("content", "content[].text"), role_path="role")
LAYOUTS = (
    ChatLayout(
        "turns",
        ("turns[]",),
        (ForEach("turns[]", (TurnSpec(("text",), role_path="role"),)),),
    ),
    ChatLayout(
        "messages",
        ("messages[].role",),
        (SYSTEM_TURN, ForEach("messages[]", (MESSAGE_TURN,))),
    ),
    ChatLayout("bare_messages", ("[].role",), (ForEach("[]", (MESSAGE_TURN,)),)),
    ChatLayout(
        "speakers",
        ("conversations[].from",),
        (
            SYSTEM_TURN,
            ForEach("conversations[]", (TurnSpec(("value",), role_path="from"),)),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    ChatLayout(
        "parts",
        ("contents[].parts",),
        (ForEach("contents[]", (TurnSpec(("parts[].text",), role_path="role"),)),),
        {"model": "assistant"},
    ),
    ChatLayout(
        "instruction",
        ("instruction",),
        (
            SYSTEM_TURN,
            ForEach(
                "history[]", (TurnSpec(("0",), "user"), TurnSpec(("1",), "assistant"))
            ),
            TurnSpec(("instruction", "input", "context"), "user"),
            TurnSpec(("output", "response"), "assistant"),
        ),
    ),
    ChatLayout(
        "prompt",
        ("prompt",),
        (
            SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion", "response"), "assistant"),
        ),
    ),
    ChatLayout(
        "question",
        ("question",),
        (
            SYSTEM_TURN,
            TurnSpec(("question",), "user"),
            TurnSpec(("answer", "response"), "assistant"),
        ),
    ),
)


def collect_field_paths(value: Any, path: str = "") -> set[str]:
    """Recursively collect the paths of all fields and array elements in a JSON value."""
    if isinstance(value, dict):
        children = [
            (f"{path}.{name}" if path else name, item) for name, item in value.items()
        ]
    else:
        children = (
            [(f"{path}[]", item) for item in value] if isinstance(value, list) else []
        )
    return {
        field_path
        for child_path, item in children
        for field_path in (child_path, *collect_field_paths(item, child_path))
    }


class LayoutReader:
    """Record parser that caches the detected layout for each fingerprint."""

    MAX_REMEMBERED = 100_000

    def __init__(self, layouts: Sequence[ChatLayout]) -> None:
        self._layouts = layouts
        self._chosen: dict[str, ChatLayout | None] = {}

    def read(
        self, text: str
    ) -> tuple[str | None, str | None, list[tuple[str, str]] | None]:
        """Return a record's fingerprint, layout name and turns, with None for any that cannot be determined."""
        try:
            record = json.loads(text)
            paths = collect_field_paths(record)
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self._chosen:
            if len(self._chosen) >= self.MAX_REMEMBERED:
                self._chosen.clear()
            self._chosen[fingerprint] = next(
                (
                    candidate
                    for candidate in self._layouts
                    if paths.issuperset(candidate.required)
                ),
                None,
            )
        layout = self._chosen[fingerprint]
        return (
            (fingerprint, layout.name, list(layout.turns(record)))
            if layout
            else (fingerprint, None, None)
        )


def _get_values_at_path(value: Any, path: str) -> list:
    """Return the values at a path, treating numeric segments as array indices."""
    matches = [value]
    for segment in PATH_SEGMENT_PATTERN.findall(path):
        if segment == "[]":
            matches = [
                item for node in matches if isinstance(node, list) for item in node
            ]
        elif segment.isdecimal():
            matches = [
                node[int(segment)]
                for node in matches
                if isinstance(node, list) and int(segment) < len(node)
            ]
        else:
            matches = [
                node[segment]
                for node in matches
                if isinstance(node, dict) and segment in node
            ]
    return matches


def _text(value: Any, paths: tuple[str, ...]) -> str:
    scalars = (
        item
        for path in paths
        for item in _get_values_at_path(value, path)
        if isinstance(item, str | int | float)
    )
    parts = (
        scalar if isinstance(scalar, str) else json.dumps(scalar) for scalar in scalars
    )
    return LONE_SURROGATE_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", "\n\n".join(filter(None, parts))
    )
