"""Minimum-cost edits that make a sequence of turns well formed, computed with min-plus transition matrices.

A well-formed sequence is either empty, or an optional system turn followed by user/assistant exchanges.
The state is the role of the previous turn. A sequence's matrix holds the minimum-cost edit path from each
entry state to each reachable exit state. An audit string encodes a path's edits: K (keep), R (rerole),
D (delete) and I (insert).

Inserts are attached to the following turn, so no audit string of a sequence is a prefix of another. Keeping
each state's paths sorted by audit string is therefore enough to break ties without building the strings.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
# Next state when a turn with the given role initial is kept, and the role expected next in each state.
KEEP_TRANSITIONS = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): ASSISTANT,
    (ASSISTANT, "u"): USER,
}
EXPECTED_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING_INSERT_COUNTS = (0, 2, 1, 0)

SOUND, TRUNCATED, DUPLICATE, BLANK = range(4)
# A terminal is a turn's role initial (empty if unknown) and its fault. None marks a turn that must be deleted.
TERMINALS = [
    None,
    *(
        (initial, fault)
        for initial in ("s", "u", "a", "")
        for fault in (SOUND, TRUNCATED)
    ),
]
SYMBOLS = {terminal: symbol for symbol, terminal in enumerate(TERMINALS)}
END_SYMBOL = len(TERMINALS)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit, plus the penalty for a `truncated` turn that is not deleted. The keep edit is free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError("no cost may be negative, and inserts must cost something")


class EditPath(NamedTuple):
    """An edit sequence. `rope` holds its audit string as a string or a pair of ropes, for O(1) concatenation."""

    exit: int
    cost: int
    rope: str | tuple

    def audit(self) -> str:
        parts, stack = [], [self.rope]
        while stack:
            rope = stack.pop()
            if isinstance(rope, str):
                parts.append(rope)
            else:
                stack += reversed(rope)
        return "".join(parts)


TransitionMatrix = tuple[tuple[EditPath, ...], ...]


def symbol_of(initial: str, fault: int) -> int:
    """Return the terminal symbol for a turn's role initial and fault."""
    return (
        SYMBOLS[None]
        if fault in (DUPLICATE, BLANK)
        else SYMBOLS.get((initial, fault), SYMBOLS["", fault])
    )


def _select_cheapest_paths(paths: Iterable[EditPath]) -> tuple[EditPath, ...]:
    """Keep the first minimum-cost path to each exit state. Input and output are sorted by audit string."""
    best_by_exit: dict[int, EditPath] = {}
    for path in paths:
        if path.exit not in best_by_exit or path.cost < best_by_exit[path.exit].cost:
            best_by_exit.pop(path.exit, None)
            best_by_exit[path.exit] = path
    return tuple(best_by_exit.values())


def product(first: TransitionMatrix, second: TransitionMatrix) -> TransitionMatrix:
    """Return the min-plus product, which is the matrix of the two sequences concatenated."""
    return tuple(
        _select_cheapest_paths(
            EditPath(b.exit, a.cost + b.cost, (a.rope, b.rope))
            for a in paths
            for b in second[a.exit]
        )
        for paths in first
    )


def _enumerate_edit_paths(
    terminal: tuple[str, int] | None, state: int, costs: EditCosts
) -> Iterator[EditPath]:
    """Yield a turn's candidate paths, with up to two inserts. A third would reach the same state as the first."""
    for inserts in ("", "I", "II"):
        base_cost = len(inserts) * costs.insert
        yield EditPath(state, base_cost + costs.delete, inserts + "D")
        if terminal is not None:
            initial, fault = terminal
            base_cost += costs.truncated if fault == TRUNCATED else 0
            yield EditPath(
                EXPECTED_ROLE[state], base_cost + costs.rerole, inserts + "R"
            )
            if (state, initial) in KEEP_TRANSITIONS:
                yield EditPath(
                    KEEP_TRANSITIONS[state, initial], base_cost, inserts + "K"
                )
        state = EXPECTED_ROLE[state]


def build_terminal_matrices(costs: EditCosts) -> list[TransitionMatrix]:
    """Build one matrix per terminal, followed by the END matrix, whose inserts complete an unfinished exchange."""
    matrices = [
        tuple(
            _select_cheapest_paths(
                sorted(
                    _enumerate_edit_paths(terminal, state, costs), key=EditPath.audit
                )
            )
            for state in STATES
        )
        for terminal in TERMINALS
    ]
    return [
        *matrices,
        tuple(
            (EditPath(START, count * costs.insert, "I" * count),)
            for count in CLOSING_INSERT_COUNTS
        ),
    ]


def apply_audit(
    audit: str, initials: list[str], state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's source index (None if inserted) and new role (None if kept)."""
    turn_index = 0
    for edit in audit:
        if edit == "K":
            state = KEEP_TRANSITIONS[state, initials[turn_index]]
            yield turn_index, None
        elif edit != "D":
            state = EXPECTED_ROLE[state]
            yield turn_index if edit == "R" else None, ROLE_NAMES[state]
        turn_index += edit != "I"
