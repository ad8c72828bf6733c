"""Re-Pair compression (Larsson and Moffat, 2000) over multiple sequences, with a value computed for every rule."""

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from typing import Any

GAP, MERGED = -1, -2
Pair = tuple[int, int]


class PairGrammar:
    """Grammar whose symbols index into `values`: terminals first, then rules that each pair two earlier symbols.

    `combine` must be associative. It runs once per rule, bottom-up, however many sequences use that rule.
    """

    def __init__(
        self, terminals: Iterable[Any], combine: Callable[[Any, Any], Any]
    ) -> None:
        self.values = list(terminals)
        self.rules: dict[Pair, int] = {}
        self._combine = combine

    def evaluate(self, sequences: Sequence[tuple[int, ...]]) -> list[Any]:
        """Reduce each non-empty sequence of terminals to a single value using `combine`."""
        distinct = list(dict.fromkeys(sequences))
        totals = (
            reduce(self._combine, (self.values[s] for s in symbols))
            for symbols in self.compress(distinct)
        )
        totals_by_sequence = dict(zip(distinct, totals, strict=True))
        return [totals_by_sequence[sequence] for sequence in sequences]

    def compress(self, sequences: Sequence[Sequence[int]]) -> list[list[int]]:
        """Repeatedly replace the most frequent adjacent pair with its rule symbol until no pair occurs twice."""
        linked_list = _LinkedSequences(sequences)
        queue = [
            (-len(positions), pair) for pair, positions in linked_list.places.items()
        ]
        heapq.heapify(queue)
        while queue:
            priority, pair = heapq.heappop(queue)
            should_replace = len(linked_list.places[pair]) == -priority > 1
            for candidate in (
                linked_list.replace(pair, self._rule(pair))
                if should_replace
                else [pair]
            ):
                if len(linked_list.places[candidate]) > 1:
                    heapq.heappush(
                        queue, (-len(linked_list.places[candidate]), candidate)
                    )
        return linked_list.sequences()

    def _rule(self, pair: Pair) -> int:
        if pair not in self.rules:
            self.rules[pair] = len(self.values)
            self.values.append(self._combine(*(self.values[symbol] for symbol in pair)))
        return self.rules[pair]


class _LinkedSequences:
    """Doubly linked list of `GAP`-separated sequences, with an index of the positions of every adjacent pair."""

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self._cells = [
            GAP,
            *(symbol for sequence in sequences for symbol in (*sequence, GAP)),
        ]
        self._before, self._after = list(range(-1, len(self._cells) - 1)), list(
            range(1, len(self._cells) + 1)
        )
        self.places: defaultdict[Pair, set[int]] = defaultdict(set)
        for pos in range(len(self._cells) - 1):
            self._note(pos)

    def replace(self, pair: Pair, symbol: int) -> set[Pair]:
        """Replace occurrences of `pair` with `symbol` from left to right, and return the newly formed pairs."""
        new_pairs = set()
        for pos in sorted(self.places[pair]):
            if pos in self.places[pair]:
                prev_pos = self._before[pos]
                next_pos = self._after[pos]
                for start in (prev_pos, pos, next_pos):
                    self.places[self._pair_at(start)].discard(start)
                self._cells[pos], self._cells[next_pos] = symbol, MERGED
                self._after[pos] = self._after[next_pos]
                self._before[self._after[next_pos]] = pos
                new_pairs |= {self._note(prev_pos), self._note(pos)}
        return new_pairs

    def sequences(self) -> list[list[int]]:
        result: list[list[int]] = []
        for symbol in self._cells[:-1]:
            if symbol == GAP:
                result.append([])
            elif symbol != MERGED:
                result[-1].append(symbol)
        return result

    def _pair_at(self, pos: int) -> Pair:
        return self._cells[pos], self._cells[self._after[pos]]

    def _note(self, pos: int) -> Pair:
        pair = self._pair_at(pos)
        if GAP not in pair:
            self.places[pair].add(pos)
        return pair
