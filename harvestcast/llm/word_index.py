"""An inverted index over a sequence of term IDs, used to prune candidate positions for phrase matching."""

from functools import cached_property

import numpy as np

MAX_GRID_CELLS = 1 << 20


class WordIndex:
    """Positional index that maps each term ID below `n_terms` to its positions in `words`."""

    def __init__(self, words: np.ndarray, n_terms: int) -> None:
        self._words = words.astype(np.min_scalar_type(n_terms))
        self._counts = np.bincount(self._words, minlength=n_terms)
        self._bounds = np.append(0, np.cumsum(self._counts)).tolist()

    @cached_property
    def _places(self) -> np.ndarray:
        return np.argsort(self._words, kind="stable")

    def anchors(self, phrase: np.ndarray, min_matches: int, span: int) -> np.ndarray:
        """Return anchor positions, at least one in every `span`-word window with `min_matches` of the phrase's words.

        The phrase is limited to 64 words. If at most n of them are missing, then k of its n + k rarest words
        must be present, so the most frequent words need no lookup.
        """
        min_rare_matches = min(min_matches, min_matches // 4 + 2)
        rare_terms = phrase[
            np.argsort(self._counts[phrase])[
                : len(phrase) - min_matches + min_rare_matches
            ]
        ]
        postings = [
            self._places[self._bounds[term] : self._bounds[term + 1]]
            for term in set(rare_terms.tolist())
        ]
        positions = np.sort(np.concatenate(postings))
        ends = positions[min_rare_matches - 1 :]
        starts = positions[: len(ends)]
        candidates = starts[ends - starts < span]
        return candidates[
            self.may_hold(
                phrase, min_matches, span, candidates - span + 1, 2 * span - 1
            )
        ]

    def may_hold(
        self,
        phrase: np.ndarray,
        min_matches: int,
        span: int,
        starts: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Flag the `width`-word windows at `starts` that may contain `min_matches` phrase words within `span` words."""
        is_candidate = np.zeros(len(starts), bool)
        batch_size = MAX_GRID_CELLS // width
        if not len(starts):
            return is_candidate
        term_masks = np.zeros(len(self._counts), np.uint64)
        np.bitwise_or.at(
            term_masks, phrase, np.uint64(1) << np.arange(len(phrase), dtype=np.uint64)
        )
        for offset in range(0, len(starts), batch_size):
            grid = term_masks.take(
                self._words.take(
                    starts[offset : offset + batch_size, None] + np.arange(-1, width),
                    mode="clip",
                )
            )
            match_counts = (
                np.unpackbits(np.bitwise_or.reduce(grid, axis=1).view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=1)
            )
            eligible_rows = np.flatnonzero(match_counts >= min_matches)
            cumulative_hits = np.cumsum(grid[eligible_rows] > 0, axis=1, dtype=np.int16)
            is_candidate[offset + eligible_rows] = (
                cumulative_hits[:, span:] - cumulative_hits[:, :-span]
            ).max(axis=1) >= min_matches
        return is_candidate
