"""Train and calibrate a toxicity classifier based on a pair of zstandard dictionaries.

Toxic text is mostly ordinary language with a few abusive words. Dictionaries built from each class's
most frequent strings would both be dominated by that language and differ mostly by noise. They are
therefore trained contrastively: the toxic dictionary holds strings common in toxic texts and rare in
ordinary ones, and the ordinary dictionary holds similar benign strings. A window then compresses better
with the toxic dictionary only if it contains more than a benign partial match.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

# Below 64 bytes zstandard stores literals uncompressed, so every matched byte affects the compressed size.
WINDOW_BYTES, WINDOW_STEP = 60, 48
# Zero padding makes every window compressible; otherwise zstandard would emit a raw block and hide small gains.
WINDOW_PADDING = bytes(32)
# Filler gives all entries a similar match offset, so a match costs the same number of bits in both dictionaries.
SEPARATOR, FILLER_BYTES = b"\x01", 8192
MIN_MATCH, MAX_STEM = 5, 16
# Longer tokens are treated as unsegmented phrases, in which a word may start at any offset.
LONG_WORD_LENGTH = 48
# MAX_ENTRIES stems plus the filler fit in the smallest zstandard window used here (128 kB).
MAX_ENTRIES, MIN_WINDOW_LOG = 4096, 17
# A toxic stem must be at least MIN_RATIO times as frequent in toxic texts and receive at least MIN_VOTES votes.
MIN_RATIO = 20
MIN_VOTES = 2.5
VOTES_PER_TEXT = 30
VOTING_ROUNDS = 6
FOLDS = 3
MAX_MARGIN = 6
PASSAGE_WINDOWS = 32
RIDGE = 0.05
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

log = logging.getLogger(__name__)


def fold(text: str) -> bytes:
    """Normalise case and punctuation. Each word is capitalised to mark its start and surrounded by spaces."""
    return b" " + text.lower().encode().translate(PUNCTUATION_TO_SPACE).title() + b" "


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of two raw-content zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gain_meter(self) -> Callable[[bytes], np.ndarray]:
        """Return a function that computes the bytes saved by the toxic dictionary per window of normalised text."""
        compress_toxic = _make_compressor(self.toxic)
        compress_ordinary = _make_compressor(self.ordinary)

        def compute_gains(text: bytes) -> np.ndarray:
            windows = (
                text[start : start + WINDOW_BYTES] + WINDOW_PADDING
                for start in range(0, len(text), WINDOW_STEP)
            )
            return np.array(
                [
                    len(compress_ordinary(window)) - len(compress_toxic(window))
                    for window in windows
                ]
            )

        return compute_gains


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression on counts of suspect windows, those whose compression gain exceeds `margin` bytes."""

    dictionaries: CompressionDictionaries
    margin: int
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[Iterable[str]], tuple[np.ndarray, list[int]]]:
        """Return a function that maps texts to their scores and suspect window counts."""
        compute_gains = self.dictionaries.gain_meter()

        def score(texts: Iterable[str]) -> tuple[np.ndarray, list[int]]:
            suspect_masks = [compute_gains(fold(text)) > self.margin for text in texts]
            return _sigmoid(_build_window_features(suspect_masks) @ self.weights), [
                int(mask.sum()) for mask in suspect_masks
            ]

        return score


def fit_model(
    toxic: Sequence[str], ordinary: Sequence[str], max_entries: int = MAX_ENTRIES
) -> ToxicityModel:
    """Train the dictionaries, and calibrate the margin and weights on out-of-fold compression gains.

    The toxic dictionary keeps the top `max_entries` stems, and a warning is logged if any are dropped.
    Texts are deduplicated. If either class is empty, every score is the smoothed toxic class prior.
    """
    toxic_texts, ordinary_texts = (
        sorted(set(map(fold, texts))) for texts in (toxic, ordinary)
    )
    if not toxic_texts or not ordinary_texts:
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            0,
            (
                float(np.log((len(toxic_texts) + 1) / (len(ordinary_texts) + 1))),
                0,
                0,
                0,
            ),
        )
    toxic_stems = _intern_stems(toxic_texts)
    word_counts = [
        Counter(
            word
            for text in ordinary_texts[fold_id::FOLDS]
            for word in set(text.split())
        )
        for fold_id in range(FOLDS)
    ]

    gains, labels = [], []
    for fold_id in range(FOLDS):
        compute_gains = _train_dictionaries(
            [
                text_stems
                for i, text_stems in enumerate(toxic_stems)
                if i % FOLDS != fold_id
            ],
            sum(word_counts[:fold_id] + word_counts[fold_id + 1 :], Counter()),
            max_entries,
        ).gain_meter()
        for label, texts in enumerate(
            (ordinary_texts[fold_id::FOLDS], toxic_texts[fold_id::FOLDS])
        ):
            gains += map(compute_gains, texts)
            labels += [label] * len(texts)
    fits = [
        _fit_logistic_regression(
            _build_window_features([g > margin for g in gains]), np.array(labels)
        )
        for margin in range(MAX_MARGIN + 1)
    ]
    margin = int(np.argmin([loss for _, loss in fits]))
    dictionaries = _train_dictionaries(
        toxic_stems, sum(word_counts, Counter()), max_entries
    )
    return ToxicityModel(dictionaries, margin, tuple(fits[margin][0].tolist()))


def _make_compressor(content: bytes) -> Callable[[bytes], bytes]:
    padded = SEPARATOR * 8 + content + SEPARATOR * FILLER_BYTES
    window_log = max(MIN_WINDOW_LOG, len(padded).bit_length())
    params = zstandard.ZstdCompressionParameters(
        window_log=window_log,
        hash_log=window_log - 3,
        chain_log=window_log - 3,
        search_log=5,
        min_match=MIN_MATCH,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        padded, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress


def _extract_stems(word: bytes) -> list[bytes]:
    """Return a word's prefixes, or its byte n-grams if it is very long, as in scripts written without spaces."""
    if len(word) > LONG_WORD_LENGTH:
        return [
            word[start : start + size]
            for size in (6, 9)
            for start in range(len(word) - size + 1)
        ]
    padded = b" " + word + b" "
    return [padded[:size] for size in range(MIN_MATCH, min(len(padded), MAX_STEM) + 1)]


def _intern_stems(texts: Iterable[bytes]) -> list[list[bytes]]:
    """Return each text's distinct stems, interned to save memory since most occur in several texts."""
    interned: dict[bytes, bytes] = {}
    stem_sets = (
        {stem for word in set(text.split()) for stem in _extract_stems(word)}
        for text in texts
    )
    return [
        [interned.setdefault(stem, stem) for stem in text_stems]
        for text_stems in stem_sets
    ]


def _train_dictionaries(
    toxic_stems: list[list[bytes]], ordinary_words: Counter, max_entries: int
) -> CompressionDictionaries:
    toxic_counts = Counter(stem for text_stems in toxic_stems for stem in text_stems)
    ordinary_counts, ordinary_total = Counter(), 0
    for word, doc_freq in ordinary_words.items():
        stems = _extract_stems(word)
        ordinary_total += doc_freq * len(stems)
        for stem in toxic_counts.keys() & stems:
            ordinary_counts[stem] += doc_freq
    min_count_ratio = MIN_RATIO * toxic_counts.total() / max(ordinary_total, 1)
    purity = {
        s: n / (n + ordinary_counts[s])
        for s, n in toxic_counts.items()
        if n > 1 and n >= min_count_ratio * ordinary_counts[s]
    }

    selected = _select_toxic_stems(
        [sorted(purity.keys() & text_stems) for text_stems in toxic_stems], purity
    )
    if len(selected) > max_entries:
        log.warning(
            "max_entries keeps only %d of the %d toxic stems that were found.",
            max_entries,
            len(selected),
        )
        selected = selected[:max_entries]
    prefixes = {stem[:size] for stem in selected for size in range(len(stem))}
    toxic_entries = [stem for stem in selected if stem not in prefixes]
    selected_set = set(selected)
    benign_text = b" ".join(
        [
            b"",
            *sorted(
                word
                for word in ordinary_words
                if selected_set.isdisjoint(_extract_stems(word))
            ),
            b"",
        ]
    )
    ordinary_entries = dict.fromkeys(
        substring
        for stem in toxic_entries
        for substring in _find_common_substrings(stem, benign_text)
    )
    return CompressionDictionaries(
        SEPARATOR.join(reversed(toxic_entries)),
        SEPARATOR.join(reversed(ordinary_entries)),
    )


def _select_toxic_stems(
    candidates: list[list[bytes]], purity: dict[bytes, float]
) -> list[bytes]:
    """Select the stems most indicative of toxic text by iterative voting, highest score first.

    Each text distributes its votes among its stems in proportion to their scores from the previous round.
    Rare words from a heavily duplicated text therefore rank below words found in many different texts.
    """
    scores = Counter(stem for text_stems in candidates for stem in text_stems)
    for _ in range(VOTING_ROUNDS):
        votes = Counter()
        for text_stems in candidates:
            total = sum(scores[stem] for stem in text_stems)
            for stem in text_stems:
                votes[stem] += purity[stem] * min(
                    1, VOTES_PER_TEXT * scores[stem] / total
                )
        scores = votes
    return [stem for stem, score in scores.most_common() if score >= MIN_VOTES]


def _find_common_substrings(stem: bytes, benign_text: bytes) -> Iterable[bytes]:
    """Yield the maximal substrings of `stem`, at least `MIN_MATCH` bytes long, that occur in `benign_text`."""
    last_end = 0
    for start in range(len(stem)):
        end = max(start + MIN_MATCH, last_end + 1)
        if end <= len(stem) and stem[start:end] in benign_text:
            while end < len(stem) and stem[start : end + 1] in benign_text:
                end += 1
            last_end = end
            yield stem[start:end]


def _build_window_features(suspect_masks: list[np.ndarray]) -> np.ndarray:
    """Build one feature row per text: an intercept and three log-scaled window counts.

    The counts are the maximum suspect windows in any passage, total suspect windows and total windows.
    """
    passage_kernel = np.ones(PASSAGE_WINDOWS)
    counts = [
        (
            (np.convolve(mask, passage_kernel).max() + 1, mask.sum() + 1, len(mask))
            if mask.any()
            else (1, 1, len(mask))
        )
        for mask in suspect_masks
    ]
    return np.column_stack([np.ones(len(counts)), np.log(counts)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised logistic regression with Newton's method and return the weights and log loss."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probabilities = _sigmoid(features @ weights)
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + RIDGE * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + RIDGE * weights
        )
        weights -= step / max(1, np.abs(step).max())
    return weights, float(
        np.logaddexp(0, (1 - 2 * labels) * (features @ weights)).sum()
    )
