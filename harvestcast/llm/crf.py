"""A binary linear-chain conditional random field with maximum-likelihood training and Viterbi decoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

STEPS, RATE = 120, 0.2
PENALTY, LOOSE_PENALTY = 1e-3, 1e-6

# A training sequence: each position's features, whether it is tied to the previous position, and its label.
LabelledSequence = tuple[Sequence[Sequence[str]], Sequence[bool], Sequence[bool]]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF that scores a label sequence as its positive positions' feature `weights` plus `transitions[tied][from][to]`."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], tied_flags: Sequence[bool]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi. Equal scores favour the negative label."""
        weights = self.weights
        neg_score = 0.0
        pos_score = 0.0
        backpointers = []
        for position, (feature_names, is_tied) in enumerate(
            zip(features, tied_flags, strict=True)
        ):
            if position:
                (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[
                    is_tied
                ]
                backpointers.append(
                    (
                        pos_score + pos_to_neg > neg_score + neg_to_neg,
                        pos_score + pos_to_pos > neg_score + neg_to_pos,
                    )
                )
                neg_score, pos_score = max(
                    neg_score + neg_to_neg, pos_score + pos_to_neg
                ), max(neg_score + neg_to_pos, pos_score + pos_to_pos)
            pos_score += sum([weights.get(name, 0.0) for name in feature_names])
        labels = [pos_score > neg_score] if features else []
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    sequences: Sequence[LabelledSequence],
    prior: Mapping[str, float],
    loose: tuple[str, ...] = (),
) -> LinearChainCRF:
    """Maximise the sequences' conditional likelihood with Adam, under a Gaussian prior centred on `prior`.

    Features with a prefix in `loose` get much weaker regularisation, so a few examples can determine their weights.
    """
    sequences = [sequence for sequence in sequences if len(sequence[0])]
    feature_names = sorted(
        {
            *prior,
            *(
                name
                for features, _, _ in sequences
                for names in features
                for name in names
            ),
        }
    )
    prior_mean = np.array(
        [*(prior.get(name, 0.0) for name in feature_names), *[0.0] * 8]
    )
    penalty = np.array(
        [
            *(
                LOOSE_PENALTY if name.startswith(loose) else PENALTY
                for name in feature_names
            ),
            *[PENALTY] * 8,
        ]
    )
    params = prior_mean.copy()
    if sequences:
        feature_to_id = {name: i for i, name in enumerate(feature_names)}
        position_features = [
            names for features, _, _ in sequences for names in features
        ]
        feature_ids = np.array(
            [feature_to_id[name] for names in position_features for name in names], int
        )
        position_ids = np.repeat(
            np.arange(len(position_features)),
            [len(names) for names in position_features],
        )
        tied_flags, labels = (
            np.concatenate([sequence[field] for sequence in sequences]).astype(int)
            for field in (1, 2)
        )
        lengths = np.array([len(sequence[0]) for sequence in sequences])
        non_initial = np.delete(np.arange(len(labels)), np.cumsum(lengths) - lengths)
        observed_counts = np.bincount(
            4 * tied_flags[non_initial]
            + 2 * labels[non_initial - 1]
            + labels[non_initial],
            minlength=8,
        )

        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, STEPS + 1):
            scores = np.bincount(
                position_ids, params[feature_ids], len(position_features)
            )
            marginals, expected_counts = forward_backward(
                scores, tied_flags, lengths, params[-8:].reshape(2, 2, 2)
            )
            feature_gradient = np.bincount(
                feature_ids, (marginals - labels)[position_ids], len(feature_names)
            )
            gradient = np.append(
                feature_gradient, expected_counts.ravel() - observed_counts
            ) / len(labels) + penalty * (params - prior_mean)
            first_moment = 0.9 * first_moment + 0.1 * gradient
            second_moment = 0.99 * second_moment + 0.01 * gradient**2
            params -= (
                RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return LinearChainCRF(
        dict(zip(feature_names, params[:-8].tolist(), strict=True)),
        params[-8:].reshape(2, 2, 2).tolist(),
    )


def forward_backward(
    scores: np.ndarray,
    tied_flags: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return positive-label marginals and expected transition counts for concatenated sequences.

    A sequence's first step ignores the previous label, so all sequences form a single product of 2x2 matrices.
    """
    has_previous = np.ones(len(scores), bool)
    has_previous[np.cumsum(lengths) - lengths] = False
    emission = np.exp(-np.logaddexp(0, np.stack([scores, -scores])))
    potentials = (
        np.where(
            has_previous, np.exp(transitions).transpose(1, 2, 0)[:, :, tied_flags], 1
        )
        * emission
    )
    forward = _prefix_products(potentials)[0]
    suffix_scores = _prefix_products(potentials.transpose(1, 0, 2)[:, :, :0:-1]).sum(
        axis=0
    )[:, ::-1]
    backward = np.column_stack([suffix_scores, np.ones(2)])
    pair_marginals = (
        _normalise_matrices(
            forward[:, None, :-1] * potentials[:, :, 1:] * backward[:, 1:]
        )
        * has_previous[1:]
    )
    return _normalise_matrices((forward * backward)[None])[0, 1], np.stack(
        [pair_marginals @ (tied_flags[1:] == is_tied) for is_tied in (0, 1)]
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute matrix prefix products along the last axis, up to a scale factor, in O(log n) passes."""
    count = matrices.shape[2]
    if count < 2:
        return matrices
    products = matrices.copy()
    products[:, :, 1::2] = pair_products = _prefix_products(
        _multiply_normalised(matrices[:, :, :-1:2], matrices[:, :, 1::2])
    )
    products[:, :, 2::2] = _multiply_normalised(
        pair_products[:, :, : (count - 1) // 2], matrices[:, :, 2::2]
    )
    return products


def _multiply_normalised(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _normalise_matrices(left[:, :1] * right[0] + left[:, 1:] * right[1])


def _normalise_matrices(matrices: np.ndarray) -> np.ndarray:
    return matrices / matrices.sum(axis=(0, 1))
