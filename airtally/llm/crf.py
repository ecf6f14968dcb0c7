"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched, repeat
from typing import NamedTuple

import numpy as np

# Chains are split into segments of at most this length so that training can be vectorised.
_MAX_SEGMENT_NODES = 32
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


class Node(NamedTuple):
    """An item's features and whether it continues the previous item, which selects the transition weights."""

    features: Sequence[str]
    continues: bool


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``weights`` score the positive label, and ``transitions[continues][previous][next]`` scores each label pair.
    """

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, nodes: Iterable[Node]) -> list[bool]:
        """Return the most probable label sequence using Viterbi decoding. Ties resolve to false."""
        false_score = true_score = 0.0
        backpointers = []
        for features, continues in nodes:
            from_false, from_true = (
                self.transitions[continues] if backpointers else ((0, 0), (0, 0))
            )
            to_false = (false_score + from_false[0], true_score + from_true[0])
            to_true = (false_score + from_false[1], true_score + from_true[1])
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                map(self.weights.get, features, repeat(0.0))
            )
        labels, label = [], true_score > false_score
        for previous_labels in reversed(backpointers):
            labels.append(label)
            label = previous_labels[label]
        return labels[::-1]


def train_crf(chains: Iterable[Iterable[tuple[Node, bool]]]) -> ChainCrf:
    """Fit a CRF by maximising the regularised likelihood with Adam. Empty input gives all-zero weights."""
    segments = [
        segment for chain in chains for segment in batched(chain, _MAX_SEGMENT_NODES)
    ]
    if not segments:
        return ChainCrf({}, np.zeros((2, 2, 2)).tolist())
    batch = _TrainingBatch(segments)
    parameters = np.zeros(len(batch.names) + 8)
    first_moment = second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = (
            batch.gradient(parameters[8:], parameters[:8].reshape(2, 2, 2))
            - _L2_PENALTY * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters += (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    weights = dict(zip(batch.names, parameters[8:].tolist()))
    return ChainCrf(weights, parameters[:8].reshape(2, 2, 2).tolist())


class _TrainingBatch:
    """Labelled segments as padded arrays indexed by (position, segment). Feature sets are deduplicated."""

    def __init__(self, segments: list[tuple[tuple[Node, bool], ...]]):
        feature_set_ids: dict[tuple[str, ...], int] = {}
        padded = np.zeros((4, _MAX_SEGMENT_NODES, len(segments)), np.int64)
        for segment_index, segment in enumerate(segments):
            for position, (node, label) in enumerate(segment):
                set_id = feature_set_ids.setdefault(
                    tuple(sorted(node.features)), len(feature_set_ids)
                )
                padded[:, position, segment_index] = (set_id, node.continues, label, 1)
        self._kinds, self._continues, self._labels, self._present = padded
        self.names = sorted({name for features in feature_set_ids for name in features})
        feature_ids = {name: index for index, name in enumerate(self.names)}
        pairs = [
            (set_id, feature_ids[name])
            for features, set_id in feature_set_ids.items()
            for name in features
        ]
        self._pair_kinds, self._pair_features = np.array(pairs).T

    def gradient(self, weights: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for transitions, then features."""
        scores = np.bincount(self._pair_kinds, weights[self._pair_features])[
            self._kinds
        ]
        unary = np.exp(np.stack((-scores / 2, scores / 2), axis=-1))
        potentials = np.exp(transitions)[self._continues[1:]] * unary[1:, :, None, :]
        potentials[self._present[1:] == 0] = 1

        forward = unary.copy()
        backward = np.ones_like(unary)
        for i in range(1, _MAX_SEGMENT_NODES):
            forward[i] = _normalise(
                np.einsum("ca,cab->cb", forward[i - 1], potentials[i - 1]), -1
            )
            backward[-i - 1] = _normalise(
                np.einsum("cab,cb->ca", potentials[-i], backward[-i]), -1
            )
        true_marginals = _normalise(forward * backward, -1)[..., 1]
        pair_marginals = _normalise(
            forward[:-1, :, :, None] * potentials * backward[1:, :, None, :], (-2, -1)
        )

        observed_pairs = np.eye(4).reshape(4, 2, 2)[
            2 * self._labels[:-1] + self._labels[1:]
        ]
        edge_masks = [
            (self._continues[1:] == edge_type) & (self._present[1:] == 1)
            for edge_type in (0, 1)
        ]
        set_residuals = np.bincount(
            self._kinds.ravel(),
            ((self._labels - true_marginals) * self._present).ravel(),
        )
        return np.concatenate(
            [
                *(
                    (observed_pairs - pair_marginals)[mask].sum(axis=0).ravel()
                    for mask in edge_masks
                ),
                np.bincount(self._pair_features, set_residuals[self._pair_kinds]),
            ]
        )


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
