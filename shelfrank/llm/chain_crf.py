"""A linear-chain conditional random field (Lafferty et al. 2001) over batches of token sequences.

A path's score is the sum of each token's feature weights for its tag and a transition weight for
each pair of adjacent tags. Every sequence is implicitly preceded and followed by ``OUTSIDE_TAG``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from shelfrank.core.arrays import positions_within_groups
from shelfrank.llm.ragged import RaggedArray, batch_slices, group_runs

OUTSIDE_TAG = 0
_TOKENS_PER_UPDATE = 1024
_MIN_UPDATES = 200
# Skip the feature weight update for tokens whose prediction error is below this threshold.
_CONVERGENCE_THRESHOLD = 1e-3
# Initial bias towards the outside tag, so that unfamiliar text stays untagged.
_HEAD_START = 10


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with ``weights`` indexed by (feature, tag) and ``transitions`` by (tag, next tag).

    The last row of ``weights`` belongs to feature -1, which represents all unknown features.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: RaggedArray,
        shape: tuple[int, int],
        epochs: int,
        learning_rate: float = 0.3,
        penalty: float = 0.01,
    ) -> ChainCrf:
        """Maximize the likelihood of ``tags`` using AdaGrad, with an L2 ``penalty`` on transitions.

        ``features`` has one row per token, and ``shape`` is ``(n_features, n_tags)``.
        Very small datasets are trained for more than ``epochs`` passes.
        """
        n_features, n_tags = shape
        model = cls(np.zeros((n_features + 1, n_tags)), np.zeros((n_tags, n_tags)))
        model.weights[:, OUTSIDE_TAG] = _HEAD_START / features.shape[1]
        grad_sq = cls(
            np.full_like(model.weights, 1e-8), np.full_like(model.transitions, 1e-8)
        )
        by_length = np.argsort(tags.sizes, kind="stable")
        batches = [
            by_length[part]
            for part in batch_slices(tags.sizes[by_length], _TOKENS_PER_UPDATE)
        ]
        rng, epochs = np.random.default_rng(0), max(
            epochs, _MIN_UPDATES // (len(batches) + 1)
        )
        for batch_idx in (
            n for _ in range(epochs) for n in rng.permutation(len(batches))
        ):
            batch_features = tags.holding(features).take(batches[batch_idx]).values
            emission_grad, transition_grad = model.gradients(
                batch_features, tags.take(batches[batch_idx])
            )
            needs_update = emission_grad.max(axis=1) > _CONVERGENCE_THRESHOLD
            feature_ids, weight_grad = _sum_by_feature(
                batch_features[needs_update], emission_grad[needs_update]
            )
            transition_grad -= penalty * model.transitions
            grad_sq.weights[feature_ids] += weight_grad**2
            grad_sq.transitions[:] += transition_grad**2
            model.weights[feature_ids] += (
                learning_rate * weight_grad / np.sqrt(grad_sq.weights[feature_ids])
            )
            model.transitions[:] += (
                learning_rate * transition_grad / np.sqrt(grad_sq.transitions)
            )
        return cls(np.float32(model.weights), model.transitions)

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute each token's emission score for each tag from its row of feature ids."""
        scores = np.zeros((len(features), len(self.transitions)), self.weights.dtype)
        for column in features.T:
            scores += self.weights.take(column, axis=0)
        return scores

    def gradients(
        self, features: np.ndarray, tags: RaggedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute log-likelihood gradients for emissions and transitions using forward-backward.

        Padding tokens are constrained to the outside tag, so they contribute to neither gradient.
        """
        token_idx = (positions_within_groups(tags.sizes) + 1, tags.owners)
        one_hot = np.eye(len(self.transitions))
        targets = np.tile(one_hot[OUTSIDE_TAG], (tags.sizes.max() + 2, len(tags), 1))
        potentials = targets.copy()
        exp_transitions = np.exp(self.transitions)
        scores = self.emissions(features)
        targets[token_idx], potentials[token_idx] = one_hot[tags.values], np.exp(
            scores - scores.max(axis=1)[:, None]
        )

        forward = potentials.copy()
        backward = np.ones_like(potentials)
        for step in range(1, len(potentials)):
            incoming = forward[step - 1] @ exp_transitions
            potentials[step] /= (incoming * potentials[step]).sum(axis=1, keepdims=True)
            forward[step] = incoming * potentials[step]
        for step in range(len(potentials) - 1, 0, -1):
            backward[step - 1] = (potentials[step] * backward[step]) @ exp_transitions.T

        def count_transitions(source: np.ndarray, dest: np.ndarray) -> np.ndarray:
            return np.tensordot(source[:-1], dest[1:], [(0, 1), (0, 1)])

        expected = exp_transitions * count_transitions(forward, potentials * backward)
        return (targets - forward * backward)[token_idx], count_transitions(
            targets, targets
        ) - expected

    def decode(
        self, feature_blocks: Iterable[np.ndarray], sizes: np.ndarray
    ) -> np.ndarray:
        """Return the best-path tag of each token, given feature blocks and sequence lengths.

        If a token's outside score leads by more than any two transitions could offset, it is
        tagged outside on the best path. Such tokens split a long text into short independent
        segments, so thousands can be decoded in one batch and only their scores stay in memory.
        """
        max_in_gain = (self.transitions - self.transitions[:, [OUTSIDE_TAG]]).max(
            axis=0
        )
        max_out_gain = (self.transitions - self.transitions[OUTSIDE_TAG]).max(axis=1)
        max_gain = (max_in_gain + max_out_gain).astype(self.weights.dtype)
        candidate_masks = [np.zeros(0, bool)]
        candidate_scores = [self.weights[:0]]
        for scores in map(self.emissions, feature_blocks):
            candidate_masks.append(
                (scores + max_gain > scores[:, [OUTSIDE_TAG]]).any(axis=1)
            )
            candidate_scores.append(scores[candidate_masks[-1]])
        candidates = np.flatnonzero(np.concatenate(candidate_masks))
        sequence_ids = np.searchsorted(np.cumsum(sizes), candidates, "right")
        segments = group_runs(candidates - np.arange(len(candidates)) + sequence_ids)
        tags = np.full(sizes.sum(), OUTSIDE_TAG, np.int16)
        tags[candidates] = self.viterbi(
            segments.holding(np.concatenate(candidate_scores))
        )
        return tags

    def viterbi(self, scores: RaggedArray) -> np.ndarray:
        """Return the Viterbi path for each sequence of emissions, breaking ties by lowest tag.

        Each step is vectorized over sequences. They are sorted by descending length, so the active
        sequences always form a prefix.
        """
        longest_first = np.argsort(-scores.sizes, kind="stable")
        starts = scores.starts[longest_first]
        sizes = scores.sizes[longest_first]
        active_counts = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        incoming = np.ascontiguousarray(self.transitions.T)
        backpointers = np.zeros(scores.values.shape, np.min_scalar_type(len(incoming)))
        best = np.where(
            np.arange(len(incoming)) == OUTSIDE_TAG,
            0,
            np.full((len(sizes), 1), -np.inf),
        )
        for step, count in enumerate(active_counts):
            tokens = starts[:count] + step
            path_scores = best[:count, None] + incoming
            backpointers[tokens] = prev_tags = path_scores.argmax(axis=2)
            best[:count] = np.take_along_axis(path_scores, prev_tags[..., None], 2)[
                ..., 0
            ]
            best[:count] += scores.values[tokens]

        path = np.zeros(len(backpointers), np.int16)
        tags = (best + incoming[OUTSIDE_TAG]).argmax(axis=1)
        for step in reversed(range(len(active_counts))):
            tokens = starts[: active_counts[step]] + step
            path[tokens] = tags[: len(tokens)]
            tags[: len(tokens)] = backpointers[tokens, path[tokens]]
        return path


def _sum_by_feature(
    features: np.ndarray, token_grad: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct known feature ids and the sum of the token gradients for each."""
    order = np.argsort(features, axis=None)[np.count_nonzero(features < 0) :]
    groups = group_runs(features.ravel()[order])
    return (
        groups.values[groups.starts],
        groups.holding(token_grad[order // features.shape[1]]).reduce(),
    )
