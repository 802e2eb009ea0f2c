"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels."""

from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from wardworks.llm.fitting import adam

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.3


class ChainCrf(NamedTuple):
    """A binary CRF with emission score `features @ weights` for label 1 and score `transitions[a, b]` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding on each sequence delimited by `offsets`. Ties resolve to label 1."""
        emissions = (features @ self.weights).tolist()
        labels = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, stop in pairwise(offsets.tolist()):
            if start == stop:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : stop]:
                backpointers.append(
                    (
                        score_1 + trans_10 >= score_0 + trans_00,
                        score_1 + trans_11 >= score_0 + trans_01,
                    )
                )
                score_0, score_1 = (
                    max(score_1 + trans_10, score_0 + trans_00),
                    max(score_1 + trans_11, score_0 + trans_01) + emission,
                )
            path = [score_1 >= score_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def refit(self, features: np.ndarray, labels: np.ndarray, stiffness: float) -> Self:
        """Fit a MAP estimate on equal-length sequences, using a Gaussian prior centred on the current model.

        `labels` has one row per sequence and `features` one vector per label. `stiffness` is the prior precision.
        """
        model = type(self)(self.weights.copy(), self.transitions.copy())
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        ).reshape(2, 2)

        def compute_gradients() -> list[np.ndarray]:
            marginals, expected_transitions = model.expectations(features)
            nll_grads = (
                np.tensordot(marginals - labels, features),
                expected_transitions - observed_transitions,
            )
            return [
                grad + stiffness * (param - prior)
                for grad, param, prior in zip(nll_grads, model, self, strict=True)
            ]

        adam(
            model, compute_gradients, [_LEARNING_RATE, _LEARNING_RATE], _TRAINING_STEPS
        )
        return model

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-position marginals for label 1 and expected transition counts using forward-backward."""
        emissions = (features @ self.weights).T
        potentials = np.exp(
            np.stack([np.zeros_like(emissions), emissions], axis=2)
            - emissions.clip(0)[..., None]
        )
        edge_potentials = np.exp(self.transitions)
        forward = _normalise(potentials)
        backward = np.ones_like(potentials)
        for t in range(1, len(potentials)):
            forward[t] = _normalise(forward[t - 1] @ edge_potentials * potentials[t])
            backward[-t - 1] = _normalise(
                (backward[-t] * potentials[-t]) @ edge_potentials.T
            )
        alpha = forward[:-1].reshape(-1, 2)
        weighted_beta = (backward * potentials)[1:].reshape(-1, 2)
        expected_transitions = edge_potentials * (
            alpha.T
            @ (
                weighted_beta
                / (alpha @ edge_potentials * weighted_beta).sum(axis=1, keepdims=True)
            )
        )
        return _normalise(forward * backward)[..., 1].T, expected_transitions


def _normalise(pairs: np.ndarray) -> np.ndarray:
    return pairs / (pairs[..., :1] + pairs[..., 1:])
