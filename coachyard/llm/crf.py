"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from coachyard.llm.fitting import minimize


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF with emission scores of ``features @ weights`` for label 1 and zero for label 0.

    ``transitions[a, b]`` is the score added when label ``b`` follows label ``a``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
    ) -> LinearChainCRF:
        """Fit the model by maximising the L2-penalised likelihood of equal-length sequences.

        ``features`` has shape (sequences, items, features) and ``labels`` (sequences, items).
        """
        pair_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [np.einsum("st,stf->f", labels, features), pair_counts]
        )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = cls(params[:-4], params[-4:].reshape(2, 2))
            log_z, probs, expected_pairs = model.marginals(features)
            expected = np.concatenate(
                [np.einsum("st,stf->f", probs, features), expected_pairs.ravel()]
            )
            value = log_z - observed @ params + penalty * (params @ params) / 2
            return (
                value / labels.size,
                (expected - observed + penalty * params) / labels.size,
            )

        fitted_params = minimize(loss, len(observed), steps=100)
        return cls(fitted_params[:-4], fitted_params[-4:].reshape(2, 2))

    def marginals(self, features: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the summed log normaliser, per-item P(label 1) and expected transition counts."""
        positive_scores = features @ self.weights
        emissions = np.stack([np.zeros_like(positive_scores), positive_scores], axis=-1)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(edge_scores.shape[1]):
            incoming = forward[:, t, :, None] + edge_scores[:, t]
            forward[:, t + 1] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = edge_scores[:, -1 - t] + backward[:, -1 - t, None, :]
            backward[:, -2 - t] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_z = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        forward -= log_z[:, None, None]
        pair_probs = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        )
        return (
            log_z.sum(),
            np.exp(forward + backward)[..., 1],
            pair_probs.sum(axis=(0, 1)),
        )

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels of each sequence delimited by ``offsets``; ties go to 1."""
        scores = (features @ self.weights).tolist()
        labels: list[bool] = []
        for start, end in pairwise(offsets.tolist()):
            labels += self._viterbi(scores[start:end])
        return np.array(labels, bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            to_0 = (best_0 + trans_00, best_1 + trans_10)
            to_1 = (best_0 + trans_01, best_1 + trans_11)
            backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
            best_0, best_1 = max(to_0), max(to_1) + score
        path = [best_1 >= best_0]
        for prev_labels in reversed(backpointers):
            path.append(prev_labels[path[-1]])
        return path[::-1]
