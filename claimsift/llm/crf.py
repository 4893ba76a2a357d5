"""A linear-chain conditional random field (CRF) that labels lines as good or bad.

A label sequence's score is the sum of the unary scores of lines labelled good and the pairwise
scores of adjacent lines with the same label. Unary scores are linear in the features of a line and
its two neighbours; pairwise scores are linear in the pair's mean absolute feature difference.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from claimsift.llm.batches import sizes_to_offsets

# Above this pairwise score, the probability of a label transition would round to 0.
_MAX_COUPLING = 30.0


class Chains:
    """The lines of many documents in one flat array, for vectorised message passing.

    Each document is a separate chain, unless ``spliced`` appends it to the previous document.
    """

    def __init__(
        self,
        n_lines: np.ndarray,
        line_lengths: np.ndarray,
        spliced: np.ndarray | bool = False,
    ) -> None:
        self.offsets = sizes_to_offsets(n_lines)
        self.document = np.repeat(np.arange(len(n_lines)), n_lines)
        self.share = line_lengths / self.per_document(line_lengths)[self.document]
        chain_starts = np.maximum.accumulate(np.where(spliced, 0, self.offsets[:-1]))
        positions = np.arange(len(self.document)) - chain_starts[self.document]
        self.has_previous = positions > 0
        self.has_next = np.roll(self.has_previous, -1)
        self._by_place = np.argsort(positions, kind="stable")
        self._place_starts = sizes_to_offsets(np.bincount(positions))

    def per_document(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line ``values`` by document; a document without lines gets 0."""
        return np.bincount(self.document, values, len(self.offsets) - 1).astype(float)

    def marginals(
        self, unary_scores: np.ndarray, pairwise_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each line's probability of being good and of matching the previous line's label.

        Uses the forward-backward algorithm. Each binary message is stored as the scalar
        P(good) - P(bad), which needs neither logarithms nor rescaling on long chains.
        """
        unary = np.tanh(unary_scores / 2)
        pairwise = (
            np.tanh(pairwise_scores.clip(-_MAX_COUPLING, _MAX_COUPLING) / 2)
            * self.has_previous
        )
        forward, backward = unary.copy(), unary.copy()
        positions = range(1, len(self._place_starts) - 1)
        for lines in map(self._lines_at, positions):
            forward[lines] = _multiply_messages(
                unary[lines], pairwise[lines] * forward[lines - 1]
            )
        for lines in map(self._lines_at, reversed(positions)):
            backward[lines - 1] = _multiply_messages(
                unary[lines - 1], pairwise[lines] * backward[lines]
            )
        previous = np.roll(forward, 1)
        good = _multiply_messages(backward, pairwise * previous)
        same_label = _multiply_messages(pairwise, backward * previous)
        return ((1 + good) / 2).clip(0, 1), (1 + same_label) / 2 * self.has_previous

    def _lines_at(self, position: int) -> np.ndarray:
        return self._by_place[
            self._place_starts[position] : self._place_starts[position + 1]
        ]


def _multiply_messages(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the normalised product of two messages."""
    return (x + y) / (1 + x * y)


@dataclass(frozen=True)
class LineCrf:
    """CRF weights for features standardised by ``mean`` and ``scale``."""

    mean: np.ndarray
    scale: np.ndarray
    line_weights: np.ndarray
    pair_weights: np.ndarray

    def good_probabilities(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        line_features, pair_features = _design_matrices(
            (features - self.mean) / self.scale, chains
        )
        return chains.marginals(
            line_features @ self.line_weights, pair_features @ self.pair_weights
        )[0]


def _design_matrices(
    features: np.ndarray, chains: Chains
) -> tuple[np.ndarray, np.ndarray]:
    """Build the unary and pairwise design matrices, pairing each line with the previous one."""
    prev_features = np.roll(features, 1, axis=0) * chains.has_previous[:, None]
    next_features = np.roll(features, -1, axis=0) * chains.has_next[:, None]
    bias = np.ones(len(features))
    line_features = np.column_stack(
        [
            bias,
            chains.has_previous,
            chains.has_next,
            features,
            prev_features,
            next_features,
        ]
    )
    return line_features, np.column_stack(
        [bias, np.abs(features - prev_features).mean(axis=1)]
    )


def fit_crf(
    features: np.ndarray,
    chains: Chains,
    labels: np.ndarray,
    l2_penalty: float,
    label_noise: float,
) -> LineCrf:
    """Fit a line-level CRF from document ``labels`` only; with no lines, all weights are 0."""
    sample = features if len(features) else np.zeros((1, features.shape[1]))
    mean = sample.mean(axis=0)
    scale = np.maximum(sample.std(axis=0), 0.05)
    line_features, pair_features = _design_matrices((features - mean) / scale, chains)

    def regularised_loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = document_loss(
            weights, line_features, pair_features, chains, labels, label_noise
        )
        return (
            loss + l2_penalty * weights @ weights / 2,
            gradient + l2_penalty * weights,
        )

    weights = _minimise(
        regularised_loss, np.zeros(line_features.shape[1] + pair_features.shape[1])
    )
    return LineCrf(mean, scale, *np.split(weights, [line_features.shape[1]]))


def document_loss(
    weights: np.ndarray,
    line_features: np.ndarray,
    pair_features: np.ndarray,
    chains: Chains,
    labels: np.ndarray,
    label_noise: float,
) -> tuple[float, np.ndarray]:
    """Return the cross-entropy of length-weighted marginals against ``labels``, and its gradient.

    The Jacobian of the marginals is symmetric, so two extra passes with perturbed unary scores give
    the gradient. See Domke, "Implicit differentiation by perturbation", NIPS 2010.
    """
    line_weights, pair_weights = np.split(weights, [line_features.shape[1]])
    unary_scores = line_features @ line_weights
    pairwise_scores = pair_features @ pair_weights
    quality = chains.per_document(
        chains.share * chains.marginals(unary_scores, pairwise_scores)[0]
    )
    signed_targets = (2 * labels - 1) * (1 - 2 * label_noise)
    likelihood = 0.5 + signed_targets * (quality - 0.5)
    epsilon = 1e-5
    perturbation = (
        epsilon * chains.share * (-signed_targets / likelihood)[chains.document]
    )
    plus, minus = (
        chains.marginals(unary_scores + delta, pairwise_scores)
        for delta in (perturbation, -perturbation)
    )
    gradient = np.concatenate(
        [(plus[0] - minus[0]) @ line_features, (plus[1] - minus[1]) @ pair_features]
    )
    return -np.log(likelihood).sum(), gradient / (2 * epsilon)


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Run BFGS with backtracking line search until the expected improvement is negligible."""
    value, gradient = objective(x)
    identity = np.eye(len(x))
    inv_hessian = identity / max(1.0, np.linalg.norm(gradient)) ** 0.5
    for _ in range(200):
        step = -inv_hessian @ gradient
        step /= max(1.0, np.linalg.norm(step))
        if -gradient @ step < 1e-5 * max(1.0, value):
            break
        while (trial := objective(x + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if (curvature := step @ gradient_delta) > 1e-12:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return x
