"""A linear-chain conditional random field (CRF) with labels bad (0) and good (1), vectorised over sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from reelmill.llm.ragged import RaggedArray

# Log-odds are clipped to this magnitude: beyond it a label is effectively certain and products of odds would underflow.
SATURATION_LOGIT = 50.0


@dataclass(frozen=True)
class LinearChainCRF:
    """Binary CRF that scores `features @ weights` per good item and `transitions[a, b]` per transition from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, sequences: RaggedArray) -> np.ndarray:
        """Return each item's probability of being good given its sequence; `sequences` has one feature row per item."""
        return self.forward_backward(sequences)[0][:, :, 1].sum(axis=1)

    def forward_backward(self, sequences: RaggedArray) -> tuple[np.ndarray, float]:
        """Return each item's (previous label, label) marginals and the log-partition summed over all sequences.

        The first item of a sequence is treated as following a bad item, with a transition score of zero.
        """
        is_first = sequences.opens_row()
        positions = RaggedArray.counting(sequences.lengths).values
        remaining = sequences.spread(sequences.lengths) - positions - 1
        potentials = np.where(
            is_first[:, None, None], [[1.0, 1.0], [0.0, 0.0]], np.exp(self.transitions)
        )
        potentials[:, :, 1] *= np.exp(self.log_odds(sequences))[:, None]
        prefix_products, log_scales = _scaled_prefix_products(potentials, positions)
        suffix_products, _ = _scaled_prefix_products(
            potentials[::-1].transpose(0, 2, 1), remaining[::-1]
        )
        forward = np.where(
            is_first[:, None], 1.0, np.roll(prefix_products.sum(axis=1), 1, axis=0)
        )
        backward = np.where(
            remaining[:, None] == 0,
            1.0,
            np.roll(suffix_products[::-1].sum(axis=1), -1, axis=0),
        )
        joint = forward[:, :, None] * potentials * backward[:, None, :]
        return (
            joint / joint.sum(axis=(1, 2), keepdims=True),
            log_scales[remaining == 0].sum(),
        )

    def log_odds(self, sequences: RaggedArray) -> np.ndarray:
        """Return each item's clipped log-odds of good versus bad from its features, ignoring transitions."""
        return np.clip(
            np.einsum("ij,j->i", sequences.values, self.weights),
            -SATURATION_LOGIT,
            SATURATION_LOGIT,
        )


def _scaled_prefix_products(
    matrices: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix products of each sequence's 2x2 matrices, scaled to sum to 1, and their log scale factors.

    Uses a parallel prefix scan whose stride doubles each pass, so a million-line text takes twenty passes.
    """
    scales = matrices.sum(axis=(1, 2))
    products = matrices / scales[:, None, None]
    log_scales = np.log(scales)
    stride = 1
    while len(indices := np.flatnonzero(positions >= stride)):
        combined = products[indices - stride] @ products[indices]
        scales = combined.sum(axis=(1, 2))
        products[indices] = combined / scales[:, None, None]
        log_scales[indices] += log_scales[indices - stride] + np.log(scales)
        stride *= 2
    return products, log_scales


def fit_crf(
    sequences: RaggedArray, labels: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF to `labels` by maximum likelihood with an L2 `penalty`. Empty input gives all-zero weights."""
    non_initial = np.flatnonzero(~sequences.opens_row())
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )

    def build_crf(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(parameters[4:], parameters[:4].reshape(2, 2))

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        crf = build_crf(parameters)
        joint, log_partition = crf.forward_backward(sequences)
        log_likelihood = (
            (crf.log_odds(sequences) * labels).sum()
            + parameters[:4] @ transition_counts
            - log_partition
        )
        transition_gradient = joint[non_initial].sum(axis=0).ravel() - transition_counts
        weight_gradient = np.einsum(
            "i,ij->j", joint[:, :, 1].sum(axis=1) - labels, sequences.values
        )
        gradient = (
            np.concatenate([transition_gradient, weight_gradient])
            + penalty * parameters
        )
        return penalty / 2 * (parameters @ parameters) - log_likelihood, gradient

    return build_crf(
        _minimize(loss_and_gradient, np.zeros(4 + sequences.values.shape[1]))
    )


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search.

    Stops when a step's expected relative decrease in the loss is at most `tolerance`.
    """
    loss, gradient = objective(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        step /= max(1.0, np.abs(step).max())
        while (expected_decrease := -(gradient @ step)) > tolerance * (1 + loss):
            new_loss, new_gradient = objective(parameters + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return parameters
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        parameters = parameters + step
        loss = new_loss
        gradient = new_gradient


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply `gradient` by the inverse Hessian estimated from past steps and gradient deltas (two-loop recursion)."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    if history:
        step, gradient_delta = history[-1]
        gradient = (
            gradient * (step @ gradient_delta) / (gradient_delta @ gradient_delta)
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas), strict=True):
        gradient = (
            gradient
            + (alpha - gradient_delta @ gradient / (step @ gradient_delta)) * step
        )
    return gradient
