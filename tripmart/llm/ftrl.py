"""Follow-the-regularised-leader updates for sparse linear weights (McMahan et al., 2013)."""

import numpy as np


class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates.

    Weights are computed on demand rather than stored. Each minimises the linearised loss over all
    gradients so far, plus the ``l1`` and ``l2`` penalties and a proximal term that keeps it near
    its earlier values, so most weights are exactly zero.
    """

    def __init__(
        self, size: int, rate: float, smoothing: float, l1: float, l2: float
    ) -> None:
        self._rate = rate
        self._smoothing = smoothing
        self._l1 = l1
        self._l2 = l2
        self._pull = np.zeros(size, np.float32)
        self._gradient_norm = np.zeros(size, np.float32)

    def weights(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the current weights for the given feature indices."""
        linear_term = self._pull[indices]
        quadratic_term = (
            self._smoothing + self._gradient_norm[indices]
        ) / self._rate + self._l2
        return (
            np.clip(linear_term, -self._l1, self._l1) - linear_term
        ) / quadratic_term

    def update(
        self, indices: np.ndarray, weights: np.ndarray, gradients: np.ndarray
    ) -> None:
        """Apply gradients evaluated at the current ``weights``. ``indices`` must be unique."""
        old_norm = self._gradient_norm[indices]
        new_norm = np.sqrt(old_norm * old_norm + gradients * gradients)
        self._pull[indices] += gradients - (new_norm - old_norm) / self._rate * weights
        self._gradient_norm[indices] = new_norm
