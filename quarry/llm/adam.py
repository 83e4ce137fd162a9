"""Adam updates for small numpy models."""

from __future__ import annotations

import numpy as np


class Adam:
    """Keeps running means of gradients and their squares for a dict of arrays."""

    def __init__(self, params: dict[str, np.ndarray], rate: float):
        self.params, self.rate, self.step = params, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in params.items()}
        self.square = {k: np.zeros_like(v) for k, v in params.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.step += 1
        scale = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for k, grad in grads.items():
            self.mean[k] += 0.1 * (grad - self.mean[k])
            self.square[k] += 0.001 * (grad * grad - self.square[k])
            self.params[k] -= scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)
