"""Gradient descent optimization for the small neural networks in this package."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam (Kingma and Ba, 2015) with gradient norm clipping. Updates parameters in place."""

    def __init__(self, parameters: Sequence[np.ndarray], max_norm: float = 1.0):
        self.parameters = parameters
        self.max_norm = max_norm
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self.steps += 1
        norm = np.sqrt(sum(float((gradient**2).sum()) for gradient in gradients))
        clip_scale = self.max_norm / max(norm, self.max_norm)
        learning_rate *= np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self.parameters, gradients, self.means, self.squares
        ):
            first_moment += 0.1 * (clip_scale * gradient - first_moment)
            second_moment += 0.01 * ((clip_scale * gradient) ** 2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
