"""The Adam optimiser (Kingma and Ba, 2015), with linear learning rate decay to zero."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Adam:
    def __init__(
        self, parameters: Sequence[np.ndarray], rate: float, steps: int
    ) -> None:
        self.parameters = parameters
        self.rate = rate
        self.steps = steps
        self.taken = 0
        self.means = [np.zeros_like(param) for param in parameters]
        self.squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Update the parameters in place."""
        step_size = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        step_size *= (1 - _SQUARE_DECAY**self.taken) ** 0.5 / (
            1 - _MEAN_DECAY**self.taken
        )
        states = zip(self.parameters, self.means, self.squares, gradients, strict=True)
        for param, first_moment, second_moment, grad in states:
            first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
