"""L-BFGS and Adam optimisers for fitting the package's small models."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Maps a parameter vector to the loss and its gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Adam's decay rates for the first and second moments (beta1 and beta2).
_MOMENTUM, _MEMORY = 0.9, 0.99


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimize(
    objective: Objective, initial_params: np.ndarray, steps: int = 100
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search for at most ``steps`` iterations."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=8)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            expected_change = gradient @ step
            if not expected_change < -1e-9 * max(abs(loss), 1):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * expected_change:
                break
            step /= 2
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result


class Adam:
    """Adam optimiser that updates ``parameters`` in place (Kingma and Ba, 2015)."""

    def __init__(self, parameters: np.ndarray) -> None:
        self._parameters = parameters
        self._sum = np.zeros_like(parameters)
        self._squares = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, rate: float) -> None:
        """Apply one update. ``gradient`` is reused as a scratch buffer and is overwritten."""
        self._steps += 1
        # A small epsilon stops zero-gradient accumulators from decaying into slow denormal floats.
        gradient += 1e-15
        self._sum *= _MOMENTUM
        self._sum += gradient
        self._squares *= _MEMORY
        self._squares += np.square(gradient, out=gradient)
        update = np.sqrt(self._squares, out=gradient)
        update += 1e-7
        np.divide(self._sum, update, out=update)
        update *= (
            rate * self._total_weight(_MEMORY) ** 0.5 / self._total_weight(_MOMENTUM)
        )
        self._parameters -= update

    def _total_weight(self, decay: float) -> float:
        """Return the divisor that turns an exponentially decayed sum into a bias-corrected mean."""
        return (1 - decay**self._steps) / (1 - decay)
