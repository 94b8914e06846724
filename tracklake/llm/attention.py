"""A single-layer causal self-attention network in NumPy, with manual backpropagation.

It takes windows of input ids and predicts the class of the next token at every position.
"""

import math
from typing import NamedTuple

import numpy as np

# Attention scores are clipped to this bound, so the softmax is stable without subtracting the max.
_SCORE_LIMIT = 30.0


class ModelShape(NamedTuple):
    """Model dimensions: input vocabulary size, class count, context length and hidden size."""

    inputs: int = 4096
    classes: int = 32
    context: int = 16
    width: int = 16


class _Weights(NamedTuple):
    embedding: np.ndarray
    # The fused query and key projections. A single head only needs their product.
    query_key: np.ndarray
    value: np.ndarray
    position_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _Activations(NamedTuple):
    embedded: np.ndarray
    queries: np.ndarray
    values: np.ndarray
    attention: np.ndarray
    hidden: np.ndarray
    # Unnormalised probabilities, with a row per class and a column per position.
    odds: np.ndarray


class AttentionNetwork:
    """A network of the given ``shape``. Weights are views into the flat float32 ``parameters``."""

    def __init__(self, shape: ModelShape, parameters: np.ndarray) -> None:
        self.shape = shape
        self.parameters = parameters
        self._weights = _unflatten_weights(shape, parameters)
        self._gradient = np.zeros_like(parameters)
        self._slopes = _unflatten_weights(shape, self._gradient)
        self._causal = np.tri(shape.context, dtype=parameters.dtype)
        self._all_ones = np.ones_like(self._causal)
        self._embedding_cells = np.arange(shape.inputs * shape.width).reshape(
            shape.inputs, -1
        )

    @staticmethod
    def initial_parameters(shape: ModelShape, seed: int) -> np.ndarray:
        """Return small random weights, with attention biased towards nearby positions."""
        size = sum(math.prod(dims) for dims in _weight_shapes(shape))
        parameters = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        weights = _unflatten_weights(shape, parameters)
        positions = np.arange(shape.context)
        # Scale these up, otherwise almost no gradient flows through the attention layer.
        weights.embedding[:] *= 5
        weights.value[:] *= 2.5
        weights.position_bias[:] = -0.5 * np.abs(positions[:, None] - positions)
        return parameters

    def log_probabilities(self, windows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target class's natural log probability, given the inputs up to its position.

        ``targets`` may cover only the last positions, in which case the rest are context only.
        """
        exp_logits = self._forward(
            windows, first=windows.shape[1] - targets.shape[1]
        ).odds
        target_exp_logits = exp_logits.take(_target_indices(targets))
        return np.log(target_exp_logits / exp_logits.sum(axis=0)).reshape(targets.shape)

    def gradient(
        self, windows: np.ndarray, targets: np.ndarray, mask: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy loss over the positions set in ``mask``.

        The returned buffer is overwritten by the next call.
        """
        weights = self._weights
        acts = self._forward(windows)
        flat_grad, grads = self._gradient, self._slopes
        batch_shape = (*windows.shape, self.shape.width)

        loss_weights = (mask.ravel() / np.count_nonzero(mask)).astype(flat_grad.dtype)
        d_logits = acts.odds
        d_logits *= loss_weights / d_logits.sum(axis=0)
        d_logits.ravel()[_target_indices(targets)] -= loss_weights
        grads.output[:] = d_logits @ acts.hidden
        grads.output_bias[:, 0] = d_logits @ np.ones_like(loss_weights)

        d_residual = d_logits.T @ weights.output
        d_residual *= np.abs(acts.hidden, out=acts.hidden) < 1
        d_values = (acts.attention.mT @ d_residual.reshape(batch_shape)).reshape(
            d_residual.shape
        )
        d_scores = (
            d_residual.reshape(batch_shape) @ acts.values.reshape(batch_shape).mT.copy()
        )
        d_scores -= self._row_sums(d_scores * acts.attention)
        d_scores *= acts.attention
        d_queries = (d_scores @ acts.embedded.reshape(batch_shape)).reshape(
            d_residual.shape
        )
        grads.position_bias[:] = d_scores.sum(axis=0)
        grads.value[:] = acts.embedded.T @ d_values
        grads.query_key[:] = acts.embedded.T @ d_queries / self.shape.width

        d_residual += (d_scores.mT @ acts.queries.reshape(batch_shape)).reshape(
            d_residual.shape
        )
        d_residual += d_values @ weights.value.T.copy()
        d_residual += d_queries @ (weights.query_key / self.shape.width).T.copy()
        grads.embedding.fill(0)
        flat_indices = self._embedding_cells.take(windows.ravel(), axis=0)
        np.add.at(grads.embedding.ravel(), flat_indices.ravel(), d_residual.ravel())
        return flat_grad

    def _forward(self, windows: np.ndarray, first: int = 0) -> _Activations:
        """Run the forward pass for the positions from ``first`` onwards."""
        weights, width = self._weights, self.shape.width
        batch_shape = (len(windows), -1, width)
        embedded = weights.embedding.take(windows.ravel(), axis=0)
        query_inputs = embedded.reshape(batch_shape)[:, first:].reshape(-1, width)
        # Without scaling, attention saturates in a few steps, before it learns what to attend to.
        queries = query_inputs @ (weights.query_key / width)
        values = embedded @ weights.value

        # Small matmuls are faster when the transposed right operand is a copy rather than a view.
        attention = (
            queries.reshape(batch_shape) @ embedded.reshape(batch_shape).mT.copy()
        )
        attention += weights.position_bias[first:]
        np.exp(
            attention.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=attention), out=attention
        )
        attention *= self._causal[first:]
        attention /= self._row_sums(attention)

        hidden = (attention @ values.reshape(batch_shape)).reshape(query_inputs.shape)
        hidden += query_inputs
        hidden.clip(-1, 1, out=hidden)
        logits = weights.output @ hidden.T
        logits += weights.output_bias
        return _Activations(
            embedded, queries, values, attention, hidden, np.exp(logits, out=logits)
        )

    def _row_sums(self, matrices: np.ndarray) -> np.ndarray:
        """Broadcast each row's sum across it. On short rows a matmul is far faster than ``sum``."""
        return (matrices.reshape(-1, self.shape.context) @ self._all_ones).reshape(
            matrices.shape
        )


def _target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each position's target class in the flattened ``odds`` array."""
    return targets.ravel() * targets.size + np.arange(targets.size)


def _weight_shapes(shape: ModelShape) -> list[tuple[int, int]]:
    inputs, classes, context, width = shape
    square = (width, width)
    return [
        (inputs, width),
        square,
        square,
        (context, context),
        (classes, width),
        (classes, 1),
    ]


def _unflatten_weights(shape: ModelShape, flat: np.ndarray) -> _Weights:
    shapes = _weight_shapes(shape)
    chunks = np.split(flat, np.cumsum([math.prod(dims) for dims in shapes])[:-1])
    return _Weights(*map(np.reshape, chunks, shapes))
