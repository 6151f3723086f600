"""A single-block causal self-attention network in NumPy, with backpropagation and an optimizer.

A batch is a matrix of token windows. Only the last `stride` positions of a window produce
predictions; earlier positions overlap the previous window and serve as context. With a single
head, the key projection is folded into the query projection and the output projection into the
value projection. The output is a two-level hierarchical softmax that predicts a class group and
then a class within it, so only two short logit vectors are evaluated per target.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import gcd, isqrt, prod
from types import SimpleNamespace

import numpy as np

# Logits are clipped to this magnitude so the softmax stays within float32 range.
_LOGIT_CLIP = 30.0

# Maximum number of chunks for a matrix multiplication over all tokens in a batch.
_NUM_MATMUL_CHUNKS = 4


@dataclass(frozen=True)
class AttentionNetwork:
    """The network architecture. Parameters are passed as one flat array for easy averaging."""

    embeddings: int = 2048
    classes: int = 64
    width: int = 16
    hidden: int = 32
    window: int = 16
    stride: int = 12

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError("the stride must be from 1 to the length of a window")
        if isqrt(self.classes) ** 2 != self.classes:
            raise ValueError("the number of classes must be a square")

    def initial_parameters(self, seed: int) -> np.ndarray:
        """Initialize the parameters with small, normally distributed values."""
        num_parameters = sum(map(prod, self._shapes().values()))
        std = 0.5 / self.width**0.5
        return (
            np.random.default_rng(seed)
            .normal(0, std, num_parameters)
            .astype(np.float32)
        )

    def log_probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target, with shape (num_windows, stride)."""
        weights = self._named(parameters)
        output = _HierarchicalSoftmax(
            weights, self._forward(weights, windows).final, targets.ravel()
        )
        return output.log_probabilities().reshape(targets.shape)

    def gradient(
        self,
        parameters: np.ndarray,
        windows: np.ndarray,
        targets: np.ndarray,
        mask: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the mean cross-entropy over the targets selected by `mask`."""
        flat_grads = np.zeros_like(parameters)
        weights = self._named(parameters)
        grads = self._named(flat_grads)
        state = self._forward(weights, windows)
        batch_shape = (len(windows), self.stride, self.width)

        output = _HierarchicalSoftmax(weights, state.final, targets.ravel())
        d_residual = output.backward(
            (mask.ravel() / mask.sum()).astype(flat_grads.dtype), grads
        )
        d_hidden = _project(d_residual, weights.down.T)
        d_hidden *= state.hidden > 0
        grads.down[:] = _transposed_matmul(state.hidden, d_residual)
        grads.up[:] = _transposed_matmul(state.attended, d_hidden)
        d_residual += _project(d_hidden, weights.up.T)
        grads.value[:] = _transposed_matmul(state.mixed, d_residual)

        d_context = _project(d_residual, weights.value.T).reshape(batch_shape)
        d_scores = d_context @ state.keys
        d_scores -= _broadcast_like(_row_sums(d_scores * state.attention), d_scores)
        d_scores *= state.attention
        d_queries = (d_scores @ state.inputs).reshape(-1, self.width)
        grads.query[:] = _transposed_matmul(state.own, d_queries)
        d_residual += _project(d_queries, weights.query.T)
        d_inputs = state.attention.mT @ d_context
        d_inputs += d_scores.mT @ state.queries
        d_inputs[:, -self.stride :] += d_residual.reshape(batch_shape)

        grads.position[:] = d_inputs.sum(axis=0)
        _scatter_add_rows(grads.embedding, windows.ravel(), d_inputs)
        return flat_grads

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        num_groups = isqrt(self.classes)
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "query": (self.width, self.width),
            "value": (self.width, self.width),
            "up": (self.width, self.hidden),
            "down": (self.hidden, self.width),
            # The last row of an output matrix is its bias.
            "group_output": (self.width + 1, num_groups),
            "class_output": (num_groups, self.width + 1, num_groups),
        }

    def _named(self, flat: np.ndarray) -> SimpleNamespace:
        views = SimpleNamespace()
        for name, shape in self._shapes().items():
            setattr(views, name, flat[: prod(shape)].reshape(shape))
            flat = flat[prod(shape) :]
        return views

    def _forward(
        self, weights: SimpleNamespace, windows: np.ndarray
    ) -> SimpleNamespace:
        state = SimpleNamespace(inputs=weights.embedding.take(windows, axis=0))
        state.inputs += weights.position
        state.own = state.inputs[:, -self.stride :].reshape(-1, self.width)
        state.queries = (state.own @ weights.query).reshape(
            len(windows), self.stride, -1
        )

        state.keys = state.inputs.mT.copy()
        state.attention = _clipped_exp(state.queries @ state.keys)
        causal_mask = np.tri(
            self.stride, self.window, self.window - self.stride, np.float32
        )
        state.attention *= causal_mask[None].repeat(len(windows), axis=0)
        state.attention /= _broadcast_like(_row_sums(state.attention), state.attention)
        state.mixed = (state.attention @ state.inputs).reshape(-1, self.width)
        state.attended = state.mixed @ weights.value
        state.attended += state.own

        state.hidden = _project(state.attended, weights.up)
        state.hidden.clip(0, np.inf, out=state.hidden)
        state.final = _project(state.hidden, weights.down)
        state.final += state.attended
        return state


class _HierarchicalSoftmax:
    """Two-level softmax over groups and the classes within a group. Rows are sorted by group."""

    def __init__(
        self, weights: SimpleNamespace, inputs: np.ndarray, targets: np.ndarray
    ) -> None:
        num_groups = len(weights.class_output)
        self._order = targets.astype(np.min_scalar_type(num_groups**2)).argsort(
            kind="stable"
        )
        self._back = np.empty_like(self._order)
        self._back[self._order] = np.arange(len(targets))
        self._final, targets = inputs.take(self._order, axis=0), targets.take(
            self._order
        )
        bounds = targets.searchsorted(num_groups * np.arange(num_groups + 1)).tolist()
        self._groups = [slice(start, end) for start, end in pairwise(bounds)]
        group_weights = weights.group_output[None].repeat(num_groups, axis=0)
        self._matrices = np.concatenate([group_weights, weights.class_output], axis=2)

        logits = np.empty((len(targets), 2 * num_groups), inputs.dtype)
        for rows, matrix in zip(self._groups, self._matrices[:, :-1]):
            np.dot(self._final[rows], matrix, out=logits[rows])
        group_ids = targets // num_groups
        logits += self._matrices[:, -1].take(group_ids, axis=0)
        self._odds = _clipped_exp(logits).reshape(-1, num_groups)
        self._all_odds = _row_sums(self._odds)
        self._chosen = np.arange(0, logits.size, num_groups)
        self._chosen[::2] += group_ids
        self._chosen[1::2] += targets - group_ids * num_groups

    def log_probabilities(self) -> np.ndarray:
        """Return the log probability of each target, in the original input order."""
        log_probs = np.log(self._odds.take(self._chosen) / self._all_odds)
        return (log_probs[::2] + log_probs[1::2]).take(self._back)

    def backward(self, loss_weights: np.ndarray, grads: SimpleNamespace) -> np.ndarray:
        """Write the output layer's gradients to `grads` and return the gradient of its input."""
        self._odds.ravel()[self._chosen] -= self._all_odds
        self._odds *= _broadcast_like(
            loss_weights.take(self._order).repeat(2) / self._all_odds, self._odds
        )
        d_logits = self._odds.reshape(len(loss_weights), -1)
        ones = np.ones_like(loss_weights)
        d_matrices = np.empty_like(self._matrices)
        d_inputs = np.empty_like(self._final)
        for rows, matrix, d_matrix in zip(
            self._groups, self._matrices[:, :-1], d_matrices
        ):
            np.dot(self._final[rows].T, d_logits[rows], out=d_matrix[:-1])
            np.dot(ones[rows], d_logits[rows], out=d_matrix[-1])
            np.dot(d_logits[rows], matrix.T.copy(), out=d_inputs[rows])
        num_groups = len(d_matrices)
        grads.group_output[:] = d_matrices[..., :num_groups].sum(axis=0)
        grads.class_output[:] = d_matrices[..., num_groups:]
        return d_inputs.take(self._back, axis=0)


class Adam:
    """Adam optimizer that updates its own copy of `parameters`."""

    def __init__(self, parameters: np.ndarray, learning_rate: float) -> None:
        self.parameters = parameters.copy()
        self.steps = 0
        self._rate = learning_rate
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)

    def step(self, gradient: np.ndarray) -> None:
        """Apply one optimization step using `gradient`."""
        self.steps += 1
        # Keep the moments of unused embeddings from decaying into subnormals, which are very slow.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = self._rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        self.parameters -= step_size * self._mean / (np.sqrt(self._square) + 1e-8)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    return np.exp(logits.clip(-_LOGIT_CLIP, _LOGIT_CLIP, out=logits), out=logits)


# BLAS has much faster kernels for small matmuls whose right operand is not transposed.
def _project(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_chunk_rows(rows) @ np.ascontiguousarray(matrix)).reshape(len(rows), -1)


def _transposed_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_chunk_rows(left).mT @ _chunk_rows(right)).sum(axis=0)


def _chunk_rows(rows: np.ndarray) -> np.ndarray:
    return rows.reshape(gcd(len(rows), _NUM_MATMUL_CHUNKS), -1, rows.shape[1])


def _scatter_add_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `table` at `indices`, in place.

    When the width is even, a complex view is used to process two columns at a time.
    """
    if table.shape[1] % 2 == 0:
        table, rows = (
            values.view(np.result_type(values, 1j)) for values in (table, rows)
        )
    flat_indices = np.arange(table.size).reshape(table.shape).take(indices, axis=0)
    np.add.at(table.ravel(), flat_indices.ravel(), rows.ravel())


# NumPy reduces and broadcasts slowly along a short axis. These two helpers do so in a single pass.
def _row_sums(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, values.shape[-1]) @ np.ones(
        values.shape[-1], values.dtype
    )


def _broadcast_like(row_values: np.ndarray, like: np.ndarray) -> np.ndarray:
    return row_values.repeat(like.shape[-1]).reshape(like.shape)
