"""Forward and backward passes of one transformer block: causal self-attention, feed-forward layer and softmax output.

With a single head, the key and query matrices only appear as a product, so they are learned as one matrix.
Logits are base 2. Activations have one row per feature and one column per position, which keeps NumPy's
inner loops long. They are stored in preallocated buffers that are small enough to stay in cache.
"""

from __future__ import annotations

from math import log, sqrt
from types import SimpleNamespace

import numpy as np
from numpy.lib.introspect import opt_func_info

from turnwise.llm.arrays import aligned_ones

# Softmax can skip max subtraction while its denominator stays within this factor of 1.
_MAX_SOFTMAX_SUM = 2.0**90

_SQUARINGS = 8


def exp2_by_squaring(logits: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Approximate 2**x by squaring a three-term Taylor series for 2**(x / 256) eight times.

    The relative error is below 0.1% for logits in [-10, 10], and the resulting softmax still sums to one.
    """
    if logits.min() < -(1 << _SQUARINGS):
        return np.exp2(logits, out=out)
    np.multiply(logits, sqrt(0.5) * log(2) / (1 << _SQUARINGS), out=out)
    out += sqrt(0.5)
    np.square(out, out=out)
    out += 0.5
    for _ in range(_SQUARINGS):
        np.square(out, out=out)
    return out


def _has_vector_exp2() -> bool:
    """Check for a SIMD exp2. Without AVX-512, NumPy uses a scalar loop that is twice as slow as squaring."""
    loops = opt_func_info("^exp2$", "float32").get("exp2", {})
    return any(not loop["current"].startswith("baseline") for loop in loops.values())


def _invert_and_find_unstable(
    totals: np.ndarray, reciprocals: np.ndarray
) -> np.ndarray:
    """Write 1 / `totals` to `reciprocals` and return the columns whose softmax needs max subtraction."""
    magnitudes = totals + np.reciprocal(totals, out=reciprocals)
    return (
        magnitudes[:0]
        if magnitudes[magnitudes.argmax()] < _MAX_SOFTMAX_SUM
        else np.flatnonzero(~(magnitudes < _MAX_SOFTMAX_SUM))
    )


class AttentionBlock:
    """A transformer block for a fixed number of windows. The first `skip` positions of each are context only.

    `attention` has one row per key and one column per query. `odds` scales the class priors, and `totals`
    holds the resulting softmax denominators. Attributes prefixed with `by_` are gradients of the loss.
    """

    def __init__(
        self,
        weights: SimpleNamespace,
        priors: np.ndarray,
        n_windows: int,
        skip: int = 0,
    ):
        (length, width), dtype = weights.positions.shape, weights.positions.dtype
        self.weights = weights
        self.priors = priors.astype(dtype)
        self.n_windows = n_windows
        self.skip = skip
        self.columns = np.arange(n_windows * (length - skip))
        self.exp2 = (
            exp2_by_squaring
            if dtype == np.float32 and not _has_vector_exp2()
            else np.exp2
        )

        def allocate(*shape: int) -> np.ndarray:
            return aligned_ones(
                shape if len(shape) > 1 else (*shape, len(self.columns)), dtype
            )

        self.keys = allocate(n_windows, length, width)
        self.attention = allocate(n_windows, length, length - skip)
        self.visible = allocate(length, length - skip)
        self.zeros = allocate(1)
        self.visible[:], self.zeros[:] = np.tri(length).T[:, skip:], 0
        # The last row stays all ones, so multiplying by the attention weights also yields their sums.
        self.values = allocate(width + 1, n_windows * length)
        self.sums = allocate(width + 1)
        self.inputs = allocate(width) if skip else self.values[:-1]
        self.gathered, self.attended = self.sums[:-1], self.sums[-1]
        self.mixed = allocate(width)
        self.hidden = allocate(len(weights.up))
        self.final = allocate(width)
        self.odds = allocate(len(priors))
        self.spare = allocate(width)
        self.totals, self.per_total, self.per_attended = allocate(3)
        self.by_hidden = allocate(len(weights.up))
        self.by_sums = allocate(width + 1)
        self.by_score = allocate(*self.attention.shape)
        # Views of the same buffers as one small matrix per window.
        self.per_window = SimpleNamespace()
        for name in ("values", "inputs", "spare", "sums", "by_sums"):
            buffer = getattr(self, name)
            setattr(
                self.per_window,
                name,
                buffer.reshape(len(buffer), n_windows, -1).swapaxes(0, 1),
            )

    def forward(self, embedding_ids: np.ndarray) -> None:
        """Compute `odds` and `totals` for windows of embedding indices."""
        weights, windows = self.weights, self.per_window
        weights.embeddings.take(embedding_ids, axis=0, out=self.keys, mode="clip")
        self.keys += weights.positions
        self.values[:-1] = self.keys.reshape(embedding_ids.size, -1).T
        if self.skip:
            windows.inputs[:] = windows.values[:, :-1, self.skip :]
        np.matmul(weights.query, self.inputs, out=self.spare)
        np.matmul(self.keys, windows.spare, out=self.attention)
        np.multiply(
            self.exp2(self.attention, out=self.attention),
            self.visible,
            out=self.attention,
        )
        np.matmul(windows.values, self.attention, out=windows.sums)
        if len(unstable := _invert_and_find_unstable(self.attended, self.per_attended)):
            window, query = np.divmod(unstable, self.attention.shape[2])
            scores = np.vecdot(self.keys[window], self.spare.T[unstable, None])
            scores[self.visible.T[query] == 0] = -np.inf
            self.attention[window, :, query] = np.exp2(
                scores - scores.max(axis=1, keepdims=True)
            )
            np.matmul(windows.values, self.attention, out=windows.sums)
            np.reciprocal(self.attended, out=self.per_attended)
        self.gathered *= self.per_attended
        np.add(
            np.matmul(weights.value, self.gathered, out=self.mixed),
            self.inputs,
            out=self.mixed,
        )
        np.maximum(
            np.matmul(weights.up, self.mixed, out=self.hidden),
            self.zeros,
            out=self.hidden,
        )
        np.add(
            np.matmul(weights.down, self.hidden, out=self.final),
            self.mixed,
            out=self.final,
        )
        np.matmul(weights.output, self.final, out=self.odds)
        np.matmul(self.priors, self.exp2(self.odds, out=self.odds), out=self.totals)
        if len(unstable := _invert_and_find_unstable(self.totals, self.per_total)):
            logits = weights.output @ self.final[:, unstable]
            self.odds[:, unstable] = np.exp2(logits - logits.max(axis=0))
            self.totals[unstable] = self.priors @ self.odds[:, unstable]
            np.reciprocal(self.totals, out=self.per_total)

    def lifts(self, classes: np.ndarray) -> np.ndarray:
        """Return each position's probability of its given class, divided by the class prior. Call after `forward`."""
        return self.odds.take(classes * len(classes) + self.columns) * self.per_total

    def backward(
        self, classes: np.ndarray, loss_weights: np.ndarray, grads: SimpleNamespace
    ) -> np.ndarray:
        """Backpropagate the weighted log loss, adding weight gradients to `grads` and returning input gradients.

        Call after `forward`. Each activation buffer is overwritten as soon as it is no longer needed.
        """
        weights = self.weights
        windows = self.per_window
        scratch = self.spare
        # The logit gradient is `errors` * row prior * column scale. Both factors are applied to the smaller matrices.
        errors = self.odds
        scales = loss_weights * self.per_total
        np.subtract.at(
            errors.ravel(),
            classes * len(classes) + self.columns,
            self.totals / self.priors.take(classes),
        )
        self.final *= scales
        grads.output += self.priors[:, None] * (errors @ self.final.T)
        grad_final = np.matmul(weights.output.T * self.priors, errors, out=self.final)
        grad_final *= scales

        grads.down += grad_final @ self.hidden.T
        np.matmul(weights.down.T, grad_final, out=self.by_hidden)
        self.by_hidden *= self.hidden > 0
        grads.up += self.by_hidden @ self.mixed.T
        grad_mixed = np.matmul(weights.up.T, self.by_hidden, out=self.mixed)
        grad_mixed += grad_final
        grads.value += grad_mixed @ self.gathered.T

        grad_gathered = np.matmul(weights.value.T, grad_mixed, out=self.by_sums[:-1])
        grad_gathered *= self.per_attended
        self.gathered *= grad_gathered
        np.negative(self.gathered.sum(axis=0), out=self.by_sums[-1])
        np.matmul(windows.values.swapaxes(1, 2), windows.by_sums, out=self.by_score)
        self.by_score *= self.attention
        np.matmul(windows.inputs, self.by_score, out=windows.spare)
        query = np.multiply(weights.query.T, log(2), order="C")
        grads.query += log(2) * (scratch @ self.inputs.T)
        grad_mixed += np.matmul(query, scratch, out=grad_final)

        # Each input is also a key and a value for later positions. These gradient terms have one row per position.
        grad_inputs = grad_final.reshape(self.keys.shape)
        factor = scratch.reshape(self.keys.shape)
        np.matmul(
            self.by_score, np.matmul(self.keys, query, out=factor), out=grad_inputs
        )
        factor.reshape(len(classes), -1)[:] = grad_gathered.T
        grad_inputs += np.matmul(self.attention, factor, out=self.keys)
        factor.reshape(len(classes), -1)[:] = grad_mixed.T
        grad_inputs += factor
        return grad_inputs
