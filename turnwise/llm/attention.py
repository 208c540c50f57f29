"""A small causal self-attention language model in NumPy.

The network predicts a token's class, and the class probability is split among its tokens by corpus
frequency (Goodman, 2001). This gives a normalized distribution over the whole vocabulary and is cheap
enough to train on every token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10, prod, sqrt
from types import SimpleNamespace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from turnwise.llm.arrays import aligned_ones, concat_ranges
from turnwise.llm.attention_block import AttentionBlock

_COUNT_SMOOTHING = 0.1

# Sized so that one batch's activations fit in a CPU core's cache.
_POSITIONS_PER_BATCH = 768


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. During scoring, consecutive windows of `context` tokens overlap by `overlap` tokens.

    The `embedded_tokens` most frequent tokens get their own embeddings; the rest use their class embedding.
    """

    width: int = 16
    hidden: int = 32
    context: int = 32
    overlap: int = 8
    classes: int = 64
    embedded_tokens: int = 2048
    batch_windows: int = 96

    def __post_init__(self):
        if (
            not 0 <= self.overlap < self.context
            or min(self.width, self.hidden, self.classes, self.batch_windows) < 1
        ):
            raise ValueError(
                "sizes must be positive, and the overlap shorter than the context"
            )
        if self.width % 2:
            raise ValueError("the width must be even")


def _cluster_tokens(context_counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster tokens that occur in similar contexts, so that predicting only the class loses little information.

    Uses k-means with Kullback-Leibler divergence. Each new centroid is initialized from the worst-fitting token.
    """

    def to_log_probs(counts: np.ndarray) -> np.ndarray:
        return np.log(
            (counts + _COUNT_SMOOTHING)
            / (counts + _COUNT_SMOOTHING).sum(axis=1, keepdims=True)
        )

    is_observed = context_counts.any(axis=1)
    classes = np.zeros(len(context_counts), np.intp)
    vectors = context_counts[is_observed].astype(float)
    if len(vectors) <= n_classes:
        classes[is_observed] = np.arange(len(vectors))
        return classes
    self_loglik = np.vecdot(vectors, to_log_probs(vectors))
    centroids = vectors.sum(axis=0, keepdims=True)
    while len(centroids) < n_classes:
        centroids = np.vstack(
            [
                centroids,
                vectors[
                    (
                        self_loglik - (vectors @ to_log_probs(centroids).T).max(axis=1)
                    ).argmax()
                ],
            ]
        )
        for _ in range(2):
            classes[is_observed] = (vectors @ to_log_probs(centroids).T).argmax(axis=1)
            centroids = np.eye(len(centroids))[classes[is_observed]].T @ vectors
    return np.unique(classes, return_inverse=True)[1]


class AttentionModel:
    """Self-attention language model. The last vocabulary id is both the end-of-text and start-of-text token.

    `context_counts` holds how often each token (row) follows each kind of token (column). Before training,
    the model equals the unigram model of these counts.
    """

    def __init__(self, context_counts: np.ndarray, config: Architecture, seed: int):
        self.sizes = config
        self.end_id = len(context_counts) - 1
        self._classes = _cluster_tokens(context_counts, config.classes)
        smoothed_counts = context_counts.sum(axis=1) + _COUNT_SMOOTHING
        class_counts = np.bincount(self._classes, smoothed_counts)
        self._priors = (class_counts / class_counts.sum()).astype(np.float32)
        self._frequencies = (smoothed_counts / smoothed_counts.sum()).astype(np.float32)

        top_tokens = np.argsort(-smoothed_counts, kind="stable")[
            : config.embedded_tokens
        ]
        self._rows = self._classes.copy()
        self._rows[top_tokens] = len(class_counts) + np.arange(len(top_tokens))
        self._shapes = {
            "embeddings": (len(class_counts) + len(top_tokens), config.width),
            "positions": (config.context, config.width),
            "query": (config.width, config.width),
            "value": (config.width, config.width),
            "up": (config.hidden, config.width),
            "down": (config.width, config.hidden),
            "output": (len(class_counts), config.width),
        }
        n_params = sum(map(prod, self._shapes.values()))
        self.parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.5 / sqrt(config.width), n_params)
            .astype(np.float32)
        )
        self._named(self.parameters).output[:] = 0
        self._pairs = self._named(np.arange(n_params)).embeddings[:, ::2] // 2
        self._blocks: dict[int, AttentionBlock] = {}

    def _named(self, flat: np.ndarray) -> SimpleNamespace:
        views, offset = {}, 0
        for name, shape in self._shapes.items():
            views[name], offset = flat[offset : offset + prod(shape)].reshape(
                shape
            ), offset + prod(shape)
        return SimpleNamespace(**views)

    def _passes(
        self, parameters: np.ndarray, embedding_ids: np.ndarray, skip: int
    ) -> Iterator[tuple[AttentionBlock, slice]]:
        """Run the forward pass on micro-batches of windows, yielding the block and the slice for each."""
        weights = self._named(parameters)
        batch_size = max(1, _POSITIONS_PER_BATCH // (self.sizes.context - skip))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(embedding_ids), batch_size)
        ):
            block = self._blocks.get(skip)
            if block is None or (block.n_windows, block.odds.dtype) != (
                len(embedding_ids[batch]),
                parameters.dtype,
            ):
                block = self._blocks[skip] = AttentionBlock(
                    weights, self._priors, len(embedding_ids[batch]), skip
                )
            block.weights = weights
            with np.errstate(all="ignore"):
                block.forward(embedding_ids[batch])
            yield block, batch

    def log_probabilities(
        self, parameters: np.ndarray, windows: np.ndarray, skip: int = 0
    ) -> np.ndarray:
        """Return each token's log2 probability given its prefix, omitting the first `1 + skip` tokens per window."""
        targets = windows[:, 1 + skip :].astype(np.intp)
        classes = self._classes.take(targets)
        probs = self._frequencies.take(targets).astype(parameters.dtype)
        for block, batch in self._passes(
            parameters, self._rows.take(windows[:, :-1]), skip
        ):
            probs[batch] *= block.lifts(classes[batch].ravel()).reshape(
                block.n_windows, -1
            )
        return np.log2(probs + np.finfo(probs.dtype).tiny)

    def gradient(
        self, parameters: np.ndarray, windows: np.ndarray, loss_mask: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the mean negative log2 probability of the tokens selected by `loss_mask`."""
        embedding_ids = self._rows.take(windows[:, :-1])
        classes = self._classes.take(windows[:, 1:])
        # Viewing each pair of features as one complex number halves the cost of the scatter-add.
        flat_grad = np.zeros_like(parameters)
        pair_dtype = np.promote_types(parameters.dtype, np.complex64)
        grads = self._named(flat_grad)
        loss_weights = loss_mask * flat_grad.dtype.type(1 / np.count_nonzero(loss_mask))
        for block, batch in self._passes(parameters, embedding_ids, 0):
            input_grad = block.backward(
                classes[batch].ravel(), loss_weights[batch].ravel(), grads
            )
            grads.positions += input_grad.sum(axis=0)
            np.add.at(
                flat_grad.view(pair_dtype),
                self._pairs.take(embedding_ids[batch], axis=0).ravel(),
                input_grad.ravel().view(pair_dtype),
            )
        return flat_grad

    def _windows(
        self, token_ids: np.ndarray, offsets: np.ndarray, overlap: int
    ) -> tuple[np.ndarray, ...]:
        """Return all sliding windows, plus the text id, start and remaining token count of those covering the texts."""
        length = self.sizes.context
        n_windows = np.maximum(1, -((overlap - np.diff(offsets)) // (length - overlap)))
        text_ids = np.repeat(np.arange(len(n_windows)), n_windows)
        starts = offsets[text_ids] + concat_ranges(0, n_windows) * (length - overlap)
        # Each text ends with `end_id`, which doubles as the start token of the next text.
        windows = sliding_window_view(
            np.pad(token_ids, (1, length), constant_values=self.end_id), length + 1
        )
        return windows, text_ids, starts, (offsets[text_ids + 1] - starts)[:, None]

    def _batches(self, indices: np.ndarray) -> Iterator[np.ndarray]:
        return (
            indices[i : i + self.sizes.batch_windows]
            for i in range(0, len(indices), self.sizes.batch_windows)
        )

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text. Tokens shared with the previous window are not scored again."""
        windows, text_ids, starts, remaining = self._windows(
            token_ids, offsets, self.sizes.overlap
        )
        window_scores = np.zeros(len(text_ids))
        is_first_window = starts == offsets[text_ids]
        for skip, mask in (
            (0, is_first_window),
            (self.sizes.overlap, ~is_first_window),
        ):
            for batch in self._batches(np.flatnonzero(mask)):
                log_probs = self.log_probabilities(
                    self.parameters, windows[starts[batch]], skip
                )
                window_scores[batch] = np.vecdot(
                    log_probs, np.arange(skip, self.sizes.context) < remaining[batch]
                )
        return np.bincount(text_ids, window_scores) * log10(2)

    def trained(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        lr_range: tuple[float, float],
        seed: int,
    ) -> np.ndarray:
        """Return the parameters after one shuffled epoch of Adam, with a linear learning rate schedule."""
        windows, _, starts, remaining = self._windows(token_ids, offsets, 0)
        batches = list(
            self._batches(np.random.default_rng(seed).permutation(len(starts)))
        )
        parameters, moment1, moment2, update = (
            aligned_ones(self.parameters.shape, np.float32) for _ in range(4)
        )
        parameters[:], moment1[:], moment2[:] = self.parameters, 0, 0
        for step, (batch, lr) in enumerate(
            zip(batches, np.linspace(*lr_range, len(batches), False).tolist()), 1
        ):
            loss_mask = np.arange(self.sizes.context) < remaining[batch]
            gradient = self.gradient(parameters, windows[starts[batch]], loss_mask)
            # Both moments are stored as decaying sums. The epsilons keep them from becoming slow subnormal floats.
            np.add(
                np.multiply(moment1, 0.9, out=moment1),
                np.add(gradient, 1e-15, out=update),
                out=moment1,
            )
            np.add(
                np.multiply(moment2, 0.99, out=moment2),
                np.add(np.square(update, out=update), 1e-16, out=update),
                out=moment2,
            )
            np.divide(moment1, np.sqrt(moment2, out=update), out=update)
            parameters -= np.multiply(
                update, lr * sqrt(1 - 0.99**step) / (1 - 0.9**step), out=update
            )
        return parameters
