"""A small byte-level convolutional network in NumPy, based on Kim (2014)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyfold.llm.learning import Adam


@dataclass(frozen=True)
class ByteNetwork:
    """Byte embeddings, a bank of ``filters`` per width, max pooling, ReLU and a softmax layer.

    The input is a byte matrix with one row per window.
    """

    embedding: np.ndarray
    filters: Sequence[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @staticmethod
    def untrained(
        widths: Sequence[int],
        n_filters: int,
        embed_dim: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        """Create a randomly initialised network with ``n_filters`` filters of each width."""

        def init_weights(n_rows: int, n_columns: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, (n_rows, n_columns)).astype(np.float32)

        pooled_dim = len(widths) * n_filters
        return ByteNetwork(
            init_weights(256, embed_dim, 0.3),
            [
                init_weights(width * embed_dim, n_filters, (width * embed_dim) ** -0.5)
                for width in widths
            ],
            np.zeros(pooled_dim, np.float32),
            init_weights(pooled_dim, n_classes, pooled_dim**-0.5),
            np.zeros(n_classes, np.float32),
        )

    @property
    def widths(self) -> list[int]:
        """The kernel width of each filter bank, in bytes."""
        return [len(bank) // self.embedding.shape[1] for bank in self.filters]

    @property
    def parameters(self) -> list[np.ndarray]:
        """All weight and bias arrays, in the same order as :meth:`gradients`."""
        return [
            self.embedding,
            *self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict the class probabilities for each window."""
        pooled = [activations.max(axis=0) for _, activations in self._convolve(windows)]
        return self._classify(np.hstack(pooled))[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute mean cross-entropy gradients, which flow only through each filter's argmax."""
        rows = np.arange(len(windows))
        top_ngrams, pooled = [], []
        for ngrams, activations in self._convolve(windows):
            top_ngrams.append(ngrams[activations.argmax(axis=0), rows[:, None]])
            pooled.append(activations.max(axis=0))
        hidden, d_logits = self._classify(np.hstack(pooled))
        d_logits[rows, labels] -= 1
        d_logits /= len(windows)
        d_pooled = d_logits @ self.output.T * (hidden > 0)

        d_embedding = np.zeros_like(self.embedding)
        d_filters = []
        embed_dim = self.embedding.shape[1]
        for bank, ngrams, d_out in zip(
            self.filters, top_ngrams, np.hsplit(d_pooled, len(self.filters))
        ):
            inputs = self.embedding[ngrams].reshape(*d_out.shape, -1)
            d_filters.append(np.einsum("wfi,wf->if", inputs, d_out))
            indices = (
                ngrams.astype(np.intp)[..., None] * embed_dim + np.arange(embed_dim)
            ).ravel()
            d_inputs = (d_out[..., None] * bank.T).ravel()
            d_embedding += np.bincount(indices, d_inputs, d_embedding.size).reshape(
                -1, embed_dim
            )
        return [
            d_embedding,
            *d_filters,
            d_pooled.sum(axis=0),
            hidden.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def train(
        self, batches: Iterator[tuple[np.ndarray, np.ndarray]], steps: int
    ) -> None:
        """Train on ``steps`` batches of windows and labels, with linear learning rate decay."""
        optimiser = Adam(self.parameters)
        for step, batch in zip(range(steps), batches):
            optimiser.step(self.gradients(*batch), 0.02 * (1 - step / steps))

    def _convolve(self, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-grams and activations for each width, both indexed by position and window."""
        for bank, width in zip(self.filters, self.widths):
            ngrams = sliding_window_view(windows.T, width, axis=0)
            inputs = self.embedding.take(ngrams, axis=0).reshape(-1, len(bank))
            yield ngrams, (inputs @ bank).reshape(
                len(ngrams), len(windows), bank.shape[1]
            )

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
