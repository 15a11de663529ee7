"""A small convolutional network over windows of bytes, with its training loop, in NumPy."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from puzzleshelf.llm.arrays import expand_counts
from puzzleshelf.llm.optimiser import Adam

PADDING = 256
_SYMBOLS = PADDING + 1
# Small enough for a batch's activations to fit in a core's cache.
_WINDOW_BATCH_SIZE = 64


def split_windows(
    data: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text into windows, padding the last. Return the windows and their text indices."""
    text_indices, positions = expand_counts(-(-np.diff(offsets) // size))
    lengths = np.minimum(np.diff(offsets)[text_indices] - positions * size, size)
    windows = np.full((len(text_indices), size), PADDING, np.int16)
    windows[np.arange(size) < lengths[:, None]] = data
    return windows, text_indices


def _convolve(kernel: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Compute a feature map of shape (position, window, filter).

    The inputs are one-hot bytes, so each kernel tap reduces to a table lookup.
    """
    n_positions = len(symbols) - len(kernel) + 1
    feature_map = kernel[0].take(symbols[:n_positions], axis=0)
    for tap in range(1, len(kernel)):
        feature_map += kernel[tap].take(symbols[tap : tap + n_positions], axis=0)
    return feature_map


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN with filters of several widths, global max pooling, ReLU and softmax."""

    kernels: tuple[np.ndarray, ...]
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(
        cls,
        widths: Sequence[int],
        n_filters: int,
        n_classes: int,
        rng: np.random.Generator,
    ) -> "ByteNetwork":
        def init_param(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        n_features = len(widths) * n_filters
        kernels = tuple(init_param(width, _SYMBOLS, n_filters) for width in widths)
        return cls(
            kernels,
            init_param(n_features),
            init_param(n_features, n_classes),
            init_param(n_classes),
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.filter_biases, self.weights, self.biases]

    def _features(self, feature_maps: Sequence[np.ndarray]) -> np.ndarray:
        pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
        return np.maximum(pooled + self.filter_biases, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Predict class probabilities for each window."""
        features = np.empty((len(windows), len(self.filter_biases)), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            symbols = np.ascontiguousarray(windows[batch].T, np.intp)
            features[batch] = self._features(
                [_convolve(kernel, symbols) for kernel in self.kernels]
            )
        return _softmax(features.astype(float) @ self.weights + self.biases)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss for each of the ``parameters``."""
        symbols = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = [_convolve(kernel, symbols) for kernel in self.kernels]
        features = self._features(feature_maps)
        d_logits = _softmax(features @ self.weights + self.biases)
        d_logits[np.arange(len(labels)), labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.weights.T) * (features > 0)

        d_kernels = []
        window_indices = np.arange(len(labels))[:, None]
        d_outputs = np.hsplit(d_pooled, len(self.kernels))
        for kernel, feature_map, d_output in zip(self.kernels, feature_maps, d_outputs):
            width, _, n_filters = kernel.shape
            taps = np.arange(width)[:, None, None]
            argmax_symbols = symbols[feature_map.argmax(axis=0) + taps, window_indices]
            flat_indices = (taps * _SYMBOLS + argmax_symbols) * n_filters + np.arange(
                n_filters
            )
            grad = np.bincount(
                flat_indices.ravel(), np.tile(d_output.ravel(), width), kernel.size
            )
            d_kernels.append(grad.reshape(kernel.shape).astype(kernel.dtype))
        return [
            *d_kernels,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        min_steps: int,
        rng: np.random.Generator,
        batch_size: int = 96,
    ) -> None:
        """Train in place on every window at least once, oversampling to balance the classes.

        Each batch is augmented with ``batch_size // 4`` randomly truncated copies so that the
        model also learns to classify texts of only a few bytes.
        """
        counts = np.bincount(labels)
        n_per_class = max(counts.max(), min_steps * batch_size // len(counts))
        class_indices = (
            rng.permutation(np.flatnonzero(labels == n)) for n in range(len(counts))
        )
        order = np.stack(
            [np.resize(idx, n_per_class) for idx in class_indices], axis=1
        ).ravel()
        batch_starts = range(0, len(order), batch_size)
        width = windows.shape[1]
        optimiser = Adam(self.parameters, rate=0.02, steps=len(batch_starts))
        for start in batch_starts:
            batch_indices = order[start : start + batch_size]
            augment_indices = rng.choice(batch_indices, batch_size // 4)
            lengths = rng.integers(1, width + 1, size=(len(augment_indices), 1))
            truncated = np.where(
                np.arange(width) < lengths, windows[augment_indices], PADDING
            )
            batch = np.vstack([windows[batch_indices], truncated])
            optimiser.step(
                self.gradients(batch, labels[np.append(batch_indices, augment_indices)])
            )
