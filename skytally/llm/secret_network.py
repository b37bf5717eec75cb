"""A small character-level CNN that classifies a candidate secret using its surrounding context."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import lengths_to_bounds
from skytally.llm.calibration import sigmoid

BEFORE, VALUE, AFTER = 28, 44, 8

_KERNEL = 5
_CHANNELS = 12
_FILTERS = 40
_HIDDEN = 24
_PADDING, _BEYOND_ASCII = "\0", 128
_BATCH, _RATE, _DECAY = 64, 0.01, 0.02

# Feature maps are pooled separately over the left context, the value and the right context.
_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, None),
)


class Finding(NamedTuple):
    """A candidate secret with its left and right context."""

    before: str
    value: str
    after: str


def windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Return rows of character codes and each finding's row bounds. Long values span several rows."""
    rows, counts = [], []
    for before, value, after in findings:
        last_start = max(len(value) - VALUE, 0)
        starts = [*range(0, last_start, VALUE), last_start]
        left, right = before[-BEFORE:].rjust(BEFORE, _PADDING), after[:AFTER].ljust(
            AFTER, _PADDING
        )
        rows += [
            left + value[i : i + VALUE].ljust(VALUE, _PADDING) + right for i in starts
        ]
        counts.append(len(starts))
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4")
    return np.minimum(codes, _BEYOND_ASCII).reshape(
        -1, BEFORE + VALUE + AFTER
    ), lengths_to_bounds(counts)


@dataclass(frozen=True)
class Network:
    """Embedding, convolution, max-pooling by region, one hidden layer, and a log-odds output."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "Network":
        """Initialize random weights. Embeddings are case-insensitive, plus case and digit flags."""
        shapes = {
            "filters": (_CHANNELS * _KERNEL, _FILTERS),
            "hidden": (len(_REGIONS) * _FILTERS, _HIDDEN),
            "output": (_HIDDEN, 1),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {
            f"{name}_bias": np.zeros(shape[1]) for name, shape in shapes.items()
        }
        characters = [chr(code) for code in range(_BEYOND_ASCII + 1)]
        embedding = rng.normal(0, 0.5, (len(characters), _CHANNELS))
        embedding = embedding[[ord(character.lower()) for character in characters]]
        embedding[:, :3] = [[c.islower(), c.isupper(), c.isdigit()] for c in characters]
        weights["embedding"] = embedding
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def _layer(self, name: str, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights[name] + self.weights[f"{name}_bias"]

    def _activations(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = self.weights["embedding"][codes]
        patches = sliding_window_view(embedded, _KERNEL, axis=1)
        # Use one small matmul per row: a large one spawns threads, which are slow on busy cores.
        patches = patches.reshape(len(codes), -1, _CHANNELS * _KERNEL)
        conv_out = self._layer("filters", patches)
        pooled = np.maximum(
            np.hstack([conv_out[:, region].max(axis=1) for region in _REGIONS]), 0
        )
        hidden = np.maximum(self._layer("hidden", pooled), 0)
        return patches, conv_out, pooled, hidden, self._layer("output", hidden)[:, 0]

    def log_odds(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return the log-odds that each finding is a secret, taking the max over its windows."""
        if not findings:
            return np.zeros(0)
        codes, bounds = windows(findings)
        batches = (
            codes[start : start + _BATCH] for start in range(0, len(codes), _BATCH)
        )
        logits = np.concatenate([self._activations(batch)[-1] for batch in batches])
        return np.maximum.reduceat(logits, bounds[:-1])

    def gradients(
        self, codes: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        patches, conv_out, pooled, hidden, logits = self._activations(codes)
        grads = {}

        def backprop_layer(
            name: str, inputs: np.ndarray, grad_out: np.ndarray
        ) -> np.ndarray:
            shape = self.weights[name].shape
            grads[name] = (inputs.mT @ grad_out).reshape(-1, *shape).sum(axis=0)
            grads[f"{name}_bias"] = grad_out.reshape(-1, shape[1]).sum(axis=0)
            return grad_out @ self.weights[name].T

        grad = backprop_layer(
            "output", hidden, (sigmoid(logits) - targets)[:, None] / len(codes)
        )
        grad = backprop_layer("hidden", pooled, grad * (hidden > 0)) * (pooled > 0)
        grad_conv = np.zeros_like(conv_out)
        for region, grad_region in zip(_REGIONS, np.hsplit(grad, len(_REGIONS))):
            max_indices = conv_out[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(
                grad_conv[:, region], max_indices, grad_region[:, None], axis=1
            )
        grad_patches = backprop_layer("filters", patches, grad_conv).reshape(
            len(codes), -1, _CHANNELS, _KERNEL
        )
        grad_embedded = np.zeros((*codes.shape, _CHANNELS), grad_patches.dtype)
        for shift in range(_KERNEL):
            grad_embedded[:, shift : shift + grad_patches.shape[1]] += grad_patches[
                ..., shift
            ]
        channels = grad_embedded.reshape(-1, _CHANNELS).T
        grad_sums = [
            np.bincount(codes.ravel(), channel, _BEYOND_ASCII + 1)
            for channel in channels
        ]
        return grads | {"embedding": np.column_stack(grad_sums)}


def train_network(
    findings: Sequence[Finding], is_secret: np.ndarray, steps: int, seed: int
) -> Network:
    """Train a network using Adam, with weight decay and linear learning rate decay to zero."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(rng)
    codes, bounds = windows(findings)
    targets = np.repeat(is_secret, np.diff(bounds)).astype(np.float32)
    exp_avg, exp_avg_sq = ({name: 0.0 for name in network.weights} for _ in range(2))
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(codes), size=_BATCH)
        learning_rate = _RATE * (1 - (step - 1) / steps)
        for name, grad in network.gradients(
            codes[batch_indices], targets[batch_indices]
        ).items():
            exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
            exp_avg_sq[name] = 0.99 * exp_avg_sq[name] + 0.01 * grad**2
            denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-8
            update = (
                exp_avg[name] / (1 - 0.9**step) / denom + _DECAY * network.weights[name]
            )
            network.weights[name] -= learning_rate * update
    return network
