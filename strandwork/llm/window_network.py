"""A small neural network that predicts a masked token's class from its context window.

Context embeddings are concatenated and passed through one hidden layer and a softmax. All weights
are views of one flat vector, so that replicas trained by different tasks can be averaged.
Activations have one column per token, which lets NumPy reduce along whole rows.
"""

import math
from dataclasses import dataclass

import numpy as np

# Target value for padding positions at document boundaries.
NO_TARGET = -1


@dataclass(frozen=True)
class NetworkShape:
    """Dimensions of a network with ``radius`` context tokens on each side."""

    inputs: int = 4096
    classes: int = 64
    radius: int = 2
    embedding: int = 16
    hidden: int = 32

    @property
    def layers(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.embedding, self.inputs),
            "hidden": (self.hidden, 2 * self.radius * self.embedding),
            "hidden_bias": (self.hidden, 1),
            "output": (self.classes, self.hidden),
            "output_bias": (self.classes, 1),
        }

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.layers.values()))

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat vector into reshaped views, keyed by layer name."""
        ends = np.cumsum([math.prod(shape) for shape in self.layers.values()])
        parts = zip(self.layers.items(), np.split(flat, ends[:-1]), strict=True)
        return {name: part.reshape(shape) for (name, shape), part in parts}

    def initial_weights(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial weights that predict the corpus class priors regardless of context."""
        weights = np.zeros(self.size, np.float32)
        layers = self.views(weights)
        rng = np.random.default_rng(seed)
        fan_in = layers["hidden"].shape[1]
        layers["embedding"][:] = rng.normal(0, 0.3, layers["embedding"].shape)
        layers["hidden"][:] = rng.normal(0, fan_in**-0.5, layers["hidden"].shape)
        layers["output_bias"][:, 0] = np.log(class_priors)
        return weights


class WindowNetwork:
    """Classifier over a sequence of ``inputs``; ``targets`` omit ``radius`` tokens at each end."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._layers = shape.views(self.weights)
        self._offsets = [
            offset for offset in range(2 * shape.radius + 1) if offset != shape.radius
        ]

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the log-probability of each target class, or 0 at padding positions."""
        *_, logits = self._forward(inputs)
        target_logits = logits[targets, np.arange(len(targets))]
        return (target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))) * (
            targets != NO_TARGET
        )

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy loss as a flat vector."""
        context, hidden, logits = self._forward(inputs)
        has_target = targets != NO_TARGET
        loss_weights = has_target / np.float32(max(has_target.sum(), 1))
        logits_grad = np.exp(logits, out=logits)
        logits_grad *= loss_weights / logits_grad.sum(axis=0)
        logits_grad[targets, np.arange(len(targets))] -= loss_weights

        hidden_grad = (self._layers["output"].T @ logits_grad) * (1 - hidden * hidden)
        context_grads = np.split(
            self._layers["hidden"].T @ hidden_grad, len(self._offsets)
        )
        input_grad = np.zeros((self.shape.embedding, len(inputs)), np.float32)
        for offset, context_grad in zip(self._offsets, context_grads, strict=True):
            input_grad[:, offset : offset + len(targets)] += context_grad

        flat_grad = np.empty_like(self.weights)
        layer_grads = self.shape.views(flat_grad)
        layer_grads["output"][:] = logits_grad @ hidden.T
        layer_grads["output_bias"][:, 0] = logits_grad.sum(axis=1)
        layer_grads["hidden"][:] = hidden_grad @ context.T
        layer_grads["hidden_bias"][:, 0] = hidden_grad.sum(axis=1)
        for row, token_grads in zip(layer_grads["embedding"], input_grad, strict=True):
            row[:] = np.bincount(inputs, token_grads, self.shape.inputs)
        return flat_grad

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_targets = len(inputs) - 2 * self.shape.radius
        embedded = self._layers["embedding"].take(inputs, axis=1)
        context = np.concatenate(
            [embedded[:, offset : offset + num_targets] for offset in self._offsets]
        )
        hidden = np.tanh(self._layers["hidden"] @ context + self._layers["hidden_bias"])
        logits = self._layers["output"] @ hidden
        logits += self._layers["output_bias"]
        logits -= logits.max(axis=0)
        return context, hidden, logits


class RmsProp:
    """Bias-corrected RMSProp optimizer that updates a network's weights in place."""

    DECAY = 0.98
    FLOOR = 1e-12

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self._weights = network.weights
        self._rate = learning_rate
        self._squares = np.zeros_like(network.weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._squares *= self.DECAY
        self._squares += gradient * gradient + self.FLOOR
        bias_correction = (1 - self.DECAY**self._steps) / (1 - self.DECAY)
        self._weights -= (
            self._rate * bias_correction**0.5 * gradient / np.sqrt(self._squares)
        )
