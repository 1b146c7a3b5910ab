"""Gated attention network for multiple instance learning (Ilse et al., 2018).

    h = tanh(x E + e)                              instance embedding
    a = softmax((tanh(h V) * sigmoid(h U)) w)      attention weight within the bag
    p = sigmoid((sum of a h) c + b)                bag probability

Only bags have labels. The attention weights learn which instances determine them.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from weirwatch.llm.passages import Bags

Weights = dict[str, np.ndarray]
# Floor on the standard deviation, so scaling doesn't over-amplify near-constant training features.
MIN_FEATURE_SCALE = 0.03


@dataclass(frozen=True)
class AttentionConfig:
    """Layer sizes and hyperparameters for training with Adam and weight decay."""

    embedding_units: int = 32
    attention_units: int = 16
    steps: int = 1_500
    bags_per_step: int = 64
    learning_rate: float = 0.005
    weight_decay: float = 0.3
    seed: int = 42


class Activations(NamedTuple):
    """Outputs of a forward pass. `logits` is per bag; all other fields are per instance."""

    inputs: np.ndarray
    embedded: np.ndarray
    signal: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    evidence: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class AttentionNetwork:
    """Network weights, plus the mean and standard deviation used to standardize inputs."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights

    def forward(self, bags: Bags) -> Activations:
        """Run a forward pass. Every bag must be non-empty."""
        weights = self.weights
        starts = bags.offsets[:-1]
        sizes = np.diff(bags.offsets)
        inputs = (bags.features - self.mean) / self.spread
        embedded = np.tanh(inputs @ weights["embed"] + weights["embed_bias"])
        signal = np.tanh(embedded @ weights["signal"])
        gate = sigmoid(embedded @ weights["gate"])
        scores = (signal * gate) @ weights["attend"]
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, starts), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, starts), sizes)
        instance_logits = embedded @ weights["classify"] + weights["bias"]
        logits = np.add.reduceat(attention * instance_logits, starts)
        return Activations(
            inputs, embedded, signal, gate, attention, instance_logits, logits
        )

    def gradients(self, bags: Bags, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight."""
        weights = self.weights
        sizes = np.diff(bags.offsets)
        inputs, embedded, signal, gate, attention, instance_logits, logits = (
            self.forward(bags)
        )
        d_instance_logits = (
            np.repeat((sigmoid(logits) - labels) / len(labels), sizes) * attention
        )
        d_scores = d_instance_logits * (instance_logits - np.repeat(logits, sizes))
        d_gated = np.outer(d_scores, weights["attend"])
        d_signal = d_gated * gate * (1 - signal**2)
        d_gate = d_gated * signal * gate * (1 - gate)
        d_embedded = np.outer(d_instance_logits, weights["classify"])
        d_embedded += d_signal @ weights["signal"].T + d_gate @ weights["gate"].T
        d_embedded *= 1 - embedded**2
        return {
            "embed": inputs.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "signal": embedded.T @ d_signal,
            "gate": embedded.T @ d_gate,
            "attend": (signal * gate).T @ d_scores,
            "classify": embedded.T @ d_instance_logits,
            "bias": d_instance_logits.sum(keepdims=True),
        }


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_attention(
    bags: Bags, labels: np.ndarray, config: AttentionConfig
) -> AttentionNetwork:
    """Fit a network to labels in [0, 1]. With no labels, it predicts 0.5 for every bag."""
    rng = np.random.default_rng(config.seed)
    network = _init_network(bags.features, config, rng)
    first_moments = {
        name: np.zeros_like(value) for name, value in network.weights.items()
    }
    second_moments = {
        name: np.zeros_like(value) for name, value in network.weights.items()
    }
    for step in range(1, config.steps + 1) if len(labels) else ():
        batch_idx = rng.integers(len(labels), size=config.bags_per_step)
        learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
        for name, gradient in network.gradients(
            bags.take(batch_idx), labels[batch_idx]
        ).items():
            first_moments[name] += 0.1 * (gradient - first_moments[name])
            second_moments[name] += 0.001 * (gradient**2 - second_moments[name])
            denominator = np.sqrt(second_moments[name] / (1 - 0.999**step)) + 1e-8
            update = first_moments[name] / (1 - 0.9**step) / denominator
            weight = network.weights[name]
            weight -= learning_rate * (update + config.weight_decay * weight)
    return network


def _init_network(
    features: np.ndarray, config: AttentionConfig, rng: np.random.Generator
) -> AttentionNetwork:
    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(scale=shape[0] ** -0.5, size=shape).astype(np.float32)

    n_features = features.shape[1]
    units = config.embedding_units
    weights = {
        "embed": init_weights(n_features, units) / 4,
        "embed_bias": np.zeros(units, np.float32),
        "signal": init_weights(units, config.attention_units),
        "gate": init_weights(units, config.attention_units),
        "attend": init_weights(config.attention_units),
        "classify": np.zeros(units, np.float32),
        "bias": np.zeros(1, np.float32),
    }
    samples = features if len(features) else np.zeros((1, n_features), np.float32)
    std = np.maximum(samples.std(axis=0), MIN_FEATURE_SCALE)
    return AttentionNetwork(samples.mean(axis=0), std, weights)
