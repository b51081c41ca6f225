"""Gated attention pooling over bags of vectors (Ilse, Tomczak and Welling, 2018).

    h = tanh(x E + e)                          encode each instance
    a = softmax((tanh(h V) * sigmoid(h U)) w)  compute attention weights within each bag
    p = sigmoid((sum of a h) c + b)            classify the weighted mean

A batch consists of one instance matrix and the row count of each bag. Bags must be non-empty.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from salesmart.llm.batches import sizes_to_offsets, expand_group_indices


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance, the last two per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    probability: np.ndarray


@dataclass(frozen=True)
class GatedAttention:
    """Gated attention network, with weights keyed by their symbols in the module docstring."""

    weights: dict[str, np.ndarray]

    @classmethod
    def random(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> "GatedAttention":
        """Initialize an untrained network that predicts 0.5 for every bag."""
        attn_shape = (hidden_dim, hidden_dim)
        shapes = {
            "E": (input_dim, hidden_dim),
            "V": attn_shape,
            "U": attn_shape,
            "w": (hidden_dim,),
        }
        weights = {
            name: rng.normal(0, shape[0] ** -0.5, shape)
            for name, shape in shapes.items()
        }
        return cls(
            weights
            | {"e": np.zeros(hidden_dim), "c": np.zeros(hidden_dim), "b": np.zeros(1)}
        )

    def forward(self, instances: np.ndarray, sizes: np.ndarray) -> Activations:
        weights = self.weights
        offsets = sizes_to_offsets(sizes)[:-1]
        hidden = np.tanh(instances @ weights["E"] + weights["e"])
        content = np.tanh(hidden @ weights["V"])
        gate = _sigmoid(hidden @ weights["U"])
        scores = (content * gate) @ weights["w"]
        attention = np.exp(
            scores - np.repeat(np.maximum.reduceat(scores, offsets), sizes)
        )
        attention /= np.repeat(np.add.reduceat(attention, offsets), sizes)
        pooled = np.add.reduceat(attention[:, None] * hidden, offsets)
        probability = _sigmoid(pooled @ weights["c"] + weights["b"])
        return Activations(hidden, content, gate, attention, pooled, probability)

    def gradients(
        self, instances: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute the gradient of the mean bag-level log loss with respect to each weight."""
        weights = self.weights
        hidden, content, gate, attention, pooled, probability = self.forward(
            instances, sizes
        )
        d_logit = (probability - labels) / len(labels)
        weighted_d_logit = np.repeat(d_logit, sizes) * attention
        d_scores = weighted_d_logit * (
            hidden @ weights["c"] - np.repeat(pooled @ weights["c"], sizes)
        )
        d_gated = np.outer(d_scores, weights["w"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_hidden = np.outer(weighted_d_logit, weights["c"]) + d_content @ weights["V"].T
        d_input = (d_hidden + d_gate @ weights["U"].T) * (1 - hidden**2)
        return {
            "E": instances.T @ d_input,
            "e": d_input.sum(axis=0),
            "V": hidden.T @ d_content,
            "U": hidden.T @ d_gate,
            "w": (content * gate).T @ d_scores,
            "c": pooled.T @ d_logit,
            "b": d_logit.sum(keepdims=True),
        }

    def train(
        self,
        instances: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
        steps: int,
        batch_size: int = 64,
        lr: float = 0.01,
        weight_decay: float = 1e-3,
    ) -> None:
        """Train in place with Adam on random mini-batches of whole bags.

        Uses L2 regularization and linear learning rate decay.
        """
        offsets = sizes_to_offsets(sizes)
        first_moment = {
            name: np.zeros_like(param) for name, param in self.weights.items()
        }
        second_moment = {
            name: np.zeros_like(param) for name, param in self.weights.items()
        }
        for step in range(1, steps + 1):
            bags = rng.integers(len(sizes), size=batch_size)
            bag_indices, positions = expand_group_indices(sizes[bags])
            grads = self.gradients(
                instances[offsets[bags][bag_indices] + positions],
                sizes[bags],
                labels[bags],
            )
            step_size = (
                lr
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, param in self.weights.items():
                grad = grads[name] + weight_decay * param
                first_moment[name] += 0.1 * (grad - first_moment[name])
                second_moment[name] += 0.001 * (grad**2 - second_moment[name])
                param -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
