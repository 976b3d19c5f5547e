"""A linear softmax classifier over mean-pooled item embeddings, trained jointly with them."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from fleetmix.llm.arrays import (
    lengths_to_bounds,
    bounds_to_row_indices,
    row_sums,
    to_list_array,
)

# Decay rates of Adam's first and second moment estimates (Kingma and Ba, ICLR 2015).
_MOMENTUM, _SMOOTHING = 0.9, 0.99


@dataclass(frozen=True)
class Bags:
    """Ragged rows of `items`, where `shares` holds each item's weight in its row's mean."""

    items: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    def to_arrow(self) -> tuple[pa.Array, pa.Array]:
        """Return `items` and `shares` as Arrow list arrays."""
        return to_list_array(self.items, self.bounds), to_list_array(
            self.shares, self.bounds
        )

    @classmethod
    def from_arrow(cls, items: pa.ChunkedArray, shares: pa.ChunkedArray) -> "Bags":
        """Build bags from Arrow list columns. This is the inverse of `to_arrow`."""
        items = items.combine_chunks()
        shares = shares.combine_chunks()
        bounds = lengths_to_bounds(items.value_lengths().to_numpy())
        return cls(items.flatten().to_numpy(), shares.flatten().to_numpy(), bounds)

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Return the weighted mean of the item `vectors` in each bag."""
        return row_sums(
            vectors.take(self.items, axis=0) * self.shares[:, None], self.bounds
        )


@dataclass(frozen=True)
class BagClassifier:
    """A classifier with one embedding per item and a softmax `head` with one column per class."""

    embeddings: np.ndarray
    head: np.ndarray

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the class probabilities for each bag."""
        return _softmax(bags.means(self.embeddings) @ self.head)


def train_bag_classifier(
    bags: Bags,
    labels: np.ndarray,
    vocab_size: int,
    num_classes: int = 2,
    embedding_dim: int = 16,
    num_steps: int = 200,
    learning_rate: float = 0.05,
    l2_penalty: float = 2.0,
    dropout: float = 0.25,
) -> BagClassifier:
    """Minimise L2-regularised cross-entropy using full-batch Adam with linear learning rate decay.

    Each embedding is scaled by the inverse of its item's mean weight, since a rare item needs a
    large vector to affect a bag's mean. Each step drops a `dropout` fraction of the entries to
    simulate misspellings; items that occur in every bag are never dropped. If there are no bags,
    the model predicts a uniform distribution.
    """
    if not len(labels):
        return BagClassifier(
            np.zeros((vocab_size, embedding_dim)),
            np.zeros((embedding_dim, num_classes)),
        )
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.01, (vocab_size, embedding_dim))
    head = rng.normal(0, 0.1, (embedding_dim, num_classes))
    rows = bounds_to_row_indices(bags.bounds)
    targets = np.eye(num_classes)[labels]
    mean_weights = np.bincount(bags.items, bags.shares, vocab_size) / len(labels)
    item_scales = 1 / np.maximum(mean_weights, np.quantile(bags.shares, 0.25))[:, None]
    dropout_probs = dropout * (np.bincount(bags.items) < len(labels))[bags.items]

    optimisers = _Adam(embeddings), _Adam(head)
    for step in range(num_steps):
        masked_bags = replace(
            bags, shares=bags.shares * (rng.random(len(dropout_probs)) >= dropout_probs)
        )
        # Applying the head before pooling gives the same logits from much narrower rows.
        errors = _softmax(masked_bags.means(item_scales * embeddings @ head)) - targets
        error_sums = [
            np.bincount(bags.items, error[rows] * masked_bags.shares, vocab_size)
            for error in errors.T
        ]
        item_errors = item_scales * np.stack(error_sums, axis=1)
        gradients = item_errors @ head.T, embeddings.T @ item_errors
        for optimiser, gradient in zip(optimisers, gradients):
            optimiser.step(
                gradient + l2_penalty * optimiser.values,
                learning_rate * (1 - step / num_steps),
            )
    return BagClassifier(item_scales * embeddings, head)


class _Adam:
    """Adam optimiser that updates `values` in place."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean = _MOMENTUM * self._mean + (1 - _MOMENTUM) * gradient
        self._square = _SMOOTHING * self._square + (1 - _SMOOTHING) * gradient**2
        gradient_rms = np.sqrt(self._square / (1 - _SMOOTHING**self._steps)) + 1e-12
        self.values -= (
            learning_rate * self._mean / (1 - _MOMENTUM**self._steps) / gradient_rms
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
