"""A small convolutional text classifier in NumPy (Kim, 2014).

Each word vector is the sum of four hashed embeddings. Two hash the whole word, so that a single collision cannot
make two words indistinguishable, and two hash its prefixes, so that inflected forms share weights. Filters of
several widths are convolved over the whole text, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from alongside.llm.arrays import offsets, concat_ranges, run_starts, mix64
from alongside.llm.words import TokenizedTexts, normalize_text

PREFIX_BYTES = (4, 6)
# Embeddings are initialized from naive Bayes log ratios, smoothed with this many class-neutral pseudo-documents.
PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Architecture:
    hash_bits: int = 20
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8


@dataclass(frozen=True)
class Schedule:
    steps: int = 200
    #: Number of texts sampled from each class per training step.
    texts_per_class: int = 16
    filter_rate: float = 0.02
    embedding_rate: float = 0.05
    seed: int = 0


class ConvNet:
    def __init__(self, architecture: Architecture = Architecture(), seed: int = 0):
        rng = np.random.default_rng(seed)
        num_filters = architecture.filters_per_width
        embedding_dim = architecture.dimensions
        self.architecture = architecture
        # Row 0 is the all-zero padding vector. Padding keeps filters from spanning texts and gives empty texts a score.
        self.embeddings = np.zeros(
            (1 + (1 << architecture.hash_bits), embedding_dim), np.float32
        )
        self.kernels = [
            rng.normal(0, 0.1, (width, num_filters, embedding_dim)).astype("f4")
            for width in architecture.widths
        ]
        self.biases, self.readout = np.zeros(
            (2, len(architecture.widths), num_filters), np.float32
        )
        self.intercept = np.zeros(1, np.float32)

    def __getstate__(self) -> dict:
        """Serialize only the nonzero embeddings when saving or sending the model to executors, as most stay zero."""
        nonzero_rows = np.flatnonzero(self.embeddings.any(axis=1)).astype(np.int32)
        return {
            **vars(self),
            "embeddings": (
                self.embeddings.shape,
                nonzero_rows,
                self.embeddings[nonzero_rows],
            ),
        }

    def __setstate__(self, state: dict) -> None:
        shape, nonzero_rows, values = state["embeddings"]
        vars(self).update(state, embeddings=np.zeros(shape, np.float32))
        self.embeddings[nonzero_rows] = values

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of label 1 for each untruncated text, assuming equal class priors."""
        embedding_ids, bounds = self._encode(texts)
        return self._forward(self._embed(embedding_ids), bounds)[0]

    def fit(
        self,
        texts: Sequence[bytes],
        labels: np.ndarray,
        schedule: Schedule = Schedule(),
    ) -> ConvNet:
        """Train on boolean `labels`. If either class is missing, every score is the smoothed fraction of positives."""
        class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
        if not all(map(len, class_indices)):
            self.intercept[0] = np.log(
                (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
            )
            return self

        self._start_from_counts(texts, class_indices)
        rng = np.random.default_rng(schedule.seed)
        optimizer = _Adam([*self.kernels, self.biases, self.readout, self.intercept])
        for step in range(schedule.steps):
            batch = np.concatenate(
                [
                    rng.choice(indices, schedule.texts_per_class)
                    for indices in class_indices
                ]
            )
            embedding_ids, bounds = self._encode([texts[i] for i in batch])
            dense_grads, positions, vector_grads = self.gradients(
                self._embed(embedding_ids), bounds, labels[batch]
            )
            decay = 1 - step / schedule.steps
            optimizer.step(dense_grads, schedule.filter_rate * decay)
            np.subtract.at(
                self.embeddings,
                embedding_ids[:, positions],
                schedule.embedding_rate * decay * vector_grads,
            )
            self.embeddings[0] = 0
        return self

    def gradients(
        self, vectors: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the dense gradients (kernels, biases, readout and intercept), the input positions that receive a
        gradient, and the gradients with respect to the vectors at those positions.
        """
        scores, pooled, feature_maps = self._forward(vectors, bounds)
        logit_grads = ((scores - labels) / len(labels)).astype(np.float32)
        pooled_grads = self.readout[:, :, None] * logit_grads * (pooled > 0)
        kernel_grads, positions, vector_grads = [], [], []
        for kernel, feature_map, pooled_grad in zip(
            self.kernels, feature_maps, pooled_grads
        ):
            # Max pooling routes the gradient to a single position per filter and text.
            max_positions = [
                start + feature_map[:, start:end].argmax(axis=1)
                for start, end in itertools.pairwise(bounds)
            ]
            window_positions = (
                np.stack(max_positions, axis=1) + np.arange(len(kernel))[:, None, None]
            )
            kernel_grads.append(
                np.einsum("ft,wftd->wfd", pooled_grad, vectors[window_positions])
            )
            in_bounds = window_positions < bounds[-1]
            positions.append(window_positions[in_bounds])
            vector_grads.append(
                (pooled_grad[:, :, None] * kernel[:, :, None, :])[in_bounds]
            )
        dense_grads = [
            *kernel_grads,
            pooled_grads.sum(axis=2),
            pooled @ logit_grads,
            logit_grads.sum(keepdims=True),
        ]
        return dense_grads, np.concatenate(positions), np.concatenate(vector_grads)

    def _encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedding IDs for each position and the boundary offsets of the texts, each padded at both ends."""
        words = TokenizedTexts([normalize_text(text) for text in texts])
        hashes = words.hashes()
        padding = max(self.architecture.widths)
        features = [hashes, mix64(hashes), *map(words.prefix_hashes, PREFIX_BYTES)]
        bounds = offsets(words.counts + 2 * padding)
        embedding_ids = np.zeros((len(features), bounds[-1]), np.int32)
        positions = concat_ranges(bounds[:-1] + padding, words.counts)
        for feature_ids, feature in zip(embedding_ids, features):
            feature_ids[positions] = 1 + (
                feature >> np.uint64(64 - self.architecture.hash_bits)
            )
        return embedding_ids, bounds

    def _embed(self, embedding_ids: np.ndarray) -> np.ndarray:
        num_positions = embedding_ids.shape[1]
        vectors = np.zeros(
            (
                num_positions + max(self.architecture.widths),
                self.architecture.dimensions,
            ),
            np.float32,
        )
        for feature_ids in embedding_ids:
            vectors[:num_positions] += self.embeddings.take(feature_ids, axis=0)
        return vectors

    def _forward(
        self, vectors: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        feature_maps = []
        for first, *rest in self.kernels:
            feature_maps.append(first @ vectors[: bounds[-1]].T)
            for shift, weights in enumerate(rest, 1):
                feature_maps[-1] += weights @ vectors[shift : bounds[-1] + shift].T
        maxima = np.stack(
            [
                np.maximum.reduceat(feature_map, bounds[:-1], axis=1)
                for feature_map in feature_maps
            ]
        )
        pooled = np.maximum(maxima + self.biases[:, :, None], 0)
        logits = (
            np.einsum("wf,wft->t", self.readout, pooled, dtype=np.float64)
            + self.intercept
        )
        return (1 + np.tanh(logits / 2)) / 2, pooled, feature_maps

    def _start_from_counts(
        self, texts: Sequence[bytes], class_indices: list[np.ndarray]
    ) -> None:
        """Initialize weights from per-class document frequencies so that filters respond to discriminative words.

        With random initialization, max pooling rarely finds these words in long texts.
        """
        doc_freqs = np.zeros((2, len(self.embeddings)), np.float32)
        totals = np.ones(2)
        for label, indices in enumerate(class_indices):
            for chunk in itertools.batched(indices, 32):
                embedding_ids, bounds = self._encode([texts[i] for i in chunk])
                for sorted_ids in (
                    np.sort(part, axis=None)
                    for part in np.split(embedding_ids, bounds[1:-1], axis=1)
                ):
                    doc_freqs[label, sorted_ids[run_starts(sorted_ids)]] += 1
            totals[label] += doc_freqs[label, 1:].sum()
        # A single document is not enough evidence for a word, so discount its first occurrence in each class.
        pseudo_counts = PRIOR_DOCUMENTS * totals[:, None] / totals.sum()
        log_negative, log_positive = np.log1p(
            np.maximum(doc_freqs[:, 1:] - 1, 0) / pseudo_counts
        )
        self.embeddings[1:, 0] = np.maximum(log_positive - log_negative, 0) ** 2 / 4
        self.kernels[0][0, :, 0] = np.abs(self.kernels[0][0, :, 0]) + 0.3
        self.readout[0] = 0.3


class _Adam:
    def __init__(self, parameters: list[np.ndarray]):
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8)
            )
