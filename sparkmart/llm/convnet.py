"""A convolutional text classifier (Kim, 2014) in NumPy: hashed embeddings, filters of several widths, max pooling."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sparkmart.llm.batches import iter_chunks
from sparkmart.llm.words import (
    ASCII_NON_ALPHANUMERIC,
    hash_all,
    splitmix64,
    split_words,
)

# Word embeddings include prefixes of these lengths, so that inflected forms share parameters.
_STEM_LENGTHS_BYTES = (4, 6)
_FILTER_SPREAD = 0.3
_STANDARD_ERRORS = 2.5
_POSITIONS_PER_BATCH = 4096


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Model size is independent of vocabulary size."""

    buckets: int = 2**19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 16
    batch_size: int = 32
    epochs: int = 4
    min_steps: int = 400
    learning_rate: float = 0.01
    embedding_rate: float = 1.0
    dropout: float = 0.25
    seed: int = 0


class _Batch(NamedTuple):
    """Concatenated texts separated by padding. Word id 0 is padding; word id ``i`` maps to ``buckets[i - 1]``."""

    buckets: np.ndarray
    words: np.ndarray
    starts: np.ndarray


class TextNetwork:
    """Binary classifier that predicts a probability for a text of any length using only its words."""

    def __init__(self, settings: NetworkSettings = NetworkSettings()):
        rng = np.random.default_rng(settings.seed)
        widths = np.repeat(settings.widths, settings.filters_per_width)
        self.settings = settings
        self.span = max(settings.widths)
        self.embeddings = np.zeros((settings.buckets, settings.dimensions), np.float32)
        # All filters are stored at the maximum width; this mask zero-pads the narrower ones.
        self.reach = (
            np.arange(self.span * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        self.filters = (
            rng.normal(0, _FILTER_SPREAD, self.reach.shape) * self.reach
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(widths), np.float32)
        self.output = np.abs(rng.normal(0, 0.1, len(widths))).astype(np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def save(self, stream: BinaryIO) -> None:
        """Serialize the learned weights. ``load`` can restore them into a network with the same settings."""
        for weights in (self.embeddings, *self._dense_weights()):
            stream.write(weights.astype("<f4").tobytes())

    def load(self, stream: BinaryIO) -> "TextNetwork":
        for weights in (self.embeddings, *self._dense_weights()):
            weights[:] = np.frombuffer(stream.read(weights.nbytes), "<f4").reshape(
                weights.shape
            )
        return self

    def predict(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a probability per text, without truncation. Convolution runs in chunks that fit in the CPU cache."""
        buckets, word_ids, starts = self._encode(texts)
        word_embeddings = _compute_word_embeddings(
            self.embeddings.take(buckets, axis=0)
        )
        pooled = np.full((len(self.filters), len(texts)), -np.inf, np.float32)
        for start in range(0, starts[-1], _POSITIONS_PER_BATCH):
            end = min(start + _POSITIONS_PER_BATCH, starts[-1])
            text_slice = slice(
                np.searchsorted(starts, start, "right") - 1,
                np.searchsorted(starts, end),
            )
            feature_maps = (
                self.filters
                @ self._windows(
                    word_ids[start : end + self.span - 1], word_embeddings
                ).T
            )
            chunk_max = np.maximum.reduceat(
                feature_maps, np.maximum(starts[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return self._head(pooled.T)[1]

    def fit(self, examples: Iterable[tuple[bytes, int]]) -> "TextNetwork":
        """Train on pre-shuffled texts labelled 0 or 1, using RMSProp for dense weights and SGD for embeddings."""
        settings = self.settings
        rng = np.random.default_rng(self.settings.seed)
        raw_batches = (
            zip(*chunk)
            for chunk in iter_chunks(
                examples, settings.batch_size, size=lambda example: 0
            )
        )
        batches = [
            (self._encode(texts), np.array(labels)) for texts, labels in raw_batches
        ]
        num_negative, num_positive = (
            sum(np.sum(labels == label) for _, labels in batches) for label in (0, 1)
        )
        self.output_bias[:] = np.log((num_positive + 0.1) / (num_negative + 1))
        if not batches:
            return self
        self._start_embeddings(batches, rng)

        dense_weights = self._dense_weights()
        mean_squares = [np.zeros_like(weights) for weights in dense_weights]
        num_steps = max(settings.min_steps, settings.epochs * len(batches))
        for step in range(num_steps):
            dense_grads, buckets, embedding_grads = self._gradients(
                *batches[step % len(batches)], rng
            )
            lr_scale = 1 - step / num_steps
            np.subtract.at(
                self.embeddings,
                buckets,
                np.float32(lr_scale * settings.embedding_rate) * embedding_grads,
            )
            for weights, grad, mean_square in zip(
                dense_weights, dense_grads, mean_squares
            ):
                mean_square += (grad**2 - mean_square) / min(step + 1, 100)
                weights -= (
                    lr_scale
                    * settings.learning_rate
                    * grad
                    / (np.sqrt(mean_square) + 1e-4)
                )
        return self

    def _dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _start_embeddings(
        self, batches: list[tuple[_Batch, np.ndarray]], rng: np.random.Generator
    ) -> None:
        """Initialize dimension 0 from each bucket's association with positive labels, and bias the filters towards it.

        Max pooling backpropagates only to a filter's argmax, which seldom falls on a rare but predictive word under
        random initialization.
        """
        doc_counts = np.zeros((2, len(self.embeddings)))
        for batch, labels in batches:
            for start, end, label in zip(batch.starts, batch.starts[1:], labels):
                doc_counts[
                    label, batch.buckets[batch.words[start + self.span : end] - 1]
                ] += 1
        base_rate = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)
        active_buckets = np.flatnonzero(doc_counts.sum(axis=0) > 1)
        num_negative, num_positive = doc_counts[:, active_buckets]
        # Lower bound of the Wilson score interval for each bucket's positive rate.
        margin = _STANDARD_ERRORS * np.sqrt(
            num_positive * num_negative / (num_positive + num_negative)
            + _STANDARD_ERRORS**2 / 4
        )
        lower_bound = (num_positive + _STANDARD_ERRORS**2 / 2 - margin) / (
            num_positive + num_negative + _STANDARD_ERRORS**2
        )

        self.embeddings[active_buckets] = rng.normal(
            0, 0.01, (len(active_buckets), self.settings.dimensions)
        )
        self.embeddings[active_buckets, 0] += np.maximum(lower_bound - base_rate, 0) / (
            1 - base_rate
        )
        self.filters[:, 0] = np.abs(self.filters[:, 0]) + _FILTER_SPREAD

    def _encode(self, texts: Sequence[bytes]) -> _Batch:
        vocabulary, word_ids, offsets = split_words(texts, ASCII_NON_ALPHANUMERIC)
        word_hashes = hash_all(vocabulary)
        prefix_bytes = vocabulary.astype("S8").view("<u8")
        stem_hashes = [
            splitmix64(prefix_bytes << 8 * (8 - length) | length)
            for length in _STEM_LENGTHS_BYTES
        ]
        # Hash each full word into two buckets so that it stays distinguishable if one of them collides.
        buckets = (
            np.stack([word_hashes, word_hashes >> 32, *stem_hashes], axis=1)
            % self.settings.buckets
        ).astype(np.int32)
        padded_ids = np.insert(word_ids + 1, np.repeat(offsets, self.span), 0)
        return _Batch(
            buckets, padded_ids, offsets + self.span * np.arange(len(offsets))
        )

    def _windows(self, word_ids: np.ndarray, word_embeddings: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each sliding window of ``span`` words."""
        flattened = word_embeddings.take(word_ids, axis=0).ravel()
        return np.ascontiguousarray(
            sliding_window_view(flattened, self.filters.shape[1])[
                :: word_embeddings.shape[1]
            ]
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features * self.output).sum(
            axis=1, dtype=np.float64
        ) + self.output_bias
        return features, np.exp(-np.logaddexp(0, -logits))

    def _gradients(
        self, batch: _Batch, labels: np.ndarray, rng: np.random.Generator
    ) -> tuple:
        """Compute the log loss gradients. Max pooling backpropagates to one position per text and filter."""
        dropout_mask = (
            rng.random((*batch.buckets.shape, 1), np.float32) >= self.settings.dropout
        )
        dropout_mask = dropout_mask / np.float32(1 - self.settings.dropout)
        windows = self._windows(
            batch.words,
            _compute_word_embeddings(
                self.embeddings.take(batch.buckets, axis=0) * dropout_mask
            ),
        )
        feature_maps = self.filters @ windows.T
        max_indices = np.array(
            [
                start + feature_maps[:, start:end].argmax(axis=1)
                for start, end in zip(batch.starts, batch.starts[1:])
            ]
        )
        features, probabilities = self._head(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )

        logit_grads = ((probabilities - labels) / len(labels)).astype(np.float32)
        pooled_grads = logit_grads[:, None] * self.output * (features > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pooled_grads, windows[max_indices]) * self.reach
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]

        word_ids = batch.words[max_indices[:, :, None] + np.arange(self.span)].ravel()
        word_grads = (pooled_grads[:, :, None] * self.filters).reshape(
            len(word_ids), -1
        )
        has_grad = (word_ids > 0) & word_grads.any(axis=1)
        return (
            dense_grads,
            batch.buckets[word_ids[has_grad] - 1],
            word_grads[has_grad, None, :] * dropout_mask[word_ids[has_grad] - 1],
        )


def _compute_word_embeddings(bucket_embeddings: np.ndarray) -> np.ndarray:
    """Sum each word's bucket embeddings and prepend a zero row for padding."""
    return np.pad(np.einsum("wbd->wd", bucket_embeddings), ((1, 0), (0, 0)))
