"""A convolutional text classifier in NumPy.

As in Kim, "Convolutional neural networks for sentence classification" (2014), filters of several
widths slide over word vectors, and max pooling feeds a logistic output. Pooling keeps the top k
activations of each filter (Kalchbrenner et al., 2014), so that an isolated word can count for less
than several. A word's vector is the sum of hashed embeddings of the word and of its byte prefixes,
so inflected forms share parameters and a hash collision has only a small effect.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from citeweave.llm.arrays import (
    GOLDEN_RATIO_64,
    uint64_windows,
    keep_low_bytes,
    is_run_start,
    mix64,
    iter_text_slices,
    sorted_distinct,
)
from citeweave.llm.boosting import sigmoid
from citeweave.llm.words import split_normalized_words

STEM_BYTES = (4, 5, 6, 7)
# Prediction convolves this many positions at a time, regardless of text length.
POSITIONS_PER_STEP = 4096


class HashedSequences(NamedTuple):
    """Concatenated hashed texts, with padding around each so that no filter spans two of them.

    `buckets` has a row per hashed feature and a column per position; bucket 0 is padding. The
    windows of text `i` start at the positions in `[bounds[i], bounds[i + 1])`.
    """

    buckets: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each window belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def hash_texts(texts: pa.Array, n_buckets: int, gap: int) -> HashedSequences:
    """Hash all words of the texts into `n_buckets` buckets, which must be a power of two."""
    words = split_normalized_words(texts)
    offsets = words.bounds + gap * np.arange(len(texts) + 1)
    positions = np.arange(len(words.starts)) + gap * (words.owners() + 1)
    prefixes = keep_low_bytes(
        uint64_windows(words.data)[words.starts], words.ends - words.starts
    )
    stem_hashes = [
        mix64(keep_low_bytes(prefixes, size) * GOLDEN_RATIO_64 + np.uint64(size))
        for size in STEM_BYTES
    ]
    buckets = np.zeros((1 + len(stem_hashes), offsets[-1] + gap), np.int32)
    for row, hashes in zip(buckets, [words.hashes(), *stem_hashes]):
        row[positions] = np.maximum(hashes & np.uint64(n_buckets - 1), 1)
    return HashedSequences(buckets, offsets)


def max_pool(activations: np.ndarray, starts: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` distinct values per segment of each row, shaped (segment, rank, row)."""
    sizes = np.diff(starts, append=activations.shape[1])
    pooled = [np.maximum.reduceat(activations, starts, axis=1)]
    while len(pooled) < k:
        activations = np.where(
            activations < np.repeat(pooled[-1], sizes, axis=1), activations, -np.inf
        )
        pooled.append(np.maximum.reduceat(activations, starts, axis=1))
    return np.transpose(pooled, (2, 0, 1))


class ConvNet(NamedTuple):
    """The network's weights, with its forward and backward passes.

    `filters[k]` applies to the k-th word of a window, so narrow filters are zero-padded at the end.
    `output[r]` applies to the r-th largest activation of each filter.
    """

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def hash(self, texts: pa.Array) -> HashedSequences:
        """Hash and pad texts to match this network's bucket count and filter width."""
        return hash_texts(texts, len(self.embeddings), len(self.filters))

    def embed(self, buckets: np.ndarray) -> np.ndarray:
        """Compute word vectors by summing bucket embeddings over the first (feature) axis."""
        return sum(self.embeddings.take(row, axis=0) for row in buckets)

    def convolve(self, buckets: np.ndarray) -> np.ndarray:
        """Compute activations, with one row per filter and one column per complete window."""
        width, n_dims, n_filters = self.filters.shape
        vectors = self.embed(buckets)
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), width * n_dims
        )[::n_dims]
        return self.filters.reshape(-1, n_filters).T @ np.ascontiguousarray(windows).T

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text, without truncation."""
        sequences = self.hash(texts)
        text_ids = sequences.owners()
        k = len(self.output)
        pooled = np.full((len(texts), *self.output.shape), -np.inf)
        for start in range(0, len(text_ids), POSITIONS_PER_STEP):
            chunk_text_ids = text_ids[start : start + POSITIONS_PER_STEP]
            end = start + len(chunk_text_ids) + len(self.filters) - 1
            text_starts = np.flatnonzero(is_run_start(chunk_text_ids))
            top_k = max_pool(
                self.convolve(sequences.buckets[:, start:end]), text_starts, k
            )
            top_k[:1] = max_pool(
                np.concatenate([pooled[chunk_text_ids[0]], top_k[0]]).T,
                text_starts[:1],
                k,
            )
            pooled[chunk_text_ids[text_starts]] = top_k
        return self._chances(np.maximum(pooled + self.filter_bias, 0))

    def _chances(self, hidden: np.ndarray) -> np.ndarray:
        return sigmoid((hidden * self.output).sum(axis=(1, 2)) + self.output_bias)

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple["ConvNet", np.ndarray]:
        """Return the gradient of the mean logistic loss, and the bucket IDs of its embedding rows.

        The gradient is backpropagated only through the windows selected by pooling.
        """
        buckets, offsets = self.hash(texts)
        activations = self.convolve(buckets)
        pooled = max_pool(activations, offsets[:-1], len(self.output))
        pool_indices = np.array(
            [
                start + (activations[:, start:end] == top_k[:, :, None]).argmax(axis=2)
                for top_k, start, end in zip(pooled, offsets, offsets[1:])
            ]
        )
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logit_grads = (self._chances(hidden) - labels) / len(labels)
        pooled_grads = logit_grads[:, None, None] * self.output * (hidden > 0)
        window_buckets = buckets[
            :, pool_indices[..., None] + np.arange(len(self.filters))
        ]
        word_grads = np.einsum("trf,kdf->trfkd", pooled_grads, self.filters)
        bucket_ids, inverse = np.unique(window_buckets, return_inverse=True)
        embedding_grads = [
            np.bincount(inverse.ravel(), np.tile(column, len(buckets)), len(bucket_ids))
            * (bucket_ids > 0)
            for column in word_grads.reshape(-1, word_grads.shape[-1]).T
        ]
        grads = ConvNet(
            np.column_stack(embedding_grads),
            np.einsum("trf,trfkd->kdf", pooled_grads, self.embed(window_buckets)),
            pooled_grads.sum(axis=(0, 1)),
            np.tensordot(logit_grads, hidden, 1),
            logit_grads.sum(keepdims=True),
        )
        return grads, bucket_ids


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the network architecture and stochastic gradient descent."""

    bucket_bits: int = 19
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    pool_depth: int = 3
    epochs: int = 4
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.05
    embedding_rate: float = 0.5
    seed: int = 0

    def fit(self, texts: pa.Array, labels: np.ndarray) -> ConvNet:
        """Train on untruncated texts. With no training data, the model predicts 0.5."""
        rng = np.random.default_rng(self.seed)
        widths = np.repeat(self.widths, self.filters_per_width)
        filter_mask = (np.arange(max(self.widths))[:, None] < widths)[:, None, :]
        model = self._initial(texts, labels, filter_mask, rng)
        if len(set(labels)) < 2:
            return model._replace(output=np.zeros_like(model.output))

        n_steps = max(self.min_steps, self.epochs * len(labels) // self.batch_size)
        batches = np.resize(rng.permutation(len(labels)), (n_steps, self.batch_size))
        adagrad_state = [np.full_like(weights, 1e-3) for weights in model[1:]]
        for batch in batches:
            grads, bucket_ids = model.gradients(texts.take(batch), labels[batch])
            model.embeddings[bucket_ids] -= self.embedding_rate * grads.embeddings
            grads.filters[...] *= filter_mask
            for weights, squared_grad_sum, grad in zip(
                model[1:], adagrad_state, grads[1:]
            ):
                squared_grad_sum += grad**2
                weights -= self.learning_rate * grad / np.sqrt(squared_grad_sum)
        return model

    def _evidence(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Compute each bucket's smoothed log-count ratio of class 1 to class 0, floored at zero."""
        n_buckets = 1 << self.bucket_bits
        counts = np.zeros((2, n_buckets))
        text_offset = 0
        for text_slice in iter_text_slices(texts):
            sequences = hash_texts(text_slice, n_buckets, gap=0)
            pairs = sorted_distinct(
                (sequences.owners() * n_buckets + sequences.buckets).ravel()
            )
            np.add.at(
                counts, (labels[text_offset + pairs // n_buckets], pairs % n_buckets), 1
            )
            text_offset += len(text_slice)
        class_ratio = (counts[1].sum() + 1) / (counts[0].sum() + 1)
        return np.maximum(np.log((counts[1] + 1e-9) / (class_ratio * counts[0] + 1)), 0)

    def _initial(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        filter_mask: np.ndarray,
        rng: np.random.Generator,
    ) -> ConvNet:
        """Initialize weights randomly, seeding the first embedding dimension with log-count ratios.

        Max pooling passes gradients only to the windows it selects. A purely random initialization
        would need far more examples to find the few discriminative words in long texts.
        """
        width, _, n_filters = filter_mask.shape
        shape = 1 << self.bucket_bits, self.dimensions
        log_ratios = self._evidence(texts, labels) / (1 + len(STEM_BYTES))
        embeddings = rng.standard_normal(shape, np.float32)
        embeddings *= 0.01
        embeddings[:, 0] = log_ratios
        embeddings[0] = 0
        filters = 0.2 * rng.standard_normal(
            (width, self.dimensions, n_filters), np.float32
        )
        filters[:, 0] = 0
        filters[0, 0] = 1
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        return ConvNet(
            embeddings,
            filters * filter_mask,
            -rng.random(n_filters, np.float32),
            np.full((self.pool_depth, n_filters), 0.05, np.float32),
            np.log([prior_odds], dtype=np.float32),
        )
