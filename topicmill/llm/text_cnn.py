"""A small convolutional text classifier (Kim, EMNLP 2014) implemented in NumPy.

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. The
vectors pass through convolution filters of several widths, global max pooling and a logistic
output layer.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from topicmill.llm import hashing

BUCKETS, DIMENSIONS, STEM_BYTES = 2**19, 8, 6
WIDTHS, FILTERS_PER_WIDTH = (1, 2, 3), 16
WORDS_PER_STEP = 8192
_PADDING = BUCKETS
_REACH = max(WIDTHS)
_BATCH, _MIN_STEPS, _EPOCHS = 16, 400, 3
_DENSE_RATE = 0.01
_EMBEDDING_RATE = 0.02
_WORD_DROPOUT = 0.1


def encode(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of (word, stem) embedding indices for each text."""
    for chunk in hashing.iter_chunk_slices(texts):
        words = hashing.tokenize_normalized(texts[chunk])
        stems = hashing.mix64(words.hashes(STEM_BYTES).values)
        indices = np.column_stack([words.hashes().values, stems]) % np.uint64(BUCKETS)
        yield from hashing.Ragged(indices.astype(np.int32), words.bounds).lists()


@dataclass
class TextCnn:
    """Model weights. Every filter is zero-padded from its own width to ``_REACH`` words."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: np.ndarray) -> float:
        """Return the probability of label 1 for an encoded text of any length."""
        return self._decide(self._pool(_pad_sequence(text))[0])

    def _decide(self, pooled: np.ndarray) -> float:
        logit = float(pooled @ self.output + self.output_bias[0])
        return float(np.exp(-np.logaddexp(0.0, -logit)))

    def _vectors(self, words: np.ndarray) -> np.ndarray:
        return self.embeddings.take(words[..., 0], 0) + self.embeddings.take(
            words[..., 1], 0
        )

    def _pool(self, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum ReLU activation and its position, computed in chunks."""
        filter_ids = np.arange(len(self.filters))
        pooled = np.zeros(len(filter_ids), np.float32)
        positions = np.zeros_like(filter_ids)
        for start in range(0, len(padded) - _REACH + 1, WORDS_PER_STEP):
            vectors = self._vectors(padded[start : start + WORDS_PER_STEP + _REACH - 1])
            n_windows = len(vectors) - _REACH + 1
            windows = np.hstack(
                [vectors[shift : shift + n_windows] for shift in range(_REACH)]
            )
            activations = self.filters @ windows.T
            chunk_argmax = activations.argmax(axis=1)
            chunk_max = activations[filter_ids, chunk_argmax] + self.filter_biases
            positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
            pooled = np.maximum(pooled, chunk_max)
        return pooled, positions

    def gradients(
        self, text: np.ndarray, label: int
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the log loss gradients for one example.

        Returns the dense gradients, the embedding indices selected by max pooling, and the
        gradients for those embeddings.
        """
        padded = _pad_sequence(text)
        pooled, positions = self._pool(padded)
        error = np.float32(self._decide(pooled) - label)
        activation_grads = error * self.output * (pooled > 0)
        words = padded[positions[:, None] + np.arange(_REACH)]
        filter_grads = activation_grads[:, None] * self._vectors(words).reshape(
            len(positions), -1
        )
        vector_grads = (activation_grads[:, None] * self.filters).reshape(
            -1, DIMENSIONS
        )
        dense_grads = [filter_grads, activation_grads, error * pooled, error]
        return dense_grads, words.ravel(), vector_grads.repeat(2, axis=0)


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Train the model by backpropagation on mini-batches.

    Dense weights use Adam. Embeddings use plain SGD, since an adaptive learning rate would let
    the model memorise documents through words that occur only once.
    """
    rng = np.random.default_rng(seed)
    filter_widths = np.repeat(WIDTHS, FILTERS_PER_WIDTH)
    filter_mask = np.arange(_REACH * DIMENSIONS) < DIMENSIONS * filter_widths[:, None]
    model = _initial_model(texts, labels, filter_mask, rng)
    dense_params = [model.filters, model.filter_biases, model.output, model.output_bias]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_params] for _ in range(2)
    )

    n_steps = max(_MIN_STEPS, _EPOCHS * len(texts) // _BATCH) if texts else 0
    for step in range(1, n_steps + 1):
        batch_grads = [
            model.gradients(
                texts[i][rng.random(len(texts[i])) >= _WORD_DROPOUT], labels[i]
            )
            for i in rng.integers(len(texts), size=_BATCH)
        ]
        dense_grads, embedding_indices, embedding_grads = zip(*batch_grads)
        lr_scale = 1 - (step - 1) / n_steps
        for weights, m, v, grads in zip(
            dense_params, first_moments, second_moments, zip(*dense_grads)
        ):
            gradient = np.mean(grads, axis=0)
            m += 0.1 * (gradient - m)
            v += 0.001 * (gradient**2 - v)
            denom = np.sqrt(v / (1 - 0.999**step)) + 1e-6
            weights -= lr_scale * _DENSE_RATE * m / (1 - 0.9**step) / denom
        model.filters *= filter_mask
        embedding_update = (
            lr_scale * _EMBEDDING_RATE / _BATCH * np.concatenate(embedding_grads)
        )
        np.subtract.at(
            model.embeddings, np.concatenate(embedding_indices), embedding_update
        )
        model.embeddings[_PADDING] = 0
    return model


def _initial_model(
    texts: list[np.ndarray],
    labels: np.ndarray,
    filter_mask: np.ndarray,
    rng: np.random.Generator,
) -> TextCnn:
    """Initialise the model with filters that activate on words typical of label 1.

    Max pooling propagates gradients only to the words it selects. With random initialisation it
    would rarely select the few informative words in a long text.
    """
    embeddings = np.zeros((BUCKETS + 1, DIMENSIONS), np.float32)
    embeddings[:BUCKETS] = 0.01 * rng.standard_normal((BUCKETS, DIMENSIONS), np.float32)
    embeddings[
        np.arange(BUCKETS), np.arange(BUCKETS) % DIMENSIONS
    ] += _log_ratio_lower_bounds(texts, labels)
    filters = 0.1 * rng.standard_normal(filter_mask.shape, np.float32) * filter_mask
    filters[:DIMENSIONS, :DIMENSIONS] += np.eye(DIMENSIONS, dtype=np.float32)
    output = 0.1 * rng.standard_normal(len(filters), np.float32)
    output[:DIMENSIONS] = 1
    prior_log_odds = np.log(
        [(labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)], dtype=np.float32
    )
    return TextCnn(embeddings, filters, np.zeros_like(output), output, prior_log_odds)


def _log_ratio_lower_bounds(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Return a lower confidence bound on each bucket's log document frequency ratio.

    The ratio is of label 1 to label 0. Negative bounds are clipped to 0.
    """
    counts = np.full((2, BUCKETS), 0.5)
    for text, label in zip(texts, labels):
        counts[label, text.ravel()] += 1
    doc_freqs = counts / (np.bincount(labels, minlength=2)[:, None] + 1)
    return np.maximum(
        np.log(doc_freqs[1] / doc_freqs[0]) - 2.5 * np.sqrt((1 / counts).sum(0)), 0
    )


def _pad_sequence(text: np.ndarray) -> np.ndarray:
    """Right-pad so that every word starts a full window and an empty text still has one window."""
    return np.concatenate([text, np.full((_REACH, 2), _PADDING, np.int32)])
