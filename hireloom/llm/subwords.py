"""Text embeddings that average hashed word and character n-gram vectors (Joulin, Grave, Bojanowski and Mikolov, 2016).

A word's vector is the mean of its own embedding and those of its character n-grams, so out-of-vocabulary
words also get one. A text's vector is the mean over its words and word bigrams. Case and punctuation are
preserved because they are strong quality signals. All bigrams of two identical words share one vector,
so consecutive repetition can be detected for any word.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hireloom.llm.batches import unflatten_lists, sizes_to_offsets, flatten_lists

NGRAM_SIZES = (3, 4, 5)

# Fibonacci hashing constant (the odd integer nearest to 2**64 / golden ratio), used to mix a hash's high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_REPEAT_BUCKET = 0

# The output layer is updated on every step, so it uses this fraction of the embeddings' learning rate.
_OUTPUT_LEARNING_RATE = 0.001

# A text's row indices in the embedding table, and the weight of each row in its average.
Features = tuple[np.ndarray, np.ndarray]


class SubwordFeatures:
    """Hashed features for a batch of texts. Word features are computed once per distinct word."""

    def __init__(self, texts: pa.Array, buckets: int):
        # A blank text splits into one empty word, so the average is always defined.
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string()))
        )
        encoded_words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        vocabulary = encoded_words.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        self._of_word = _word_features(vocabulary, word_hashes, buckets)
        self._words = encoded_words.indices.to_numpy()
        self._texts = word_lists.offsets.to_numpy()

        hashes = word_hashes[self._words]
        next_hashes = np.roll(hashes, -1)
        next_hashes[self._texts[1:] - 1] = 0
        self._pairs = np.where(
            hashes == next_hashes,
            _REPEAT_BUCKET,
            _hash_to_bucket(hashes * _HASH_MULTIPLIER + next_hashes, buckets),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return each text's weighted average of ``bucket_values``, which holds one scalar per bucket."""
        buckets, offsets = flatten_lists(self._of_word)
        word_means = np.add.reduceat(
            bucket_values[buckets], offsets[:-1], dtype=np.float64
        ) / np.diff(offsets)
        totals = np.add.reduceat(
            word_means[self._words] + bucket_values[self._pairs], self._texts[:-1]
        )
        return totals / (2 * np.diff(self._texts))

    def features(self) -> Iterator[Features]:
        for start, end in pairwise(self._texts):
            word_ids, counts = np.unique(self._words[start:end], return_counts=True)
            buckets, offsets = flatten_lists(self._of_word.take(word_ids))
            sizes = np.diff(offsets)
            rows, inverse = np.unique(
                np.concatenate([buckets, self._pairs[start:end]]), return_inverse=True
            )
            weights = np.bincount(
                inverse,
                np.concatenate(
                    [np.repeat(counts / sizes, sizes), np.ones(end - start)]
                ),
            )
            yield rows, (weights / (2 * (end - start))).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def run_sgd(
    embeddings: np.ndarray,
    output: np.ndarray,
    steps: Iterable[tuple[Features, int, float]],
) -> None:
    """Run in-place SGD on the cross-entropy loss, with one update per ``(features, label, learning_rate)`` step.

    Long texts have tiny feature weights, so the embedding update is divided by the weights' squared L2 norm.
    Every step then changes its own text's logits by a similar amount.
    """
    for (rows, weights), label, learning_rate in steps:
        vectors = embeddings.take(rows, axis=0)
        hidden = weights @ vectors
        error = softmax(hidden @ output)
        error[label] -= 1
        vectors -= np.outer(
            weights, output @ error * (learning_rate / (weights @ weights))
        )
        embeddings[rows] = vectors
        output -= np.outer(hidden, error * (learning_rate * _OUTPUT_LEARNING_RATE))


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes * _HASH_MULTIPLIER >> 32) * buckets >> 32).astype(np.int32)


def _word_features(
    vocabulary: np.ndarray, word_hashes: np.ndarray, buckets: int
) -> pa.ListArray:
    """Return the hash buckets of each word and its character n-grams, using spaces as word boundary markers."""
    padded_text = b" ".join([b"", *vocabulary, b" " * max(NGRAM_SIZES)]).decode(
        errors="replace"
    )
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")
    is_space = code_points == ord(" ")
    length = len(code_points) - max(NGRAM_SIZES) - 1
    word_starts = np.flatnonzero(is_space[:length])
    bucket_ids = np.full((length, len(NGRAM_SIZES) + 1), -1, np.int32)
    bucket_ids[word_starts, -1] = _hash_to_bucket(word_hashes, buckets)
    hashes = np.zeros(length, np.uint64)
    is_within_word = np.ones(length, bool)
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes + code_points[size - 1 : size - 1 + length]) * _HASH_MULTIPLIER
        if size > 2:
            is_within_word &= ~is_space[size - 2 : size - 2 + length]
        if size in NGRAM_SIZES:
            bucket_ids[:, NGRAM_SIZES.index(size)] = np.where(
                is_within_word, _hash_to_bucket(hashes, buckets), -1
            )
    is_valid = (bucket_ids >= 0).ravel()
    sizes = np.add.reduceat(is_valid, word_starts * bucket_ids.shape[1], dtype=np.int32)
    return unflatten_lists(bucket_ids.ravel()[is_valid], sizes_to_offsets(sizes))
