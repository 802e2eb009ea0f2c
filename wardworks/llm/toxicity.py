"""A toxicity classifier: a linear softmax over averaged subword embeddings (Joulin et al., 2017).

Each word is represented by itself and its character n-grams, so an unseen misspelling shares most of its embeddings
with the word it obfuscates. The embeddings and softmax layer are trained jointly on a bounded sample.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardworks.llm.arrays import (
    EncodedSequences,
    make_translation_table,
    batch_slices,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    splitmix64,
    split_words,
    sums,
)
from wardworks.llm.documents import sanitize_text
from wardworks.llm.fitting import adam, sigmoid
from wardworks.llm.samples import LabelledSample, SampleLimit, labelled_sample
from wardworks.llm.workers import apply_to_column

SAMPLE_LIMIT = SampleLimit(texts=2_000, bytes=6 << 20)
GRAM_SIZES = range(3, 7)
BUCKETS = 1 << 22
DIMENSIONS = 8
STEPS = 150

# Pad every bag with this many zero vectors, so a single n-gram cannot dominate the score of a short text.
_PADDING = 1_000
_WORD_BYTES = make_translation_table(lower_case=True, separators=b'.,;:?"()[]{}<>|/')
_BAG_BYTES = 1 << 19
_RATE, _BIAS_RATE = 1.0, 0.02

# A subword is counted once per distinct word containing it, capped per text. Most subwords are uninformative.
_VOTES_PER_TEXT = 5
_PRIOR_LOG_ODDS_AGAINST = 12


@dataclass(frozen=True)
class SubwordClassifier:
    """A fitted model. `row_of_bucket` maps a subword's hash bucket to its embedding row; the last row is zero."""

    row_of_bucket: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        limit: SampleLimit = SAMPLE_LIMIT,
    ) -> Self:
        """Fit on a `labelled_sample` within `limit`. If a class is missing, all texts score the smoothed prior."""
        return cls.from_sample(labelled_sample(docs, labels, label_column, limit))

    @classmethod
    def from_sample(cls, sample: LabelledSample, seed: int = 0) -> Self:
        """Train on the sample with full-batch updates.

        A few insults make a long text toxic, and the model would overfit to its thousands of other subwords. Every
        subword in the sample has an embedding, but its learning rate is scaled by how informative the subword is
        about the label. Subwords with a score of zero would never be updated, so they share the zero vector.
        """
        labels = sample.labels
        rng = np.random.default_rng(seed)
        bucket_scores = _score_buckets(sample)
        selected = np.flatnonzero(bucket_scores)
        row_of_bucket = np.full(
            BUCKETS, len(selected), np.min_scalar_type(len(selected))
        )
        row_of_bucket[selected] = np.arange(len(selected))
        embeddings = np.zeros((len(selected) + 1, DIMENSIONS), np.float32)
        weights = rng.normal(size=(DIMENSIONS, 2))
        bias = np.log(np.bincount(labels, sample.weights, minlength=2) + 1.0)
        if not len(selected):
            return cls(row_of_bucket, embeddings, weights, bias)

        bags = _EmbeddingBags(sample.texts, row_of_bucket)
        sample_weights = sample.weights / sample.weights.sum()

        def compute_gradients() -> tuple[np.ndarray, ...]:
            # Mean pooling is linear, so each embedding is projected by the softmax weights once, not per occurrence.
            # The two classes have opposite errors, so only the difference of their weights and logits matters.
            weight_diff = (weights[:, 1] - weights[:, 0]).astype(np.float32)
            signs = np.array([-1, 1])
            errors = (
                sigmoid(bags.means(embeddings @ weight_diff) + bias[1] - bias[0])
                - labels
            ) * sample_weights
            row_grads = bags.shared_out(errors, len(embeddings)).astype(np.float32)
            return (
                np.outer(row_grads, weight_diff),
                np.outer(row_grads @ embeddings, signs),
                errors.sum() * signs,
            )

        lr_scale = np.append(bucket_scores[selected] / bucket_scores.max(), 0).astype(
            np.float32
        )[:, None]
        adam(
            [embeddings, weights, bias],
            compute_gradients,
            [_RATE * lr_scale, _RATE, _BIAS_RATE],
            STEPS,
        )
        return cls(row_of_bucket, embeddings, weights, bias)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1. Texts without words are scored by the bias alone."""
        return docs.withColumn(
            "score",
            apply_to_column(
                docs.sparkSession, self.probabilities, sanitize_text(), "double"
            ),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        words = split_words(texts, _WORD_BYTES)
        buckets, offsets = _subword_buckets(words)
        logit_sums = sums(
            sums(self._leaning[self.row_of_bucket[buckets]], offsets)[words.codes],
            words.offsets,
        )
        return pa.array(
            sigmoid(
                logit_sums / _bag_sizes(words, offsets) + self.bias[1] - self.bias[0]
            )
        )

    @cached_property
    def _leaning(self) -> np.ndarray:
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])


def _subword_buckets(words: EncodedSequences) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each vocabulary word and the n-grams of `<word>`, along with per-word offsets."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    char_offsets = sizes_to_offsets(pc.utf8_length(lowercased).to_numpy() + 2)
    bracketed = "".join(
        f"<{word}>" for word in lowercased.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(bracketed.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    chars_left = np.repeat(char_offsets[1:], np.diff(char_offsets)) - np.arange(
        len(code_points)
    )

    buckets = np.empty((len(code_points), len(GRAM_SIZES) + 1), np.int32)
    hashes = splitmix64(code_points)
    for size in range(2, GRAM_SIZES.stop):
        hashes = splitmix64(hashes + np.roll(code_points, 1 - size))
        if size in GRAM_SIZES:
            buckets[:, GRAM_SIZES.index(size)] = hashes % BUCKETS
    # Derive the whole-word hash from its shortest n-grams and store it at the closing bracket, where no n-gram starts.
    buckets[char_offsets[1:] - 1, -1] = (
        sums(buckets[:, 0] * (chars_left >= GRAM_SIZES.start), char_offsets) + 1
    ) % BUCKETS
    is_valid = np.column_stack(
        [*(chars_left >= size for size in GRAM_SIZES), chars_left == 1]
    )
    return buckets[is_valid], sizes_to_offsets(
        sums(is_valid.ravel(), char_offsets * is_valid.shape[1])
    )


def _bag_sizes(words: EncodedSequences, subword_offsets: np.ndarray) -> np.ndarray:
    return sums(np.diff(subword_offsets)[words.codes], words.offsets) + _PADDING


def _feature_counts(
    words: EncodedSequences, features: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return `text_id * BUCKETS + feature` keys for each distinct word of each text, with that word's frequency."""
    pairs, counts = np.unique(
        parent_indices(words.offsets) << 32 | words.codes, return_counts=True
    )
    text_ids, word_ids = np.divmod(pairs, 1 << 32)
    sizes = np.diff(offsets)[word_ids]
    return np.repeat(text_ids * BUCKETS, sizes) + features[
        concat_ranges(offsets[word_ids], sizes)
    ], np.repeat(counts, sizes)


def _score_buckets(sample: LabelledSample) -> np.ndarray:
    """Score each bucket by its squared log rate ratio between classes, times the probability the effect is real."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for chunk in batch_slices(pc.binary_length(sample.texts).to_numpy(), _BAG_BYTES):
        words = split_words(sample.texts[chunk], _WORD_BYTES)
        keys, key_counts = np.unique(
            _feature_counts(words, *_subword_buckets(words))[0], return_counts=True
        )
        text_ids, buckets = np.divmod(keys, BUCKETS)
        capped_counts = key_counts.clip(max=_VOTES_PER_TEXT).astype(np.int32)
        np.add.at(
            counts.ravel(),
            sample.labels[chunk][text_ids] * BUCKETS + buckets,
            capped_counts,
        )

    scores = np.zeros(BUCKETS, np.float32)
    totals = counts.sum(axis=1, keepdims=True)
    if totals.all():
        seen = np.flatnonzero(counts.any(axis=0))
        observed = counts[:, seen]
        class_priors = totals / totals.sum()
        log_likelihood_ratio = (
            observed * np.log(observed.clip(1) / (class_priors * observed.sum(axis=0)))
        ).sum(axis=0)
        log_rates = np.log(observed / class_priors + 1)
        scores[seen] = (log_rates[1] - log_rates[0]) ** 2 * sigmoid(
            log_likelihood_ratio - _PRIOR_LOG_ODDS_AGAINST
        )
    return scores


class _EmbeddingBags:
    """Sparse text-to-embedding weights. Texts map to words and words to rows, so each word is expanded only once."""

    def __init__(self, texts: pa.Array, row_of_bucket: np.ndarray):
        words = split_words(texts, _WORD_BYTES)
        rows = []
        sizes = []
        for chunk in batch_slices(
            pc.binary_length(words.vocabulary).to_numpy(), _BAG_BYTES
        ):
            buckets, offsets = _subword_buckets(
                words._replace(vocabulary=words.vocabulary[chunk])
            )
            rows.append(row_of_bucket[buckets])
            sizes.append(np.diff(offsets))
        self._words = words
        self._rows = np.concatenate(rows, dtype=np.intp)
        self._offsets = sizes_to_offsets(np.concatenate(sizes))
        self._sizes = _bag_sizes(words, self._offsets)

    def means(self, row_values: np.ndarray) -> np.ndarray:
        """Mean-pool `row_values` over each text's bag."""
        return (
            sums(
                sums(row_values[self._rows], self._offsets)[self._words.codes],
                self._words.offsets,
            )
            / self._sizes
        )

    def shared_out(self, text_values: np.ndarray, n_rows: int) -> np.ndarray:
        """Sum `text_values` per embedding row, weighted by the row's fraction of each text's bag."""
        word_values = np.bincount(
            self._words.codes,
            np.repeat(text_values / self._sizes, np.diff(self._words.offsets)),
        )
        return np.bincount(
            self._rows, np.repeat(word_values, np.diff(self._offsets)), n_rows
        )
