"""A compression-based text quality classifier that needs no feature engineering.

One Zstandard dictionary is trained per class. The bytes saved by the high-quality dictionary relative to the
low-quality one are normalised by text size and converted to a probability with cross-validated Platt scaling.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_digest

from wardworks.llm.documents import sanitize_text
from wardworks.llm.fitting import sigmoid
from wardworks.llm.samples import LabelledSample, SampleLimit, labelled_sample
from wardworks.llm.workers import apply_to_column

SAMPLE_LIMIT = SampleLimit(texts=2_000, bytes=8 << 20)
DICTIONARY_BYTES = 256 << 10

# Compress the whole text in chunks of this size: in long inputs, back-references soon outweigh dictionary matches.
PIECE_BYTES = 512

_FOLDS = 3
_PRIOR_BYTES = 100
_PRIOR_PRECISION = 1e-4
_NEWTON_STEPS = 25


class Calibration(NamedTuple):
    """Platt scaling of the per-byte saving. Short texts are smoothed towards the prior, `usual_saving`."""

    usual_saving: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        bytes_saved: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Self:
        """Fit with Newton's method. Weak L2 regularization keeps the slope finite when the classes are separable."""
        median_saving = float(np.median((bytes_saved / sizes)[labels == 1]))
        inputs = np.column_stack(
            [
                cls(median_saving, 0, 0).saving_per_byte(bytes_saved, sizes),
                np.ones(len(labels)),
            ]
        )
        weights = weights / weights.mean()
        coefs = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            predicted = sigmoid(inputs @ coefs)
            hessian = inputs.T * (
                weights * predicted * (1 - predicted)
            ) @ inputs + _PRIOR_PRECISION * np.eye(2)
            coefs += np.linalg.solve(
                hessian,
                inputs.T @ (weights * (labels - predicted)) - _PRIOR_PRECISION * coefs,
            )
        return cls(median_saving, *coefs.tolist())

    def saving_per_byte(self, bytes_saved: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the smoothed difference in compressed size per byte of text."""
        return (bytes_saved + _PRIOR_BYTES * self.usual_saving) / (sizes + _PRIOR_BYTES)

    def probabilities(self, bytes_saved: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return sigmoid(
            self.slope * self.saving_per_byte(bytes_saved, sizes) + self.intercept
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted model holding the compression dictionaries for labels 0 and 1 and their calibration."""

    dictionaries: Sequence[bytes]
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        sample_limit: SampleLimit = SAMPLE_LIMIT,
    ) -> Self:
        """Fit the classifier on a `labelled_sample` capped by `sample_limit`.

        If either class has fewer than two texts, the classes cannot be compared and every text is scored with the
        smoothed base rate of label 1 (0.5 if there are no labels).
        """
        return cls.from_sample(
            labelled_sample(docs, labels, label_column, sample_limit)
        )

    @classmethod
    def from_sample(cls, sample: LabelledSample) -> Self:
        """Train the dictionaries on the full sample and calibrate on out-of-fold compression savings."""
        texts, labels, weights = sample
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        if min(map(len, class_indices)) < 2:
            negative_weight, positive_weight = (
                np.bincount(labels, weights, minlength=2) + 1.0
            )
            return cls(
                (b"", b""),
                Calibration(0, 0, float(np.log(positive_weight / negative_weight))),
            )

        bytes_saved, sizes = np.zeros((2, len(labels)))
        for fold in range(_FOLDS):
            holdout = np.concatenate(
                [indices[fold::_FOLDS] for indices in class_indices]
            )
            fold_dictionaries = _train_dictionaries(
                [
                    texts.take(np.setdiff1d(indices, holdout))
                    for indices in class_indices
                ]
            )
            bytes_saved[holdout], sizes[holdout] = _compression_savings(
                fold_dictionaries, texts.take(holdout)
            )
        return cls(
            _train_dictionaries(list(map(texts.take, class_indices))),
            Calibration.fit(bytes_saved, sizes, labels, weights),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1. Null or empty text scores as a typical label 1 text."""
        return docs.withColumn("score", self._score(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents that score at least `threshold`, leaving their columns unchanged."""
        return docs.filter(self._score(docs) >= threshold)

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text in a batch."""
        return pa.array(
            self.calibration.probabilities(
                *_compression_savings(self.dictionaries, texts)
            )
        )

    def _score(self, docs: DataFrame) -> Column:
        return apply_to_column(
            docs.sparkSession, self.probabilities, sanitize_text(), "double"
        )


def _pieces(text: bytes) -> list[bytes]:
    return [
        text[start : start + PIECE_BYTES] for start in range(0, len(text), PIECE_BYTES)
    ]


def _train_dictionaries(texts_by_class: Sequence[pa.Array]) -> list[bytes]:
    """Train one dictionary per class, all of equal size to avoid a bias towards the class with more text."""
    dictionaries = [
        _train_dictionary(texts, DICTIONARY_BYTES) for texts in texts_by_class
    ]
    size = min(map(len, dictionaries))
    pairs = zip(dictionaries, texts_by_class, strict=True)
    return [
        dictionary if len(dictionary) == size else _train_dictionary(texts, size)
        for dictionary, texts in pairs
    ]


def _train_dictionary(texts: pa.Array, size: int) -> bytes:
    distinct_chunks = {
        chunk for text in texts.cast(pa.binary()).to_pylist() for chunk in _pieces(text)
    }
    # Shuffle by hash, because the trainer stops early after a long run of uninformative chunks.
    chunks = sorted(distinct_chunks, key=xxh64_digest)
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw content dictionary.
        return b"".join(chunks)[-size:]


def _make_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
    ).compress


def _compression_savings(
    dictionaries: Sequence[bytes], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the bytes saved by the second dictionary over the first and the uncompressed size."""
    compress_negative, compress_positive = map(_make_compressor, dictionaries)
    bytes_saved = (
        sum(map(len, map(compress_negative, chunks)))
        - sum(map(len, map(compress_positive, chunks)))
        for chunks in map(_pieces, texts.cast(pa.binary()).to_pylist())
    )
    return np.fromiter(bytes_saved, float), pc.binary_length(texts).to_numpy()
