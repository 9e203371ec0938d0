"""Logistic regression on hashed word and character n-grams.

Features are the relative frequencies of word unigrams, word bigrams and byte trigrams. Scoring
takes one lookup per n-gram and one sum per text, and needs no vocabulary and no shuffle.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roomtally.llm.support import arrays
from roomtally.llm.support.fitting import log_loss, minimize_lbfgs
from roomtally.llm.support.texts import Texts, Words, slice_batches

HASH_BITS = 18

_PENALTY = 0.05
_NUM_WEIGHTS = (1 << HASH_BITS) + 1

# Frequencies are scaled so that feature vectors have roughly unit length. A smoothing term is
# added to each text's n-gram count so that a few n-grams cannot dominate a very short text's score.
_SCALE = 8
_UNSEEN = 20

# Shared feature indices for bigrams of two identical words, and for trigrams that overrun a text.
_ECHO, _END = 0, 1


class FeatureMatrix:
    """Sparse feature matrix for a table's ``text`` column, stored in row blocks."""

    def __init__(self, table: pa.Table) -> None:
        self._blocks = [
            _build_sparse_rows(Texts(batch["text"]))
            for batch in slice_batches(table.to_batches())
        ]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        block_sums = [
            arrays.row_sums(weights.take(features) * values, bounds, np.float64)
            for features, values, bounds in self._blocks
        ]
        return np.concatenate([[], *block_sums]) + weights[-1]

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Return the error-weighted sum of the rows, followed by the sum of errors for the bias."""
        gradient = np.append(np.zeros(1 << HASH_BITS), errors.sum())
        offset = 0
        for features, values, bounds in self._blocks:
            block_errors = errors[offset : offset + len(bounds) - 1]
            np.add.at(
                gradient, features, np.repeat(block_errors, np.diff(bounds)) * values
            )
            offset += len(block_errors)
        return gradient


def fit_on_sample(
    sample: DataFrame, fit_fn: Callable[[pa.Table], np.ndarray]
) -> np.ndarray:
    """Fit weights in one task on a bounded sample of distinct texts. Return zeros if it is empty."""

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            weights = fit_fn(pa.Table.from_batches(batches).sort_by("text"))
            yield pa.record_batch({"weights": [weights.astype(np.float32).tobytes()]})

    rows = sample.repartition(1).mapInArrow(fit_partition, "weights binary").collect()
    return (
        np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(_NUM_WEIGHTS)
    )


def fit_weights(
    feature_matrix: FeatureMatrix,
    targets: np.ndarray,
    used: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Fit feature weights, with the bias last, on the ``used`` rows. Return zeros if there are none."""

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        errors = np.zeros(len(targets))
        loss, errors[used] = log_loss(
            feature_matrix.margins(weights)[used], targets[used]
        )
        l2_gradient = _PENALTY * weights
        return (
            loss + l2_gradient @ weights / 2,
            feature_matrix.gradient(errors) + l2_gradient,
        )

    return minimize_lbfgs(objective, np.zeros(_NUM_WEIGHTS), tolerance=1e-3)


def margins(texts: Texts, words: Words, weights: np.ndarray) -> np.ndarray:
    """Return the log-odds for each text."""
    return weights[-1] + sum(
        arrays.row_sums(weights.take(features), bounds, np.float64)
        * _occurrence_weights(bounds)
        for features, bounds in _hash_ngrams(texts, words)
    )


def _hash_ngrams(texts: Texts, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a ragged array per n-gram type, holding the feature index of every occurrence."""
    yield (words.hashes >> 64 - HASH_BITS).view(np.int64), words.bounds

    bigrams, bounds = words.shingles(2)
    starts = arrays.concat_ranges(words.bounds[:-1], np.diff(bounds))
    is_consecutive_repeat = words.hashes[starts] == words.hashes[starts + 1]
    yield np.where(
        is_consecutive_repeat, _ECHO, (bigrams >> 64 - HASH_BITS).view(np.int64)
    ), bounds

    padded = np.append(texts.data, np.zeros(2, np.uint32))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - HASH_BITS
    boundary_indices = np.concatenate([texts.bounds - 1, texts.bounds - 2])
    trigrams[boundary_indices[boundary_indices >= 0]] = _END
    yield trigrams, texts.bounds


def _occurrence_weights(bounds: np.ndarray) -> np.ndarray:
    """Return the contribution of one n-gram occurrence to its feature value, for each text."""
    return _SCALE / (np.diff(bounds) + _UNSEEN)


def _build_sparse_rows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the texts' features in CSR format: feature indices, values and row bounds."""
    keys, contributions = [], []
    for features, bounds in _hash_ngrams(texts, Words(texts)):
        rows = arrays.bounds_to_row_indices(bounds)
        keys.append(rows << HASH_BITS | features)
        contributions.append(_occurrence_weights(bounds)[rows])
    unique_keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.bincount(inverse, np.concatenate(contributions)).astype(np.float32)
    bounds = np.searchsorted(unique_keys >> HASH_BITS, np.arange(len(texts.bounds)))
    return (unique_keys % (1 << HASH_BITS)).astype(np.int32), values, bounds
