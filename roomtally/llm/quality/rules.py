"""Quality rules: fixed thresholds on text counts and on a trained model's predicted probability.

The model is logistic regression on hashed n-grams. It is fitted on three quarters of a bounded
sample of the labelled documents, and calibrated on the rest by Platt scaling. Applying the rules is
a single pass over Arrow batches, without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.quality import measures, scorer
from roomtally.llm.support.fitting import log_loss, minimize_lbfgs, sigmoid
from roomtally.llm.support.frames import SampleLimit
from roomtally.llm.support.texts import Texts, Words, make_text_udf


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to be kept. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> np.ndarray:
    """Train weights that predict the calibrated log-odds that ``labels.quality`` is 1.

    Labels other than 0 and 1, and labels without a text, are ignored. If no usable labels remain,
    every text gets a probability of 0.5.
    """
    valid_labels = labels.select("doc_id", F.col("quality").alias("target"))
    valid_labels = valid_labels.filter(F.col("target").isin(0, 1))
    sampled_labels = F.broadcast(
        valid_labels.orderBy(F.xxhash64("doc_id"), "target").limit(sample_limit.rows)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("text", "target")
    )
    return scorer.fit_on_sample(
        sample_limit.draw(labelled_docs, "text"), calibrated_weights
    )


def calibrated_weights(sample: pa.Table) -> np.ndarray:
    """Fit weights to ``target``, holding out every fourth row for calibration."""
    feature_matrix = scorer.FeatureMatrix(sample)
    targets = sample["target"].to_numpy()
    held_out = np.arange(len(sample)) % 4 == 3
    weights = scorer.fit_weights(feature_matrix, targets, used=~held_out)
    slope, intercept = fit_platt_scaling(
        feature_matrix.margins(weights)[held_out], targets[held_out]
    )
    weights *= slope
    weights[-1] += intercept
    return weights


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log-odds, regularised toward 1 and 0."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    identity_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = log_loss(params[0] * margins + params[1], targets)
        delta = params - identity_params
        return (
            loss + delta @ delta / 2,
            np.array([errors @ margins, errors.sum()]) + delta,
        )

    return minimize_lbfgs(objective, identity_params, tolerance=1e-8)


def apply_rules(
    docs: DataFrame,
    weights: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return ``doc_id``, the base counts, ``base_failed``, ``kept`` and ``probability`` per row.

    Null text is treated as empty and so fails the base rules. Texts are never truncated.
    Duplicate rows and null ids pass through, and other columns are ignored.
    """
    return docs.select(
        "doc_id", _assess_quality(weights, thresholds).alias("all")
    ).select("doc_id", "all.*")


def filter_by_rules(
    docs: DataFrame,
    weights: np.ndarray,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Filter ``docs`` to the rows that ``apply_rules`` marks as kept, preserving all columns."""
    return docs.filter(_assess_quality(weights, thresholds)["kept"])


def _assess_quality(weights: np.ndarray, thresholds: QualityThresholds) -> Column:
    def assess_batch(values: pa.Array) -> dict[str, np.ndarray]:
        texts = Texts(values)
        words = Words(texts)
        counts = measures.compute_base_counts(texts, words)
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeat_percent * words.counts
        )
        base_failed = (words.counts < thresholds.min_words) | is_repetitive
        probability = sigmoid(scorer.margins(texts, words, weights))
        passes_rules = ~base_failed & (probability >= thresholds.min_probability)
        return counts | {
            "base_failed": base_failed,
            "kept": passes_rules,
            "probability": probability,
        }

    count_fields = ", ".join(f"{name} long" for name in measures.BASE_COUNTS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, probability double"
    return make_text_udf(assess_batch, schema)(F.col("text"))
