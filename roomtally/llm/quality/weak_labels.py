"""A quality classifier trained with weak supervision, without labelled documents.

1. Overlapping labelling functions vote on every document: good, bad or abstain.
2. Spark counts the documents for each vote pattern. Expectation-maximisation estimates each
   labeller's accuracy from their agreement across the corpus (Dawid and Skene, 1979).
3. A hashed linear scorer is trained on the posterior labels of a bounded sample, and generalises
   to low-quality text that no labeller covers.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.llm.quality import measures, scorer
from roomtally.llm.support.fitting import sigmoid
from roomtally.llm.support.frames import SampleLimit
from roomtally.llm.support.texts import Texts, Words, make_text_udf

GOOD, ABSTAIN, BAD = 1, 0, -1

# Cap each labeller's estimated accuracy so that a single negative vote cannot reject a document.
_MAX_ACCURACY = 0.995


@dataclass(frozen=True)
class Labeller:
    """A labelling function that tests ``measure`` against ``good`` and ``bad`` if ``applies`` holds.

    All four fields are SQL fragments over the counts from ``measures``.
    """

    measure: str
    good: str
    bad: str
    applies: str = "n_words >= 10"

    def vote(self) -> Column:
        is_good, is_bad = (
            F.expr(f"{self.measure} {condition}") for condition in (self.good, self.bad)
        )
        label = F.when(is_good, GOOD).when(is_bad, BAD)
        return F.coalesce(F.when(F.expr(self.applies), label), F.lit(ABSTAIN))


LABELLERS = {
    "symbols": Labeller("n_symbols / word_chars", "< 0.02", "> 0.06"),
    "letters": Labeller("n_letters / word_chars", "> 0.88", "< 0.75"),
    "capitals": Labeller("try_divide(n_capitals, n_letters)", "< 0.2", "> 0.5"),
    "exclamations": Labeller("n_exclamations / n_words", "< 0.05", "> 0.3"),
    "lettered_words": Labeller("n_lettered_words / n_words", "> 0.9", "< 0.7"),
    "repetition": Labeller("n_repeat_words / n_words", "< 0.3", "> 0.7"),
    "echoes": Labeller("n_echoed_words / n_words", "< 0.1", "> 0.3"),
    "variety": Labeller(
        "n_distinct_words / sqrt(n_words)", "> 4", "< 2.5", "n_words >= 30"
    ),
    "function_words": Labeller(
        "n_function_words / n_words",
        "BETWEEN 0.1 AND 0.6",
        "< 0.06",
        "n_words >= 30 AND n_ascii_letters > 0.7 * n_letters",
    ),
}


@dataclass(frozen=True)
class LabelModel:
    """The class prior (``good_share``) of the corpus and the accuracy of each labeller.

    Accuracy is estimated per class, because most heuristics detect only one kind of bad document.
    """

    good_share: float
    right_on_good: np.ndarray
    right_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model from the distinct vote patterns and their document counts."""
        prob_good = np.clip(1 - (votes == BAD).sum(axis=1) / 2, 0, 1)
        while True:
            model = cls(
                (counts @ prob_good + 2) / (counts.sum() + 3),
                _estimate_accuracy(votes, counts * prob_good, GOOD, assumed=0.95),
                _estimate_accuracy(votes, counts * (1 - prob_good), BAD, assumed=0.5),
            )
            prev_prob_good = prob_good
            prob_good = model.posterior(votes)
            if np.abs(prob_good - prev_prob_good).max(initial=0) < 1e-5:
                return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        good_weights = np.log(self.right_on_good / (1 - self.right_on_bad))
        bad_weights = np.log(self.right_on_bad / (1 - self.right_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(
    docs: DataFrame, labellers: dict[str, Labeller] = LABELLERS
) -> LabelModel:
    """Fit the label model on all documents. At most ``3 ** len(labellers)`` rows are collected."""
    patterns = _with_votes(docs, labellers).groupBy("votes").count().toArrow()
    return LabelModel.fit(
        _vote_matrix(patterns, labellers), patterns["count"].to_numpy()
    )


def train_weak_classifier(
    docs: DataFrame,
    labellers: dict[str, Labeller] = LABELLERS,
    sample_limit: SampleLimit = SampleLimit(),
) -> np.ndarray:
    """Train a scorer on the posterior labels of a sample of ``docs`` and return its weights."""
    model = fit_label_model(docs, labellers)

    def fit_scorer(sample: pa.Table) -> np.ndarray:
        targets = model.posterior(_vote_matrix(sample, labellers))
        return scorer.fit_weights(scorer.FeatureMatrix(sample), targets)

    sample = sample_limit.draw(docs.select("text"), "text")
    return scorer.fit_on_sample(_with_votes(sample, labellers), fit_scorer)


def classify(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` and ``kept`` (score >= ``threshold``) for each row.

    A null text or one without words scores 0, and texts are never truncated. Duplicate rows and
    null ids pass through, and other columns are ignored.
    """
    scored_docs = docs.select("doc_id", _quality_score(weights).alias("quality_score"))
    return scored_docs.withColumn("kept", F.col("quality_score") >= threshold)


def filter_by_score(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to the rows that ``classify`` marks as kept, preserving all columns."""
    return docs.filter(_quality_score(weights) >= threshold)


def _quality_score(weights: np.ndarray) -> Column:
    def score_batch(values: pa.Array) -> dict[str, np.ndarray]:
        texts = Texts(values)
        words = Words(texts)
        return {
            "score": sigmoid(scorer.margins(texts, words, weights)) * (words.counts > 0)
        }

    return make_text_udf(score_batch, "score double")(F.col("text"))["score"]


def _with_votes(docs: DataFrame, labellers: dict[str, Labeller]) -> DataFrame:
    def compute_counts(values: pa.Array) -> dict[str, np.ndarray]:
        texts = Texts(values)
        words = Words(texts)
        return measures.compute_base_counts(
            texts, words
        ) | measures.compute_style_counts(texts, words)

    schema = ", ".join(
        f"{name} long" for name in measures.BASE_COUNTS + measures.STYLE_COUNTS
    )
    docs_with_counts = docs.select(
        "text", make_text_udf(compute_counts, schema)(F.col("text")).alias("counts")
    )
    votes = F.array(*(labeller.vote() for labeller in labellers.values()))
    return docs_with_counts.select("text", "counts.*").select(
        "text", votes.alias("votes")
    )


def _vote_matrix(table: pa.Table, labellers: dict[str, Labeller]) -> np.ndarray:
    return np.array(table["votes"].to_pylist(), np.int8).reshape(-1, len(labellers))


def _estimate_accuracy(
    votes: np.ndarray, doc_counts: np.ndarray, true_label: int, assumed: float
) -> np.ndarray:
    """Estimate each labeller's accuracy, smoothed with ten pseudo-counts at ``assumed`` accuracy."""
    correct_votes = doc_counts @ (votes == true_label)
    total_votes = doc_counts @ (votes != ABSTAIN)
    return np.clip(
        (correct_votes + 10 * assumed) / (total_votes + 10),
        1 - _MAX_ACCURACY,
        _MAX_ACCURACY,
    )
