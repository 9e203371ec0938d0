"""Tests for quality metrics against a Python reference, and for both classifiers on held-out documents."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from roomtally.llm import queries
from roomtally.llm.quality import measures, rules, weak_labels
from roomtally.llm.support.fitting import sigmoid
from roomtally.llm.support.texts import Texts, Words
from tests.llm import corpus
from tests.support import (
    assert_rows,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = st.lists(
    st.none() | st.text("aA é#\n\n\r\u00a0", max_size=50), min_size=1, max_size=6
)


def counts_by_hand(text: str | None) -> tuple[int, ...]:
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    sizes = map(len, (words, "".join(words), symbols))
    return *sizes, len(lines) - len(set(lines)), len(repeated)


def make_labelled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    labels = [int(rng.random() < 0.8) for _ in range(count)]
    return [
        ((corpus.junk, corpus.prose)[label](rng, rng.randint(70, 200)), label)
        for label in labels
    ]


def create_documents_df(spark, examples: list[tuple[str, int]]):
    return corpus.documents(spark, enumerate(text for text, _ in examples))


@given(TEXTS)
def test_counts_match_python_reference(values):
    texts = Texts(pa.array(values, pa.string()))
    words = Words(texts)
    counts = measures.compute_base_counts(texts, words)
    assert list(zip(*counts.values())) == list(map(counts_by_hand, values))
    distinct_counts = measures.compute_style_counts(texts, words)["n_distinct_words"]
    assert distinct_counts.tolist() == [
        len(set(corpus.split_words(text))) for text in values
    ]


def test_platt_scaling_corrects_overconfident_margins():
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 8, 20_000)
    outcomes = (rng.random(len(margins)) < sigmoid(0.25 * margins + 1)).astype(int)
    assert rules.fit_platt_scaling(margins, outcomes) == pytest.approx(
        [0.25, 1], abs=0.05
    )


def test_trained_rules_are_accurate_and_calibrated_on_held_out_documents(spark):
    training = make_labelled_examples(1, 500)
    held_out = make_labelled_examples(2, 300)
    labels = [(doc_id, quality) for doc_id, (_, quality) in enumerate(training)]
    labels_df = corpus.table(
        spark,
        [*labels, labels[0], (1, None), (None, 1), (2, 7), (-1, 0)],
        LABELS_SCHEMA,
    )
    weights = rules.train_quality_model(create_documents_df(spark, training), labels_df)
    predictions_df = rules.apply_rules(create_documents_df(spark, held_out), weights)
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1
    predictions = predictions_df.toArrow().sort_by("doc_id")
    true_labels = np.array([quality for _, quality in held_out])
    assert (predictions["kept"].to_numpy() == true_labels).mean() >= 0.99
    assert ((predictions["probability"].to_numpy() - true_labels) ** 2).mean() <= 0.01


def test_falls_back_to_base_rules_without_labels(spark):
    words = [f"w{i}" for i in range(50)]
    boundary_cases = [words[:49], words, words + ["a"] * 50, words + ["a"] * 51]
    long_text = corpus.prose(random.Random(3), 150_000)
    texts = [*corpus.EDGE_CASE_TEXTS, long_text, *map(" ".join, boundary_cases)]
    rows = corpus.with_edge_case_ids(texts)
    docs_df = corpus.documents(spark, rows)
    expected = []
    for doc_id, text in rows:
        counts = counts_by_hand(text)
        failed = counts[0] < 50 or 2 * counts[4] > counts[0]
        expected.append((doc_id, *counts, failed, not failed, 0.5))
    weights = rules.train_quality_model(docs_df, corpus.table(spark, [], LABELS_SCHEMA))
    assert_rows(rules.apply_rules(docs_df, weights), expected)
    assert_rows(rules.apply_rules(corpus.documents(spark, []), weights), [])


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(4)
    sensitivity = [0.99, 0.9, 0.8, 0.97, 0.6]
    specificity = [0.5, 0.9, 0.8, 0.4, 0.6]
    is_good = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, sensitivity, specificity
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.8
    )
    model = weak_labels.LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    estimates = [model.good_share, *model.right_on_good, *model.right_on_bad]
    assert estimates == pytest.approx([0.7, *sensitivity, *specificity], abs=0.02)


def test_weakly_supervised_classifier_is_accurate_on_held_out_documents(spark):
    rows = corpus.with_edge_case_ids(
        [*corpus.EDGE_CASE_TEXTS, *(text for text, _ in make_labelled_examples(5, 500))]
    )
    docs_df = corpus.documents(spark, rows)
    held_out = make_labelled_examples(6, 300)
    weights = weak_labels.train_weak_classifier(docs_df)
    predictions = (
        weak_labels.classify(create_documents_df(spark, held_out), weights)
        .toArrow()
        .sort_by("doc_id")
    )
    assert (
        predictions["kept"].to_numpy() == [quality for _, quality in held_out]
    ).mean() >= 0.99

    scored_rows = collect_sorted_rows(weak_labels.classify(docs_df, weights))
    assert len(scored_rows) == len(rows)
    assert {(0, 0.0, False), (1, 0.0, False), (2, 0.0, False)} <= set(scored_rows)


@pytest.mark.parametrize("count", [0, 1, 200])
def test_filter_keeps_all_documents_in_clean_corpus(spark, count):
    rng = random.Random(7)
    docs_df = create_documents_df(
        spark, [(corpus.prose(rng, rng.randint(1, 300)), 1) for _ in range(count)]
    )
    assert (
        weak_labels.filter_by_score(
            docs_df, weak_labels.train_weak_classifier(docs_df)
        ).count()
        == count
    )


@pytest.mark.parametrize(
    "query", [queries.weak_label_quality, queries.quality_rule_verdicts]
)
def test_query_predictions_match_labels(spark, data_dir, query):
    predictions = query(spark, data_dir).toArrow().to_pandas().set_index("doc_id")
    scores = predictions.filter(["quality_score", "probability"]).squeeze()
    true_labels = dict(fetch_sql_rows("SELECT doc_id, quality FROM labels", data_dir))
    assert (
        (scores[list(true_labels)] >= 0.5) == list(true_labels.values())
    ).mean() >= 0.99
