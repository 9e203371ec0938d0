"""Tests for the corpus pipeline, using synthetic documents that target each stage."""

import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from roomtally.llm.support.codec import resolve_tokenizer_path
from roomtally.sources import scratch
from roomtally.sources.scratch import materialize
from tests.llm import corpus
from tests.support import assert_rows, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_folder(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    corpus.table(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = corpus.table(spark, labels, "doc_id long, quality int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = dict(
        enumerate(corpus.prose(rng, rng.randint(150, 400)) for _ in range(200))
    )
    low_quality = dict(enumerate((corpus.junk(rng, 150) for _ in range(60)), 200))
    unique_text = corpus.prose(rng, 200)
    target_docs = {
        300: None,
        301: "",
        302: corpus.prose(rng, 40),
        303: clean[0],
        304: corpus.replace_random_words(rng, clean[1], 2),
        305: f"{unique_text}\n{' '.join(clean[2].split()[20:90])}",
        306: " ".join(clean[3].split()[:70]),
    }
    rows = [
        *(clean | low_quality | target_docs).items(),
        (7, clean[7]),
        (None, clean[8]),
    ]
    data_dir = write_folder(
        spark, tmp_path, rows, [(n, int(n in clean)) for n in range(260)]
    )
    remaining_ids_by_stage = {
        "quality_classifier": [7, None, 302, 303, 304, 305, 306],
        "quality_rules": [7, None, 303, 304, 305, 306],
        "minhash_near_dedup": [305, 306],
        "substring_dedup": [305],
    }

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        remaining_df = docs_df.select(
            "doc_id", *(f"`{name}`" for name in corpus.CLASHING_NAMES)
        )
        extras = ["extra"] * len(corpus.CLASHING_NAMES)
        assert_rows(
            remaining_df,
            [(doc_id, *extras) for doc_id in (*clean, *remaining_ids_by_stage[name])],
        )
    expected_texts = clean | {305: unique_text}
    assert_rows(
        docs_df["doc_id", "text", "n_chars"],
        [(*doc, len(doc[1])) for doc in expected_texts.items()],
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokens_by_doc = {}
    pieces_df = pack(spark, docs_df, data_dir).select("doc_id", "start", "token_ids")
    for doc_id, _, piece in sorted(collect_sorted_rows(pieces_df)):
        tokens_by_doc[doc_id] = [
            *tokens_by_doc.get(doc_id, []),
            *np.frombuffer(piece, "<u4").tolist(),
        ]
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected_texts


def max_concurrent_python_steps(plan, parent_count: int = 0) -> int:
    """Return the maximum number of Python operators running concurrently in one task of a physical plan."""
    name, children = plan.nodeName(), plan.children()
    if name == "AdaptiveSparkPlan":
        return max_concurrent_python_steps(plan.initialPlan())
    count = (
        0
        if "Exchange" in name
        else parent_count + bool(re.search("Arrow|Pandas|Python", name))
    )
    child_counts = (
        max_concurrent_python_steps(children.apply(i), count)
        for i in range(children.size())
    )
    return max([count, *child_counts])


def test_substring_dedup_uses_one_python_worker_per_task(spark, tmp_path, monkeypatch):
    worker_counts, original_store = [], scratch._store

    def record_worker_count(df):
        worker_counts.append(
            max_concurrent_python_steps(df._jdf.queryExecution().executedPlan())
        )
        return original_store(df)

    monkeypatch.setattr(scratch, "_store", record_worker_count)
    # Synthetic data: a near-duplicate preceded by fragments exercises every step of the search.
    words = [f"w{pos}" for pos in range(70)]
    passages = [
        words[:30],
        words[20:50],
        words[40:],
        words,
        [*words[:35], "changed", *words[36:]],
    ]
    rows = list(enumerate(" ".join(passage) for passage in passages))
    docs_df = corpus.documents(spark, rows)
    deduplicated_df = materialize(
        corpus_pipeline.cut_repeated_passages(spark, docs_df, str(tmp_path))
    )
    assert_rows(deduplicated_df["doc_id", "text"], rows[:-1])
    assert max(worker_counts) == 1


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (None, None)]], ids=["no_rows", "only_nulls"]
)
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, rows):
    assert_rows(corpus_pipeline.run(spark, write_folder(spark, tmp_path, rows, [])), [])
