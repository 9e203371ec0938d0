"""Pipeline that turns raw documents into packed training sequences.

Quality filters run first because they are cheapest, followed by near-duplicate removal and then
substring deduplication. Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data
folder, and all but the last preserve the columns of ``docs``.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm import minhash, packing
from roomtally.llm.passages.dedup import drop_repeated_passages
from roomtally.llm.quality import rules, weak_labels
from roomtally.llm.support.codec import resolve_tokenizer_path
from roomtally.llm.support.frames import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from roomtally.sources.scratch import LoopState
from roomtally.sources.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to cap the session's Arrow batch size, unless it is already configured."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
            spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on their heuristic weak labels.

    Null and empty texts are dropped. Duplicate rows and rows with a null id are scored as usual.
    """
    return weak_labels.filter_by_score(docs, weak_labels.train_weak_classifier(docs))


@in_small_batches
def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or rejected by the supervised quality model.

    The model is trained on the folder's original documents, because negative examples have
    already been filtered out of ``docs``. Null and empty texts are dropped. Duplicate rows and
    rows with a null id are evaluated as usual.
    """
    training_dfs = (load_table(spark, sf_dir, name) for name in ("documents", "labels"))
    return rules.filter_by_rules(docs, rules.train_quality_model(*training_dfs))


@in_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their shingles, keeping the lowest id per group.

    Null and empty texts are kept. Rows with a null id are dropped, and one row is kept per id.
    """
    return minhash.drop_near_duplicates(docs)


@in_small_batches
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars``.

    A document is dropped if all its text is removed, but null and empty input texts are kept.
    Rows with a null id are dropped, and one row is kept per id.
    """
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return tokenized document chunks, packed into sequences of up to 1024 tokens.

    A null or empty text yields one token. Rows with a null id are dropped, and duplicate ids
    count once.
    """
    chunks_df = packing.pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json")
    )
    return packing.with_checksums(chunks_df)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("minhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.advance(stage(spark, docs, sf_dir))
    return docs
