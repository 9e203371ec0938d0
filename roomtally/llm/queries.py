"""Queries that apply the corpus operators to full tables in a data directory.

They read ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding). ``tokenizers`` is the directory of vocabulary files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.llm import bpe, minhash, packing, sharding
from roomtally.llm.embeddings import dedup as embeddings
from roomtally.llm.extraction import main_text
from roomtally.llm.licenses.scan import scan_licenses
from roomtally.llm.passages import dedup as passages
from roomtally.llm.quality import rules, weak_labels
from roomtally.llm.support.codec import resolve_tokenizer_path
from roomtally.sources.tables import load_table


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, using a model trained on markup-derived labels."""
    pages = load_table(spark, data_dir, "pages")
    model = main_text.train_extractor(main_text.label_by_markup(pages))
    return main_text.extract_main_text(pages, model)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document and identify the most restrictive one."""
    return scan_licenses(_load_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    docs = _load_documents(spark, data_dir)
    path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    return bpe.encode_documents(docs, path, decode=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return passages.find_repeated_passages(_load_documents(spark, data_dir))


def weak_label_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document with a classifier trained on heuristic weak labels."""
    docs = _load_documents(spark, data_dir)
    return weak_labels.classify(docs, weak_labels.train_weak_classifier(docs))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's position in packed training sequences of up to 1024 tokens."""
    docs = _load_documents(spark, data_dir)
    path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    return packing.with_checksums(packing.pack_documents(docs, path)).drop("token_ids")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a near-duplicate cluster at a cosine similarity threshold of 0.95."""
    return embeddings.find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by bytes and co-locating duplicates."""
    sharded_docs = sharding.shard_documents(
        _load_documents(spark, data_dir), sharding.ShardingConfig(shards)
    )
    # Adding a shard requires rebalancing, so a row's shard after scaling out cannot be predicted.
    strategy_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded_docs.select(
        "doc_id", "size", "text_crc32", strategy_col, "shard", "slot", grown_shard_col
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster and select one to keep per cluster."""
    return minhash.find_near_duplicates(
        _load_documents(spark, data_dir), minhash.MinHashConfig(percent)
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the trained model."""
    docs = _load_documents(spark, data_dir)
    weights = rules.train_quality_model(docs, load_table(spark, data_dir, "labels"))
    return rules.apply_rules(docs, weights)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")
