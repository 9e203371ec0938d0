"""Main-text extraction with a graphical model over each page's DOM tree.

The model is trained on a bounded sample of labelled pages. Inference is a single pass with no
shuffle: each page is parsed, the sum-product algorithm computes every text node's marginal
probabilities, and nodes more likely to be content than boilerplate are kept.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.llm.extraction.dom import Forest
from roomtally.llm.extraction.features import (
    CONTENT,
    FURNITURE,
    Layout,
    build_prior_model,
)
from roomtally.llm.extraction.tree_model import TreeModel, Trees
from roomtally.llm.support.frames import SampleLimit
from roomtally.llm.support.texts import slice_batches, make_text_udf

Batches = Iterator[pa.RecordBatch]

TRAINING_SAMPLE_BOUND = SampleLimit(rows=1000, text_bytes=8 * 1024 * 1024)


def label_by_markup(
    pages_df: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE_BOUND
) -> DataFrame:
    """Return ``html`` and main ``text`` for a sample of pages with ``<article>`` or ``<main>`` markup."""

    def label_pages(html_values: pa.Array) -> dict[str, list[str]]:
        forest = Forest.of(html_values.to_pylist())
        return {"text": forest.page_texts(Layout(forest).marked_content())}

    candidates_df = pages_df.select("html").filter(
        F.col("html").rlike(r"<(?i:article|main)\b")
    )
    text_col = make_text_udf(label_pages, "text string")(F.col("html"))["text"]
    return (
        sample_limit.draw(candidates_df, "html")
        .withColumn("text", text_col)
        .filter(F.col("text") != "")
    )


def train_extractor(
    labelled_df: DataFrame, sample_limit: SampleLimit = TRAINING_SAMPLE_BOUND
) -> TreeModel:
    """Fit the model on pages with ``html`` and main ``text`` (one line per block).

    If there are no labelled pages, return the prior model, which relies on tags, classes and links.
    """

    def extract_features(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            forest = Forest.of(batch["html"].to_pylist())
            content_lines = [
                set((text or "").split("\n")) for text in batch["text"].to_pylist()
            ]
            page_indices = np.cumsum(np.array(forest.parents) < 0) - 1
            is_content = np.array(
                [
                    text in content_lines[page]
                    for text, page in zip(forest.texts, page_indices)
                ]
            )
            for layout in (Layout(forest), Layout(forest, plain=True)):
                trees = layout.trees()
                columns = {
                    "back": np.arange(len(page_indices)) - layout.parents,
                    "depth": layout.depths,
                    "kind": trees.kinds,
                    "state": layout.states(is_content),
                    "features": list(trees.features),
                }
                yield pa.record_batch(columns)

    schema = "back long, depth long, kind long, state long, features array<long>"
    sample_df = sample_limit.draw(labelled_df.select("html", "text"), "html")
    nodes = sample_df.mapInArrow(extract_features, schema).toArrow()
    if not len(nodes):
        return build_prior_model()
    parent_offsets, depths, kinds, states = (
        column.to_numpy() for column in nodes.columns[:4]
    )
    features = (
        nodes["features"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    )
    parents = np.where(depths > 0, np.arange(len(nodes)) - parent_offsets, -1)
    return build_prior_model().fitted(Trees(parents, depths, features, kinds), states)


def extract_main_text(pages_df: DataFrame, model: TreeModel) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted main ``text`` and its ``n_chars`` for each row.

    Character references are decoded, whitespace within a block is collapsed to a single space, and
    blocks are joined with newlines. Null or empty HTML yields empty text, and there is no limit on
    page length or nesting depth. Duplicate rows and null ids pass through, and other columns are
    ignored.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "html"):
            forest = Forest.of(batch["html"].to_pylist())
            marginals = model.infer(Layout(forest).trees()).nodes
            texts = forest.page_texts(marginals[:, CONTENT] > marginals[:, FURNITURE])
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_df = pages_df.select("page_id", "url", "html")
    texts_df = input_df.mapInArrow(
        extract_batches, input_df.withColumnRenamed("html", "text").schema
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
