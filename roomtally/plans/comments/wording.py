"""Comment and term frequencies.

Rooms are pre-aggregated by comment so that each distinct comment is processed only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels, text
from roomtally.functions.measures import most_frequent, pooled_mean, row_count
from roomtally.operators.ranking import top_n_per_group
from roomtally.rooms import agent_rooms, chats


def count_comments(
    rooms: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count ``chats`` by ``keys`` and comment, adding the normalised comment as ``folded``."""
    return (
        rooms.groupBy(*keys, "closingcomment")
        .agg(row_count().alias("chats"), *aggregates)
        .withColumn("folded", text.folded(F.col("closingcomment")))
    )


def bot_comment_groups(rooms: DataFrame) -> DataFrame:
    """Group bot comments per client and month, ignoring case, whitespace and numbers."""
    comment_counts = count_comments(
        chats(rooms.filter(labels.closed_by_bot())), ["clientid", "month"]
    )
    template = text.template(F.col("folded")).alias("template")
    return comment_counts.groupBy("clientid", "month", template).agg(
        F.sum("chats").alias("chats"),
        F.count("closingcomment").alias("variants"),
        most_frequent("closingcomment", "chats").alias("example"),
    )


def top_agent_terms(rooms: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each client's most frequent agent comment terms, with their mean chat ratings."""
    commented_rooms = agent_rooms(rooms).filter(
        labels.has_roomcode() & F.col("closingcomment").isNotNull()
    )
    rating = labels.rating()
    comment_counts = count_comments(
        commented_rooms,
        ["clientid"],
        F.sum(rating).alias("points"),
        F.count(rating).alias("ratings"),
    )
    term_stats = (
        comment_counts.withColumn("term", F.explode(text.terms(F.col("folded"))))
        .groupBy("clientid", "term")
        .agg(
            F.sum("chats").alias("chats"),
            pooled_mean("points", "ratings").alias("avg_score"),
        )
    )
    top_terms = top_n_per_group(
        term_stats, ["clientid"], [F.desc("chats"), "term"], top_n
    )
    return top_terms.select("clientid", "position", "term", "chats", "avg_score")
