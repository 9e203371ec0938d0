"""Behavioural user segmentation with k-means."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import row_count, share_where
from roomtally.operators.kmeans import with_clusters
from roomtally.rooms import user_chats
from roomtally.sources.scratch import materialize_lookup, materialize

_SHARE_COLUMNS = ["bot_share", "whatsapp_share", "answer_share"]
_FEATURE_COLUMNS = ["chats", *_SHARE_COLUMNS]


def user_segments(rooms: DataFrame, k: int = 5) -> DataFrame:
    """Return each user's behavioural features and k-means ``segment``.

    Clustering uses the log chat count and the shares of chats closed by the bot, on WhatsApp
    and with a survey response, each standardised. Most users have few chats, so many share a
    feature vector; only distinct vectors are clustered, weighted by user count.
    """
    users = materialize(
        user_chats(rooms)
        .groupBy("userid")
        .agg(
            row_count().alias("chats"),
            share_where(labels.closed_by_bot()).alias("bot_share"),
            share_where(F.col("channel") == "whatsapp").alias("whatsapp_share"),
            share_where(labels.is_answered()).alias("answer_share"),
        )
    )
    features = [F.ln("chats"), *map(F.col, _SHARE_COLUMNS)]
    stats = users.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    vector = F.array(
        [(col - mean) / (std or 1.0) for col, (mean, std) in zip(features, stats)]
    )
    points = (
        users.groupBy(_FEATURE_COLUMNS)
        .agg(row_count().alias("weight"))
        .withColumn("features", vector)
    )
    segments = with_clusters(points, k).select(
        *_FEATURE_COLUMNS, F.col("cluster").alias("segment")
    )
    return users.join(materialize_lookup(segments), _FEATURE_COLUMNS).select(
        *users.columns, "segment"
    )
