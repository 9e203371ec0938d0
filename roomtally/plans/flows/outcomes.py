"""Chat outcomes and name history per recipe."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count
from roomtally.rooms import chats


def containment(rooms: DataFrame) -> DataFrame:
    """Compute chat counts and mean ratings by closer type per client, month and recipe name.

    ``containment`` is the share closed without a human, among chats with a non-null ``closedby``.
    """

    def is_closed_by(kind: str) -> Column:
        return F.col("closer") == kind

    contained_count = count_where(~labels.closed_by_human())
    return (
        chats(rooms)
        .withColumn("closer", labels.closer_kind())
        .groupBy("clientid", "month", "recipename")
        .agg(
            *(
                count_where(is_closed_by(kind)).alias(f"{kind}_chats")
                for kind in labels.CLOSER_KINDS
            ),
            F.try_divide(contained_count, F.count("closedby")).alias("containment"),
            *(
                F.avg(F.when(is_closed_by(kind), labels.rating())).alias(
                    f"{kind}_avg_score"
                )
                for kind in ("bot", "agent")
            ),
        )
    )


def name_history(rooms: DataFrame) -> DataFrame:
    """Return each recipe's names, with the first and last chat date for each name.

    Reports group by name, so a renamed recipe appears in them as two recipes. The current name
    comes from the latest chat, with ties broken by name in ascending order.
    """
    recency_window = Window.partitionBy("recipeid").orderBy(
        F.desc("last_chat_at"), "recipename"
    )
    return (
        chats(rooms.dropna(subset=["recipeid", "recipename"]))
        .groupBy("recipeid", "recipename")
        .agg(
            row_count().alias("chats"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.max("ended_at").alias("last_chat_at"),
        )
        .withColumn("is_current", F.row_number().over(recency_window) == 1)
        .drop("last_chat_at")
    )
