"""Key metrics for a client's monthly summary."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import shift_month
from roomtally.functions.measures import count_where, most_frequent
from roomtally.rooms import chats, filter_by_period


def monthly_digest(rooms: DataFrame, month: date) -> DataFrame:
    """Return totals and most frequent values for each client with chats in a calendar month.

    Ties go to the lowest value. Grouping sets compute per-dimension counts and totals in one scan.
    """
    is_current = F.col("month") == shift_month(month, 0)
    dims = {
        "busiest_weekday": F.weekday("ended_at"),
        "busiest_hour": F.hour("ended_at"),
        "top_channel": F.col("chatchannel"),
        "top_menu": F.col("main_menu"),
        "top_drop_step": F.when(labels.closed_by_bot(), F.col("last_step")),
    }
    bot_chats = count_where(is_current & labels.closed_by_bot())
    metrics = {
        "chats": count_where(is_current),
        "previous_chats": count_where(~is_current),
        "bot_share": F.try_divide(bot_chats, count_where(is_current)),
        "avg_score": F.avg(F.when(is_current, labels.rating())),
    }
    is_total_row = F.bit_count(F.grouping_id()) == len(dims)
    return (
        chats(filter_by_period(rooms, month, months=2))
        .withColumns({name: F.when(is_current, expr) for name, expr in dims.items()})
        .groupingSets(
            [["clientid"], *(["clientid", name] for name in dims)], "clientid", *dims
        )
        .agg(
            is_total_row.alias("in_all"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
        .groupBy("clientid")
        .agg(
            *(
                F.max(F.when(F.col("in_all"), F.col(name))).alias(name)
                for name in metrics
            ),
            *(most_frequent(name, "chats").alias(name) for name in dims),
        )
        .filter(F.col("chats") > 0)
    )
