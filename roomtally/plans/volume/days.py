"""Daily chat volume trends and spikes. Window functions run over one row per client and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.rooms import chats


def daily_chats(rooms: DataFrame) -> DataFrame:
    """Count ``chats`` per client and ``day``, omitting days without chats."""
    return chats(rooms).groupBy("clientid", "day").agg(row_count().alias("chats"))


def trend(rooms: DataFrame) -> DataFrame:
    """Return daily chat counts with 7-day and 28-day moving averages and a month-to-date total."""
    client_window = Window.partitionBy("clientid").orderBy("day_number")
    month_window = Window.partitionBy("clientid", F.trunc("day", "month")).orderBy(
        "day_number"
    )

    def moving_average(days: int) -> Column:
        total = F.sum("chats").over(client_window.rangeBetween(1 - days, 0))
        return (total / days).alias(f"avg_{days}_days")

    daily_counts = daily_chats(rooms)
    return daily_counts.withColumn("day_number", F.unix_date("day")).select(
        *daily_counts.columns,
        moving_average(7),
        moving_average(28),
        F.sum("chats").over(month_window).alias("month_to_date"),
    )


def detect_spikes(
    rooms: DataFrame, weeks: int = 8, factor: float = 3, min_chats: int = 5
) -> DataFrame:
    """Flag spikes in daily chats against ``baseline``, the same-weekday median of prior weeks."""
    weekday_window = (
        Window.partitionBy("clientid", F.weekday("day"))
        .orderBy(F.unix_date("day"))
        .rangeBetween(-7 * weeks, -7)
    )
    # Days without chats have no row. Their zeros would sort last, so out-of-range indexes give 0.
    median_high, median_low = (
        F.coalesce(F.get("earlier", index), F.lit(0))
        for index in ((weeks - 1) // 2, weeks // 2)
    )
    chat_count = F.col("chats")
    baseline = F.col("baseline")
    is_spike = (
        (baseline > 0) & (chat_count >= min_chats) & (chat_count >= factor * baseline)
    )
    return (
        daily_chats(rooms)
        .withColumn(
            "earlier",
            F.sort_array(F.collect_list("chats").over(weekday_window), asc=False),
        )
        .withColumn("baseline", (median_high + median_low) / 2)
        .withColumns(
            {"ratio": F.try_divide(chat_count, baseline), "is_spike": is_spike}
        )
        .drop("earlier")
    )
