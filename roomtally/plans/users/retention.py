"""Exact counts of active users over time. Users are tracked separately for each client.

Every query starts from one row per user with an array of their active months or days. The array
size is bounded by the date range and it is partially aggregated before the shuffle, so a hot
key costs no more than any other user.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomtally.functions.dates import month_index
from roomtally.functions.measures import count_where, row_count, sum_where
from roomtally.rooms import user_chats


def new_and_returning(rooms: DataFrame) -> DataFrame:
    """Count each month's users as new, retained from the previous month, or returned after a gap.

    ``lapsed_users`` were active in the previous month but not in the current one.
    """
    is_retained = F.add_months("previous", 1) == F.col("month")
    previous_month_window = (
        Window.partitionBy("clientid")
        .orderBy(month_index(F.col("month")))
        .rangeBetween(-1, -1)
    )
    previous_active_users = F.coalesce(
        F.sum("active_users").over(previous_month_window), F.lit(0)
    )
    return (
        _user_activity_periods(rooms, "month")
        .groupBy("clientid", "month")
        .agg(
            row_count().alias("active_users"),
            count_where(F.col("previous").isNull()).alias("new_users"),
            count_where(is_retained).alias("retained_users"),
            count_where(~is_retained).alias("returned_users"),
        )
        .withColumn("lapsed_users", previous_active_users - F.col("retained_users"))
    )


def cohorts(rooms: DataFrame) -> DataFrame:
    """Group users into cohorts by first active month and count how many are active each month."""
    months_since = month_index(F.col("month")) - month_index(F.col("first"))
    cohort_window = Window.partitionBy("clientid", "cohort_month")
    return (
        _user_activity_periods(rooms, "month")
        .withColumns({"cohort_month": F.col("first"), "months_since": months_since})
        .groupBy("clientid", "cohort_month", "months_since")
        .agg(row_count().alias("active_users"))
        .withColumn("cohort_size", F.max("active_users").over(cohort_window))
        .withColumn("share", F.col("active_users") / F.col("cohort_size"))
    )


def rolling_users(rooms: DataFrame, spans: Sequence[int] = (7, 30)) -> DataFrame:
    """Count distinct users for each day with chats and for trailing windows of ``spans`` days.

    Each active day adds a +1 delta for the user, and a -1 on their next active day or when the
    window expires, whichever comes first. The running sum of these deltas is exact and avoids
    exploding each active day across the window.
    """
    day = F.col("day")

    def build_delta(span: int, effective_date: Column, sign: int) -> Column:
        user_delta = (sign * F.col("users")).alias("users")
        return F.struct(
            F.lit(span).alias("span"), effective_date.alias("day"), user_delta
        )

    def expiry_date(span: int) -> Column:
        return F.least("next", F.date_add(day, span))

    aliases = {span: f"users_{span}_day{'s' * (span > 1)}" for span in (1, *spans)}
    increments = [build_delta(span, day, 1) for span in aliases]
    decrements = [build_delta(span, expiry_date(span), -1) for span in aliases]
    running_window = Window.partitionBy("clientid").orderBy("day")
    return (
        _user_activity_periods(rooms, "day")
        .groupBy("clientid", "day", expiry_date(max(aliases)).alias("next"))
        .agg(row_count().alias("users"))
        .select("clientid", F.inline(F.array(*increments, *decrements)))
        .groupBy("clientid", "day")
        .agg(
            *(
                sum_where(F.col("span") == span, "users").alias(aliases[span])
                for span in aliases
            )
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in aliases.values()}
        )
        .filter(F.col(aliases[1]) > 0)
    )


def _user_activity_periods(rooms: DataFrame, period_col: str) -> DataFrame:
    """Return one row per user and active month or day, with ``first``, ``previous``, ``next``."""
    position = F.col("position")
    return (
        user_chats(rooms)
        .groupBy("clientid", "userid")
        .agg(F.sort_array(F.collect_set(period_col)).alias("visits"))
        .select(
            "clientid", "visits", F.posexplode("visits").alias("position", period_col)
        )
        .select(
            "clientid",
            period_col,
            F.get("visits", 0).alias("first"),
            F.get("visits", position - 1).alias("previous"),
            F.get("visits", position + 1).alias("next"),
        )
    )
