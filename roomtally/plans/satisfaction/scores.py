"""CSAT score breakdowns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import labels
from roomtally.functions.dates import SECONDS_PER_HOUR, month_start
from roomtally.functions.measures import count_where, row_count
from roomtally.operators.periods import with_previous_month
from roomtally.rooms import agent_rooms, filter_not_null, rated_rooms

# Inclusive upper bound of each wait time band, in seconds.
WAIT_BANDS = {"to_30s": 30, "to_1m": 60, "to_5m": 300, "to_1h": SECONDS_PER_HOUR}

SATISFIED_SCORES = (4, 5)

# Effects below this magnitude are floating-point error and are treated as zero.
_EPSILON = 1e-12


def breakdown(rooms: DataFrame) -> DataFrame:
    """Compute the response rate and score distribution per client, month sent and closer type."""
    scale = range(schema.WORST_SCORE, schema.BEST_SCORE + 1)
    rating = labels.rating()
    answer_count = count_where(labels.is_answered())
    valid_count = count_where(rating.isin(*scale))
    satisfied_count = count_where(rating.isin(*SATISFIED_SCORES))
    month = month_start(F.col("csat_triggered_at")).alias("month")
    return (
        filter_not_null(rooms, "csat_triggered_at")
        .groupBy("clientid", month, labels.closer_kind().alias("closer"))
        .agg(
            row_count().alias("surveys"),
            answer_count.alias("answers"),
            (answer_count / row_count()).alias("response_rate"),
            *(count_where(rating == score).alias(f"score_{score}") for score in scale),
            (answer_count - valid_count).alias("score_other"),
            F.try_divide(satisfied_count, valid_count).alias("satisfied_share"),
        )
    )


def by_response_time(rooms: DataFrame) -> DataFrame:
    """Aggregate each client's ratings by agent first response time band."""
    wait_sec = F.col("first_response_sec")
    rating = labels.rating()
    band = F.when(wait_sec.isNull(), "unknown")
    for name, upper_bound in WAIT_BANDS.items():
        band = band.when(wait_sec <= upper_bound, name)
    return (
        agent_rooms(rooms.filter(labels.has_roomcode()))
        .groupBy("clientid", band.otherwise("over_1h").alias("wait_band"))
        .agg(
            row_count().alias("chats"),
            F.count(rating).alias("ratings"),
            F.avg(rating).alias("avg_score"),
            F.avg(labels.is_low(rating).cast("int")).alias("low_share"),
        )
    )


def change_by_topic(rooms: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in each client's mean score by menu entry.

    ``mix_effect`` comes from the change in an entry's share of ratings, and ``score_effect``
    from the change in its mean score. Summed over all entries, they equal the total change.
    """
    group_keys = ["clientid", "month", "main_menu"]
    totals = (
        filter_not_null(rated_rooms(rooms), "csat_triggered_at")
        .withColumn("month", month_start(F.col("csat_triggered_at")))
        .groupBy(group_keys)
        .agg(row_count().alias("ratings"), F.sum("csat_score").alias("points"))
    )
    mean = F.try_divide("points", "ratings")
    previous_mean = F.try_divide("previous_points", "previous_ratings")
    effects = {
        "mix_effect": (F.col("share") - F.col("previous_share"))
        * F.coalesce(previous_mean, mean),
        "score_effect": F.col("share") * F.coalesce(mean - previous_mean, F.lit(0.0)),
    }
    return with_previous_month(
        totals, ["clientid"], "main_menu", "ratings", "points"
    ).select(
        *group_keys,
        "ratings",
        "previous_ratings",
        *(
            F.when(F.abs(effect) < _EPSILON, 0.0).otherwise(effect).alias(name)
            for name, effect in effects.items()
        ),
    )
