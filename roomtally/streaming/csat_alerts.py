"""Monitor each client's CSAT over a seven-day sliding window, from a stream of raw rooms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.measures import count_where, row_count
from roomtally.rooms import rated_rooms, typed_rooms
from roomtally.sources.tables import write_table
from roomtally.streaming.job import StreamJob

# A window triggers an alert if it has at least MIN_RATINGS ratings and the share of low ratings
# is at least 1 / LOW_RATING_RATIO_DENOMINATOR.
MIN_RATINGS = 10
LOW_RATING_RATIO_DENOMINATOR = 3


class CsatAlerts(StreamJob):
    """Maintains ``weeks`` (a window starting every midnight) and ``alerts`` (alerting windows).

    State lives in Spark's state store, with one small row per client and day.
    """

    output_mode = "complete"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        ratings = row_count()
        low_ratings = count_where(labels.is_low(F.col("csat_score")))
        return (
            rated_rooms(typed_rooms(stream_df))
            .groupBy("clientid", F.window("csat_submitted_at", "7 days", "1 day"))
            .agg(
                F.col("window.start").cast("date").alias("window_start"),
                ratings.alias("ratings"),
                low_ratings.alias("low_ratings"),
                F.avg("csat_score").alias("avg_score"),
                (
                    (ratings >= MIN_RATINGS)
                    & (low_ratings * LOW_RATING_RATIO_DENOMINATOR >= ratings)
                ).alias("alert"),
            )
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks_df = write_table(batch_df, self.path("weeks"))
        write_table(weeks_df.filter("alert"), self.path("alerts"))

    def result(self) -> DataFrame:
        return self.read(
            "weeks",
            "clientid string, window_start date, ratings bigint, low_ratings bigint, "
            "avg_score double, alert boolean",
        )
