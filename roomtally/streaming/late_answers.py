"""Match CSAT questionnaires that were exported unanswered to their late-arriving answers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.functions import labels
from roomtally.functions.dates import seconds_between
from roomtally.operators.chunks import HotKeys
from roomtally.operators.sequences import with_next_event
from roomtally.rooms import filter_not_null, typed_rooms
from roomtally.sources.keyed_tables import PERIOD, KeyedTable, period_of
from roomtally.sources.scratch import staged
from roomtally.streaming.job import StreamJob

# An answer only counts if submitted within this interval after the questionnaire was sent.
ANSWER_WINDOW = timedelta(hours=72)

_ROOM_KEYS = [PERIOD, "roomcode"]
_ANSWER_SCHEMA = (
    f"{PERIOD} string, roomcode string, at timestamp_ntz, "
    "answer struct<update_id bigint, csat_score double>"
)
_QUESTIONNAIRE_SCHEMA = (
    f"{PERIOD} string, roomcode string, triggered_at timestamp_ntz, submitted_at timestamp_ntz, "
    "delay_sec bigint, score double"
)


def build_csat_events(raw_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Union unanswered questionnaires from raw rooms and answers from updates into one stream.

    ``at`` is the send or submission time. The ``answer`` struct is null for questionnaire events.
    """
    sent_df = filter_not_null(
        typed_rooms(raw_df.filter(labels.has_roomcode())), "csat_triggered_at"
    )
    answered_df = filter_not_null(
        typed_rooms(updates_df.filter(labels.has_roomcode())), "csat_submitted_at"
    )
    questionnaires_df = sent_df.filter(~labels.is_answered()).select(
        "roomcode", F.col("csat_triggered_at").alias("at")
    )
    answers_df = answered_df.select(
        "roomcode",
        F.col("csat_submitted_at").alias("at"),
        F.struct("update_id", "csat_score").alias("answer"),
    )
    return questionnaires_df.unionByName(answers_df, allowMissingColumns=True)


class LateAnswers(StreamJob):
    """Maintains ``questionnaires`` from ``build_csat_events``, matching each to its first answer.

    ``answers`` stores each answer under every month in which its questionnaire could have been
    sent, so the two always share a period regardless of arrival order. Each batch looks up only
    its own rooms and upserts the questionnaires that changed.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        event_time = F.col("at")
        earliest_sent_at = F.when(F.col("answer").isNull(), event_time).otherwise(
            event_time - F.lit(ANSWER_WINDOW)
        )
        periods = F.array_distinct(
            F.array(period_of(earliest_sent_at), period_of(event_time))
        )
        return stream_df.withColumn(PERIOD, F.explode(periods))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        answers_table = self.keyed("answers", _ANSWER_SCHEMA, batch_df.columns)
        is_answer = F.col("answer").isNotNull()
        with (
            staged(batch_df.distinct()) as incoming_df,
            answers_table.lookup(incoming_df.select(_ROOM_KEYS)) as prior_answers_df,
            self._questionnaires().lookup(
                incoming_df.select(_ROOM_KEYS)
            ) as existing_df,
        ):
            sent_df = existing_df.select(*_ROOM_KEYS, F.col("triggered_at").alias("at"))
            events_df = incoming_df.unionByName(prior_answers_df).unionByName(
                sent_df, allowMissingColumns=True
            )
            with staged(events_df) as events_df:
                self._questionnaires().upsert(
                    _match_first_answers(events_df).subtract(existing_df),
                    batch=batch_id,
                )
            answers_table.upsert(incoming_df.filter(is_answer), batch=batch_id)

    def result(self) -> DataFrame:
        return self._questionnaires().read().drop(PERIOD)

    def _questionnaires(self) -> KeyedTable:
        return self.keyed(
            "questionnaires", _QUESTIONNAIRE_SCHEMA, [*_ROOM_KEYS, "triggered_at"]
        )


def _match_first_answers(events_df: DataFrame) -> DataFrame:
    """Return each questionnaire with its first answer within ``ANSWER_WINDOW``, if any."""
    is_answer = F.col("answer").isNotNull()
    sent_at = F.col("at")
    answered_at = F.col("next.at")
    questionnaires_df = events_df.filter(~is_answer).drop("answer")
    answers_df = events_df.filter(is_answer)
    matched_df = with_next_event(
        questionnaires_df,
        answers_df,
        _ROOM_KEYS,
        "at",
        HotKeys.of(events_df, "roomcode"),
        inclusive=True,
    ).withColumn(
        "next", F.when(answered_at <= sent_at + F.lit(ANSWER_WINDOW), F.col("next"))
    )
    return matched_df.select(
        *_ROOM_KEYS,
        sent_at.alias("triggered_at"),
        answered_at.alias("submitted_at"),
        seconds_between(sent_at, answered_at).alias("delay_sec"),
        F.col("next.answer.csat_score").alias("score"),
    )
