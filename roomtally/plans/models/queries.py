"""Queries that run the models on the rooms in a data directory.

If no model path is given, the trained model is saved to a new directory in shared storage.
Load it with ``pyspark.ml.PipelineModel.load`` and pass it to the matching ``RiskSpec.predict``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roomtally.plans.defaults import FORECAST_FROM, PREDICT_FROM
from roomtally.plans.models import forecast, risks, segments
from roomtally.sources.scratch import new_output_path
from roomtally.sources.tables import load_rooms, cast_to_session_timestamps


def predict_low_csat(
    spark: SparkSession,
    data_dir: str,
    since: date = PREDICT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train and save a low-rating classifier, then score all chats from ``since`` onwards."""
    return _train_and_predict(
        risks.LOW_RATING, load_rooms(spark, data_dir), since, model_path
    )


def predict_agent_handover(
    spark: SparkSession,
    data_dir: str,
    since: date = PREDICT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train, save and apply a classifier that predicts agent handover at the menu step."""
    return _train_and_predict(
        risks.HANDOVER, load_rooms(spark, data_dir), since, model_path
    )


def forecast_daily_volume(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM
) -> DataFrame:
    """Forecast four weeks of daily chats per client, alongside actuals and a naive baseline."""
    return forecast.daily_forecast(load_rooms(spark, data_dir), first_day)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by chat count, bot use, channel and survey response."""
    return segments.user_segments(load_rooms(spark, data_dir))


def _train_and_predict(
    risk: risks.RiskSpec, rooms: DataFrame, since: date, model_path: str | None
) -> DataFrame:
    model = risk.train(
        rooms, since, model_path or new_output_path(rooms.sparkSession, "model")
    )
    return cast_to_session_timestamps(risk.predict(model, rooms, since))
