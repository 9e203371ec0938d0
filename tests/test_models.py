"""Tests for the ML models: accuracy on held-out chats and completeness on edge-case data."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roomtally.plans.comments import queries as comment_queries
from roomtally.plans.comments.topics import monthly_topics
from roomtally.plans.defaults import FORECAST_FROM, PREDICT_FROM
from roomtally.plans.models import queries, risks
from roomtally.plans.models.forecast import daily_forecast
from roomtally.plans.models.segments import user_segments
from roomtally.rooms import typed_rooms
from roomtally.sources.tables import load_table
from tests.samples import format_export_time, room, typed
from tests.support import assert_rows, collect_sorted_rows, fetch_sql_rows


@pytest.mark.parametrize(
    "query, least_area",
    [(queries.predict_low_csat, 0.65), (queries.predict_agent_handover, 0.68)],
)
def test_risk_models_meet_min_auc_and_are_calibrated(
    spark, data_dir, query, least_area
):
    labeled_rows = [
        row[-2:]
        for row in collect_sorted_rows(query(spark, data_dir))
        if row[-2] is not None
    ]
    labels, probabilities = (np.array(column) for column in zip(*labeled_rows))
    concordance = np.sign(probabilities[labels][:, None] - probabilities[~labels])
    assert (concordance.mean() + 1) / 2 >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= 0.06


def test_saved_model_scores_every_chat_without_label_leakage(
    spark, awkward_dir, tmp_path
):
    predictions_df = queries.predict_low_csat(
        spark, awkward_dir, model_path=f"{tmp_path}/model"
    )
    holdout_sql = "SELECT roomcode, clientid, ended_at, rating <= 2 FROM {{chats}} WHERE year(day) > 2023"
    assert_rows(predictions_df.drop("p_low"), fetch_sql_rows(holdout_sql, awkward_dir))
    scored_rows = collect_sorted_rows(predictions_df.drop("is_low"))
    assert all(0 < row[-1] < 1 for row in scored_rows)

    masked_cols = dict.fromkeys(
        ["csattriggeredat", "csatsubmittedat", "csatscore"], F.lit("")
    )
    unrated_df = typed_rooms(
        load_table(spark, awkward_dir, "chat_rooms").withColumns(masked_cols)
    )
    rescored_df = risks.LOW_RATING.predict(
        PipelineModel.load(f"{tmp_path}/model"), unrated_df, PREDICT_FROM
    )
    assert_rows(rescored_df.drop("is_low"), scored_rows)


def test_risk_model_predicts_50_percent_without_training_data(spark, tmp_path):
    rooms_df = typed(spark, [room()])
    model = risks.HANDOVER.train(rooms_df, PREDICT_FROM, f"{tmp_path}/model")
    assert (
        risks.HANDOVER.predict(model, rooms_df, PREDICT_FROM).first().p_handover == 0.5
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir):
    daily_rows = collect_sorted_rows(queries.forecast_daily_volume(spark, data_dir))
    actual, naive, forecast = np.array([row[2:] for row in daily_rows]).T
    assert ((forecast - actual) ** 2).sum() <= 0.9 * ((naive - actual) ** 2).sum()


def test_forecast_covers_every_known_client_and_day(spark, awkward_dir):
    daily_rows = fetch_sql_rows(
        "SELECT clientid, day, count(*) FROM {{chats}} GROUP BY ALL", awkward_dir
    )
    counts = Counter(
        {(client, day): chat_count for client, day, chat_count in daily_rows}
    )
    days = [FORECAST_FROM + timedelta(offset) for offset in range(-7, 28)]
    expected = [
        (client, day, counts[client, day], counts[client, days[offset % 7]])
        for client in {client for client, day in counts if day < FORECAST_FROM}
        for offset, day in enumerate(days[7:])
    ]
    forecast_df = queries.forecast_daily_volume(spark, awkward_dir)
    assert_rows(
        forecast_df.filter("forecast_chats BETWEEN 0 AND 1000").drop("forecast_chats"),
        expected,
    )


def test_forecast_captures_weekly_seasonality_and_ignores_outliers_and_future_data(
    spark,
):
    def baseline_volume(day: date) -> int:
        return 40 if day.weekday() < 5 else 10

    rooms = []
    for days_ago in range(-3, 84):
        day = datetime(2024, 3, 3, 12) - timedelta(days_ago)
        rooms += [room(chatendtime=format_export_time(day))] * (
            400 if days_ago in (-2, 3) else baseline_volume(day)
        )
    forecast_df = daily_forecast(typed(spark, rooms), FORECAST_FROM).select(
        "day", "forecast_chats"
    )
    assert all(
        forecast == pytest.approx(baseline_volume(day), rel=0.25)
        for day, forecast in collect_sorted_rows(forecast_df)
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_segments_are_compact_and_assign_users_to_nearest_centroid(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    features_sql = """SELECT userid, count(*), avg((closer = 'bot')::INTEGER),
                       count(*) FILTER (channel = 'whatsapp') / count(*),
                       count(csat_submitted_at) / count(*)
                FROM {{chats}} WHERE userid IS NOT NULL GROUP BY userid"""
    segments_df = queries.user_segments(spark, folder)
    assert_rows(segments_df.drop("segment"), fetch_sql_rows(features_sql, folder))

    users = np.array([row[1:] for row in collect_sorted_rows(segments_df)])
    features, segments = (
        np.column_stack([np.log(users[:, 0]), users[:, 1:4]]),
        users[:, 4],
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((features - centroids[segments.astype(int)]) ** 2).sum() <= 0.6 * (
        features**2
    ).sum()


@pytest.mark.parametrize("users", [[], ["only"], ["two", "alike"]])
def test_uses_single_segment_when_too_few_distinct_feature_vectors(spark, users):
    segments_df = user_segments(typed(spark, [room(userid=user) for user in users]))
    assert_rows(segments_df.select("userid", "segment"), [(user, 0) for user in users])


def test_topics_capture_subject_terms_and_exclude_boilerplate(spark):
    # Vocabulary for synthetic agent comments.
    terms_by_menu = {
        "Delivery": ["parcel", "courier", "tracking", "delayed"],
        "Billing": ["invoice", "refund", "card", "charged"],
        "Account": ["password", "login", "locked", "reset"],
    }
    rng, rooms = random.Random(2), []
    for size, (menu, words) in zip((150, 100, 50), terms_by_menu.items()):
        for _ in range(size):
            comment = (
                f"Customer asked about {' '.join(rng.sample(words, 3))}, case closed"
            )
            rooms.append(room(closedby="Ann", main_menu=menu, closingcomment=comment))
    topics_df = monthly_topics(typed(spark, rooms), count=3).select(
        "topic", "top_terms", "chats"
    )
    topics = [
        (set(terms.split(", ")), chat_count)
        for _, terms, chat_count in collect_sorted_rows(topics_df)
    ]
    assert topics == list(zip(map(set, terms_by_menu.values()), (150, 100, 50)))


def test_detects_small_client_topic_despite_extreme_client_imbalance(spark):
    # Synthetic agent comments, each with its chat count.
    comments = [
        ("big", "Delivery", "parcel courier", 80_000),
        ("big", "Billing", "invoice refund", 80_000),
        ("small", "Clinic", "kitten vaccine", 15),
        ("small", "Clinic", "axolotl", 1),
    ]
    rooms = [
        room(clientid=client, main_menu=menu, closingcomment=f"Asked about {words}")
        | {"closedby": "Ann", "recipeid": str(chat_count)}
        for client, menu, words, chat_count in comments
    ]
    replicated_df = typed(spark, rooms).withColumn(
        "copy", F.expr("explode(sequence(1, int(recipeid)))")
    )
    topics_df = monthly_topics(replicated_df, count=3).filter("clientid = 'small'")
    assert_rows(topics_df.select("top_terms", "chats"), [("kitten, vaccine", 16)])


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_every_commented_chat_is_counted_under_one_topic(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected_sql = """SELECT clientid, month, count(*), 1.0::DOUBLE FROM {{chats}}
                   WHERE closer = 'agent' AND closingcomment IS NOT NULL GROUP BY clientid, month"""
    topics_df = comment_queries.closing_comment_topics(spark, folder)
    totals_df = topics_df.groupBy("clientid", "month").sum("chats", "share")
    assert_rows(totals_df, fetch_sql_rows(expected_sql, folder))
