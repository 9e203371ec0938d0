"""Tests for agent queries with no SQL definition: review sampling and adjusted CSAT scores."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from roomtally.plans.agents import performance, queries
from roomtally.sources.tables import load_rooms
from tests.samples import room, typed
from tests.support import assert_rows, collect_sorted_rows, fetch_sql_rows


def test_review_sample_draws_up_to_five_rooms_per_group_deterministically(
    spark, awkward_dir
):
    sql = """SELECT clientid, month, closedby, list(DISTINCT roomcode) FROM {{chats}}
               WHERE closer = 'agent' GROUP BY ALL"""
    groups = {row[:3]: set(row[3]) for row in fetch_sql_rows(sql, awkward_dir)}
    sample = collect_sorted_rows(queries.review_sample(spark, awkward_dir))
    assert len(set(sample)) == len(sample)
    assert all(
        row[3] in groups[row[:3]] and row[4] == len(groups[row[:3]]) for row in sample
    )
    expected_sizes = {group: min(5, len(codes)) for group, codes in groups.items()}
    assert Counter(row[:3] for row in sample) == expected_sizes
    assert_rows(
        performance.review_sample(load_rooms(spark, awkward_dir).repartition(5)), sample
    )


def test_review_sample_is_not_biased_by_room_code_or_duplicates(spark):
    rooms = [
        room(closedby=f"agent {agent}", roomcode=f"r{code}")
        for agent in range(400)
        for code in [*range(10), *[0] * 10]
    ]
    sample_counts = Counter(
        row[3]
        for row in collect_sorted_rows(performance.review_sample(typed(spark, rooms)))
    )
    # Each room is expected 200 times, with a standard deviation of 10.
    assert len(sample_counts) == 10 and all(
        160 < count < 240 for count in sample_counts.values()
    )


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_adjusted_scores_match_ridge_regression_on_individual_ratings(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    sql = """SELECT clientid, closedby, main_menu, rating FROM {{typed_rooms}}
               WHERE roomstatus = 'RESOLVED' AND closer = 'agent' AND rating BETWEEN 1 AND 5"""
    ratings_by_client = defaultdict(list)
    for client, *rating in fetch_sql_rows(sql, folder):
        ratings_by_client[client].append(rating)

    expected = []
    for client, ratings in ratings_by_client.items():
        agent_labels, menu_labels, scores = (
            np.array(column) for column in zip(*ratings)
        )
        agents = sorted(set(agent_labels))
        indicators = [agent_labels == agent for agent in agents] + [
            menu_labels == m for m in set(menu_labels)
        ]
        design_matrix = np.array(indicators, dtype=float).T
        ridge_matrix = design_matrix.T @ design_matrix + 10 * np.eye(len(indicators))
        effects = np.linalg.solve(
            ridge_matrix, design_matrix.T @ (scores - scores.mean())
        )
        for agent, mask, effect in zip(agents, indicators, effects):
            metrics = (int(mask.sum()), scores[mask].mean(), scores.mean() + effect)
            expected.append((client, str(agent), *metrics))
    assert_rows(queries.agent_adjusted_csat(spark, folder), expected)


def test_adjusted_scores_are_exact_for_ten_thousand_agents(spark):
    # Each agent has one rating per menu value. By symmetry the overall mean is 3, so an agent's
    # effect is its residual sum (+/-2) divided by its rating count plus the ridge penalty (2 + 10).
    csat_fields = {"csatsubmittedat": "04-03-2024 10:01:00"}
    rooms = [
        room(
            closedby=f"a{agent}",
            main_menu=menu,
            csatscore=str(score + 2 * (agent % 2)),
            **csat_fields,
        )
        for agent in range(10_000)
        for menu, score in (("Hard", 1), (None, 3))
    ]
    signs = [(agent, 1.0 if agent % 2 else -1.0) for agent in range(10_000)]
    expected = [
        ("acme", f"a{agent}", 2, 3 + sign, 3 + sign * 2 / 12) for agent, sign in signs
    ]
    assert_rows(performance.adjusted_scores(typed(spark, rooms)), expected)
