"""Tests for flow queries with no SQL definition: the Markov chain model and journey clustering."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from roomtally.operators.kmodes import cluster_sets
from roomtally.plans.flows import queries, structure
from tests.samples import room, create_df, typed
from tests.support import assert_rows, collect_sorted_rows, fetch_sql_rows


def group_flows_by_recipe(folder: str) -> dict[str, list[tuple[list[str], bool]]]:
    flows_by_recipe = defaultdict(list)
    sql = "SELECT recipeid, steps, closer = 'agent' FROM {{flows}} WHERE recipeid IS NOT NULL"
    for recipe, steps, closed_by_agent in fetch_sql_rows(sql, folder):
        flows_by_recipe[recipe].append((steps, closed_by_agent))
    return flows_by_recipe


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir", "empty_dir"])
def test_handover_probability_matches_fundamental_matrix_solution(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    expected = []
    for recipe, flows in group_flows_by_recipe(folder).items():
        visits = Counter(step for steps, _ in flows for step in steps)
        step_index = {step: position for position, step in enumerate(visits)}
        transitions, handover = np.zeros((len(step_index), len(step_index))), np.zeros(
            len(step_index)
        )
        for steps, closed_by_agent in flows:
            handover[step_index[steps[-1]]] += closed_by_agent / visits[steps[-1]]
            for step, next_step in zip(steps, steps[1:]):
                transitions[step_index[step], step_index[next_step]] += 1 / visits[step]
        fundamental_matrix = np.linalg.inv(np.eye(len(step_index)) - transitions)
        expected += [
            (recipe, step, visits[step], row @ handover, row.sum() - 1)
            for step, row in zip(step_index, fundamental_matrix)
        ]
    assert_rows(
        queries.flow_handover_probability(spark, folder), expected, tolerance=1e-7
    )


def test_handover_probability_is_accurate_for_long_loops(spark):
    rooms = [
        room(recipeid="1", recipeflow="->".join(["A", "B"] * 20_000), closedby="Ann")
    ]
    expected = [("1", "A", 20_000, 1.0, 39_999.0), ("1", "B", 20_000, 1.0, 39_998.0)]
    assert_rows(
        structure.handover_probability(typed(spark, rooms)), expected, tolerance=1e-7
    )


@pytest.mark.parametrize("steps, laps", [(4001, 1), (20_000, 3)], ids=["chain", "loop"])
def test_handover_probability_is_accurate_for_many_distinct_steps(spark, steps, laps):
    step_names = [f"s{index}" for index in range(steps)]
    flow = "->".join(step_names * laps)
    rooms = [
        room(recipeid="1", recipeflow=flow, closedby=closer)
        for closer in ("Ann", "System")
    ]
    remaining_steps = [laps * steps - 1.0 - position for position in range(steps)]
    expected = [
        ("1", name, 2 * laps, 0.5, remaining)
        for name, remaining in zip(step_names, remaining_steps)
    ]
    assert_rows(
        structure.handover_probability(typed(spark, rooms)), expected, tolerance=1e-7
    )


def test_kmodes_converges_to_stable_assignments(spark):
    rng = np.random.default_rng(1)
    membership = rng.random((300, 12)) < 0.45
    weights = rng.integers(1, 9, 300)
    rows = [
        ("g", n, np.flatnonzero(mask).tolist(), int(weights[n]))
        for n, mask in enumerate(membership)
    ]
    df = create_df(spark, rows, "g string, n int, items array<int>, weight int")
    result = cluster_sets(df, ["g"], "items", "weight", count=4).toArrow().sort_by("n")
    clusters = result["cluster"].to_numpy()
    modes = [
        np.average(membership[clusters == c], 0, weights[clusters == c]) > 0.5
        for c in range(4)
    ]
    distances = (membership[:, None] != np.array(modes)).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).all()
    assert (distances.min(axis=1) == result["distance"].to_numpy()).all()


def test_journey_clustering_recovers_typical_paths_from_variants(spark):
    typical_paths = [
        "Hi->Order->Track->Map->Bye",
        "Hi->Bill->Card->Pay->Receipt",
        "Hi->Help->Wait->Agent",
    ]
    rooms = []
    for size, path in zip((30, 20, 10), typical_paths):
        variants = [f"{path}->Thanks", f"Hi->{path}", path.rpartition("->")[0]]
        closer = "Ann" if "Agent" in path else "System"
        flows = [path] * size + variants
        rooms += [
            room(recipeid="1", recipeflow=flow, closedby=closer) for flow in flows
        ]
    result_df = structure.cluster_journeys(typed(spark, rooms), count=3)
    assert_rows(
        result_df.select("journey", "typical_path", "paths", "chats", "agent_share"),
        [
            (1, typical_paths[0], 4, 33, 0.0),
            (2, typical_paths[1], 4, 23, 0.0),
            (3, typical_paths[2], 4, 13, 1.0),
        ],
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_each_path_is_assigned_to_one_of_at_most_six_clusters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    result_df = queries.flow_journey_clusters(spark, folder)
    journeys_by_recipe = defaultdict(list)
    for recipe, *journey in collect_sorted_rows(
        result_df.select("recipeid", "typical_path", "paths", "chats")
    ):
        journeys_by_recipe[recipe].append(journey)
    flows_by_recipe = group_flows_by_recipe(folder)
    assert journeys_by_recipe.keys() == flows_by_recipe.keys()
    for recipe, flows in flows_by_recipe.items():
        paths = {"->".join(steps) for steps, _ in flows}
        typical_paths, path_counts, chat_counts = zip(*journeys_by_recipe[recipe])
        assert len(typical_paths) <= 6 and set(typical_paths) <= paths
        assert (sum(path_counts), sum(chat_counts)) == (len(paths), len(flows))
