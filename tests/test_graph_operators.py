"""Tests for graph and linear solver operators against reference results, single-task and distributed."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roomtally.operators.components import connected_components
from roomtally.operators.contraction import contract_graph
from roomtally.operators.elimination import solve_system
from roomtally.operators.graphs import describe_nodes
from roomtally.operators.linear import solve
from tests.samples import create_df
from tests.support import assert_rows

EDGES_SCHEMA = "graph string, source string, target string"


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    ]
    result_df = connected_components(create_df(spark, edges * 2, "one int, other int"))
    star_rows = [(node, 100) for node in (*range(101, 300), 500)]
    assert_rows(result_df, [*((node, 0) for node in range(1, 40)), *star_rows])


@pytest.mark.parametrize("max_local_edges", [100, 3], ids=["in_task", "contracted"])
def test_describe_nodes_finds_depths_and_cycles(spark, max_local_edges):
    node_pairs = [(None, "m"), "mc", "cd", "dc", "da", "ab", "ba", "mz", "zz"]
    edges = [("big", *pair) for pair in node_pairs] + [
        ("small", None, ""),
        ("small", "", "x"),
    ]
    edges_df = create_df(spark, edges, EDGES_SCHEMA)
    expected = [
        ("big", "m", 0, "m", 1, False),
        ("big", "c", 1, "c", 2, True),
        ("big", "d", 2, "c", 2, True),
        ("big", "a", 3, "a", 2, True),
        ("big", "b", 4, "a", 2, True),
        ("big", "z", 1, "z", 1, True),
        ("small", "", 0, "", 1, False),
        ("small", "x", 1, "x", 1, False),
    ]
    assert_rows(describe_nodes(edges_df, max_local_edges), expected)


@pytest.mark.parametrize("max_task_terms", [100, 1], ids=["in_task", "contracted"])
def test_solve_matches_numpy(spark, max_task_terms):
    systems = {
        "single": ([[4.0]], [[2.0, 0.0]]),
        "sym:metric": (
            [[5.0, 2, 1], [2, 6, 3], [1, 3, 9]],
            [[1.0, 0], [-2, 0], [3, 0]],
        ),
        "one_sided": (
            [[200.0, -1, 0], [0, 300, -2], [-1, 0, 100]],
            [[1.0, 5], [0, 6], [2, 7]],
        ),
    }
    assert_system_solutions(spark, systems, max_task_terms, tolerance=1e-9)


def test_dense_system_falls_back_to_iterative_solver(spark):
    rng = np.random.default_rng(1)
    weights = rng.random((5, 5))
    rhs = rng.random((5, 2))
    weights[:, 0] *= 50
    matrix = 4 * np.diag(weights.sum(axis=0) + weights.sum(axis=1)) - weights
    assert_system_solutions(
        spark, {"dense": (matrix, rhs)}, max_task_terms=1, tolerance=1e-5
    )


def test_dense_graph_falls_back_to_join_based_traversal(spark):
    edges = [(None, "w"), "za", *product("abcd", repeat=2), *product("wxyz", repeat=2)]
    edges_df = create_df(spark, [("g", *edge) for edge in edges], EDGES_SCHEMA)
    depths = dict(zip("wxyzabcd", (0, 1, 1, 1, 2, 3, 3, 3)))
    expected = [
        ("g", node, depth, "w" if depth < 2 else "a", 4, True)
        for node, depth in depths.items()
    ]
    assert_rows(describe_nodes(edges_df, max_local_edges=3), expected)


def test_deep_graph_contracts_in_few_passes(spark):
    edges = [
        (None, "0000"),
        *((f"{n:04}", f"{n + 1:04}") for n in range(2999)),
        ("2000", "1000"),
    ]
    edges_df = create_df(spark, [("g", *edge) for edge in edges], EDGES_SCHEMA)
    _, layers = contract_graph(
        edges_df.withColumn("weight", F.lit(1)), F.col("weight"), F.min, limit=700
    )
    assert len(layers) <= 5
    cycle_nodes = range(1000, 2001)
    expected = [
        (
            "g",
            f"{n:04}",
            n,
            *(("1000", 1001, True) if n in cycle_nodes else (f"{n:04}", 1, False)),
        )
        for n in range(3000)
    ]
    assert_rows(describe_nodes(edges_df, max_local_edges=700), expected)


def test_large_random_sparse_system_is_solved_in_single_task():
    rng, size = np.random.default_rng(2), 6000
    expected = rng.random((size, 2))
    col_indices = rng.integers(0, size, (size, 10))
    rhs = 10.01 * expected - expected[col_indices].sum(axis=1)
    terms = [("s", row, row, 10.01, rhs[row]) for row in range(size)]
    terms += [
        ("s", row, col, -1.0, np.zeros(2))
        for row in range(size)
        for col in col_indices[row]
    ]
    columns = ["system", "unknown", "other", "coefficient", "constants"]
    result_pdf = solve_system(pd.DataFrame(terms, columns=columns))
    assert np.allclose(np.stack(result_pdf["solution"]), expected, rtol=0, atol=1e-10)


def assert_system_solutions(
    spark, systems: dict, max_task_terms: int, tolerance: float
) -> None:
    terms, expected = [], []
    for name, (matrix, rhs) in systems.items():
        for (row, col), coefficient in np.ndenumerate(matrix):
            constants = [float(value) * (row == col) for value in rhs[row]]
            terms.append((name, f"x{row}", f"x{col}", float(coefficient), constants))
        solution = np.linalg.solve(matrix, rhs).tolist()
        expected += [(name, f"x{row}", *values) for row, values in enumerate(solution)]
    base_schema = "system string, unknown string, other string, coefficient double"
    result_df = solve(
        create_df(spark, terms, f"{base_schema}, constants array<double>"),
        max_task_terms,
    )
    flattened_df = result_df.selectExpr(
        "system", "unknown", "solution[0]", "solution[1]"
    )
    assert_rows(flattened_df, expected, tolerance)
