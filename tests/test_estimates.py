"""Tests that approximate queries meet their error bounds, even beyond the sketches' exact range."""

import math

import duckdb
import pytest

from roomtally.plans.estimates import queries
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory, awkward_dir) -> str:
    """Replicate the edge-case rooms 40x, with far more users and response times than a sketch holds."""
    folder = tmp_path_factory.mktemp("crowded")
    duckdb.sql(f"""COPY (
            SELECT * EXCLUDE (n) REPLACE (
                if(n % 3 = 0, userid, userid || n) AS userid,
                if(n % 3 = 0, firstagentfirstresponsetime, '0:0:' || n * n % 99991)
                    AS firstagentfirstresponsetime
            )
            FROM (
                SELECT rooms.*, row_number() OVER () AS n
                FROM read_parquet({[f"{awkward_dir}/chat_rooms.parquet"] * 40}) AS rooms
            )
        ) TO '{folder}/chat_rooms.parquet'""")
    return str(folder)


@pytest.fixture(params=["awkward_dir", "crowded_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that keys match and each count (last column) is within 5% or 2, whichever is larger."""
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected) and estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - count) <= max(2, count / 20)
        for key, count in exact_counts.items()
    )


def test_unique_users(spark, folder):
    sql = """SELECT clientid, month, count(*), count(DISTINCT userid) FROM {{chats}}
               GROUP BY CUBE (clientid, month) HAVING count(*) > 0"""
    actual = collect_sorted_rows(queries.approx_unique_users(spark, folder))
    assert_close_counts(actual, fetch_sql_rows(sql, folder))


def test_users_from_daily_summaries(spark, folder):
    sql = """SELECT clientid, grain, date_trunc(grain, day)::DATE,
                      count(DISTINCT day), count(DISTINCT userid)
               FROM (SELECT *, unnest(['week', 'month', 'quarter', 'year']) AS grain FROM {{chats}})
               WHERE userid IS NOT NULL GROUP BY ALL"""
    actual = collect_sorted_rows(
        queries.approx_users_from_daily_summaries(spark, folder)
    )
    assert_close_counts(actual, fetch_sql_rows(sql, folder))


def test_response_percentiles(spark, folder):
    sql = """SELECT ['channel', 'client', '', 'total'][grouping(clientid, chatchannel) + 1],
                      clientid, chatchannel, list(first_response_sec ORDER BY first_response_sec)
               FROM {{typed_rooms}}
               WHERE roomstatus = 'RESOLVED' AND closer = 'agent' AND first_response_sec IS NOT NULL
               GROUP BY ROLLUP (clientid, chatchannel) HAVING count(*) > 0"""
    groups = {row[:3]: row[3] for row in fetch_sql_rows(sql, folder)}
    actual = collect_sorted_rows(queries.approx_response_percentiles(spark, folder))
    assert len(actual) == len(groups)
    for *group, count, p50, p90, p99 in actual:
        response_times = groups[tuple(group)]
        assert count == len(response_times)
        for quantile, estimate in {0.5: p50, 0.9: p90, 0.99: p99}.items():
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            assert (
                response_times[min_rank - 1]
                <= estimate
                <= response_times[math.ceil((quantile + 0.005) * count) - 1]
            )


def test_frequent_users(spark, folder):
    sql = (
        "SELECT userid, count(*) FROM chat_rooms WHERE userid IS NOT NULL GROUP BY ALL"
    )
    exact_counts = dict(fetch_sql_rows(sql, folder))
    total = sum(exact_counts.values())
    actual = collect_sorted_rows(queries.approx_frequent_users(spark, folder))
    assert {user for user in exact_counts if exact_counts[user] >= total / 1000} <= {
        row[0] for row in actual
    }
    for user, estimate, total_rows in actual:
        assert total_rows == total
        assert abs(estimate - exact_counts[user]) <= total / 2000 <= exact_counts[user]
