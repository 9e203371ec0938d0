"""Tests comparing ordered-row operators with brute-force results on default and hot-key paths."""

import itertools
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roomtally.operators import chunks
from roomtally.operators.chunks import HotKeys
from roomtally.operators.history import build_version_history
from roomtally.operators.percentiles import exact_percentiles
from roomtally.operators.sequences import with_next, with_next_event
from roomtally.operators.spans import merge_spans
from tests.samples import create_df
from tests.support import assert_rows, disable_partition_coalescing, get_physical_plan

KEYS = ["hot"] * 6 + ["warm", "warm", "", "rare"]

parametrize_hot_keys = pytest.mark.parametrize(
    "hot",
    [HotKeys("key"), HotKeys("key", ["hot", "", "absent"])],
    ids=["plain", "chunked"],
)


@pytest.fixture(autouse=True)
def spread(spark):
    with disable_partition_coalescing(spark):
        yield


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


def group_by_key(rows) -> dict[str, list[tuple]]:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def test_detects_hot_key_and_splits_it_into_balanced_chunks(spark):
    key = F.when(F.col("id") % 3 == 0, "guest").otherwise(F.col("id").cast("string"))
    df = spark.range(30_000).withColumn("key", key)
    assert HotKeys.of(df, "key").values == ["guest"]
    chunked_df = chunks.assign_chunks(
        df.filter("key = 'guest'"), ["key"], ["id"], chunked=True
    )
    sizes = [size for _, size in chunked_df.groupBy(chunks.CHUNK).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2000


def test_non_skewed_keys_require_single_shuffle(spark):
    df = create_df(spark, [("a", 1, "x")], "key string, at int, room string")
    matched_df = with_next_event(df, df, ["key"], "at", HotKeys("key"), unlike="room")
    assert get_physical_plan(matched_df).count("Exchange") == 1


@parametrize_hot_keys
def test_with_next(spark, rng, hot):
    rows = sorted({(rng.choice(KEYS), rng.randrange(150)) for _ in range(200)})
    result_df = hot.apply(
        create_df(spark, rows, "key string, at int"),
        lambda df, chunked: with_next(df, ["key"], ["at"], chunked),
    )
    expected = [
        (
            key,
            ts,
            min(
                (other_ts for (other_ts,) in timestamps if other_ts > ts), default=None
            ),
        )
        for key, timestamps in group_by_key(rows).items()
        for (ts,) in timestamps
    ]
    assert_rows(
        result_df.select("key", "at", F.col("next.at").alias("next_at")), expected
    )


@parametrize_hot_keys
@pytest.mark.parametrize("inclusive, unlike", [(False, "room"), (True, None)])
def test_with_next_event(spark, rng, hot, inclusive, unlike):
    def generate_rows(count: int) -> list[tuple]:
        rooms = ["same"] * 12 + ["b", "z"]
        return [
            (rng.choice(KEYS), rng.randrange(40), rng.choice(rooms))
            for _ in range(count)
        ]

    def find_next_event(key, ts, room) -> tuple:
        candidates = [
            event for event in group_by_key(events)[key] if event[0] > ts - inclusive
        ]
        return min(
            (e for e in candidates if not unlike or e[1] != room), default=(None, None)
        )

    probes = generate_rows(300)
    events = generate_rows(50)
    input_dfs = (
        create_df(spark, rows, "key string, at int, room string")
        for rows in (probes, events)
    )
    result_df = with_next_event(
        *input_dfs, ["key"], "at", hot, inclusive=inclusive, unlike=unlike
    )
    result_df = result_df.selectExpr(
        "key", "at", "room", "next.at AS next_at", "next.room AS next_room"
    )
    assert_rows(
        result_df, [(*probe, *find_next_event(*probe)) for probe in set(probes)]
    )


@parametrize_hot_keys
def test_build_version_history(spark, rng, hot):
    rows, state = [], None
    for ts in range(300):
        if ts not in range(100, 220) and rng.random() < 0.3:
            state = rng.choice([None, "open", "closed"])
        rows.append((rng.choice(KEYS), ts, state))
    expected = []
    for key, group in group_by_key(rows).items():
        starts = [next(run) for _, run in itertools.groupby(group, lambda row: row[1])]
        ends = [ts for ts, _ in starts[1:]] + [None]
        expected += [
            (key, i + 1, state, ts, ends[i]) for i, (ts, state) in enumerate(starts)
        ]
    result_df = hot.apply(
        create_df(spark, rows, "key string, at int, state string"),
        lambda df, chunked: build_version_history(
            df, ["key"], "at", ["state"], chunked
        ),
    )
    assert_rows(result_df, expected)


def test_exact_percentiles(spark, rng):
    rows = [
        (
            rng.choice(KEYS),
            rng.choice([0, -3, rng.randrange(50), rng.randrange(-(2**43), 2**43)]),
        )
        for _ in range(500)
    ] + [("single", 7)]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "greatest": 100}
    expected = []
    for key, group in group_by_key(rows).items():
        values = sorted(value for (value,) in group)
        quantiles = [
            values[math.ceil(len(values) * p / 100) - 1] for p in percentiles.values()
        ]
        expected.append((key, len(values), *quantiles))
    df = create_df(spark, rows, "key string, value bigint")
    assert_rows(exact_percentiles(df, ["key"], "value", percentiles), expected)


def test_merge_spans(spark, rng):
    max_gap, rows = timedelta(hours=2), []
    for _ in range(150):
        start = datetime(2024, 3, 1) + timedelta(hours=rng.randrange(900))
        rows.append(
            (
                rng.choice(KEYS),
                start,
                start + timedelta(hours=rng.choice([0, 1, 30])),
                1,
            )
        )
    expected = []
    for key, start, end, count in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + max_gap:
            _, start, prev_end, prev_count = expected.pop()
            end = max(end, prev_end)
            count = count + prev_count
        expected.append((key, start, end, count))
    df = create_df(
        spark, rows, "key string, start timestamp_ntz, end timestamp_ntz, n int"
    )
    assert_rows(merge_spans(df, ["key"], "start", "end", max_gap), expected)
