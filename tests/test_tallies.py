"""Tallies produce the same results whether computed individually or in a single pass."""

from datetime import date

from pyspark.sql import functions as F

from roomtally.operators.tallies import (
    MEMBERS,
    REPEATERS,
    Tally,
    row_count_tally,
    compute_tallies,
)
from tests.samples import create_df
from tests.support import assert_rows

MONDAY = date(2024, 3, 4)
VISITS = [
    ("north", MONDAY, "ann", 1),
    ("north", MONDAY, "ann", 2),
    ("north", MONDAY, "", None),
    ("north", None, None, 6),
    ("north", None, None, None),
    ("south", MONDAY, "ann", None),
]


def test_single_pass_matches_individual_tallies_with_different_groupings(spark):
    visits_df = create_df(
        spark, VISITS, "shop string, day date, user string, score int"
    )
    always_true, score = F.lit(True), F.col("score")
    tallies = {
        "size": row_count_tally(),
        "scores": Tally(
            always_true,
            {"user": F.col("user")},
            counts={"high": score > 1},
            means={"mean": score},
        ).only(F.col("day").isNotNull()),
        "users": Tally(
            always_true,
            counts={"n": always_true},
            member=F.col("user"),
            columns=[MEMBERS, REPEATERS],
        ).split_by("day", F.col("day")),
    }
    expected = {
        "size": [("north", 5), ("south", 1)],
        "scores": [
            ("north", "ann", 1, 1.5),
            ("north", "", 0, None),
            ("south", "ann", 0, None),
        ],
        "users": [
            ("north", MONDAY, 2, 1),
            ("north", None, 0, 0),
            ("south", MONDAY, 1, None),
        ],
    }
    for name, single_pass_df in compute_tallies(
        visits_df, tallies, by=["shop"]
    ).items():
        individual_df = tallies[name].of(visits_df, by=["shop"])
        assert single_pass_df.dtypes == individual_df.dtypes
        assert_rows(single_pass_df, expected[name])
        assert_rows(individual_df, expected[name])
