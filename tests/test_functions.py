"""Tests for column functions that parse and classify values. Malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roomtally.functions import csv_text, dates, flows, labels, parsing, text
from roomtally.sources.tables import create_local_table
from tests.samples import INVALID_TIMESTAMPS
from tests.support import configured


def evaluate(spark, column_fn, values) -> dict:
    """Apply a column function to each value and return an input-to-output mapping."""
    df = create_local_table(spark, value=list(values))
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def assert_evaluates_to(spark, column_fn, expected: dict) -> None:
    assert evaluate(spark, column_fn, expected) == expected


@pytest.fixture(params=["true", "false"])
def any_mode(spark, request):
    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_parse_time_requires_exact_format(any_mode):
    valid = {
        "29-02-2024 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "01-01-1970 00:00:00": datetime(1970, 1, 1),
    }
    invalid = dict.fromkeys(
        [None, "29-02-2023 10:00:00", "01-13-2024 10:00:00", *INVALID_TIMESTAMPS]
    )
    assert_evaluates_to(any_mode, parsing.parse_time, valid | invalid)


def test_parse_time_is_unaffected_by_daylight_saving(spark):
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_evaluates_to(
            spark,
            lambda col: F.hour(parsing.parse_time(col)),
            {"10-03-2024 02:30:00": 2},
        )


def test_parse_duration_reads_first_three_fields_as_integers(any_mode):
    valid = {
        "00:01:30": 90,
        "30:00:05": 108_005,
        "1:2:3:x": 3723,
        "00:00:-5": -5,
        " +1 : 0 : 07 ": 3607,
        "2147483647:00:00": 2147483647 * 3600,
    }
    invalid = [
        None,
        "",
        "00:01",
        "00::05",
        "00:00:01.5",
        "2147483648:00:00",
        "00:00:09\n",
    ]
    assert_evaluates_to(
        any_mode, parsing.parse_duration, valid | dict.fromkeys(invalid)
    )


def test_parse_decimal_accepts_only_plain_notation(any_mode):
    valid = {"4": 4.0, "4.50": 4.5, " -1 ": -1.0, "+10": 10.0}
    invalid = [None, "", "NaN", "Infinity", "4/5", ".5", "5.", "1e0", "4d", "4\n"]
    assert_evaluates_to(any_mode, parsing.parse_decimal, valid | dict.fromkeys(invalid))


def test_device_family_matches_case_sensitive_prefix(spark):
    families = {
        "Androi": "android",
        "iOS 17": "ios",
        "macO": "macos",
        "Window 95": "windows",
    }
    unmatched = dict.fromkeys(["android", "iPadOS", " iOS", ""], "other")
    assert_evaluates_to(
        spark, labels.device_family, families | unmatched | {None: None}
    )


def test_last_step_preserves_whitespace(spark):
    assert_evaluates_to(
        spark,
        flows.last_step,
        {"A -> B ": " B ", "A": "A", "A->": "", "": "", None: None},
    )


def test_flow_steps_trims_whitespace_and_drops_empty_steps(spark):
    expected = {
        " A -> B->->C c-> ": ["A", "B", "C c"],
        "A-->B>": ["A-", "B>"],
        "-> ->": [],
    }
    assert_evaluates_to(spark, flows.flow_steps, expected)


def test_comments_are_normalized_and_tokenized(spark):
    assert_evaluates_to(
        spark, text.folded, {"CAFÉ Ok": "café ok", "Plain": "plain", None: None}
    )
    assert_evaluates_to(
        spark, text.template, {" case\t#12a  closed\n": "case # closed", " \t": None}
    )
    assert_evaluates_to(
        spark,
        text.terms,
        {"an order, an order 4you 配送状況": ["order", "you", "配送状況"]},
    )


def test_months_up_to_crosses_year_boundary():
    expected = [date(2024, 2, 1), date(2024, 1, 1), date(2023, 12, 1)]
    assert dates.months_up_to(date(2024, 2, 29), 3) == expected


def parsed_csv(content):
    return F.transform(csv_text.records(content), csv_text.fields)


def test_csv_text_round_trips(spark):
    rng = random.Random(5)
    tokens = [
        "a",
        "b c",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\\",
        " ",
        "é👍",
        "\x00",
        "\x1f",
        "#",
    ]
    expected = {}
    for _ in range(400):
        rows = [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(rng.randrange(1, 5))
        ]
        content = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_terminator = rng.choice(["\n", "\r\n", "\n\n"])
        csv.writer(content, quoting=quoting, lineterminator=line_terminator).writerows(
            rows
        )
        expected[rng.choice(["", "\ufeff"]) + content.getvalue()] = rows
    assert_evaluates_to(spark, parsed_csv, expected)


def test_csv_text_handles_unescaped_quotes_and_long_fields(spark):
    long_text = 'say "no",\n' * 50_000
    escaped = long_text.replace('"', '""')
    expected = {
        'a 5" screen,b\nc,7" screen': [['a 5" screen', "b"], ["c", '7" screen']],
        f'x,"{escaped}"\ny,z': [["x", long_text], ["y", "z"]],
    }
    assert_evaluates_to(spark, parsed_csv, expected)
