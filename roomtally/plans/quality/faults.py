"""Row-level validation rules for rooms."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally import schema
from roomtally.functions import labels
from roomtally.rooms import standardize_columns, typed_rooms


def with_validation_errors(raw: DataFrame) -> DataFrame:
    """Add a ``faults`` column of comma-separated failed check names, empty for valid rows."""
    errors = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in _validation_checks().items())
    )
    return typed_rooms(raw).select(
        *standardize_columns(raw).columns, errors.alias("faults")
    )


def _validation_checks() -> dict[str, Column]:
    triggered_at = F.col("csat_triggered_at")
    submitted_at = F.col("csat_submitted_at")
    return {
        "no_roomcode": ~labels.has_roomcode(),
        "bad_time": _any_malformed(schema.TIME_COLUMNS),
        "bad_duration": _any_malformed(schema.DURATION_COLUMNS),
        "bad_score": _any_malformed(schema.SCORE_COLUMNS)
        | ~labels.is_valid_score(F.col("csat_score")),
        "resolved_without_end": labels.is_resolved() & F.col("chatendtime").isNull(),
        "answer_without_survey": submitted_at.isNotNull() & triggered_at.isNull(),
        "answer_before_survey": submitted_at < triggered_at,
        "ended_after_export": F.col("ended_at") > F.col("exported_at"),
    }


def _any_malformed(columns: Mapping[str, str]) -> Column:
    checks = (
        F.col(raw).isNotNull() & F.col(typed).isNull() for raw, typed in columns.items()
    )
    return reduce(operator.or_, checks)
