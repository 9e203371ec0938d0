"""Grouped counts and means that can be computed together in a single scan."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.functions.measures import count_where, sum_columns
from roomtally.sources.scratch import materialize

MEMBERS, REPEATERS = "members", "repeaters"

_MEMBER = "_member"


@dataclass(frozen=True, eq=False)
class Tally:
    """An aggregation spec that filters rows by ``where`` and groups them by ``keys``.

    ``counts`` defines conditional row counts, and ``means`` defines averages of non-null values.

    An optional string ``member`` column, such as the user ID, adds two metrics. ``members`` is
    the distinct count of non-null members. ``repeaters`` is the number of those whose first
    ``counts`` metric exceeds 1; it is null if no member exceeds 1, including the null member.

    ``columns``, if given, are expressions over these metrics that replace them in the output,
    following the key columns.
    """

    where: Column
    keys: Mapping[str, Column] = field(default_factory=dict)
    counts: Mapping[str, Column] = field(default_factory=dict)
    means: Mapping[str, Column] = field(default_factory=dict)
    member: Column | None = None
    columns: Sequence[Column | str] = ()

    def of(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute this tally on its own. ``by`` adds grouping columns, such as the client ID."""
        member_cols = {} if self.member is None else {_MEMBER: self.member}
        amounts = self._amounts()
        facts = rows.filter(self.where).select(
            *by, *_alias_columns({**self.keys, **member_cols, **amounts})
        )
        return self._finish(
            _aggregate_facts(facts, [*by, *self.keys], list(amounts)), by
        )

    def only(self, condition: Column) -> "Tally":
        """Return a copy with an additional filter condition."""
        return replace(self, where=self.where & condition)

    def split_by(self, name: str, key: Column) -> "Tally":
        """Return a copy with ``key`` prepended to the grouping keys."""
        return replace(self, keys={name: key, **self.keys})

    def _amounts(self) -> dict[str, Column]:
        """Return the per-row values to sum, as doubles (exact for counts up to 9e15)."""
        amounts = dict(self.counts)
        for name, value in self.means.items():
            amounts |= {f"{name}_sum": value, f"{name}_count": value.isNotNull()}
        return {name: amount.cast("double") for name, amount in amounts.items()}

    def _finish(self, totals: DataFrame, by: Sequence[str]) -> DataFrame:
        metrics = {
            **{name: F.zeroifnull(name).cast("bigint") for name in self.counts},
            **{
                name: F.try_divide(f"{name}_sum", f"{name}_count")
                for name in self.means
            },
        }
        return totals.withColumns(metrics).select(
            *by, *self.keys, *(self.columns or metrics)
        )


def row_count_tally() -> Tally:
    """Return a tally with the total row count in a ``rows`` column."""
    return Tally(where=F.lit(True), counts={"rows": F.lit(True)})


def compute_tallies(
    rows: DataFrame, tallies: Mapping[str, Tally], by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Compute several tallies in one scan. Their keys must round-trip through a string cast.

    Each row is unpivoted into one fact per matching tally. All facts share a schema, so a single
    aggregation sums them before the shuffle, and only the totals are materialized.
    """
    amounts = {name: tally._amounts() for name, tally in tallies.items()}

    def build_fact(name: str, tally: Tally) -> Column:
        keys = F.array([key.cast("string") for key in tally.keys.values()]).cast(
            "array<string>"
        )
        member = F.lit(tally.member).cast("string")
        struct_fields = {
            "keys": keys,
            _MEMBER: member,
            "amounts": F.array(*amounts[name].values()),
        }
        return F.when(tally.where, F.struct(*_alias_columns(struct_fields))).alias(name)

    def unpack_array(field_name: str, size: int) -> dict[str, Column]:
        return {
            f"_{field_name}_{index}": F.get(f"_fact.{field_name}", index)
            for index in range(size)
        }

    key_cols = unpack_array("keys", max(len(tally.keys) for tally in tallies.values()))
    amount_cols = unpack_array("amounts", max(map(len, amounts.values())))
    facts = (
        rows.unpivot(
            list(by), [build_fact(*item) for item in tallies.items()], "_tally", "_fact"
        )
        .filter(F.col("_fact").isNotNull())
        .select(
            *by, "_tally", f"_fact.{_MEMBER}", *_alias_columns(key_cols | amount_cols)
        )
    )
    totals = materialize(
        _aggregate_facts(facts, [*by, "_tally", *key_cols], list(amount_cols))
    )

    def extract_result(name: str, tally: Tally) -> DataFrame:
        typed_keys = zip(key_cols, rows.select(_alias_columns(tally.keys)).dtypes)
        tally_cols = {
            key: F.col(source_col).cast(dtype)
            for source_col, (key, dtype) in typed_keys
        }
        tally_cols |= {
            amount: F.col(source_col)
            for source_col, amount in zip(amount_cols, amounts[name])
        }
        return tally._finish(
            totals.filter(F.col("_tally") == name).withColumns(tally_cols), by
        )

    return {name: extract_result(name, tally) for name, tally in tallies.items()}


def _aggregate_facts(
    facts: DataFrame, keys: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Sum ``amounts`` by ``keys``, adding member and repeater counts if there is a member column.

    Facts are grouped by member first; partial aggregation reduces a hot member to one row per task.
    """
    sum_exprs = sum_columns(*amounts)
    if _MEMBER not in facts.columns:
        return facts.groupBy(*keys).agg(*sum_exprs)
    is_repeater = F.col(amounts[0]) > 1
    repeater_count = F.when(
        F.bool_or(is_repeater), count_where(is_repeater & F.col(_MEMBER).isNotNull())
    )
    return (
        facts.groupBy(*keys, _MEMBER)
        .agg(*sum_exprs)
        .groupBy(*keys)
        .agg(
            *sum_exprs, F.count(_MEMBER).alias(MEMBERS), repeater_count.alias(REPEATERS)
        )
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
