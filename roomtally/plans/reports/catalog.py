"""Catalog of the reports produced in a run."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomtally.operators.tallies import Tally
from roomtally.plans.reports import metrics
from roomtally.rooms import filter_not_null, filter_by_month_number


@dataclass(frozen=True)
class Report:
    """A report's aggregation plan and column metadata.

    ``period`` and ``label`` name the key columns, and ``volume`` the count column that sums to
    the report total. ``dated_by`` is the event-time column. ``one_month`` restricts the report
    to the report month, and ``only_dated`` to rooms with a non-null event time.
    """

    plan: Callable[..., Tally]
    period: str | None = None
    label: str | None = None
    volume: str | None = "total_chats"
    dated_by: str = "ended_at"
    one_month: bool = False
    only_dated: bool = False

    @property
    def name(self) -> str:
        return self.plan.__name__

    def tally(self, months: Sequence[int]) -> Tally:
        return self.plan(*months) if self.one_month else self.plan()

    def build(self, rooms: DataFrame, month: int, by: Sequence[str] = ()) -> DataFrame:
        """Build this report on its own from typed rooms."""
        # Filter early: the aggregation drops the same rooms, but only after reading and parsing.
        if self.one_month:
            rooms = filter_by_month_number(rooms, month)
        elif self.only_dated:
            rooms = filter_not_null(rooms, self.dated_by)
        return self.tally([month]).of(rooms, by)


MENU_REPORT = Report(
    metrics.menu_metrics, "month", "main_menu", volume="main_menu_chat_counts"
)

REPORTS = {
    report.name: report
    for report in (
        Report(metrics.chat_metrics, "month", volume="incoming_chats"),
        Report(metrics.channel_metrics, "hour", one_month=True),
        Report(metrics.hourly_metrics, "hour", one_month=True),
        Report(metrics.weekday_metrics, "weekday", one_month=True),
        Report(
            metrics.csat_metrics,
            "month",
            volume="total_triggered_csat",
            dated_by="csat_triggered_at",
            only_dated=True,
        ),
        MENU_REPORT,
        Report(metrics.drops_metrics, label="drops_at", one_month=True),
        Report(metrics.agent_metrics, "month", volume=None),
        Report(metrics.recipe_metrics, "month", "RecipeName"),
        Report(metrics.bot_closure_metrics, label="closing_comment", one_month=True),
    )
}


def select_reports(has_menu: bool) -> list[Report]:
    """Return the reports to run, skipping the menu report if the input has no menu column."""
    return [
        report for report in REPORTS.values() if has_menu or report is not MENU_REPORT
    ]


def report_tallies(months: Sequence[int], has_menu: bool = True) -> dict[str, Tally]:
    """Return the aggregations keyed by report name, ready to be computed together."""
    return {report.name: report.tally(months) for report in select_reports(has_menu)}


def report_cells(
    tables: Mapping[str, DataFrame], by: Sequence[str] = (), value_type: str = "double"
) -> DataFrame:
    """Unpivot and union report tables into long format, with one row per input row and measure."""

    def unpivot(report: Report, table: DataFrame) -> DataFrame:
        keys = (*by, report.period, report.label)
        measures = [
            F.col(name).cast(value_type) for name in table.columns if name not in keys
        ]
        ids = [
            *by,
            F.lit(report.name).alias("report"),
            (F.col(report.period) if report.period else F.lit(None))
            .cast("int")
            .alias("period"),
            (F.col(report.label) if report.label else F.lit(None))
            .cast("string")
            .alias("label"),
        ]
        return table.unpivot(ids, measures, "measure", "value")

    return reduce(
        DataFrame.unionByName, (unpivot(REPORTS[name], tables[name]) for name in tables)
    )
