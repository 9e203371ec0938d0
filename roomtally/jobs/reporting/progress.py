"""Track the completed tables of a report run so that an interrupted run can be resumed."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomtally.functions.measures import row_count
from roomtally.plans.reports.catalog import REPORTS
from roomtally.sources import files
from roomtally.sources.report_folders import read_report, report_path
from roomtally.sources.tables import create_empty_table


@dataclass(frozen=True)
class Progress:
    """Progress of one run attempt, tracked with marker files in ``<folder>/progress``.

    Each marker records its run ID, so tables from an earlier run are never treated as complete.
    """

    spark: SparkSession
    folder: str
    run_id: str
    attempt: int

    @classmethod
    def latest(cls, spark: SparkSession, folder: str) -> "Progress | None":
        """Return the most recently started attempt in ``folder``, if any."""
        marker = files.read_metadata_file(spark, f"{folder}/progress/run").split()
        return cls(spark, folder, marker[0], int(marker[1])) if marker else None

    @classmethod
    def begin(cls, spark: SparkSession, folder: str, resume: bool) -> "Progress":
        """Start a new run or, with ``resume``, the next attempt of the folder's latest run."""
        previous = cls.latest(spark, folder) if resume else None
        run_id, attempt = (
            (previous.run_id, previous.attempt + 1) if previous else (uuid4().hex, 1)
        )
        progress = cls(spark, folder, run_id, attempt)
        progress._sign("run")
        return progress

    def finish(self, report: str) -> None:
        """Mark a report as fully written."""
        self._sign(report)

    def finished_by(self, report: str) -> int | None:
        """Return this run's attempt that completed ``report``, or None if incomplete or missing."""
        if not files.exists(self.spark, report_path(self.folder, report)):
            return None
        marker = files.read_metadata_file(
            self.spark, f"{self.folder}/progress/{report}"
        ).split()
        return int(marker[1]) if marker[:1] == [self.run_id] else None

    def _sign(self, name: str) -> None:
        marker = f"{self.run_id} {self.attempt}"
        files.write_note(self.spark, f"{self.folder}/progress/{name}", marker)


def get_finished_reports(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each report completed by the folder's latest run to the attempt that wrote it."""
    progress = Progress.latest(spark, folder)
    attempts = {name: progress and progress.finished_by(name) for name in REPORTS}
    return {name: attempt for name, attempt in attempts.items() if attempt}


def summarize_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the stored reports completed by the folder's latest run.

    ``total`` is the sum of the report's volume, and ``attempt`` is the attempt that wrote it.
    """
    summary = create_empty_table(
        spark, "report string, row_count bigint, total bigint, attempt int"
    )
    for name, attempt in get_finished_reports(spark, folder).items():
        volume = REPORTS[name].volume
        total = F.zeroifnull(F.sum(volume)) if volume else F.lit(None)
        report = read_report(spark, folder, name)
        summary = summary.union(
            report.agg(F.lit(name), row_count(), total, F.lit(attempt))
        )
    return summary
