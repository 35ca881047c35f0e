"""Output folder for one run date's reports and their recorded outcomes."""

import json
import uuid
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from tillwatch.functions.columns import ColumnOrName
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.files import (
    Location,
    join_path,
    exists,
    move_path,
    read_text,
    write_text,
)
from tillwatch.sources.workspace import checkpoint, resolve_output_folder

PENDING = "pending"
PUBLISHED = "published"
EMPTY = "empty"
SKIPPED = "skipped"
FAILED = "failed"
KEPT = "kept"
OUTCOME_SCHEMA = "report string, status string, row_count bigint, error string"


class ReportOutcome(NamedTuple):
    """Status, row count and error message for one report in a run."""

    report: str
    status: str
    row_count: int | None = None
    error: str | None = None


class RunFolder:
    """The `output_dir/run_date=DATE` folder, with one CSV folder and one JSON outcome file per report."""

    def __init__(
        self, spark: SparkSession, output_dir: Location | None, run_date: date
    ):
        self.spark = spark
        self._root = resolve_output_folder(spark, output_dir, f"run_date={run_date}")

    def path(self, *parts: str) -> str:
        """Return a path under this folder."""
        return join_path(self._root, *parts)

    def publish(
        self,
        report: str,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        only_if_rows: bool = False,
        stored: bool = False,
    ) -> DataFrame:
        """Overwrite a report's CSV and return the published rows.

        Unless it is already `stored`, the DataFrame is checkpointed before existing output is touched. Spark's
        job commit makes the new files visible together, so a failed report leaves no partial output.
        """
        df = df if stored else checkpoint(df)
        if only_if_rows and df.isEmpty():
            self.withdraw(report)
        else:
            # The unique tie-breaker avoids skew by letting Spark split heavily duplicated rows across tasks.
            write_csv(
                df.orderBy(*order_by, monotonically_increasing_id()), self.path(report)
            )
        return df.orderBy(*order_by)

    def has_output(self, report: str) -> bool:
        """Return whether the report has complete CSV output, based on its `_SUCCESS` marker."""
        return exists(self.spark, self.path(report, "_SUCCESS"))

    def withdraw(self, report: str) -> None:
        """Archive any existing output under `_withdrawn`, leaving no report folder, as on a first run."""
        if exists(self.spark, self.path(report)):
            move_path(
                self.spark,
                self.path(report),
                self.path("_withdrawn", f"{report}-{uuid.uuid4().hex}"),
            )

    def record(self, outcome: ReportOutcome) -> None:
        """Write a report's outcome as JSON under `outcomes`."""
        write_text(
            self.spark,
            self.path("outcomes", f"{outcome.report}.json"),
            json.dumps(outcome._asdict()),
        )

    def outcome(self, report: str) -> ReportOutcome:
        """Read a report's outcome, defaulting to pending if the file is missing or was truncated by a crash."""
        path = self.path("outcomes", f"{report}.json")
        try:
            return ReportOutcome(
                **json.loads(
                    read_text(self.spark, path) if exists(self.spark, path) else ""
                )
            )
        except json.JSONDecodeError:
            return ReportOutcome(report, PENDING)
