"""Weekly batch job that runs all eight reports for a run date and records their outcomes."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillwatch.reports.brand_alerts import brand_share_shift, follow_up_kept_alerts
from tillwatch.reports.catalogue_work import (
    flagged_items,
    link_audit_sample,
    unlink_events,
)
from tillwatch.reports.new_brands import new_brand_in_category, new_brand_in_state
from tillwatch.reports.run_folder import (
    EMPTY,
    FAILED,
    KEPT,
    OUTCOME_SCHEMA,
    PENDING,
    PUBLISHED,
    SKIPPED,
    ReportOutcome,
    RunFolder,
)
from tillwatch.reports.store_alerts import new_store_monitor
from tillwatch.settings import DEFAULTS, Settings
from tillwatch.sources.csv_files import read_csv, write_csv
from tillwatch.sources.files import Location
from tillwatch.sources.literals import create_literal_df
from tillwatch.sources.tables import Source, open_tables
from tillwatch.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

Publisher = Callable[[SparkSession, Source, Location, Settings], DataFrame]

# Chains run concurrently. Within a chain, a report runs only if its upstream report produced rows.
REPORT_CHAINS: tuple[dict[str, Publisher], ...] = (
    {"flagged_items": flagged_items},
    {"unlink_events": unlink_events},
    {"link_audit_sample": link_audit_sample},
    {"brand_share_shift": brand_share_shift, "new_brand_stores": follow_up_kept_alerts},
    {"new_brand_in_state": new_brand_in_state},
    {"new_brand_in_category": new_brand_in_category},
    {"new_store_monitor": new_store_monitor},
)
REPORTS = tuple(report for chain in REPORT_CHAINS for report in chain)
_MANIFEST = "manifest"


def weekly_monitoring_batch(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
    restart: bool = False,
) -> DataFrame:
    """Publish all eight weekly reports for the run date and return the outcome of each.

    A failed report is recorded with its error and does not stop the others. A rerun overwrites all output
    for the run date. With `restart`, reports completed by a previous attempt are left untouched and
    returned as 'kept', and only the remaining reports run. The outcomes are also written to `manifest`.
    """
    tables, output_dir = open_tables(spark, source), resolve_output_folder(
        spark, output_dir
    )
    folder = RunFolder(spark, output_dir, settings.run_date)
    if not restart:
        # Reset the run state so that stale outcomes are not mistaken for completed work if this run crashes.
        folder.withdraw(_MANIFEST)
        for report in REPORTS:
            folder.record(ReportOutcome(report, PENDING))

    def run(chain: dict[str, Publisher]) -> list[ReportOutcome]:
        return _run_chain(
            list(chain),
            lambda report: chain[report](spark, tables, output_dir, settings),
            folder,
        )

    with ThreadPoolExecutor(len(REPORT_CHAINS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), chain)
            for chain in REPORT_CHAINS
        ]
    outcomes = [outcome for future in futures for outcome in future.result()]
    manifest_df = create_literal_df(spark, map(folder.outcome, REPORTS), OUTCOME_SCHEMA)
    write_csv(manifest_df.coalesce(1), folder.path(_MANIFEST))
    return create_literal_df(spark, outcomes, OUTCOME_SCHEMA)


def _run_chain(
    reports: list[str], publish: Callable[[str], DataFrame], folder: RunFolder
) -> list[ReportOutcome]:
    outcomes = []
    for index, report in enumerate(reports):
        recorded_outcome = folder.outcome(report)
        if recorded_outcome.status in (PUBLISHED, EMPTY, SKIPPED):
            outcomes.append(recorded_outcome._replace(status=KEPT))
            continue
        for downstream_report in reports[index + 1 :]:
            folder.record(ReportOutcome(downstream_report, PENDING))
        no_upstream_rows = bool(outcomes) and not outcomes[-1].row_count
        outcome = (
            ReportOutcome(report, SKIPPED)
            if no_upstream_rows
            else _try_publish(report, publish)
        )
        if outcome.status in (SKIPPED, FAILED):
            folder.withdraw(report)
        folder.record(outcome)
        log.info("%s: %s, %s rows", report, outcome.status, outcome.row_count)
        outcomes.append(outcome)
    return outcomes


def _try_publish(report: str, publish: Callable[[str], DataFrame]) -> ReportOutcome:
    try:
        row_count = publish(report).count()
    except Exception as error:
        log.exception("%s failed", report)
        return ReportOutcome(report, FAILED, error=f"{type(error).__name__}: {error}")
    return ReportOutcome(report, PUBLISHED if row_count else EMPTY, row_count)


def verify_published(
    spark: SparkSession, output_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a completed run's manifest with `csv_records`, the record count read back from each report's CSV."""
    folder = RunFolder(spark, output_dir, settings.run_date)
    records_df = reduce(
        DataFrame.union,
        (
            read_csv(spark, folder.path(report)).select(lit(report))
            for report in filter(folder.has_output, REPORTS)
        ),
        create_literal_df(spark, [], "report string"),
    )
    return (
        read_csv(spark, folder.path(_MANIFEST), OUTCOME_SCHEMA)
        .join(records_df.groupBy("report").count(), "report", "left")
        .select(
            "report",
            "status",
            "row_count",
            coalesce("count", lit(0)).alias("csv_records"),
        )
    )


def publish_and_verify(
    spark: SparkSession,
    source: Source,
    output_dir: Location | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the weekly batch, then return its manifest with the CSV record counts for reconciliation."""
    output_dir = resolve_output_folder(spark, output_dir)
    weekly_monitoring_batch(spark, source, output_dir, settings)
    return verify_published(spark, output_dir, settings)
