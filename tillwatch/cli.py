"""Command-line interface: `python -m tillwatch JOB --source DIR --output DIR --run-date DATE`."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from tillwatch.jobs import Job, discover_jobs, get_job_description, accepts_parameter
from tillwatch.reports.batch import publish_and_verify, weekly_monitoring_batch
from tillwatch.reports.run_folder import FAILED
from tillwatch.session import build_session
from tillwatch.settings import Settings
from tillwatch.sources.csv_files import write_csv
from tillwatch.sources.files import join_path
from tillwatch.sources.parquet_tables import write_table
from tillwatch.sources.tables import Tables
from tillwatch.streaming.runner import Pace

_WRITERS = {"parquet": write_table, "csv": write_csv}


def _add_options(command: argparse.ArgumentParser, job: Job) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder or URI that holds the source tables as NAME.parquet"
    )
    source_group.add_argument(
        "--database", help="database in Spark's catalog that holds the source tables"
    )
    if accepts_parameter(job, "output_dir"):
        command.add_argument(
            "--output",
            required=True,
            help="folder in which the job keeps what it writes",
        )
    if accepts_parameter(job, "settings"):
        command.add_argument(
            "--run-date",
            required=True,
            type=date.fromisoformat,
            help="day that the run stands for",
        )
        command.add_argument(
            "--settings",
            type=Path,
            help="JSON file with the settings that differ from the defaults",
        )
    if accepts_parameter(job, "restart"):
        command.add_argument(
            "--restart",
            action="store_true",
            help="run only what an earlier attempt left unfinished",
        )
    if accepts_parameter(job, "pace"):
        command.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep running and look for new rows",
        )
    command.add_argument(
        "--result",
        help="write the returned rows to RESULT/JOB instead of showing the first ones",
    )
    command.add_argument(
        "--format", choices=_WRITERS, default="parquet", help="file format of --result"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwatch", description="Monitoring of retail sales and catalogue links."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        command = subparsers.add_parser(
            name, help=get_job_description(job), description=get_job_description(job)
        )
        command.set_defaults(job=job, name=name)
        _add_options(command, job)
    return parser


def _build_job_arguments(options: argparse.Namespace) -> dict:
    job_kwargs = {}
    if "output" in options:
        job_kwargs["output_dir"] = options.output
    if "run_date" in options:
        overrides = (
            json.loads(options.settings.read_text(encoding="utf-8"))
            if options.settings
            else {}
        )
        job_kwargs["settings"] = replace(
            Settings.from_mapping(overrides), run_date=options.run_date
        )
    if "restart" in options:
        job_kwargs["restart"] = options.restart
    if "every" in options:
        job_kwargs["pace"] = Pace(every_seconds=options.every)
    return job_kwargs


def _has_failed_reports(job: Job, result: DataFrame) -> bool:
    return (
        job in (weekly_monitoring_batch, publish_and_verify)
        and not result.filter(result.status == FAILED).isEmpty()
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if any weekly batch report failed, so schedulers can detect the failure."""
    options = _build_parser().parse_args(argv)
    job_kwargs = _build_job_arguments(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session()
    result = options.job(
        spark,
        options.source or Tables.in_catalog(spark, options.database),
        **job_kwargs
    )
    if options.result:
        _WRITERS[options.format](result, join_path(options.result, options.name))
    else:
        result.show(truncate=60)
    return int(_has_failed_reports(options.job, result))
