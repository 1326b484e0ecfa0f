"""The command line: list, run, watch and show streaming jobs, and compute reports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path
from time import sleep

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession

from rillworks.catalog import JOBS, REPORTS, validate_parameter_names, run_jobs
from rillworks.session import start_session
from rillworks.settings import (
    Settings,
    SettingsError,
    parse_credentials,
    parse_settings,
)
from rillworks.storage import create_scratch_folder
from rillworks.streaming.versions import NoOutputError

POLL_INTERVAL_SECONDS = 2


def build_parser() -> argparse.ArgumentParser:
    config_parser = argparse.ArgumentParser(add_help=False)
    config_parser.add_argument(
        "--settings", type=Path, required=True, help="the TOML settings file"
    )
    config_parser.add_argument(
        "--credentials", type=Path, help="a TOML file of storage credentials"
    )

    jobs_parser = argparse.ArgumentParser(add_help=False, parents=[config_parser])
    jobs_parser.add_argument("jobs", nargs="+", choices=JOBS, metavar="JOB")
    jobs_parser.add_argument(
        "--until-drained",
        action="store_true",
        help="stop when the present input is used up",
    )

    display_parser = argparse.ArgumentParser(add_help=False)
    display_parser.add_argument("--rows", type=int, help="the number of rows to print")
    display_parser.add_argument(
        "--truncate", action=argparse.BooleanOptionalAction, help="shorten long values"
    )

    parser = argparse.ArgumentParser(prog="rillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name the jobs and reports")

    def add_command(name: str, action: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add_command("run", _run, jobs_parser)
    add_command("watch", _watch, jobs_parser, display_parser).add_argument(
        "--afresh",
        action="store_true",
        help="neither use nor save the progress of watching",
    )
    show_parser = add_command("show", _show, config_parser, display_parser)
    show_parser.add_argument("job", choices=JOBS, metavar="JOB")
    view_group = show_parser.add_mutually_exclusive_group()
    view_group.add_argument(
        "--set-aside", action="store_true", help="the quarantined or late rows"
    )
    view_group.add_argument(
        "--ledger", action="store_true", help="each batch's late records"
    )
    show_parser.add_argument(
        "--follow", action="store_true", help="again whenever a batch has finished"
    )
    add_command("leftovers", _list_stale_outputs, config_parser).add_argument(
        "job", choices=JOBS, metavar="JOB"
    )
    report_parser = add_command("report", _report, config_parser, display_parser)
    report_parser.add_argument("report", choices=REPORTS, metavar="REPORT")
    report_parser.add_argument(
        "--output", help="a new folder to write Parquet to, instead of printing"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rillworks").setLevel(logging.INFO)
    try:
        settings = parse_settings(args.settings.read_text())
        validate_parameter_names(settings)
        credentials = (
            parse_credentials(args.credentials.read_text()) if args.credentials else {}
        )
        spark = start_session(
            f"rillworks {args.command}", {**settings.spark, **credentials}
        )
        args.action(spark, settings, args)
    except (
        SettingsError,
        NoOutputError,
        FileNotFoundError,
        AnalysisException,
    ) as error:
        parser.exit(2, f"rillworks: {error}\n")
    except KeyboardInterrupt:
        parser.exit(130, "rillworks: stopped\n")


def _list() -> None:
    for title, entries in (("Streaming jobs", JOBS), ("Reports", REPORTS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name}\n      {inspect.getdoc(entry.plan).splitlines()[0]}")


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """start or resume jobs, each with its own output folder and checkpoint"""
    run_jobs(spark, settings, [JOBS[name] for name in args.jobs], args.until_drained)


def _watch(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """print the batches of jobs instead of storing them"""
    if args.afresh:
        scratch_folder = create_scratch_folder(spark, "watch")
        scratch_paths = {
            name: (scratch_folder / name).path for name in ("output", "checkpoints")
        }
        settings = replace(settings, folders=replace(settings.folders, **scratch_paths))
    console_jobs = [JOBS[name].watched(args.rows, args.truncate) for name in args.jobs]
    run_jobs(spark, settings, console_jobs, args.until_drained)


def _show(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """print the result that a job has published, whether or not it is running"""
    job, last_shown_batch_id = JOBS[args.job], None
    read_output = (
        job.set_aside if args.set_aside else job.ledger if args.ledger else job.result
    )
    if not args.follow:
        _print_rows(read_output(spark, settings), args)
    while args.follow:
        if (batch_id := job.last_batch(spark, settings)) != last_shown_batch_id:
            print(f"After batch {batch_id}:")
            try:
                _print_rows(read_output(spark, settings), args)
            except (NoOutputError, PySparkException, Py4JJavaError):
                # The next batch may have replaced the table while it was being read.
                sleep(POLL_INTERVAL_SECONDS)
                if job.last_batch(spark, settings) == batch_id:
                    raise
            last_shown_batch_id = batch_id
        sleep(POLL_INTERVAL_SECONDS)


def _list_stale_outputs(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """name the output folders that a stopped job no longer needs"""
    for folder in JOBS[args.job].leftovers(spark, settings):
        print(folder.path)


def _report(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """compute a report over the stored tables"""
    report_df = REPORTS[args.report].compute(spark, settings)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        _print_rows(report_df, args)


def _print_rows(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows or 20, bool(args.truncate))
