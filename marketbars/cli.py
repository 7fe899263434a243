"""Analyse market price bars with Spark."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketbars.functions.dates import REVIEW_PERIOD, Period
from marketbars.operators import company_analysis, file_reports, ingestion
from marketbars.plans.catalog import JOBS
from marketbars.session import create_session
from marketbars.sources.outputs import compute_fingerprint, write_tables
from marketbars.sources.price_files import read_price_lines, stream_price_files
from marketbars.streaming.price_files import load_available


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile each price file and compare the files of each folder."""
    lines = read_price_lines(spark, args.paths)
    period = Period(args.start, args.end)
    tables = file_reports.explore_files(lines, period)
    return write_tables(tables, args.output, compute_fingerprint(lines, period))[
        "summary"
    ]


def calendar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report each price file by week, month and year, with its daily changes and candles."""
    lines = read_price_lines(spark, args.paths)
    tables = file_reports.file_calendars(
        lines, args.month.year, args.month.month
    )._asdict()
    return write_tables(tables, args.output, compute_fingerprint(lines, args.month))[
        "calendar"
    ]


def forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and score a next-close regression for each price file."""
    lines = read_price_lines(spark, args.paths)
    tables = file_reports.forecast_files(lines)._asdict()
    return write_tables(tables, args.output, compute_fingerprint(lines))["scores"]


def ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the bars of price files for 'run', and quarantine the other lines."""
    return ingestion.ingest_files(read_price_lines(spark, args.paths), args.output)


def analyse(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest price files, and work out each company's weekly means, candles and correlations."""
    lines = read_price_lines(spark, args.paths)
    pairs = list(map(tuple, args.pair))
    tables = company_analysis.analyse_files(lines, args.output, pairs)
    return write_tables(tables, args.output, compute_fingerprint(lines, *pairs))[
        "companies"
    ]


def load_new(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Append the rows of the price files that have appeared in a folder since the last run."""
    stream_df = stream_price_files(spark, args.folder)
    return ingestion.summarise_load(load_available(stream_df, args.output))


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the jobs over a folder of input tables."""
    job = JOBS[args.job]
    if job.stores_tables:
        return job.run(spark, args.data, output_dir=args.output)
    return write_tables({args.job: job.run(spark, args.data)}, args.output)[args.job]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        width = max(map(len, JOBS))
        print(
            *(f"{name:{width}}  {job.purpose}" for name, job in JOBS.items()), sep="\n"
        )
    else:
        args.action(create_session(f"marketbars {args.command}"), args).show(
            truncate=40
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketbars", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' knows.")

    parsers = {}
    for action in (explore, calendar, forecast, ingest, analyse, load_new, run):
        name = action.__name__.replace("_", "-")
        help_text = action.__doc__
        parsers[action] = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        parsers[action].add_argument(
            "--output", required=True, help="folder to write to"
        )
        parsers[action].set_defaults(action=action)

    for action in (explore, calendar, forecast, ingest, analyse):
        parsers[action].add_argument(
            "paths", nargs="+", help="CSV files, folders or globs"
        )
    parsers[explore].add_argument(
        "--start", default=REVIEW_PERIOD.start, help="first date"
    )
    parsers[explore].add_argument("--end", default=REVIEW_PERIOD.end, help="last date")
    parsers[calendar].add_argument(
        "--month",
        type=lambda value: datetime.strptime(value, "%Y-%m"),
        default="2019-05",
        help="the month of the daily candles, as YYYY-MM",
    )
    parsers[analyse].add_argument(
        "--pair",
        nargs=2,
        action="append",
        default=[],
        help="two more companies to correlate",
    )
    parsers[load_new].add_argument(
        "folder", help="folder in which CSV files are dropped off"
    )
    parsers[run].add_argument(
        "job", choices=JOBS, metavar="job", help="a name from 'list'"
    )
    parsers[run].add_argument(
        "--data", required=True, help="folder of tables, or of an ingestion"
    )
    return parser
