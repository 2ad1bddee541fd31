"""The commands' arguments, and the program's entry point."""

import datetime as dt
import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from tallyworks.catalog import QUERIES
from tallyworks.cli import commands
from tallyworks.errors import TallyworksError
from tallyworks.functions.dates import date_pattern
from tallyworks.plans.snapshots.polling import PollWindow
from tallyworks.session import build_session
from tallyworks.sources.tables import REPORTING_DATE

_TABLES_HELP = "folder with the input tables as <name>.parquet"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A failed check or an unreadable input gives exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        args.run(build_session(dict(args.conf)), args)
    except TallyworksError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tallyworks", description="Back-office data jobs on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> ArgumentParser:
        added = subparsers.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added

    for add in (
        _upsert_commands,
        _snapshot_commands,
        _stream_command,
        _model_commands,
        _queries,
    ):
        add(command)
    return parser


def _upsert_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    backfill = command(commands.backfill)
    refresh = command(commands.refresh)
    store_rates = command(commands.store_rates)
    load_claims = command(commands.load_claims)
    revise = command(commands.revise)
    reclassify = command(commands.reclassify_claims)
    for job in (backfill, revise, refresh, store_rates, load_claims):
        place = job.add_mutually_exclusive_group(required=True)
        place.add_argument("--tables", help=_TABLES_HELP)
        place.add_argument(
            "--database", help="JDBC URL of a database with the inputs and target"
        )
        job.add_argument(
            "--database-options", type=Path, help="JSON file of JDBC options"
        )
        job.add_argument(
            "--connections", type=int, default=8, help="parallel JDBC connections"
        )
        job.add_argument(
            "--target", required=True, help="folder, or table in the database"
        )
    for job in (backfill, revise, refresh, store_rates):
        job.add_argument(
            "--as-of", type=dt.date.fromisoformat, help="default: today in UTC"
        )
        job.add_argument(
            "--strict", action="store_true", help="stop at any rejected input"
        )
        job.add_argument("--rejects", help="folder for reports of rejected input")
    for job in (backfill, revise, store_rates):
        place = job.add_mutually_exclusive_group()
        place.add_argument(
            "--catalogue-tables", help="another folder, for products alone"
        )
        place.add_argument(
            "--catalogue-database", help="another JDBC URL, for products alone"
        )
        job.add_argument(
            "--catalogue-options", type=Path, help="JSON file of its JDBC options"
        )
    revise.add_argument(
        "--workbooks", required=True, help="folder of uploaded xlsx files"
    )
    backfill.add_argument(
        "--workbooks", help="folder of xlsx files to use for profit_sheet"
    )
    refresh.add_argument(
        "--rates", help="table from store-rates to use for stored_unit_profit"
    )
    reclassify.add_argument("--tables", required=True, help=_TABLES_HELP)
    reclassify.add_argument(
        "--target", required=True, help="folder of the claims table"
    )
    for job in (load_claims, reclassify):
        job.add_argument(
            "--export", required=True, help="CSV file, or folder of its parts"
        )
        _add_claim_rule_options(job)


def _snapshot_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    ingest = command(commands.ingest_snapshots)
    poll = command(commands.poll_snapshots)
    for job in (ingest, poll):
        job.add_argument(
            "--root", required=True, help="folder that holds the download folders"
        )
        job.add_argument("--log", required=True, help="folder of the snapshot log")
    ingest.add_argument(
        "--folder", action="append", default=[], help="watch only this folder"
    )
    ingest.add_argument(
        "--start", type=dt.datetime.fromisoformat, help="wait until this time"
    )
    ingest.add_argument(
        "--end", type=dt.datetime.fromisoformat, help="stop at this time"
    )
    _add_trigger_options(ingest)
    poll.add_argument(
        "--day", type=dt.date.fromisoformat, help="default: every day with a report"
    )
    usual = PollWindow()
    poll.add_argument(
        "--start", type=dt.time.fromisoformat, default=usual.start, help="first poll"
    )
    poll.add_argument(
        "--end", type=dt.time.fromisoformat, default=usual.end, help="end of polling"
    )
    poll.add_argument(
        "--period", type=_seconds, default=usual.period, help="seconds between polls"
    )
    poll.add_argument(
        "--wait", type=_seconds, default=usual.wait, help="seconds for a download"
    )


def _stream_command(command: Callable[[Callable], ArgumentParser]) -> None:
    stream = command(commands.stream)
    stream.add_argument("job", choices=commands.STREAMS)
    stream.add_argument("--landing", required=True, help="folder where input lands")
    stream.add_argument("--folder", required=True, help="the job's own folder")
    stream.add_argument("--tables", help=f"{_TABLES_HELP}, for daily-profit and claims")
    stream.add_argument("--model", help="stored model, for churn-scores")
    _add_claim_rule_options(stream)
    _add_trigger_options(stream)


def _model_commands(command: Callable[[Callable], ArgumentParser]) -> None:
    fit, score, evaluate = map(
        command, (commands.fit, commands.score, commands.evaluate)
    )
    fit.add_argument("kind", choices=commands.MODELS)
    fit.add_argument("--tables", required=True, help=_TABLES_HELP)
    for job in (fit, score):
        job.add_argument("--model", required=True, help="folder of the stored model")
    for job in (score, evaluate):
        job.add_argument("--input", required=True, help="Parquet table")
    score.add_argument("--output", required=True, help="new folder for the scored rows")
    evaluate.add_argument("--key", required=True, help="column that identifies a row")
    evaluate.add_argument("--features", required=True, nargs="+")
    goal = evaluate.add_mutually_exclusive_group(required=True)
    goal.add_argument("--predict", help="numeric column, for a linear model")
    goal.add_argument(
        "--rule", help="SQL condition that labels a row 1, for a logistic model"
    )
    evaluate.add_argument("--test-share", type=float, default=0.2)
    evaluate.add_argument("--seed", type=int, default=42)


def _queries(command: Callable[[Callable], ArgumentParser]) -> None:
    query = command(commands.query)
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in QUERIES.items()
    )
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query.add_argument("--tables", required=True, help=_TABLES_HELP)
    query.add_argument(
        "--as-of", type=dt.date.fromisoformat, help=f"default: {REPORTING_DATE}"
    )
    read = command(commands.read)
    read.add_argument("table", help="folder of the table")
    scan = command(commands.scan)
    scan.add_argument("what", choices=commands.SCANS)
    scan.add_argument("--root", required=True, help="top of the folder tree")
    scan.add_argument("--rejects", help="folder for the report of refused files")
    for job in (query, read, scan):
        job.add_argument("--output", help="new folder for the rows, as plain Parquet")


def _add_claim_rule_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--sub-types", help="CSV file of sub claim types, with columns name and id"
    )
    job.add_argument(
        "--date-form",
        type=_date_form,
        action="append",
        default=[],
        help="more dates, like d/m/y",
    )


def _date_form(text: str) -> str:
    date_pattern(text)
    return text


def _add_trigger_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--every", type=_seconds, help="keep looking for input, every so many seconds"
    )
    job.add_argument(
        "--batch-files", type=int, help="most files to take into one batch"
    )


def _seconds(text: str) -> dt.timedelta:
    return dt.timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
