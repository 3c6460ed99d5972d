"""Run a report or a job from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallybook.analytics.eventlog import shard_summary
from tallybook.analytics.revenue import mrr_bridge
from tallybook.functions.columns import ascending
from tallybook.jobs import (
    active_users,
    daily_totals,
    dashboard,
    extract,
    ledger,
    retail,
)
from tallybook.operators.bags import bag_difference
from tallybook.plans import catalog
from tallybook.session import build_session
from tallybook.sources import shards
from tallybook.sources.events import DayRange, flatten
from tallybook.sources.tables import read_with_schema_check, read_table, stream_table
from tallybook.sources.workbooks import read_workbook_files
from tallybook.storage import publish
from tallybook.streaming import rollups
from tallybook.streaming.carts import abandoned_carts
from tallybook.streaming.onboarding import stalled_onboardings
from tallybook.streaming.sinks import LiveTable

Arguments = argparse.Namespace

EVENT_ROLLUPS = {
    "hourly-funnel": rollups.hourly_funnel,
    "sessions": rollups.session_rollup,
    "buyer-totals": rollups.buyer_totals,
}
ROLLUPS = (*EVENT_ROLLUPS, "segment-sales")
MONITORS = ("abandoned-carts", "stalled-onboardings")
JOB_TABLES = {
    "daily-totals": daily_totals.totals_table,
    "user-sketches": active_users.sketch_table,
    "ledger": ledger.ledger_table,
}


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named report on a data folder, and show or publish its result."""
    chosen = {
        "days": args.days and DayRange(*args.days),
        "item": args.item,
        "buyer": args.buyer,
        "month": args.month,
    }
    chosen["patterns"] = args.patterns and dict(args.patterns)
    result = catalog.run_report(spark, args.name, args.data_dir, **chosen)
    if args.out:
        return publish(result, args.out)
    return result.orderBy(*ascending(*result.columns[:3]))


def load_shards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a delivery of the event log as daily shards, and show what lies in the quarantine."""
    shards.load_shards(
        read_with_schema_check(spark, args.log, "web_events"),
        args.table,
        args.delivery,
        args.daily_files,
    )
    return shard_summary(shards.read_quarantine(spark, args.table))


def extract_events(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a flat table of the funnel events of some days."""
    log = read_with_schema_check(spark, args.log, "web_events")
    return extract.publish_extract(log, args.table, DayRange(*args.days), args.events)


def refresh_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the four dashboard tables, or complete a refresh that was stopped."""
    return dashboard.refresh_dashboard(
        spark, args.log, args.folder, DayRange(*args.days)
    )


def merge_shards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add the shards that aren't loaded yet to the stored daily totals."""
    daily_totals.merge_shards(
        read_with_schema_check(spark, args.log, "web_events"), args.table
    )
    return daily_totals.read_daily_totals(spark, args.table).orderBy(
        "event_day", ascending=False
    )


def sketch_users(spark: SparkSession, args: Arguments) -> DataFrame:
    """Add events to the stored daily sketches of active users."""
    active_users.upsert_daily_sketches(
        flatten(read_with_schema_check(spark, args.log, "web_events")), args.table
    )
    return active_users.read_active_users(spark, args.table).orderBy(
        "period_start", ascending=False
    )


def apply_payments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a delivery of payments into the stored revenue ledger, and show the monthly bridge."""
    ledger.merge_payment_batch(
        read_with_schema_check(spark, args.payments, "game_payments"),
        args.table,
        args.delivery,
    )
    return mrr_bridge(ledger.read_ledger(spark, args.table)).orderBy(
        "revenue_month", ascending=False
    )


def ingest_workbooks(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the till lines of a folder of workbooks, and show the rejected files."""
    return retail.ingest_workbooks(
        read_workbook_files(spark, args.workbooks), args.folder
    )["rejected_files"]


def ingest_cards(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the customer segments of CSV files."""
    return retail.ingest_cards(
        spark, args.csv, args.folder, args.infer_types, not args.split_files
    )["loyalty_cards"]


def clean_transactions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the cleaned till lines, and show the row counts of each stage."""
    lines = read_with_schema_check(spark, args.lines, "store_transactions")
    cards = read_with_schema_check(spark, args.cards, "loyalty_cards")
    return retail.clean_transactions(lines, cards, args.folder)["cleaning_counts"]


def review_sales(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the whole retail study on workbooks and a customer CSV, and show its conclusions."""
    return retail.review_sales(
        read_workbook_files(spark, args.workbooks), args.csv, args.folder
    )["best_and_worst"]


def diff_deliveries(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the rows that were added and removed between two Parquet tables with the same columns."""
    return publish(
        bag_difference(spark.read.parquet(args.old), spark.read.parquet(args.new)),
        args.table,
    )


def _build_rollup(spark: SparkSession, args: Arguments) -> LiveTable:
    if args.name in EVENT_ROLLUPS:
        events = flatten(
            stream_table(spark, args.data_dir, "web_events", args.files_per_batch)
        )
        return EVENT_ROLLUPS[args.name](events, args.table)
    lines = stream_table(
        spark, args.data_dir, "store_transactions", args.files_per_batch
    )
    return rollups.segment_sales(
        lines, read_table(spark, args.data_dir, "loyalty_cards"), args.table
    )


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Keep a table of totals current from the files arriving in a data folder."""
    live = _build_rollup(spark, args)
    if args.compact:
        live.table.compact()
    else:
        live.start(args.every).awaitTermination()
    return live.read()


def watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Log abandoned carts or stalled onboardings, from files that arrive in time order or from stored history."""
    read = (
        read_table
        if args.replay
        else partial(stream_table, files_per_batch=args.files_per_batch)
    )
    if args.name == "abandoned-carts":
        live = abandoned_carts(
            flatten(read(spark, args.data_dir, "web_events")), args.table
        )
    else:
        live = stalled_onboardings(
            read(spark, args.data_dir, "product_events"), args.table
        )
    live.start(args.every).awaitTermination()
    return live.read()


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish a snapshot of a table that a job adds batches to, so that reading it starts from there."""
    table = JOB_TABLES[args.name](spark, args.table)
    table.compact()
    return table.read()


def named_pattern(text: str) -> tuple[str, str]:
    """The two parts of NAME=PATTERN."""
    name, pattern = text.split("=", 1)
    return name, pattern


def year_and_month(text: str) -> date:
    """The first day of a month written as YYYY-MM."""
    return date.fromisoformat(f"{text}-01")


def build_parser() -> argparse.ArgumentParser:
    """The command line's grammar: one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows of the result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named reports.").set_defaults(run=None)

    def command(run, *paths: str, names: Sequence[str] = ()) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if names:
            sub.add_argument("name", choices=names, metavar="name")
        for path in paths:
            sub.add_argument(path)
        return sub

    days = {
        "nargs": 2,
        "type": date.fromisoformat,
        "required": True,
        "metavar": ("FIRST", "LAST"),
    }
    delivery = {
        "required": True,
        "help": "a name that identifies this delivery if it is offered again",
    }

    reports = command(report, "data_dir", names=list(catalog.get_all_reports()))
    reports.add_argument("--out", help="publish the result as a new Parquet table here")
    reports.add_argument(
        "--days",
        **days | {"required": False},
        help="the days to cover instead of the usual ones",
    )
    reports.add_argument("--item", help="the one item to follow through a funnel")
    reports.add_argument("--buyer", help="the buyer whose history to show")
    reports.add_argument(
        "--month",
        type=year_and_month,
        metavar="YYYY-MM",
        help="a cohort, or the first test month",
    )
    reports.add_argument(
        "--patterns",
        nargs="+",
        type=named_pattern,
        metavar="NAME=PATTERN",
        help="sequences to find",
    )
    loads = command(load_shards, "log", "table")
    loads.add_argument("--delivery", **delivery)
    loads.add_argument(
        "--daily-files",
        action="store_true",
        help="each file holds about one day, so skip the shuffle",
    )
    extracts = command(extract_events, "log", "table")
    extracts.add_argument("--days", **days)
    extracts.add_argument(
        "--events", nargs="+", default=extract.EXTRACT_EVENTS, metavar="NAME"
    )
    command(refresh_dashboard, "log", "folder").add_argument("--days", **days)
    command(merge_shards, "log", "table")
    command(sketch_users, "log", "table")
    command(apply_payments, "payments", "table").add_argument("--delivery", **delivery)
    command(ingest_workbooks, "workbooks", "folder")
    cards = command(ingest_cards, "csv", "folder")
    cards.add_argument(
        "--infer-types",
        action="store_true",
        help="infer the column types instead of declaring them",
    )
    cards.add_argument(
        "--split-files",
        action="store_true",
        help="split large files; no field may hold a line break",
    )
    command(clean_transactions, "lines", "cards", "folder")
    command(review_sales, "workbooks", "csv", "folder")
    command(diff_deliveries, "old", "new", "table")
    command(compact, "table", names=list(JOB_TABLES))

    def stream_command(run, names: Sequence[str], flag: str, meaning: str) -> None:
        sub = command(run, "data_dir", "table", names=names)
        sub.add_argument("--files-per-batch", type=int)
        modes = sub.add_mutually_exclusive_group()
        modes.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )
        modes.add_argument(flag, action="store_true", help=meaning)

    stream_command(
        stream,
        ROLLUPS,
        "--compact",
        "only publish a snapshot of the table; its stream may be running",
    )
    stream_command(
        watch,
        MONITORS,
        "--replay",
        "run all stored history through the stream, into a new and final table",
    )
    return parser


def print_reports() -> None:
    """List the named reports by subject."""
    for subject in catalog.SUBJECTS:
        print(subject)
        for name, function in catalog.get_subject_reports(subject).items():
            options = "".join(
                f" [--{argument}]"
                for argument in catalog.get_report_arguments(function)
            )
            print(f"  {name}: {function.__doc__}{options}")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = build_parser().parse_args(argv)
    if args.run is None:
        print_reports()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(build_session(), args).show(args.show, truncate=60)
    except (AnalysisException, FileExistsError, ValueError) as error:
        raise SystemExit(f"tallybook: {error}") from error
