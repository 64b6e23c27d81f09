"""Command-line interface. Exits with 1 on a failed check or invalid input, 2 on a usage error."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from watchbook.days import resolve_date, parse_day
from watchbook.jobs import daily, publish, refile, validate
from watchbook.jobs.audit import Audit, build_manifest_from_roots
from watchbook.jobs.branches import run_branch_roots
from watchbook.jobs.intake import run_intake_day
from watchbook.jobs.repair import repair_root
from watchbook.operators import draws, ingest
from watchbook.plans.index import all_queries
from watchbook.policy import BYTE_ORDERS, Policy
from watchbook.schema import FEED_FILE_KEY, STATUS_HEADER
from watchbook.session import build_session
from watchbook.sources.feed_store import FeedStore
from watchbook.sources.lake import CsvLake, DailyLake, ParquetLake
from watchbook.sources.stored_table import StoredTable
from watchbook.sources.tables import Tables
from watchbook.streaming.base import GRACE_DAYS
from watchbook.streaming.register import DailyRegister
from watchbook.workspace import new_temp_folder

log = logging.getLogger(__name__)

_ARGUMENTS = {
    "root": {"help": "root of the lake"},
    "roots": {"nargs": "+", "help": "roots of the lakes, numbered from 0 in reports"},
    "destination": {"help": "root to copy to"},
    "tables": {"help": "folder of Parquet tables"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "see 'queries'",
    },
    "--inbox": {"required": True, "help": "folder of the tables that feed the run"},
    "--out": {"required": True, "help": "folder to write to"},
    "--save": {"help": "new folder for the result, as Parquet"},
    "--into": {"help": "folder for the tables and files that the query maintains"},
    "--report": {
        "help": "folder for the whole lists of violations and evidence, as tables"
    },
    "--history": {
        "help": "folder for a typed copy of the lake's history, kept between runs"
    },
    "--date": {"type": parse_day, "help": "yyyy-MM-dd, today by default"},
    "--first": {"type": parse_day, "required": True, "help": "first day, yyyy-MM-dd"},
    "--last": {"type": parse_day, "required": True, "help": "last day, yyyy-MM-dd"},
    "--days": {"type": parse_day, "nargs": "+", "help": "only the files of these days"},
    "--every": {
        "help": "keep running, with a batch at an interval such as '5 minutes'"
    },
    "--grace-days": {
        "type": int,
        "default": GRACE_DAYS,
        "help": "how long a day stays open",
    },
    "--close-through": {
        "type": parse_day,
        "help": "then close all days up to this one",
    },
    "--overwrite": {
        "action": "store_true",
        "help": "replace the day's files if any exists",
    },
    "--skip-upload": {"action": "store_true", "help": "write the local files only"},
    "--strict": {"action": "store_true", "help": "fail on a rejected file"},
    "--gated": {"action": "store_true", "help": "only if the audit and the rules pass"},
    "--format": {
        "choices": ("csv", "parquet"),
        "default": "csv",
        "help": "of the daily files",
    },
    "--byte-order": {
        "choices": BYTE_ORDERS,
        "default": "big",
        "help": "of the key schedule",
    },
    "--status-heading": {
        "default": STATUS_HEADER,
        "help": "what headers call the status column",
    },
    "--seed": {
        "type": int,
        "default": draws.DEFAULT_SEED,
        "help": "for new keys and draws",
    },
}


def _print_rows(report: DataFrame) -> None:
    for row in report.toLocalIterator():
        cells = ("" if value is None else str(value) for value in row)
        print(*(cell if cell.isprintable() else repr(cell) for cell in cells), sep="\t")


def _print_report(title: str, report: DataFrame) -> None:
    """Print a full tab-separated report, fetching one partition at a time to the driver."""
    print(f"\n{title}", "\t".join(report.columns), sep="\n")
    _print_rows(report)


def _lake(spark: SparkSession, args: Namespace) -> DailyLake:
    if args.format == "parquet":
        return ParquetLake(spark, args.root)
    return CsvLake(spark, args.root, args.status_heading, args.history)


def _read_inbox(spark: SparkSession, args: Namespace) -> tuple[DataFrame, DataFrame]:
    inbox = Tables(spark, args.inbox)
    inbox.require("admissions", "lookup_requests")
    return inbox["admissions"], inbox["lookup_requests"]


def _report_day(run: daily.DayRun) -> bool:
    print(
        f"{run.day}: {run.status}; files found beforehand: {', '.join(run.existing) or 'none'}"
    )
    return True


def _cmd_daily(spark: SparkSession, args: Namespace) -> bool:
    """Write one day's three feeds from the inbox's admissions and requests."""
    lake = _lake(spark, args)
    policy = Policy(byte_order=args.byte_order)
    return _report_day(
        daily.run_day(
            lake, *_read_inbox(spark, args), args.date, args.overwrite, policy
        )
    )


def _cmd_intake(spark: SparkSession, args: Namespace) -> bool:
    """Write one day's feeds at the target volumes from the inbox's candidates."""
    lake = _lake(spark, args)
    policy = Policy(byte_order=args.byte_order)
    candidates = Tables(spark, args.inbox)["candidates"]
    run = run_intake_day(lake, candidates, args.date, args.overwrite, policy, args.seed)
    return _report_day(run)


def _cmd_scheduled(spark: SparkSession, args: Namespace) -> bool:
    """Write one day's feeds using little-endian key hashing, upload them and log a summary."""
    lake = CsvLake(spark, args.root, args.status_heading, args.history)
    inbox = _read_inbox(spark, args)
    daily.run_and_publish(
        lake, args.destination, *inbox, args.date, args.overwrite, args.skip_upload
    )
    return True


def _cmd_backfill(spark: SparkSession, args: Namespace) -> bool:
    """Backfill a date range in a single job."""
    lake = _lake(spark, args)
    policy = Policy(byte_order=args.byte_order)
    daily.run_range(lake, *_read_inbox(spark, args), args.first, args.last, policy)
    return True


def _follow(spark: SparkSession, args: Namespace) -> bool:
    """Stream the inbox and close days as files arrive, storing progress and late rows in OUT."""
    lake = _lake(spark, args)
    policy = Policy(byte_order=args.byte_order)
    inbox = map(Tables(spark, args.inbox).stream, ("admissions", "lookup_requests"))
    history = lake.history("inscription", args.first)
    job = DailyRegister(
        *inbox,
        history,
        lake,
        args.out,
        args.first,
        grace_days=args.grace_days,
        policy=policy,
    )
    if args.every:
        job.start(args.every).awaitTermination()
    else:
        job.drain()
    if args.close_through:
        job.close_through(args.close_through)
    print(f"first open day: {job.first_open_day()}")
    return True


def _cmd_branches(spark: SparkSession, args: Namespace) -> bool:
    """Compute a day's promotions and delistings for multiple lakes, skipping malformed lines."""
    day = resolve_date(args.date)
    policy = Policy(byte_order=args.byte_order)
    run = run_branch_roots(
        spark, args.roots, day, args.out, policy, args.status_heading
    )
    _print_report("Skipped history", run.skipped.orderBy("lake_id"))
    return True


def _cmd_manifest(spark: SparkSession, args: Namespace) -> bool:
    """List the feeds' CSV files with their dates and sizes."""
    manifest = build_manifest_from_roots(spark, *args.roots)
    _print_rows(manifest.orderBy(*manifest.columns))
    return True


def _cmd_audit(spark: SparkSession, args: Namespace) -> bool:
    """Check folders, file names, headers, field counts, duplicate dates and date gaps."""
    result = Audit.of_roots(spark, *args.roots, status_heading=args.status_heading)
    evidence = result.evidence()
    if args.report:
        evidence = StoredTable(spark, f"{args.report}/evidence").replace(evidence)
    _print_report("Totals", result.verdict().orderBy("lake_id"))
    _print_report("Feeds", result.coverage().orderBy("lake_id", "feed"))
    _print_report("Findings", result.problems().orderBy("lake_id", "entry_no"))
    _print_report(
        "Behind the findings", evidence.orderBy("lake_id", "feed", "kind", "file_name")
    )
    _print_report("Missing days", result.gaps().orderBy("lake_id", "feed"))
    _print_report("Identical files", result.duplicates().orderBy("lake_id", "entry_no"))
    return result.passed()


def _cmd_validate(spark: SparkSession, args: Namespace) -> bool:
    """Validate that lakes parse and satisfy the business rules, and list every invalid record."""
    out = (
        f"{args.report}/violations"
        if args.report
        else new_temp_folder(spark, "violations")
    )
    result = validate.validate_roots(spark, *args.roots, out=out)
    _print_report(
        "Violations", result.violations.orderBy(*FEED_FILE_KEY, "record_no", "rule_id")
    )
    _print_report("Checks", result.verdicts)
    return result.passed()


def _cmd_validate_tables(spark: SparkSession, args: Namespace) -> bool:
    """Validate the feed tables against the business rules and write the violating rows."""
    result = validate.validate_tables(Tables(spark, args.tables), args.out)
    _print_report("Checks", result.verdicts)
    return result.passed()


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Load new and changed daily files into typed tables."""
    load_log = FeedStore(spark, args.out).load_roots(*args.roots, strict=args.strict)
    _print_report(
        "Loaded", ingest.compute_load_totals(load_log).orderBy("lake_id", "feed")
    )
    return True


def _cmd_sync(spark: SparkSession, args: Namespace) -> bool:
    """Load new and changed files, drop the rows of deleted files and report changes per file."""
    store = FeedStore(spark, args.out)
    previous_load = store.last_load()
    store.sync_roots(*args.roots, strict=args.strict)
    changes = store.changes_since(-1 if previous_load is None else previous_load)
    _print_report(
        "Changes", changes.filter("change_kind != 'unchanged'").orderBy(*FEED_FILE_KEY)
    )
    return True


def _cmd_restate(spark: SparkSession, args: Namespace) -> bool:
    """Replace the inbox's reissued days and restate all later ones, writing corrections to OUT."""
    lake = _lake(spark, args)
    policy = Policy(byte_order=args.byte_order)
    inbox = Tables(spark, args.inbox)
    inbox.require("reissued_rows")
    corrections = refile.restate_days(
        lake, inbox["reissued_rows"], args.last, args.out, policy
    )
    _print_report(
        "Corrected rows",
        corrections.groupBy("feed").sum("n_before", "n_after").orderBy("feed"),
    )
    return True


def _cmd_export(spark: SparkSession, args: Namespace) -> bool:
    """Export the feed tables to a lake of daily files."""
    manifest = refile.export_feeds(
        _lake(spark, args), Tables(spark, args.tables).feeds()
    )
    _print_report(
        "Written", manifest.groupBy("feed").sum("n_rows", "size_bytes").orderBy("feed")
    )
    return True


def _cmd_repair(spark: SparkSession, args: Namespace) -> bool:
    """Write a repaired copy that passes the audit to OUT/lake, quarantining bad data beside it."""
    policy = Policy(byte_order=args.byte_order)
    actions = repair_root(spark, args.root, args.out, policy, args.status_heading)
    _print_report(
        "Actions", actions.groupBy("action", "finding").count().orderBy("action")
    )
    return actions.filter("NOT lake_passes").isEmpty()


def _cmd_publish(spark: SparkSession, args: Namespace) -> bool:
    """Copy a lake to another root, overwriting matching files and keeping all others."""
    check_args = Namespace(roots=[args.root], **vars(args))
    if args.gated and not all(
        [_cmd_audit(spark, check_args), _cmd_validate(spark, check_args)]
    ):
        return False
    upload = publish.publish_root(spark, args.root, args.destination, args.days)
    _print_report("Copied", upload.manifest.groupBy("action").count())
    _print_report("Could not be read", upload.unreadable.orderBy("folder", "file_name"))
    return upload.unreadable.isEmpty()


def _cmd_query(spark: SparkSession, args: Namespace) -> bool:
    """Run a predefined query on a folder of tables."""
    query = all_queries()[args.name]
    options = {"out": args.into} if args.into else {}
    if options and "out" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} maintains nothing; use --save to keep its result"
        )
    result = query(spark, args.tables, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=False)
    return True


_DAY_ARGS = "--inbox --date --overwrite"
_LAKE_ARGS = "root --format --status-heading --history"

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], bool], str]] = {
    "daily": (_cmd_daily, f"{_LAKE_ARGS} {_DAY_ARGS} --byte-order"),
    "intake": (_cmd_intake, f"{_LAKE_ARGS} {_DAY_ARGS} --byte-order --seed"),
    "scheduled": (
        _cmd_scheduled,
        f"root destination {_DAY_ARGS} --skip-upload --status-heading --history",
    ),
    "backfill": (_cmd_backfill, f"{_LAKE_ARGS} --inbox --first --last --byte-order"),
    "follow": (
        _follow,
        f"{_LAKE_ARGS} --inbox --out --first --every --grace-days --close-through --byte-order",
    ),
    "branches": (_cmd_branches, "roots --out --date --byte-order --status-heading"),
    "manifest": (_cmd_manifest, "roots"),
    "audit": (_cmd_audit, "roots --status-heading --report"),
    "validate": (_cmd_validate, "roots --report"),
    "validate-tables": (_cmd_validate_tables, "tables --out"),
    "load": (_load, "roots --out --strict"),
    "sync": (_cmd_sync, "roots --out --strict"),
    "restate": (_cmd_restate, f"{_LAKE_ARGS} --inbox --last --out --byte-order"),
    "export": (_cmd_export, f"tables {_LAKE_ARGS}"),
    "repair": (_cmd_repair, "root --out --byte-order --status-heading"),
    "publish": (
        _cmd_publish,
        "root destination --days --gated --status-heading --report",
    ),
    "query": (_cmd_query, "name tables --into --save"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="watchbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("watchbook").setLevel(logging.INFO)
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or build_session(), args)
            else 1
        )
    except (FileNotFoundError, ValueError) as exc:
        log.error("%s", exc)
        return 1
