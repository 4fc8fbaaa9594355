"""Keep an order warehouse and its monthly customer report up to date."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import discover_queries
from orderloom.operators.constraints import ConstraintViolation
from orderloom.operators.merge import MergeConflict, MergeOptions
from orderloom.plans.delta import current_watermark
from orderloom.plans.erasure import erase_inactive_customers, list_obsolete_folders
from orderloom.plans.legacy_report import refresh_legacy_report
from orderloom.plans.load import run_load
from orderloom.plans.nightly import run_nightly
from orderloom.plans.progress import RunOutOfOrder, read_consistent_warehouse
from orderloom.plans.repairs import purge_unused_null_key_rows, deduplicate_dimensions
from orderloom.plans.report import (
    ReportRun,
    backfill_report,
    rebuild_report,
    refresh_report,
    reset_report,
)
from orderloom.schema import LOAD_LOG, REPORT, WAREHOUSE_TABLES
from orderloom.session import build_session
from orderloom.sources.feeds import read_extract
from orderloom.sources.manifest import ConcurrentPublish
from orderloom.sources.store import MissingTable, TableStore
from orderloom.streaming.follow import start_incremental_refresh
from orderloom.streaming.reports import DAILY_REVENUE
from orderloom.streaming.runner import TriggerOptions

QUERIES = discover_queries()
# Errors with self-explanatory messages, reported without a traceback.
EXPECTED_ERRORS = (
    ConcurrentPublish,
    ConstraintViolation,
    MergeConflict,
    MissingTable,
    RunOutOfOrder,
)

# Maps each query date parameter to its parser and help text.
QUERY_DATE_OPTIONS = {
    "run_time": (datetime.fromisoformat, "the stamp of the rows that the query writes"),
    "watermark": (
        datetime.fromisoformat,
        "changes count after this; by default the log's entry",
    ),
    "as_of": (date.fromisoformat, "the day from which ages and recency are counted"),
    "cutoff": (date.fromisoformat, "a model learns from what happened before this day"),
    "since": (
        date.fromisoformat,
        "the first creation date that the extract covers in full",
    ),
}

ARGUMENTS = {
    "store": {"help": "the folder that holds the warehouse and the report"},
    "new_store": {"help": "a new folder, which takes the place of the store"},
    "inactive_before": {
        "type": date.fromisoformat,
        "help": "erase who was last active before",
    },
    "extract": {"help": "the folder that holds the eight source tables"},
    "folder": {"help": "a store, or a folder of <table>.parquet files"},
    "name": {
        "choices": QUERIES,
        "metavar": "name",
        "help": "a name from the 'list' command",
    },
    "table": {"help": "a table's name, such as 'report'"},
    "first": {"help": "the first period, as yyyy-MM"},
    "last": {"help": "the last period, as yyyy-MM"},
    "--run-time": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the run's time stamp without a zone; repeat it to restart the run",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail if a stored key arrives more than once",
    },
    "--only-changed": {
        "action": "store_true",
        "help": "restamp only the rows that really change",
    },
    "--order-stamps": {
        "action": "store_true",
        "help": "let orders' stamps advance the watermark",
    },
    "--interval": {
        "help": "keep running and look for changes so often, such as '1 minute'"
    },
    "--daily-revenue": {
        "action": "store_true",
        "help": "keep the daily revenue current too",
    },
    "--output": {
        "help": "a new folder for the result as Parquet, instead of showing a few rows"
    },
}

Options = argparse.Namespace


def _spark(options: Options) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _store(options: Options) -> TableStore:
    return TableStore(_spark(options), options.store)


def _flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _print_run(run: ReportRun | None) -> None:
    if run is None:
        print("this run was already made")
    else:
        print(
            f"{run.status}: {run.delta.customer_count} customers, logged {run.logged_dttm}"
        )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def adopt(options: Options) -> None:
    """Register an existing warehouse, plus any report and load log, without copying data."""
    store = _store(options)
    source = TableStore(store.spark, options.folder)
    store.adopt_missing(
        source, *WAREHOUSE_TABLES, *filter(source.has, (REPORT, LOAD_LOG))
    )


def load(options: Options) -> None:
    """Load an extract into the warehouse."""
    store = _store(options)
    merge_options = MergeOptions(options.strict, options.only_changed)
    run_load(
        store,
        read_extract(store.spark, options.extract),
        options.run_time,
        merge_options,
    )


def refresh(options: Options) -> None:
    """Recalculate the report for the customers with changes since the last run."""
    store = _store(options)
    warehouse = read_consistent_warehouse(store)
    _print_run(refresh_report(store, warehouse, options.run_time, options.order_stamps))


def nightly(options: Options) -> None:
    """Load an extract, then refresh the report."""
    store = _store(options)
    merge_options = MergeOptions(options.strict, options.only_changed)
    extract = read_extract(store.spark, options.extract)
    _print_run(run_nightly(store, extract, options.run_time, merge_options))


def rebuild(options: Options) -> None:
    """Recalculate the whole report."""
    store = _store(options)
    rebuild_report(store, read_consistent_warehouse(store), options.run_time)


def backfill(options: Options) -> None:
    """Recalculate a range of report months."""
    store = _store(options)
    backfill_report(
        store, read_consistent_warehouse(store), options.first, options.last
    )


def reset(options: Options) -> None:
    """Replace the report and its load log with empty tables."""
    reset_report(_store(options))


def legacy(options: Options) -> None:
    """Refresh the legacy report, which keeps its known bugs and is stored separately."""
    store = _store(options)
    _print_run(
        refresh_legacy_report(store, read_consistent_warehouse(store), options.run_time)
    )


def repair(options: Options) -> None:
    """Deduplicate the dimensions and purge unused rows with null keys."""
    store = _store(options)
    deduplicate_dimensions(store, options.run_time)
    purge_unused_null_key_rows(store)


def follow(options: Options) -> None:
    """Refresh the report incrementally by streaming published warehouse changes."""
    tables = [REPORT, DAILY_REVENUE] if options.daily_revenue else [REPORT]
    start_incremental_refresh(
        _store(options), TriggerOptions(options.interval), tables
    ).awaitTermination()


def erase(options: Options) -> None:
    """Migrate to a new store without inactive customers' PII and list the folders to delete."""
    store = _store(options)
    target = TableStore(store.spark, options.new_store)
    erase_inactive_customers(store, target, options.inactive_before, options.run_time)
    print("\n".join(list_obsolete_folders(store)))


def status(options: Options) -> None:
    """Print a store's version, latest runs, table locations and unused folders as JSON."""
    store = _store(options)
    state = {
        "version": store.version,
        "progress": store.progress,
        "tables": store.locations(),
        "unused": store.unused_folders(),
    }
    print(json.dumps(state, indent=2))


def read(options: Options) -> None:
    """Show or export the current rows of a published table."""
    store = _store(options)
    _write_or_show(store.read(store.definition(options.table)), options)


def list_queries(_: Options) -> None:
    """List the checks, reports and models that 'query' can run."""
    lines = (
        f"{name:32}{job.__doc__.splitlines()[0]}"
        for name, job in sorted(QUERIES.items())
    )
    print("\n".join(lines))


def query(options: Options) -> None:
    """Run a check, report or model on a folder of tables without modifying them."""
    job, option_values = QUERIES[options.name], vars(options)
    dates = {
        name: option_values[name]
        for name in QUERY_DATE_OPTIONS
        if option_values[name] is not None
    }
    parameters = inspect.signature(job).parameters
    if unsupported := sorted(dates.keys() - parameters.keys()):
        raise SystemExit(
            f"orderloom: {options.name} takes no {' or '.join(map(_flag, unsupported))}"
        )
    store = TableStore(_spark(options), options.folder)
    if "watermark" in parameters.keys() - dates.keys() and store.has(LOAD_LOG):
        dates["watermark"] = current_watermark(store.read(LOAD_LOG))
    _write_or_show(job(store.spark, options.folder, **dates), options)


COMMANDS: dict[str, tuple[Callable[[Options], None], Sequence[str]]] = {
    "adopt": (adopt, ["store", "folder"]),
    "nightly": (
        nightly,
        ["store", "extract", "--run-time", "--strict", "--only-changed"],
    ),
    "load": (load, ["store", "extract", "--run-time", "--strict", "--only-changed"]),
    "refresh": (refresh, ["store", "--run-time", "--order-stamps"]),
    "rebuild": (rebuild, ["store", "--run-time"]),
    "backfill": (backfill, ["store", "first", "last"]),
    "reset": (reset, ["store"]),
    "legacy": (legacy, ["store", "--run-time"]),
    "repair": (repair, ["store", "--run-time"]),
    "follow": (follow, ["store", "--interval", "--daily-revenue"]),
    "erase": (erase, ["store", "new_store", "inactive_before", "--run-time"]),
    "status": (status, ["store"]),
    "read": (read, ["store", "table", "--output"]),
    "list": (list_queries, []),
    "query": (query, ["name", "folder", "--output"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, where spark-submit does not name it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("SETTING", "VALUE"),
        help="a Spark setting that overrides the recommended ones",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    for parameter, (parse, help_text) in QUERY_DATE_OPTIONS.items():
        subparsers.choices["query"].add_argument(
            _flag(parameter), type=parse, help=help_text
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except EXPECTED_ERRORS as error:
        print(f"orderloom: {error}", file=sys.stderr)
        return 1
    return 0
