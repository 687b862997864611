"""Command-line interface with one subcommand per job, for use from cron or an orchestrator.

Each command's options come from its function's parameters, and its help text from the docstring.
"""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from hireledger.entities import (
    CONTACTS,
    ENTITIES,
    JOBS,
    PLACEMENTS,
    SUBMITTALS,
    VERSIONED,
)
from hireledger.errors import WarehouseError
from hireledger.functions.rules import OWN_NAME, RETENTION_CUTOFF, inventory_rules
from hireledger.plans.audits import counts
from hireledger.plans.defaults import shift_date_args
from hireledger.plans.loads import history, nightly, snapshots
from hireledger.plans.loads.ingest import land_json_extract
from hireledger.plans.logs.digest import write_warning_digest
from hireledger.plans.logs.entries import RUN_END, RUN_START
from hireledger.plans.maintenance import retention, upkeep
from hireledger.plans.reports.inventory import record_open_inventory
from hireledger.session import build_session
from hireledger.sources.backups import backup_tables, restore_table
from hireledger.sources.exports import list_unused_exports
from hireledger.sources.landing import Landing
from hireledger.sources.warehouse import Warehouse
from hireledger.streaming import counts as streamed_counts
from hireledger.streaming import loads as streamed_loads

log = logging.getLogger("hireledger")

_PLAN_PACKAGES = ("loads", "maintenance", "audits", "reports", "logs", "models")
QUERY_PACKAGES = (*(f"plans.{name}" for name in _PLAN_PACKAGES), "streaming")

FEEDS = (
    *(entity.name for entity in VERSIONED),
    "contacts",
    "submittals",
    "saves",
    "inventory",
    "warnings",
)

_VERSIONED_ENTITIES = {entity.name: entity for entity in VERSIONED}
_DATED_ENTITIES = {entity.name: entity for entity in ENTITIES if entity.dated}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Extra argparse settings for options that are not plain strings.
_OPTIONS = {
    "source": {"help": "the folder in which extracts land"},
    "target": {"help": "the warehouse folder"},
    "entity": {"choices": _VERSIONED_ENTITIES},
    "extract": {"choices": _DATED_ENTITIES},
    "table": {"choices": [entity.name for entity in ENTITIES]},
    "feed": {"choices": FEEDS},
    "ids": {"nargs": "+"},
    "arguments": {
        "nargs": "+",
        "metavar": "NAME=VALUE",
        "help": "further dates or numbers that the query takes",
    },
    "replace": {"action": "store_true"},
    **dict.fromkeys(
        ["run_date", "first_day", "last_day", "day", "cutoff", "stamp", "full_extract"],
        _DATE_ARG_KWARGS,
    ),
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def available_queries() -> dict[str, Callable]:
    """Return all of the library's ``query(spark, data)`` functions, keyed by name."""
    modules = [
        importlib.import_module(f"hireledger.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@command
def adopt(source, target, live=None):
    """Bootstrap a warehouse from the source folder's dumps or, for a trial run, from a --live warehouse."""
    target.adopt_dumps(Landing(source.spark, source.folder, warehouse=live), *VERSIONED)


@command
def ingest(extract, folder, source, target):
    """Ingest a folder of JSON extracts into the source folder, quarantining malformed lines."""
    land_json_extract(extract, folder, source, target)


@command
def night(source, target, run_date, logs=None, own_name=OWN_NAME):
    """Run or resume all nightly jobs for a run date."""
    nightly.require_done(nightly.run_night(source, target, run_date, logs, own_name))


@command
def load(table, source, target, run_date):
    """Run one of the eight table loads."""
    nightly.loads(source, target, run_date)[table]()


@command
def first_load(entity, source, target, run_date, replace=False):
    """Initialize an entity's history table from a full extract."""
    history.first_load(entity, source, target, run_date, replace)


@command
def resync(entity, source, target, run_date):
    """Merge the full source to recover missed changes."""
    history.scd2_resync(entity, source, target, run_date)


@command
def catch_up(entity, source, target, first_day=None, last_day=None):
    """Backfill several days of extracts in one job. Defaults to all landed extracts that have not been loaded."""
    history.catch_up(entity, source, target, first_day, last_day)


@command
def replay(entity, source, target, first_day):
    """Merge each landed row as of the day it was modified, including late-arriving rows."""
    history.replay_changes(entity, source, target, first_day)


@command
def repair(entity, source, target, ids, first_day, last_day, run_date):
    """Re-merge the records with the given ids."""
    history.repair_keys(entity, source, target, ids, first_day, last_day, run_date)


@command
def upsert_contacts(source, target, run_date):
    """Upsert the run date's contacts into the contacts table."""
    snapshots.upsert_contacts(source, target, run_date)


@command
def stream(feed, source, target, full_extract=None, own_name=OWN_NAME):
    """Process all data that has landed since the feed's last run, then stop."""
    match feed:
        case "contacts":
            streamed_loads.stream_upserts(source.stream(CONTACTS), CONTACTS, target)
        case "submittals":
            streamed_loads.stream_submittals(source.stream(SUBMITTALS), target)
        case "saves":
            streamed_counts.stream_update_counts(
                source.stream(PLACEMENTS), PLACEMENTS, target, full_extract or date.min
            )
        case "inventory":
            streamed_counts.stream_inventory(
                source.stream(JOBS), target, inventory_rules(own_name)
            )
        case "warnings":
            streamed_counts.stream_warning_counts(source.log_stream(), target)
        case _:
            streamed_loads.incremental_load(
                source.stream(_VERSIONED_ENTITIES[feed]),
                _VERSIONED_ENTITIES[feed],
                target,
                full_extract,
            )


@command
def inventory(source, target, run_date, own_name=OWN_NAME):
    """Record the run date's open job count in the inventory time series."""
    record_open_inventory(source, target, run_date, own_name)


@command
def audit(source, target, run_date, logs=None):
    """Reconcile and record source and warehouse counts. With --logs, also write the daily alert."""
    if logs:
        nightly.audit_and_alert(source, target, logs, run_date)
    else:
        counts.record_count_audit(source, target, run_date)
    counts.record_job_count(source, target, run_date)


@command
def digest(logs, target, day):
    """Write the alert digest for a day's log warnings."""
    write_warning_digest(logs, target, day)


@command
def archive(target, cutoff=RETENTION_CUTOFF):
    """Copy jobs closed before the cutoff, and their placements, into the archive tables."""
    job_archive = target.table(retention.JOB_ARCHIVE)
    retention.archive_closed_jobs(target.history(JOBS), job_archive, cutoff)
    retention.archive_children(
        target.history(PLACEMENTS),
        job_archive,
        target.table(retention.PLACEMENT_ARCHIVE),
    )


@command
def purge(target):
    """Remove soft-deleted jobs and their placements from history."""
    retention.purge_deleted(target.history(JOBS), target.history(PLACEMENTS))


@command
def backup(target, backups, stamp):
    """Create a date-stamped backup of the history tables."""
    backup_tables(
        target.spark,
        {name: target.table(name) for name in _VERSIONED_ENTITIES},
        backups,
        stamp,
    )


@command
def restore(entity, target, backups, stamp):
    """Replace a history table with a backup."""
    restore_table(backups, stamp, entity.name, target.table(entity.name))


@command
def roll_back(entity, target, day):
    """Roll back all loads after the given day."""
    upkeep.roll_back(entity, target, day)


@command
def retype(entity, target):
    """Migrate a history table to the typed schema."""
    upkeep.retype_history(entity, target)


@command
def rebuild_end_dates(entity, target):
    """Recompute each version's end date from the next version's effective date."""
    upkeep.rebuild_end_dates(entity, target)


@command
def enforce_dates(target):
    """Enforce valid dates in all history tables and trim overlapping versions."""
    for entity in VERSIONED:
        log.info(
            "%s dates enforced: %s",
            entity.name,
            upkeep.enforce_dates(entity, target).first().asDict(),
        )


@command
def compact(entity, target):
    """Collapse consecutive versions that contain no changes."""
    upkeep.compact_history(entity, target)


@command
def settle(entity, target):
    """Compact the daily partitions of closed versions into one. Late-arriving days can no longer be inserted afterwards."""
    target.history(entity).settle()


@command
def close_vanished(entity, source, target, run_date):
    """Close the current versions of records that were hard-deleted in the source."""
    upkeep.close_vanished(entity, source, target, run_date)


@command
def refresh_untracked(entity, source, target, run_date):
    """Refresh the untracked columns of current versions."""
    upkeep.refresh_untracked(entity, source, target, run_date)


@command
def unused_folders(target):
    """List data folders no longer referenced by any table, for a cleanup job to expire."""
    for name in target.table_names():
        for folder in target.table(name).unused_folders():
            print(folder)
    for folder in list_unused_exports(target.spark, target.exports):
        print(folder)


def _parse_query_arguments(
    function: Callable, raw_args: Sequence[str]
) -> dict[str, date | int]:
    param_names = list(inspect.signature(function).parameters)[2:]
    arguments = {}
    for name, _, raw_value in (arg.partition("=") for arg in raw_args):
        if name not in param_names:
            raise WarehouseError(
                f"{function.__name__} takes no {name}; it takes: {', '.join(param_names) or 'nothing'}"
            )
        try:
            arguments[name] = (
                int(raw_value) if raw_value.isdigit() else date.fromisoformat(raw_value)
            )
        except ValueError:
            raise WarehouseError(
                f"{name} must be a whole number or a date such as 2025-01-31"
            ) from None
    return arguments


@command
def query(name, source, target=None, output=None, run_date=None, arguments=()):
    """Run a query for --run-date (default: today) and show its first rows, or write the full result to --output.

    With --target, history is read from that warehouse without modifying it.
    """
    queries = available_queries()
    if name not in queries:
        raise WarehouseError(
            f"no query is called {name}; there are: {', '.join(sorted(queries))}"
        )
    query_kwargs = shift_date_args(
        queries[name], run_date or date.today()
    ) | _parse_query_arguments(queries[name], arguments)
    data = Landing(source.spark, source.folder, warehouse=target and target.root)
    bound_args = inspect.signature(queries[name]).bind(
        source.spark, data, **query_kwargs
    )
    bound_args.apply_defaults()
    log.info(
        "%s(%s)",
        name,
        ", ".join(
            f"{key}={value}" for key, value in list(bound_args.arguments.items())[2:]
        ),
    )
    result = queries[name](*bound_args.args)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hireledger", description="Load and look after a recruiting warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters.values():
            arg_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **arg_kwargs,
                **_OPTIONS.get(parameter.name, {}),
            )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. Logs use the format that the log reports parse."""
    options = vars(_build_parser().parse_args(arguments))
    logging.basicConfig(format="%(levelname)s %(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(settings={"spark.ui.showConsoleProgress": "false"})
    converters = {
        "source": lambda folder: Landing(spark, folder),
        "target": lambda folder: Warehouse(spark, folder),
        "entity": _VERSIONED_ENTITIES.get,
        "extract": _DATED_ENTITIES.get,
    }
    options |= {
        name: converters[name](value)
        for name, value in options.items()
        if value and name in converters
    }
    log.info(RUN_START)
    try:
        COMMANDS[options.pop("command")](**options)
    except WarehouseError as error:
        log.error("%s", error)
        return 1
    log.info(RUN_END)
    return 0
