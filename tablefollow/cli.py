"""CLI to run the sync service, control it from another shell, or run a single job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablefollow.catalog import JOBS
from tablefollow.config.rules import SettingsError
from tablefollow.config.settings import TableSettings
from tablefollow.config.stored import build_listings
from tablefollow.monitoring.history import get_recent_history
from tablefollow.monitoring.status import compute_health
from tablefollow.session import build_session
from tablefollow.sources.connections import Connections, Warehouse
from tablefollow.sources.files import Folder
from tablefollow.sync.control import (
    MODES,
    ControlStore,
    TableExistsError,
    UnknownTableError,
)
from tablefollow.sync.follower import Follower, TableRegistry
from tablefollow.sync.syncer import Syncer
from tablefollow.workspace import removing_intermediates

_PARAMETER_PARSERS = {
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code, which is 2 if the command is rejected."""
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablefollow").setLevel(logging.INFO)
    try:
        with removing_intermediates():
            options.run(spark or build_session(), options)
    except (SettingsError, UnknownTableError, TableExistsError) as error:
        print(error, file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablefollow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, help_text: str, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--control", required=True, help="folder of the control tables"
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        if handler is _run_sync_command:
            subparser.add_argument(
                "--connections", required=True, help="TOML file of connections"
            )
            subparser.add_argument("--mode", choices=MODES, default="production")
        return subparser

    follow_parser = add_command(
        "follow", _run_sync_command, "poll all enabled tables until SIGINT or SIGTERM"
    )
    follow_parser.add_argument(
        "--whole-backlog", action="store_true", help="do not stop after one page"
    )
    follow_parser.add_argument(
        "--seconds", type=float, default=float("inf"), help="stop after this time"
    )
    add_command(
        "drain-all", _run_sync_command, "copy the whole backlog of every enabled table"
    )
    add_command("cycle", _run_sync_command, "copy a table's next page", "table")
    add_command("drain", _run_sync_command, "copy a table's whole backlog", "table")
    add_command(
        "compact",
        _run_sync_command,
        "merge a Parquet destination and list its folders",
        "table",
    )
    backfill_parser = add_command(
        "backfill",
        _run_sync_command,
        "copy a past period, keeping the position",
        "table",
    )
    for bound in ("start", "end"):
        backfill_parser.add_argument(bound, type=datetime.fromisoformat)
    add_columns_parser = add_command(
        "add-columns", _run_sync_command, "list more columns and fill them in", "table"
    )
    add_columns_parser.add_argument("columns", nargs="+")

    for name, help_text in (
        ("create", "configure a table"),
        ("update", "change a table's settings"),
    ):
        settings_parser = add_command(name, _change, help_text, "table")
        settings_parser.add_argument(
            "settings", type=_parse_json_object, help="a JSON object"
        )
    add_command("delete", _change, "drop a table's settings and position", "table")
    add_command("cancel", _change, "stop polling a table", "table")
    add_command("resume", _change, "poll a cancelled table again", "table")
    add_command(
        "prune",
        _change,
        "fold the journal into the control tables and prune the history",
    )

    list_parser = add_command(
        "list", _run_show_command, "show the settings of the enabled tables"
    )
    list_parser.add_argument(
        "--all", action="store_true", help="include disabled tables"
    )
    add_command(
        "get", _run_show_command, "show a table's settings and position", "table"
    )
    add_command(
        "running",
        _run_show_command,
        "show which tables are followed and which are cancelled",
    )
    add_command(
        "health", _run_show_command, "show every table's status and the overall health"
    )
    add_command("history", _run_show_command, "show a table's latest runs", "table")

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of Parquet tables"
    )
    job_parser.set_defaults(run=_run_job)
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument("data_dir")
    job_parser.add_argument("parameters", nargs="*", metavar="parameter=value")
    job_parser.add_argument(
        "--output", help="new folder for the result; otherwise a preview is shown"
    )
    return parser


def _run_sync_command(spark: SparkSession, options: argparse.Namespace) -> None:
    connections = Connections.from_file(spark, options.connections)
    control = ControlStore(Folder(spark, options.control)).start(options.mode)
    syncer = Syncer(connections.source, connections.destination(options.mode), control)
    if options.command == "follow":
        Follower(syncer, options.whole_backlog).run(options.seconds)
    elif options.command == "drain-all":
        syncer.drain_enabled()
    else:
        settings = TableSettings.from_stored(control.settings(options.table))
        print(
            json.dumps(
                {
                    "table": options.table,
                    **_run_table_command(syncer, settings, options),
                }
            )
        )


def _run_table_command(
    syncer: Syncer, settings: TableSettings, options: argparse.Namespace
) -> dict:
    match options.command:
        case "cycle":
            return {"rows_synced": syncer.cycle(settings)}
        case "drain":
            return {"rows_synced": syncer.drain(settings)}
        case "backfill":
            return {
                "rows_synced": syncer.backfill(settings, options.start, options.end)
            }
        case "add-columns":
            return {
                "rows_synced": syncer.add_columns(settings.table_name, options.columns)
            }
    if not isinstance(syncer.destination, Warehouse):
        raise SettingsError("only a destination of Parquet tables can be compacted")
    table = syncer.destination.table(settings.dest_table)
    return {"folders": table.compact(), "unused_folders": table.unused_folders()}


def _change(spark: SparkSession, options: argparse.Namespace) -> None:
    control = ControlStore(Folder(spark, options.control)).create_tables()
    match options.command:
        case "create":
            control.create_settings(options.table, **options.settings)
        case "update":
            control.update_settings(options.table, **options.settings)
        case "delete":
            control.delete_settings(options.table)
        case "cancel":
            TableRegistry(control).cancel(options.table)
        case "resume":
            TableRegistry(control).resume(options.table)
        case "prune":
            control.prune_history()


def _run_show_command(spark: SparkSession, options: argparse.Namespace) -> None:
    control = ControlStore(Folder(spark, options.control))
    if not control.config_table.exists():
        raise UnknownTableError(f"there are no control tables in {options.control}")
    match options.command:
        case "list":
            condition = F.col("listing") == ("all" if options.all else "enabled")
            _print_rows(
                build_listings(control.config_table.read())
                .filter(condition)
                .orderBy("list_no")
            )
        case "get":
            name = control.settings(options.table).table_name
            _print_rows(control.config().filter(F.col("table_name") == name))
        case "running":
            _print_rows(
                TableRegistry(control).tables().drop("settings").orderBy("table_name")
            )
        case "health":
            status = control.status()
            report = compute_health(status)
            counters = status.drop(*set(report.columns) - {"table_name"})
            _print_rows(report.join(counters, "table_name").orderBy("list_no"))
        case "history":
            _print_rows(
                get_recent_history(control.history(), options.table).orderBy("recency")
            )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job, kwargs = JOBS[options.name], {}
    job_params = inspect.signature(job).parameters
    for name, _, text in (arg.partition("=") for arg in options.parameters):
        if name not in job_params:
            raise SettingsError(f"{options.name} has no parameter {name!r}")
        kwargs[name] = _PARAMETER_PARSERS.get(job_params[name].annotation, str)(text)
    result = job(spark, options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _print_rows(df: DataFrame) -> None:
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (line,) in df.select(row_json).toLocalIterator():
        print(line)


def _parse_json_object(text: str) -> dict:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise argparse.ArgumentTypeError("not a JSON object")
    return value
