"""Command-line interface. See ``python -m starloom --help``."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from starloom import jobs
from starloom.plans.loads.star import LOADS, rollback_last_load
from starloom.plans.loads.views import register_views
from starloom.session import build_session
from starloom.settings import Settings
from starloom.storage.warehouse import Warehouse
from starloom.streaming.feeds import StreamOptions

_TABLES = {table.name: table for table in LOADS}
_OUTPUT_HELP = "write the whole result to this new Parquet folder instead of showing its first rows"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starloom", description="Load, check and query the warehouse."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = subparsers.add_parser("run", help="run a job")
    run.set_defaults(command=_run_job)
    run.add_argument("job", choices=jobs.__all__, metavar="JOB")
    run.add_argument("--source", required=True, help="folder of the source tables")
    run.add_argument(
        "--warehouse",
        help="folder of the warehouse; a new one in the checkpoint folder by default",
    )
    run.add_argument("--output", help=_OUTPUT_HELP)
    run.add_argument(
        "--run-date", type=date.fromisoformat, help="the day the warehouse describes"
    )
    run.add_argument(
        "--report-year",
        type=int,
        help="the year of the daily snapshots and yearly reports",
    )
    run.add_argument(
        "--corrected-history",
        action="store_true",
        default=None,
        help="use the corrected type-2 rules",
    )
    run.add_argument(
        "--fact-versions",
        choices=("all", "current"),
        help="dimension versions that facts are keyed to",
    )
    run.add_argument(
        "--interval",
        help="keep a stream running and look for files this often, such as '1 minute'",
    )

    sql = subparsers.add_parser("sql", help="query the star schema with Spark SQL")
    sql.set_defaults(command=_run_sql)
    sql.add_argument("statement")
    sql.add_argument("--warehouse", required=True)
    sql.add_argument("--output", help=_OUTPUT_HELP)

    history = subparsers.add_parser("history", help="show the newest batches")
    history.set_defaults(command=_show_history)
    history.add_argument("--warehouse", required=True)
    history.add_argument("--limit", type=int, default=20)

    obsolete = subparsers.add_parser(
        "obsolete", help="list the folders that may be removed"
    )
    obsolete.set_defaults(command=_list_obsolete_folders)
    obsolete.add_argument("--warehouse", required=True)
    obsolete.add_argument(
        "--undoable",
        type=int,
        default=3,
        help="batches per table that must stay undoable",
    )

    undo = subparsers.add_parser("undo", help="take back the newest batch of a table")
    undo.set_defaults(command=_undo_batch)
    undo.add_argument("table", choices=_TABLES, metavar="TABLE")
    undo.add_argument("--warehouse", required=True)
    return parser


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name in jobs.__all__:
        print(f"{name:34}{inspect.getdoc(getattr(jobs, name)).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = getattr(jobs, arguments.job)
    provided_args = {
        name: value for name, value in vars(arguments).items() if value is not None
    }
    settings = {
        field.name: provided_args[field.name]
        for field in fields(Settings)
        if field.name in provided_args
    }
    options = {
        "warehouse_dir": arguments.warehouse,
        "settings": settings and Settings(**settings),
        "pace": arguments.interval and StreamOptions(interval=arguments.interval),
    }
    options = {name: value for name, value in options.items() if value}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {', '.join(sorted(unsupported))}")
    _write_or_show(job(build_session(), arguments.source, **options), arguments.output)


def _run_sql(arguments: argparse.Namespace) -> None:
    spark = build_session()
    register_views(Warehouse(spark, arguments.warehouse))
    _write_or_show(spark.sql(arguments.statement), arguments.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _show_history(arguments: argparse.Namespace) -> None:
    Warehouse(build_session(), arguments.warehouse).audit.history().show(
        arguments.limit, truncate=60
    )


def _list_obsolete_folders(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for folder in warehouse.obsolete_folders(arguments.undoable):
        print(f"{warehouse.root}/{folder}")


def _undo_batch(arguments: argparse.Namespace) -> None:
    batch_id = rollback_last_load(
        Warehouse(build_session(), arguments.warehouse), _TABLES[arguments.table]
    )
    print(f"undid batch {batch_id} of {arguments.table}")
