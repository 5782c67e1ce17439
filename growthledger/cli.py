"""The command line: run or preview the configured report jobs, export a sheet, or run a ready-made query."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from growthledger.catalog import discover_queries
from growthledger.functions.days import DayRange, parse_day
from growthledger.maintenance.snapshot import Snapshot
from growthledger.plans.notifications import webhook_notifier
from growthledger.plans.tracking import TrackingRun, new_run_name
from growthledger.session import build_session
from growthledger.sources.database import Database
from growthledger.sources.tables import Tables
from growthledger.storage.folders import temporary_steps, new_scratch_folder
from growthledger.storage.table import StoredTable
from growthledger.storage.workbook import Workbook

PASSWORD_VARIABLE = "GROWTHLEDGER_DB_PASSWORD"
WEBHOOK_VARIABLE = "GROWTHLEDGER_WEBHOOK_URL"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="growthledger", description=__doc__)
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this many local threads instead of a cluster",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument(
        "--data", required=True, help="folder with the source tables as <name>.parquet"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    output_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json"]
    )
    jobs_parser = argparse.ArgumentParser(add_help=False, parents=[source_parser])
    jobs_parser.add_argument(
        "--store", required=True, help="folder that holds the workbook and the run logs"
    )
    jobs_parser.add_argument(
        "--database",
        type=_load_json_file,
        help="JSON file that says which tables to read from a database",
    )
    jobs_parser.add_argument(
        "--overrides",
        type=_load_overrides,
        help="JSON file with further settings by job name",
    )
    jobs_parser.add_argument(
        "--sources",
        type=_load_json_file,
        default={},
        help="JSON file with the sources that jobs can name",
    )

    track_parser = subparsers.add_parser(
        "track", parents=[jobs_parser], help="run every configured report job"
    )
    track_parser.add_argument(
        "--run", help="name of the run; give that of a stopped run to resume it"
    )
    track_parser.add_argument(
        "--land",
        action="store_true",
        help="copy the source tables into the store and run on the copy",
    )
    track_parser.set_defaults(command=_run_track)

    preview_parser = subparsers.add_parser(
        "preview",
        parents=[jobs_parser, output_parser],
        help="list the cells that a run would change",
    )
    preview_parser.set_defaults(command=_run_preview)

    sheet_parser = subparsers.add_parser(
        "sheet", parents=[output_parser], help="show or export a stored sheet"
    )
    sheet_parser.add_argument("name")
    sheet_parser.add_argument(
        "--store", required=True, help="folder that holds the workbook"
    )
    sheet_parser.set_defaults(command=_run_sheet)

    query_parser = subparsers.add_parser(
        "query", parents=[source_parser, output_parser], help="run a ready-made query"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--days",
        type=_parse_day_range,
        metavar="FIRST:LAST",
        help="the business days to report on",
    )
    query_parser.add_argument(
        "--as-of", type=parse_day, metavar="DAY", help="the last complete business day"
    )
    query_parser.add_argument(
        "--store", help="where the query keeps its tables or its model"
    )
    query_parser.set_defaults(command=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_run_list
    )
    return parser


def _parse_day_range(text: str) -> DayRange:
    start, _, end = text.partition(":")
    return DayRange.parse(start, end)


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _load_overrides(path: str) -> dict:
    """Load overrides keyed by job name, resolving {"function": "module:name"} classifiers to Python functions."""
    overrides = _load_json_file(path)
    for settings in overrides.values():
        if isinstance(settings.get("classifier"), dict):
            try:
                settings["classifier"] = pkgutil.resolve_name(
                    settings["classifier"]["function"]
                )
            except (AttributeError, ImportError, KeyError, ValueError) as error:
                raise argparse.ArgumentTypeError(
                    f"{path}: can't load {settings['classifier']}: {error}"
                ) from error
    return overrides


def _run_track(options: argparse.Namespace) -> int:
    spark = build_session(options.local_cores)
    run_name = options.run or new_run_name()
    print(f"Run {run_name}")
    run_log = StoredTable(spark, f"{options.store}/runs/{run_name}")
    tables = _load_source_tables(spark, options.data, options.database)
    if options.land:
        snapshot = Snapshot(spark, f"{options.store}/snapshot")
        if not run_log.exists():
            snapshot.load(tables)
        tables = snapshot.in_place_of(tables)
    notifier = (
        webhook_notifier(os.environ[WEBHOOK_VARIABLE])
        if WEBHOOK_VARIABLE in os.environ
        else None
    )
    workbook = Workbook.starting_from(
        tables["report_cell"], f"{options.store}/workbook"
    )
    tracking_run = TrackingRun(
        tables,
        workbook,
        run_log,
        notifier,
        options.overrides,
        sources=_load_named_sources(spark, options),
    )
    tracking_run.run()
    outcomes = tracking_run.outcomes()
    outcomes.orderBy("job_name").show(outcomes.count(), truncate=False)
    return 0 if outcomes.filter("outcome = 'failed'").isEmpty() else 1


def _run_preview(options: argparse.Namespace) -> int:
    spark = build_session(options.local_cores)
    tables = _load_source_tables(spark, options.data, options.database)
    scratch_dir = new_scratch_folder(spark, "preview")
    current_cells = Workbook(spark, f"{options.store}/workbook").all_cells()
    preview_workbook = Workbook.starting_from(current_cells, f"{scratch_dir}/workbook")
    run_log = StoredTable(spark, f"{scratch_dir}/log")
    TrackingRun(
        tables,
        preview_workbook,
        run_log,
        overrides=options.overrides,
        sources=_load_named_sources(spark, options),
    ).run()
    return _output_result(
        preview_workbook.changes_since(current_cells).orderBy(
            "sheet_name", "report_day", "header"
        ),
        options,
    )


def _load_source_tables(
    spark: SparkSession, data_dir: str, db_config: dict | None
) -> Tables:
    tables = Tables.parquet(spark, data_dir)
    if db_config is None:
        return tables
    queries = db_config.pop("queries")
    password_variable = db_config.pop("password_variable", PASSWORD_VARIABLE)
    if password_variable in os.environ:
        db_config.setdefault("options", {})["password"] = os.environ[password_variable]
    split_by = db_config.pop("split_by", None)
    return tables.with_database(spark, Database(**db_config), queries, split_by)


def _load_named_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Tables]:
    """Load each named source from its `data` directory (defaults to `--data`) and optional `database`."""
    return {
        name: _load_source_tables(
            spark, source.get("data", options.data), source.get("database")
        )
        for name, source in options.sources.items()
    }


def _run_sheet(options: argparse.Namespace) -> int:
    workbook = Workbook(build_session(options.local_cores), f"{options.store}/workbook")
    return _output_result(workbook.sheet(options.name), options)


def _run_query(options: argparse.Namespace) -> int:
    query = discover_queries()[options.name]
    query_kwargs = {
        name: value
        for name in ("days", "as_of", "store")
        if (value := getattr(options, name))
    }
    for name in query_kwargs:
        if name not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} takes no --{name.replace('_', '-')}")
    spark = build_session(options.local_cores)
    with temporary_steps(spark):
        return _output_result(query(spark, options.data, **query_kwargs), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.save(options.output, format=options.format, header=True)
    else:
        result.show()
    return 0


def _run_list(options: argparse.Namespace) -> int:
    for name, query in discover_queries().items():
        print(f"{name:34} {inspect.getdoc(query).splitlines()[0]}")
    return 0
