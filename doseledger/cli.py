"""The command line: one subcommand per job. Exit status 1 means that a check found a problem."""

import argparse
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from doseledger import queries
from doseledger.jobs import deploy, housekeeping, monitor, publish, refresh, serve
from doseledger.plans.dashboard import STATUS_FILTERS
from doseledger.schemas import ALL_TABLES, DERIVED_TABLES, FEEDS, HIDDEN_FILES
from doseledger.session import session_builder
from doseledger.sources.landing import file_report, read_lines
from doseledger.sources.tables import Warehouse
from doseledger.streaming.ingest import load_landing

Options = argparse.Namespace


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of ``doseledger.queries`` that take ``(spark, data_dir)`` and return a DataFrame, by name."""
    modules = [
        import_module(f"{queries.__name__}.{found.name}")
        for found in pkgutil.iter_modules(queries.__path__)
    ]
    signature = {"spark": SparkSession, "data_dir": str, "return": DataFrame}
    functions = [
        member
        for module in modules
        for member in inspect.getmembers(module, inspect.isfunction)
    ]
    return {
        name: function
        for name, function in functions
        if inspect.get_annotations(function) == signature
    }


def _show(rows: DataFrame, options: Options) -> None:
    rows.show(options.rows, truncate=False)


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _show(rows, options)


def _run_check(per_table: DataFrame, problem: str, options: Options) -> bool:
    findings = per_table.sparkSession.createDataFrame(
        per_table.orderBy("dt").toArrow(), per_table.schema
    )
    _show(findings, options)
    return not findings.filter(problem).isEmpty()


def _has_hidden_files(warehouse: Warehouse, options: Options) -> bool:
    found = HIDDEN_FILES in warehouse and not warehouse.read(HIDDEN_FILES).isEmpty()
    if found:
        _show(
            warehouse.read(HIDDEN_FILES).toDF(
                "not loaded, because the name starts with _ or a dot"
            ),
            options,
        )
    return found


def _deploy(warehouse: Warehouse, options: Options) -> bool:
    """go from the CSV files in a landing folder to all twelve tables"""
    state = deploy.deploy(warehouse, options.landing, multiline=options.multiline)
    _show(monitor.table_sizes(state, ALL_TABLES), options)
    return _has_hidden_files(warehouse, options)


def _attach(warehouse: Warehouse, options: Options) -> None:
    """start a new warehouse with existing raw Parquet tables, which are read in place"""
    deploy.attach_history(warehouse, options.history)


def _load(warehouse: Warehouse, options: Options) -> bool:
    """append newly landed files to the raw tables, and replace the rows of files that were sent again"""
    if options.dry_run:
        _show(
            file_report(read_lines(warehouse.spark, options.landing)).orderBy(
                "file_name"
            ),
            options,
        )
        return False
    before = monitor.get_load_table_versions(warehouse)
    load_landing(warehouse, options.landing, multiline=options.multiline)
    _show(monitor.file_load_results(warehouse, before).orderBy("file_name"), options)
    _show(
        monitor.row_counts(
            {feed.table: warehouse.read(feed.table) for feed in FEEDS}, "table", "rows"
        ),
        options,
    )
    return _has_hidden_files(warehouse, options)


def _rollback(warehouse: Warehouse, options: Options) -> None:
    """back the loads of one day out of all tables"""
    state = housekeeping.roll_back_load(warehouse, options.day)
    _show(monitor.table_sizes(state, ALL_TABLES), options)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """bring derived tables up to date with the raw tables"""
    names = options.table or DERIVED_TABLES
    _show(
        monitor.table_sizes(
            refresh.refresh(warehouse, names, full=options.full), names
        ),
        options,
    )


def _follow(warehouse: Warehouse, options: Options) -> bool:
    """carry landed files through to all derived tables, once or as a standing job"""
    if options.every:
        every = timedelta(minutes=options.every)
        for _ in deploy.poll_landing(
            warehouse, options.landing, every, multiline=options.multiline
        ):
            _has_hidden_files(warehouse, options)
    deploy.start_pipeline_stream(
        warehouse, options.landing, multiline=options.multiline
    )
    return _has_hidden_files(warehouse, options)


def _report(warehouse: Warehouse, options: Options) -> None:
    """answer one dashboard report from the stored tables"""
    _write_or_show(
        serve.serve_report(warehouse, options.name, options.state, options.status),
        options,
    )


def _publish(warehouse: Warehouse, options: Options) -> None:
    """write the data sets behind the dashboard, from the last complete refresh"""
    _show(publish.publish_dashboard(warehouse, options.state, options.status), options)


def _status(warehouse: Warehouse, options: Options) -> None:
    """list the derived tables with their refresh state and size"""
    _show(monitor.table_status(warehouse), options)


def _lag(warehouse: Warehouse, options: Options) -> bool:
    """check that no derived table trails the raw tables by more than the target lag"""
    return _run_check(
        (monitor.lag_history if options.history else monitor.refresh_lag)(warehouse),
        "breached",
        options,
    )


def _verify(warehouse: Warehouse, options: Options) -> bool:
    """check every maintained table against a rebuild"""
    return _run_check(
        housekeeping.drift(warehouse, housekeeping.rebuild(warehouse)),
        "NOT in_sync",
        options,
    )


def _sql(warehouse: Warehouse, options: Options) -> None:
    """run Spark SQL over the stored tables, which are named like gold_coverage_by_state"""
    warehouse.create_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(warehouse: Warehouse, options: Options) -> None:
    """run a ready-made query over a warehouse or a folder of raw Parquet tables"""
    _write_or_show(
        get_builtin_queries()[options.name](warehouse.spark, warehouse.root), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="doseledger", description="Run a vaccination register on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Warehouse, Options], bool | None], *arguments: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for argument in ("warehouse", *arguments):
            added.add_argument(argument)
        added.add_argument(
            "--rows", type=int, default=50, help="how many rows to print (default: 50)"
        )
        return added

    command(_attach, "history")
    loading = command(_load, "landing")
    loading.add_argument(
        "--dry-run",
        action="store_true",
        help="only report what each file in the folder would give",
    )
    refreshing = command(_refresh)
    refreshing.add_argument(
        "--table",
        action="append",
        choices=refresh.TABLE_DEFINITIONS,
        metavar="LAYER.NAME",
    )
    refreshing.add_argument(
        "--full", action="store_true", help="rebuild instead of applying changes"
    )
    following = command(_follow, "landing")
    following.add_argument(
        "--every", type=float, metavar="MINUTES", help="keep running"
    )
    for reading_files in (command(_deploy, "landing"), loading, following):
        reading_files.add_argument(
            "--multiline", action="store_true", help="let quoted fields span lines"
        )
    command(_rollback).add_argument(
        "day", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    reporting = command(_report)
    reporting.add_argument(
        "name",
        choices=sorted(serve.REPORTS),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for selecting in (command(_publish), reporting):
        selecting.add_argument(
            "--state",
            action="append",
            help="a state for the coverage figures (default: all)",
        )
        selecting.add_argument("--status", choices=STATUS_FILTERS, default="All")
    command(_status)
    command(_lag).add_argument(
        "--history",
        action="store_true",
        help="check every past load instead of the present",
    )
    command(_verify)
    querying = command(_query)
    querying.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    for returning_rows in (querying, reporting, command(_sql, "statement")):
        returning_rows.add_argument(
            "--output", help="a new folder for the whole result as Parquet"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, in the active session if there is one, and return its exit status."""
    options = _build_parser().parse_args(arguments)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    found_problem = options.run(Warehouse(spark, options.warehouse), options)
    return 1 if found_problem else 0
