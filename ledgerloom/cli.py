"""Run warehouse jobs and built-in queries from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import Ledger
from ledgerloom.marts.form_differences import diff_form_copy
from ledgerloom.periods import Period
from ledgerloom.plans import (
    as_written,
    close,
    form_files,
    layers,
    loads,
    marts,
    restatements,
)
from ledgerloom.plans.publication import publish
from ledgerloom.queries import discover_queries
from ledgerloom.sources.deliveries import Delivery
from ledgerloom.sources.folder import TableFolder
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming.intake import watch_account_files
from ledgerloom.streaming.runner import StreamRunner
from ledgerloom.tables import (
    CORE_TABLES,
    DETAIL_TABLES,
    FORM,
    FORM_AS_WRITTEN,
    FORM_COPY,
)

# ANSI mode makes numeric overflow raise an error instead of silently returning null.
_DEFAULT_SPARK_CONF = {"spark.sql.ansi.enabled": "true", "spark.ui.enabled": "false"}
_QUERY_DATE_PARAMS = ("day", "opening_day", "report_date")
_TABLES_BY_NAME = {table.name: table for table in CORE_TABLES}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command not in ("queries", "query") and args.warehouse is None:
        parser.error(f"{args.command} needs --warehouse")
    match args.command:
        case "queries":
            for name, query in discover_queries().items():
                print(f"{name:28} {inspect.getdoc(query)}")
        case "query":
            query = _resolve_query(parser, args, args.name)
            result = query(_get_spark_session(args), args.data_dir)
            if args.output:
                result.write.parquet(args.output)
            else:
                result.show(truncate=False)
        case "stream":
            query = _resolve_query(parser, args, f"stream_{args.name}")
            runner = StreamRunner(_create_warehouse(args), args.every)
            query(runner.warehouse.spark, args.data_dir, runner)
        case _:
            _run_job(_create_warehouse(args), args)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"ledgerloom {args.command}")
    return builder.config(map=_DEFAULT_SPARK_CONF | dict(args.conf)).getOrCreate()


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(args), args.warehouse, args.prefix)


def _resolve_query(
    parser: argparse.ArgumentParser, args: argparse.Namespace, name: str
) -> Callable[..., DataFrame]:
    """Look up a query by name and bind the provided CLI options to it."""
    query = discover_queries().get(name)
    if query is None:
        parser.error(f"there is no query {name}; the command `queries` lists them")
    option_names = (*_QUERY_DATE_PARAMS, "continue_mart")
    query_kwargs = {
        option: value for option in option_names if (value := getattr(args, option))
    }
    if args.period:
        query_kwargs["period"] = Period(*args.period)
    for option in query_kwargs.keys() - inspect.signature(query).parameters.keys():
        parser.error(f"{name} takes no --{option.replace('_', '-')}")
    return partial(query, **query_kwargs)


def _run_job(warehouse: Warehouse, args: argparse.Namespace) -> None:
    ledger = Ledger(warehouse.read)
    mart_jobs = as_written if args.as_written else marts
    match args.command:
        case "init":
            layers.create_layers(warehouse)
            if args.take_over:
                layers.take_over(
                    warehouse, TableFolder(warehouse.spark, args.take_over)
                )
            _show_all(layers.get_table_inventory(warehouse))
        case "load":
            deliveries = _find_deliveries(warehouse, args)
            _show_all(loads.load_detail_layer(warehouse, deliveries, args.strict))
        case "seed":
            mart_jobs.seed_balances(warehouse, ledger, args.day)
        case "turnover":
            mart_jobs.fill_turnover(warehouse, ledger, _resolve_period(args))
        case "balances":
            mart_jobs.fill_balances(warehouse, ledger, _resolve_period(args))
        case "refresh":
            refreshed = restatements.refresh(warehouse, ledger, _resolve_period(args))
            for day in sorted({*refreshed.turnover_days, *refreshed.balance_days}):
                print(f"restated {day}")
            _show_all(refreshed.form_changes)
        case "form101":
            mart_jobs.fill_form101(warehouse, ledger, args.report_dates)
        case "export":
            form = FORM_AS_WRITTEN if args.as_written else FORM
            print(form_files.export_form(warehouse, args.exports, form=form))
        case "import":
            form_files.import_form(warehouse, args.file)
        case "compare":
            _show_all(diff_form_copy(warehouse.read(FORM), warehouse.read(FORM_COPY)))
        case "publish":
            publish(warehouse, _TABLES_BY_NAME[args.table], args.connection)
        case "close":
            deliveries = _find_deliveries(warehouse, args)
            print(
                close.close_month(warehouse, deliveries, args.report_date, args.exports)
            )
        case "watch":
            runner = StreamRunner(warehouse, args.every)
            watch_account_files(runner, args.landing).awaitTermination()


def _show_all(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _resolve_period(args: argparse.Namespace) -> Period:
    return Period(args.start, args.end or args.start)


def _find_deliveries(warehouse: Warehouse, args: argparse.Namespace) -> list[Delivery]:
    selected_tables = [table for table in DETAIL_TABLES if table.name in args.tables]
    return loads.get_landing_deliveries(warehouse.spark, args.landing, selected_tables)


def _parse_conf_entry(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument("--warehouse", help="root folder of the stored tables")
    parser.add_argument("--prefix", default="", help="prefix of the catalog namespaces")
    parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    parser.set_defaults(as_written=False, continue_mart=False)
    add_command = parser.add_subparsers(dest="command", required=True).add_parser
    parse_date = date.fromisoformat

    landing_args = argparse.ArgumentParser(add_help=False)
    landing_args.add_argument(
        "landing", help="folder with <table>.csv or a folder <table> per table"
    )
    table_names = [table.name for table in DETAIL_TABLES]
    landing_args.add_argument(
        "--tables",
        nargs="+",
        choices=table_names,
        default=table_names,
        help="default: all",
    )

    method_args = argparse.ArgumentParser(add_help=False)
    method_args.add_argument(
        "--as-written", action="store_true", help="use the legacy method"
    )

    period_args = argparse.ArgumentParser(add_help=False)
    period_args.add_argument("start", type=parse_date)
    period_args.add_argument(
        "end", type=parse_date, nargs="?", help="included; default: the start"
    )

    init_cmd = add_command("init", help="declare the tables if absent")
    init_cmd.add_argument(
        "--take-over", metavar="FOLDER", help="fill empty tables from Parquet files"
    )
    load_cmd = add_command(
        "load", parents=[landing_args], help="validate and load delivered files"
    )
    load_cmd.add_argument(
        "--strict", action="store_true", help="fail a table that has a bad file"
    )
    seed_cmd = add_command(
        "seed", parents=[method_args], help="start the balance mart from a snapshot"
    )
    seed_cmd.add_argument("day", type=parse_date)
    add_command(
        "turnover",
        parents=[period_args, method_args],
        help="recompute days of the turnover mart",
    )
    add_command(
        "balances",
        parents=[period_args, method_args],
        help="recompute days of the balance mart",
    )
    add_command(
        "refresh",
        parents=[period_args],
        help="restate marts and forms after any corrected load",
    )
    form_cmd = add_command(
        "form101",
        parents=[method_args],
        help="store the form of the month before each date",
    )
    form_cmd.add_argument("report_dates", type=parse_date, nargs="+")
    export_cmd = add_command(
        "export", parents=[method_args], help="write all stored forms to one file"
    )
    export_cmd.add_argument("exports")
    add_command(
        "import", help="load an exported file into the copy table"
    ).add_argument("file")
    add_command(
        "compare", help="show the lines in which the copy table differs from the form"
    )
    publish_cmd = add_command(
        "publish", help="refill a relational database's copy of a table"
    )
    publish_cmd.add_argument("table", choices=_TABLES_BY_NAME)
    publish_cmd.add_argument(
        "connection", help="a name in the file spark.ledgerloom.connectionsFile"
    )
    close_cmd = add_command(
        "close",
        parents=[landing_args],
        help="load, calculate, export and import a month",
    )
    close_cmd.add_argument("report_date", type=parse_date)
    close_cmd.add_argument("exports", help="folder for the exported form")

    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument("name")
    query_args.add_argument(
        "data_dir", help="folder of input tables; for a stream, append-only ones"
    )
    query_args.add_argument(
        "--period", type=parse_date, nargs=2, metavar=("START", "END")
    )
    for option in _QUERY_DATE_PARAMS:
        query_args.add_argument(f"--{option.replace('_', '-')}", type=parse_date)

    trigger_args = argparse.ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every", help="such as '5 minutes'; default: stop when input runs out"
    )

    stream_cmd = add_command(
        "stream", parents=[query_args, trigger_args], help="run or resume stream_<name>"
    )
    stream_cmd.add_argument(
        "--continue-mart",
        action="store_true",
        help="add postings that a filled mart lacks",
    )
    watch_cmd = add_command(
        "watch", parents=[trigger_args], help="upsert account files as they arrive"
    )
    watch_cmd.add_argument("landing", help="folder into which the .csv files are moved")
    add_command("queries", help="list the ready-made queries")
    query_cmd = add_command(
        "query", parents=[query_args], help="run a ready-made query"
    )
    query_cmd.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    return parser
