"""Load seller sales files into a warehouse, keep it up to date and report on it."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import SparkSession

from salesmart.operators.dimensions import DEFAULT_CALENDAR
from salesmart.plans import bronze, gold, revisions, silver
from salesmart.plans.medallion import IncrementalRun, MedallionRun, latest_run_ts
from salesmart.plans.monitor import QualityGateError, enforce, monitor_gold
from salesmart.queries.catalog import available_queries
from salesmart.session import build_session
from salesmart.sources.warehouse import IncompleteTableError, Warehouse
from salesmart.streaming.landing import ingest_arrivals

log = logging.getLogger(__name__)

# Exit code that tells a scheduler to alert rather than retry.
EXIT_GATE_FAILED = 3
# Queries that output their results, then exit with EXIT_GATE_FAILED if the gate fails.
QUALITY_GATES = ("quality_monitor", "quality_rules_gate")


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take the landing folder through bronze, silver and gold to the quality gate."""
    warehouse = Warehouse(spark, options.warehouse)
    run_cls = IncrementalRun if options.incremental else MedallionRun
    run_cls(
        warehouse,
        options.landing,
        as_of=options.as_of,
        run_ts=latest_run_ts(warehouse) if options.resume else options.run_ts,
        seller_register=options.seller_register,
        product_register=options.product_register,
        keep=options.keep,
        calendar=tuple(options.calendar),
        rules=options.rules and spark.read.parquet(options.rules),
    ).launch().show(vertical=True)


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the landing files that are not in the ledger into bronze."""
    job = bronze.reload_landing if options.reset else bronze.ingest_landing
    warehouse = Warehouse(spark, options.warehouse)
    report = job(warehouse, options.landing, reject_bare_cr=options.reject_bare_cr)
    print(f"{report.files_loaded} files loaded, {report.files_rejected} rejected")


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landing files into bronze as a stream."""
    ingest_arrivals(
        Warehouse(spark, options.warehouse), options.landing, every=options.every
    )


def adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start the bronze layer from an existing ledger and bronze table."""
    ledger_df = spark.read.parquet(options.ledger)
    bronze.adopt_bronze(Warehouse(spark, options.warehouse), ledger_df, options.bronze)


def merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a batch of rows to bronze, merge it into silver, update gold and run the gate."""
    warehouse = Warehouse(spark, options.warehouse)
    report = silver.merge_batch(warehouse, spark.read.parquet(options.batch))
    print(f"{report.merged_rows} order lines merged into {len(report.periods)} periods")
    gold.refresh_changed_periods(warehouse, options.as_of)
    monitor_gold(warehouse)


def reload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load again the files that were replaced after their load, and update silver and gold."""
    warehouse = Warehouse(spark, options.warehouse)
    reloaded_files_df = revisions.reload_from_landing(
        warehouse, options.landing, options.as_of
    )
    print(f"{reloaded_files_df.count()} files reloaded")
    monitor_gold(warehouse)


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store later entries for the seller register and carry them through the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    updates_df = spark.read.parquet(options.updates)
    gold.register_late_sellers(warehouse, updates_df, options.as_of).groupBy(
        "outcome"
    ).count().show()


def tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the tables of a warehouse."""
    print(*Warehouse(spark, options.warehouse).table_names(options.prefix), sep="\n")


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query on a warehouse or a data folder."""
    query_fn = available_queries()[options.name]
    result_df = query_fn(
        spark, options.data, **parse_query_arguments(query_fn, options.set)
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=60)
    if options.name in QUALITY_GATES:
        enforce(result_df)


def parse_query_arguments(
    query_fn: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into keyword arguments using the query's type annotations."""
    _, _, *parameters = inspect.signature(query_fn).parameters.values()
    parameter_types = {parameter.name: parameter.annotation for parameter in parameters}
    kwargs = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parameter_types:
            raise SystemExit(
                f"{query_fn.__name__} has no parameter {name}: {list(parameter_types)}"
            )
        try:
            kwargs[name] = _parse_value(parameter_types[name], text)
        except ValueError as error:
            raise SystemExit(f"{name} cannot be {text}: {error}") from error
    for parameter in parameters:
        if parameter.default is parameter.empty and parameter.name not in kwargs:
            raise SystemExit(f"{query_fn.__name__} needs --set {parameter.name}=VALUE")
    return kwargs


def _parse_value(target_type: type, text: str) -> object:
    if get_origin(target_type) is UnionType:
        return _parse_value(get_args(target_type)[0], text)
    if get_origin(target_type) is tuple:
        return tuple(
            _parse_value(*pair)
            for pair in zip(get_args(target_type), text.split(","), strict=True)
        )
    return (
        target_type.fromisoformat(text)
        if issubclass(target_type, date)
        else target_type(text)
    )


def _format_query_list() -> str:
    summaries = {
        name: fn.__doc__.splitlines()[0] for name, fn in available_queries().items()
    }
    return "\n".join(
        ["queries:", *(f"  {name:26}{text}" for name, text in summaries.items())]
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="salesmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(action: Callable, *path_options: str, epilog: str | None = None):
        command_parser = subparsers.add_parser(
            action.__name__,
            help=action.__doc__,
            description=action.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command_parser.set_defaults(action=action)
        for path_option in path_options:
            command_parser.add_argument(
                f"--{path_option}", required=True, metavar="PATH"
            )
        return command_parser

    date_kwargs = {"type": date.fromisoformat, "metavar": "DATE"}
    as_of_kwargs = {
        **date_kwargs,
        "help": "the day against which sellers count as inactive (default: today)",
    }

    command = add_command(run, "landing", "warehouse")
    command.add_argument("--as-of", **as_of_kwargs)
    command.add_argument(
        "--incremental", action="store_true", help="merge only the new loads"
    )
    command.add_argument(
        "--seller-register", metavar="CSV", help="default: in the landing folder"
    )
    command.add_argument(
        "--product-register", metavar="CSV", help="default: in the landing folder"
    )
    command.add_argument(
        "--keep", choices=["first_file", "max_discount"], help="default: as last"
    )
    command.add_argument(
        "--rules", metavar="PATH", help="a Parquet table of declared checks"
    )
    command.add_argument(
        "--calendar",
        nargs=2,
        default=DEFAULT_CALENDAR,
        help="ends of the date dimension",
        **date_kwargs,
    )
    run_ts_group = command.add_mutually_exclusive_group()
    run_ts_group.add_argument(
        "--run-ts", type=datetime.fromisoformat, help="UTC (default: now)"
    )
    run_ts_group.add_argument(
        "--resume", action="store_true", help="finish the most recent run"
    )

    command = add_command(ingest, "landing", "warehouse")
    command.add_argument(
        "--reset", action="store_true", help="forget all earlier loads first"
    )
    command.add_argument(
        "--reject-bare-cr", action="store_true", help="no CR inside a header"
    )

    command = add_command(watch, "landing", "warehouse")
    command.add_argument(
        "--every", help='such as "1 minute" (default: stop when caught up)'
    )

    command = add_command(adopt, "warehouse", "ledger")
    command.add_argument(
        "--bronze", default="", metavar="PATH", help="read in place from now on"
    )

    add_command(merge, "warehouse", "batch").add_argument("--as-of", **as_of_kwargs)
    add_command(reload, "landing", "warehouse").add_argument("--as-of", **as_of_kwargs)
    add_command(register, "warehouse", "updates").add_argument(
        "--as-of", **as_of_kwargs
    )
    add_command(tables, "warehouse").add_argument(
        "--prefix", default="", help="such as gold"
    )

    command = add_command(query, "data", epilog=_format_query_list())
    command.add_argument("name", choices=available_queries(), metavar="QUERY")
    command.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    command.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("salesmart").setLevel(logging.INFO)
    try:
        options.action(spark or build_session(), options)
    except QualityGateError as error:
        log.error("%s", error)
        return EXIT_GATE_FAILED
    except IncompleteTableError as error:
        log.error("%s", error)
        return 1
    return 0
