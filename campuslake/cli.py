"""Command-line interface. A job that fails a data check prints the reason and exits with status 1."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from campuslake.analytics import slicing
from campuslake.analytics.measures import MEASURES
from campuslake.errors import DataError, MissingTableError, MixedCurrencyError
from campuslake.marts.registry import MARTS
from campuslake.model import TABLES, with_string_keys
from campuslake.plans import gold, reports
from campuslake.plans.balances import InvoiceBalances
from campuslake.plans.bronze import build_bronze
from campuslake.plans.history import CustomerHistory, build_customer_snapshot
from campuslake.plans.quarantine import quarantine
from campuslake.plans.refresh import profile_layers, refresh_lake
from campuslake.plans.silver import build_silver, cleansing_summary
from campuslake.plans.undeclared import column_totals, load_undeclared
from campuslake.runtime import build_session
from campuslake.sources.database import Database
from campuslake.sources.extract import read_silver_tables
from campuslake.sources.lake import Lake
from campuslake.sources.tables import with_typed_numbers
from campuslake.streaming.jobs import (
    GradeQualityMonitor,
    InvoiceBalanceStream,
    ProductSalesStream,
    SilverStream,
)

Job = Callable[[Lake, argparse.Namespace], DataFrame]

STREAMS = {
    "product_sales": ProductSalesStream,
    "invoice_balances": InvoiceBalanceStream,
    "grade_quality": GradeQualityMonitor,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job and print its summary."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("campuslake").setLevel(logging.INFO)
    table_specs = with_string_keys(TABLES) if options.text_keys else TABLES
    lake = Lake.at(
        spark or build_session(), options.lake, options.namespace, table_specs
    )
    try:
        options.job(lake, options).show(options.show, truncate=False)
    except (DataError, MissingTableError, MixedCurrencyError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run_refresh(lake: Lake, options: argparse.Namespace) -> DataFrame:
    refresh_lake(
        options.raw,
        lake,
        strict=options.strict,
        database=_get_database(options),
        single_line=options.single_line,
    )
    return profile_layers(lake)


def _run_discovery(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return reports.save_discovery(options.raw, lake.reports)


def _run_bronze(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return build_bronze(
        options.raw, lake, strict=options.strict, single_line=options.single_line
    )


def _run_undeclared(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return column_totals(lake.spark, load_undeclared(options.raw, lake))


def _run_silver(lake: Lake, options: argparse.Namespace) -> DataFrame:
    bronze = lake.bronze.tables()
    return cleansing_summary(bronze, build_silver(bronze, lake, strict=options.strict))


def _run_quarantine(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return quarantine(lake.bronze.tables(), lake)


def _run_gold(lake: Lake, options: argparse.Namespace) -> DataFrame:
    publications = gold.build_gold(
        lake.silver.tables(),
        lake,
        options.marts,
        strict=options.strict,
        database=_get_database(options),
    )
    return gold.summarise_publications(lake.spark, publications)


def _run_attach(lake: Lake, options: argparse.Namespace) -> DataFrame:
    lake.warehouse.attach()
    return (
        lake.spark.sql(options.sql)
        if options.sql
        else gold.check_mart_relationships(lake.warehouse)
    )


def _run_inventory(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return gold.build_mart_inventory(lake.marts(), lake.silver.tables())


def _run_findings(lake: Lake, _: argparse.Namespace) -> DataFrame:
    bronze = with_typed_numbers(lake.bronze.tables(), lake.declared)
    return reports.save_findings(bronze, lake.silver.tables(), lake.reports)


def _run_kpis(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return reports.save_kpis(lake.marts(), lake.silver.tables(), lake.reports)


def _run_dashboard(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return reports.save_dashboard(lake.marts(), lake.silver.tables(), lake.reports)


def _run_scores(lake: Lake, _: argparse.Namespace) -> DataFrame:
    return reports.save_scores(lake.marts(), lake.reports)


def _balances(lake: Lake, options: argparse.Namespace) -> DataFrame:
    batch = read_silver_tables(lake.spark, options.extract)
    balances = InvoiceBalances(lake.spark, f"{lake.root}/balances")
    balances.merge(options.load, batch["invoices"], batch["payments"])
    return balances.read().groupBy("last_change").count()


def _run_history(lake: Lake, options: argparse.Namespace) -> DataFrame:
    history = CustomerHistory(lake.spark, f"{lake.root}/history")
    history.merge(
        build_customer_snapshot(lake.bronze.tables(), options.day), options.day
    )
    return history.read().groupBy("is_current").count()


def _run_stream(lake: Lake, options: argparse.Namespace) -> DataFrame:
    name = options.table
    job = (
        STREAMS[name](lake, lake.silver.tables())
        if name in STREAMS
        else SilverStream(lake, name)
    )
    job.start(options.inbox, interval=options.interval).awaitTermination()
    return job.read().groupBy().count()


def _run_measure(lake: Lake, options: argparse.Namespace) -> DataFrame:
    return slicing.evaluate(
        lake.marts(), options.measures, options.by, dict(options.where)
    )


def _get_database(options: argparse.Namespace) -> Database | None:
    return Database.from_environment() if options.database else None


def _parse_filter(text: str) -> tuple[str, list[str]]:
    field, separator, values = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(
            f"{text} is not of the form mart.column=value,value"
        )
    return field, values.split(",")


def _build_parser() -> argparse.ArgumentParser:
    common_args, raw_args, line_args, mode_args, key_args, db_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common_args.add_argument(
        "--lake", required=True, help="root of all written layers and reports"
    )
    common_args.add_argument(
        "--namespace",
        default="gold",
        help="catalog namespace of the marts (default: gold)",
    )
    common_args.add_argument(
        "--show",
        type=int,
        default=100,
        metavar="ROWS",
        help="rows to print (default: 100)",
    )
    raw_args.add_argument(
        "--raw", required=True, help="root of the delivered CSV files"
    )
    line_args.add_argument(
        "--single-line",
        nargs="+",
        default=[],
        metavar="TABLE",
        help="tables whose fields hold no line breaks",
    )
    mode_args.add_argument(
        "--report",
        dest="strict",
        action="store_false",
        help="record failed checks and go on",
    )
    key_args.add_argument(
        "--text-keys",
        action="store_true",
        help="keep ids as text instead of reading them as numbers",
    )
    db_args.add_argument(
        "--database", action="store_true", help="also load the marts into PostgreSQL"
    )

    parser = argparse.ArgumentParser(
        prog="campuslake", description="Build and query the lake."
    )
    parser.set_defaults(text_keys=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Job, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=[common_args, *parents]
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "refresh",
        _run_refresh,
        "rebuild all layers, or resume a stopped rebuild",
        raw_args,
        line_args,
        mode_args,
        key_args,
        db_args,
    )
    add_command(
        "bronze",
        _run_bronze,
        "copy the CSV files to Bronze",
        raw_args,
        line_args,
        mode_args,
    )
    add_command(
        "undeclared",
        _run_undeclared,
        "load the tables without a schema in their detected types",
        raw_args,
    )
    add_command(
        "silver",
        _run_silver,
        "cleanse Bronze into Silver and run the quality gate",
        mode_args,
        key_args,
    )
    add_command(
        "quarantine",
        _run_quarantine,
        "build Silver from only the rows that pass the gate",
        key_args,
    )
    gold_parser = add_command(
        "gold",
        _run_gold,
        "build, audit and publish marts from Silver",
        mode_args,
        db_args,
    )
    gold_parser.add_argument(
        "--marts",
        nargs="+",
        choices=MARTS,
        default=list(MARTS),
        metavar="MART",
        help="default: all",
    )

    add_command(
        "discover", _run_discovery, "profile a delivery without loading it", raw_args
    )
    attach_parser = add_command(
        "attach", _run_attach, "register the published marts in this session's catalog"
    )
    attach_parser.add_argument(
        "--sql",
        help="a statement to run on them (default: show their shapes and links)",
    )
    add_command(
        "inventory", _run_inventory, "tell which marts are published and complete"
    )
    add_command(
        "findings", _run_findings, "save the reports on source quality", key_args
    )
    add_command("kpis", _run_kpis, "save the KPI reports of the published marts")
    add_command("dashboard", _run_dashboard, "save the tables behind the dashboard")
    add_command("scores", _run_scores, "save lead conversion and dropout scores")
    measure_parser = add_command(
        "measure", _run_measure, "evaluate dashboard measures on the published marts"
    )
    measure_parser.add_argument(
        "measures", nargs="+", choices=MEASURES, metavar="MEASURE"
    )
    measure_parser.add_argument("--by", nargs="+", default=[], metavar="MART.COLUMN")
    measure_parser.add_argument(
        "--where", nargs="+", default=[], type=_parse_filter, metavar="MART.COLUMN=A,B"
    )

    balances_parser = add_command(
        "balances",
        _balances,
        "merge a load of invoices and payments into the balance table",
    )
    balances_parser.add_argument(
        "--extract",
        required=True,
        help="folder with invoices.parquet and payments.parquet",
    )
    balances_parser.add_argument(
        "--load",
        required=True,
        type=int,
        help="number of the load; each is higher than the last",
    )
    history_parser = add_command(
        "history",
        _run_history,
        "merge the customers' state on a day into their history",
    )
    history_parser.add_argument(
        "--day", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    stream_parser = add_command(
        "stream", _run_stream, "keep a table current from arriving Parquet files"
    )
    stream_parser.add_argument(
        "table",
        choices=[*STREAMS, *TABLES],
        metavar="TABLE",
        help=f"{', '.join(STREAMS)}, or a Silver table",
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running, such as every "1 minute" (default: stop when caught up)',
    )
    return parser
