"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from starmart import plans, quality, streaming
from starmart.plans.incremental import LOOKBACK_DAYS
from starmart.plans.stages import RETRY_ONCE, RETRY_TWICE
from starmart.queries import all_queries
from starmart.session import start_session, configure_skew_join
from starmart.sources import (
    Database,
    DatabaseExtract,
    Extract,
    Store,
    Tables,
    Warehouse,
    load_headed_csv,
    read_lines,
)
from starmart.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES

Command = Callable[[SparkSession, argparse.Namespace], int | None]

_FEEDS = {
    "sales": "raw_orderdetails",
    "payments": "raw_payments",
    "orders": "order_updates",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    configure_skew_join(spark)
    return args.run(spark, args) or 0


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full rebuild of a star schema."""
    source = _get_source(spark, args)
    if args.flavour == "etl":
        retry = replace(RETRY_TWICE, delay_seconds=args.retry_delay)
        plans.build_star_etl(
            source, _get_store(spark, args, "generated_star"), retry=retry
        )
        return
    target = _get_warehouse(spark, args)
    retry = replace(RETRY_ONCE, delay_seconds=args.retry_delay)
    if args.flavour == "bulk":
        staging_dir = args.staging or f"{args.warehouse}/staging"
        plans.build_star_bulk(source, staging_dir, target, retry, args.daily_partitions)
    else:
        plans.build_star_elt(source, target, retry, args.daily_partitions)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy source tables unchanged into the landing schema."""
    plans.land_tables(
        _get_source(spark, args), _get_store(spark, args, "landing"), args.tables
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the source and rebuild the natural-key star schema, refreshing sales incrementally."""
    source = _get_source(spark, args)
    target = _get_warehouse(spark, args)
    plans.refresh_star(source, target, lookback_days=args.lookback_days)


def _refresh_sales(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the lookback window of the sales fact table."""
    star = _get_warehouse(spark, args).star
    plans.refresh_sales_fact(
        _get_source(spark, args), star, lookback_days=args.lookback_days
    )


def _merge_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge CDC records into the orders landing table."""
    orders = plans.landed_orders(_get_warehouse(spark, args).landing)
    orders.merge(_get_source(spark, args)["order_updates"])


def _compact_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact merged changes into the orders landing table to speed up reads."""
    plans.landed_orders(_get_warehouse(spark, args).landing).compact()


def _load_payments(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the delimited payment files at --source; exit with 1 if any file load is aborted."""
    landing = _get_warehouse(spark, args).landing
    lines_df = read_lines(spark, args.source)
    aborted_df = plans.load_files(
        lines_df, SOURCE_SCHEMAS["raw_payments"], landing, "file_payments"
    )
    aborted_df.show(truncate=False)
    return int(not aborted_df.isEmpty())


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load CSV files with a header row from --source into a landing table."""
    column_types = dict(entry.split("=", 1) for entry in args.types)
    landing = _get_warehouse(spark, args).landing
    load_headed_csv(
        args.source, landing, args.table, column_types, not args.single_line
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate the star schema or a source and save the report; exit with 1 if a check fails."""
    target = _get_warehouse(spark, args)
    suite, tables = (
        ("source", _get_source(spark, args)) if args.source else ("star", target.star)
    )
    checks = (
        quality.read_checks(args.checks.read_text())
        if args.checks
        else quality.packaged_checks(suite)
    )
    report_df = plans.run_suite(
        tables, checks, target.audit, f"{suite}_checks", args.store_failures
    )
    report_df.orderBy("check_name").show(len(checks), truncate=False)
    return int(not report_df.where("status IN ('fail', 'error')").isEmpty())


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Quarantine rows dropped from the generated-key star schema, with the rejection reason."""
    counts_df = plans.quarantine_dropped_rows(
        _get_source(spark, args), _get_warehouse(spark, args).audit
    )
    counts_df.orderBy("source_table", "outcome").show()


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new source files into a live table."""
    source = Extract(spark, args.source)
    target = _get_warehouse(spark, args)
    feed_df = source.stream(_FEEDS[args.feed], args.files_per_batch)
    if args.feed == "sales":
        query = streaming.append_sales(
            feed_df, source, target.star, target.live, every=args.every
        )
    elif args.feed == "payments":
        query = streaming.total_daily_payments(feed_df, target.live, every=args.every)
    else:
        query = streaming.track_order_state(feed_df, target.live, every=args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview a predefined query, or write its full result to a new directory."""
    result_df = all_queries()[args.query](spark, args.source)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _get_source(spark: SparkSession, args: argparse.Namespace) -> Tables:
    if args.source.startswith("jdbc:"):
        return DatabaseExtract(_get_database(spark, args, "source"))
    return Extract(spark, args.source)


def _get_store(spark: SparkSession, args: argparse.Namespace, layer: str) -> Store:
    if args.warehouse.startswith("jdbc:"):
        return _get_database(spark, args, "warehouse")
    return getattr(_get_warehouse(spark, args), layer)


def _get_database(spark: SparkSession, args: argparse.Namespace, role: str) -> Database:
    config = (
        tomllib.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    properties = {key: str(value) for key, value in config.get(role, {}).items()}
    return Database(spark, getattr(args, role), properties, args.connections)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if args.warehouse.startswith("jdbc:"):
        raise SystemExit("Only 'build etl' and 'land' can write to a database.")
    return Warehouse(spark, args.warehouse, args.name)


def _build_parser() -> argparse.ArgumentParser:
    source_parser = argparse.ArgumentParser(add_help=False)
    source_parser.add_argument("--source", required=True, help="a folder or a JDBC URL")
    target_parser = argparse.ArgumentParser(add_help=False)
    target_parser.add_argument(
        "--warehouse", required=True, help="its folder or a JDBC URL"
    )
    target_parser.add_argument(
        "--name", default=Warehouse.name, help="the prefix of its schemas"
    )
    target_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a TOML file with [source] and [warehouse] credentials",
    )
    target_parser.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )

    parser = argparse.ArgumentParser(
        prog="starmart", description="Run a warehouse job."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, run: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        job = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        job.set_defaults(run=run)
        return job

    build = add_job("build", _build, source_parser, target_parser)
    build.add_argument("flavour", choices=["elt", "bulk", "etl"])
    build.add_argument(
        "--staging", help="the folder for the bulk flavour's delimited files"
    )
    build.add_argument(
        "--daily-partitions", action="store_true", help="for elt and bulk facts"
    )
    build.add_argument(
        "--retry-delay", type=float, default=120, help="seconds before a retry"
    )

    land = add_job("land", _land, source_parser, target_parser)
    land.add_argument(
        "--tables", nargs="+", choices=SOURCE_TABLES, default=SOURCE_TABLES
    )

    for name, run in {"refresh": _refresh, "refresh-sales": _refresh_sales}.items():
        refresh = add_job(name, run, source_parser, target_parser)
        refresh.add_argument("--lookback-days", type=int, default=LOOKBACK_DAYS)

    add_job("merge-orders", _merge_orders, source_parser, target_parser)
    add_job("compact-orders", _compact_orders, target_parser)
    add_job("load-payments", _load_payments, source_parser, target_parser)
    add_job("quarantine", _quarantine, source_parser, target_parser)

    load_csv = add_job("load-csv", _load_csv, source_parser, target_parser)
    load_csv.add_argument("table")
    load_csv.add_argument("--types", nargs="+", default=[], metavar="COLUMN=TYPE")
    load_csv.add_argument(
        "--single-line",
        action="store_true",
        help="no value has a line break, so split large files",
    )

    check = add_job("check", _check, target_parser)
    check.add_argument(
        "--source", help="check this source instead of the warehouse's star"
    )
    check.add_argument(
        "--checks", type=Path, help="a TOML suite in place of the packaged one"
    )
    check.add_argument(
        "--store-failures", action="store_true", help="keep the offending rows too"
    )

    stream = add_job("stream", _stream, source_parser, target_parser)
    stream.add_argument("feed", choices=_FEEDS)
    stream.add_argument(
        "--files-per-batch", type=int, help="work a backlog off in such steps"
    )
    stream.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    query = add_job("query", _query)
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {run.__doc__}" for name, run in all_queries().items()
    )
    query.add_argument(
        "query", choices=all_queries(), metavar="NAME", help="one of those below"
    )
    query.add_argument("--source", required=True, help="an extract's folder")
    query.add_argument("--output", help="a folder that does not exist yet")
    return parser
