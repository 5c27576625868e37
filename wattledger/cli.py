"""Run the power-market jobs and reports."""

import argparse
import datetime as dt
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.catalog import get_all_queries
from wattledger.errors import ConvergenceError, DataQualityError, TableExistsError
from wattledger.plans.fact import build, flow, reports, validation, views
from wattledger.plans.ingest import commodities, fetching, staging
from wattledger.plans.migration import legacy
from wattledger.plans.updates import refresh, routine
from wattledger.session import get_session, local_session
from wattledger.sources.feeds import Feeds, FeedStreams
from wattledger.sources.responses import (
    DEMAND_DATASET,
    FUEL_DATASET,
    PRICE_DATASET,
    ResponseArchive,
)
from wattledger.sources.scratch import cached
from wattledger.sources.service import GB_SERVICE_URL, Service
from wattledger.sources.tables import WRITE_MODES, resolve_bucket_count
from wattledger.sources.warehouse import (
    CORE_TABLES,
    FACT_INPUTS,
    FACT_POWER_MARKET,
    Warehouse,
)
from wattledger.streaming.jobs import JOB_NAMES, start_named_job

FACT_REPORTS = {
    **views.VIEWS,
    "monthly_summary": reports.monthly_summary,
    "css_range": reports.css_range,
    "dashboard_rollup": reports.dashboard_rollup,
    "null_profile": validation.null_profile,
    "daily_row_counts": validation.daily_row_counts,
    "short_days": lambda fact_df: validation.short_days(
        validation.build_daily_profile(fact_df)
    ),
}


def fetch(spark: SparkSession, args: Namespace) -> None:
    """Fetch and archive the dates in a range that have no successful response, and report remaining failures."""
    markets_df = spark.createDataFrame(
        [(market,) for market in args.markets], "market_id long"
    )
    datasets = (PRICE_DATASET, FUEL_DATASET, args.demand_dataset)
    requests_df = fetching.build_requests_between(markets_df, *args.days, datasets)
    archive = ResponseArchive(spark, args.archive)
    fetching.fetch_missing(archive, Service(args.url, fuels=args.fuels), requests_df)

    responses_df = archive.read(None, *args.days, args.fuels)
    for failed_request in fetching.get_failed_requests(
        responses_df, requests_df
    ).toLocalIterator():
        print(
            "failed:",
            *(value for value in failed_request if value is not None),
            file=sys.stderr,
        )
    with cached(
        fetching.get_run_status(responses_df, requests_df, datasets)
    ) as status_df:
        status_df.orderBy("market_id", "dataset").show(
            len(args.markets) * len(datasets)
        )
        if args.strict:
            fetching.require_complete(status_df)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Load archived responses into the three staging tables."""
    archive = ResponseArchive(spark, args.archive)
    warehouse = Warehouse(spark, args.warehouse)
    print(
        *staging.load_staging(archive, warehouse, _build_load_options(args, args.mode)),
        sep="\n",
    )


def load_quotes(spark: SparkSession, args: Namespace) -> None:
    """Load gas and carbon CSV files into the commodity dimension."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        commodities.load_commodities(
            warehouse, args.gas, args.carbon, market_id=args.market, strict=args.strict
        )
    )


def publish(spark: SparkSession, args: Namespace) -> None:
    """Build the fact table from the staging tables and publish the markets that pass validation."""
    print(flow.publish_staged(Warehouse(spark, args.warehouse), strict=args.strict))


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the fact table from the staging tables with the SQL script, skipping validation."""
    warehouse = Warehouse(spark, args.warehouse)
    build.rebuild_with_sql(
        *(warehouse.table(spec).read() for spec in FACT_INPUTS), warehouse
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Stage responses, load quotes and publish the fact table. Reuse the run ID to resume an interrupted run."""
    archive = ResponseArchive(spark, args.archive)
    warehouse = Warehouse(spark, args.warehouse)
    options = _build_load_options(args, "replace")
    completed_steps = flow.run_flow(
        archive,
        args.gas,
        args.carbon,
        warehouse,
        args.run_id,
        options=options,
        market_id=args.market,
    )
    print(
        "built:", ", ".join(completed_steps) or "nothing; this run had finished already"
    )


def merge_responses(spark: SparkSession, args: Namespace) -> None:
    """Upsert archived prices into their staging table and overwrite the refetched dates in the fuel table."""
    archive = ResponseArchive(spark, args.archive)
    warehouse = Warehouse(spark, args.warehouse)
    routine.merge_responses(archive, warehouse, args.first, args.last)


def merge_quotes(spark: SparkSession, args: Namespace) -> None:
    """Upsert gas and carbon CSV files into the commodity dimension, preserving dates they do not cover."""
    routine.merge_quotes(
        args.gas, args.carbon, Warehouse(spark, args.warehouse), args.market
    )


def update(spark: SparkSession, args: Namespace) -> None:
    """Merge responses and quotes into a populated warehouse and republish. Rerun if interrupted."""
    locations = (
        ResponseArchive(spark, args.archive),
        args.gas,
        args.carbon,
        Warehouse(spark, args.warehouse),
    )
    options = {
        "first": args.first,
        "last": args.last,
        "market_id": args.market,
        "strict": args.strict,
    }
    print(routine.update_warehouse(*locations, **options))


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate the four legacy tables to typed tables."""
    print(
        *legacy.migrate_store(
            Feeds(spark, args.data), Warehouse(spark, args.warehouse)
        ),
        sep="\n",
    )


def refresh_fact(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the fact table with rows and quotes added to the stored feeds since the last refresh."""
    print(
        refresh.refresh_fact(Feeds(spark, args.data), Warehouse(spark, args.warehouse))
    )


def serve_views(spark: SparkSession, args: Namespace) -> None:
    """Register the three analysis views in the catalog. They always reflect the latest published data."""
    views.serve_views(Warehouse(spark, args.warehouse), args.database)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed or, with a trigger interval, until stopped."""
    feeds = FeedStreams(spark, args.data)
    warehouse = Warehouse(spark, args.warehouse)
    resolve_bucket_count(warehouse.root, args.buckets)
    start_named_job(args.job, feeds, warehouse, args.interval).awaitTermination()


def report(spark: SparkSession, args: Namespace) -> None:
    """Show a view, summary or data quality check for the published fact table."""
    _write_or_show(
        FACT_REPORTS[args.report](
            Warehouse(spark, args.warehouse).table(FACT_POWER_MARKET).read()
        ),
        args,
    )


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the staging, dimension and fact tables and the three analysis views."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in CORE_TABLES:
        warehouse.table(spec).read().createOrReplaceTempView(spec.name)
    views.register_views(spark.table(FACT_POWER_MARKET.name))
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a directory of stored feeds. Use 'list' to see the available queries."""
    _write_or_show(get_all_queries()[args.name](spark, args.data), args)


def _build_load_options(args: Namespace, mode: str) -> staging.LoadOptions:
    return staging.LoadOptions(
        args.first, args.last, args.fuels, args.demand_dataset, mode, args.strict
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.rows, truncate=False)


_ARGUMENTS = {
    "--archive": {"required": True, "help": "folder of archived responses"},
    "--warehouse": {"required": True, "help": "root folder of the tables"},
    "--data": {"required": True, "help": "folder of stored feeds, each NAME.parquet"},
    "--gas": {"required": True, "help": "gas CSV file, pattern or folder"},
    "--carbon": {"required": True, "help": "carbon CSV file, pattern or folder"},
    "--market": {
        "type": int,
        "help": "market of the CSV files, unless they lie in market_id=N folders",
    },
    "--markets": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "markets to fetch",
    },
    "--days": {
        "type": dt.date.fromisoformat,
        "nargs": 2,
        "required": True,
        "metavar": ("FIRST", "LAST"),
    },
    "--url": {
        "default": GB_SERVICE_URL,
        "help": "root of the service; may hold {market_id}",
    },
    "--first": {"type": dt.date.fromisoformat, "help": "earliest request date"},
    "--last": {"type": dt.date.fromisoformat, "help": "latest request date"},
    "--fuels": {"nargs": "*", "default": (), "help": "exact fuel names (default: all)"},
    "--demand-dataset": {
        "default": DEMAND_DATASET,
        "help": "dataset of the demand table (default: %(default)s)",
    },
    "--mode": {
        "choices": WRITE_MODES,
        "default": "replace",
        "help": "what to do if a table exists",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad or missing input instead of setting it aside",
    },
    "--run-id": {"required": True, "help": "name of this run, such as its date"},
    "--database": {"help": "database of the catalog (default: the current one)"},
    "--interval": {"help": "time between batches, such as '5 minutes'"},
    "--buckets": {
        "type": int,
        "help": "groups of markets that live tables rewrite apart; fixed by the first job",
    },
    "--rows": {"type": int, "default": 20, "help": "rows to show"},
    "--output": {
        "help": "new folder to write the whole result to, instead of showing it"
    },
    "--format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "format of the output",
    },
    "job": {"choices": JOB_NAMES},
    "report": {"choices": tuple(FACT_REPORTS)},
    "statement": {"help": "one Spark SQL statement"},
    "name": {"choices": tuple(get_all_queries()), "metavar": "NAME"},
}

_FILTER_ARGS = ("--first", "--last", "--fuels", "--demand-dataset")
_QUOTE_ARGS = ("--gas", "--carbon", "--market")
_OUTPUT_ARGS = ("--rows", "--output", "--format")

_COMMANDS = {
    fetch: (
        "--archive",
        "--markets",
        "--days",
        "--url",
        "--fuels",
        "--demand-dataset",
        "--strict",
    ),
    stage: ("--archive", "--warehouse", *_FILTER_ARGS, "--mode", "--strict"),
    load_quotes: (*_QUOTE_ARGS, "--warehouse", "--strict"),
    publish: ("--warehouse", "--strict"),
    rebuild: ("--warehouse",),
    run: (
        "--archive",
        *_QUOTE_ARGS,
        "--warehouse",
        "--run-id",
        *_FILTER_ARGS,
        "--strict",
    ),
    merge_responses: ("--archive", "--warehouse", "--first", "--last"),
    merge_quotes: (*_QUOTE_ARGS, "--warehouse"),
    update: ("--archive", *_QUOTE_ARGS, "--warehouse", "--first", "--last", "--strict"),
    migrate: ("--data", "--warehouse"),
    refresh_fact: ("--data", "--warehouse"),
    serve_views: ("--warehouse", "--database"),
    stream: ("job", "--data", "--warehouse", "--interval", "--buckets"),
    report: ("report", "--warehouse", *_OUTPUT_ARGS),
    sql: ("statement", "--warehouse", *_OUTPUT_ARGS),
    query: ("name", "--data", *_OUTPUT_ARGS),
}


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="wattledger", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, with this many cores",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_help_text(handler), description=_get_help_text(handler)
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, using ``spark`` if provided. Return 0 on success, or 1 if a failed check aborted the job."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_all_queries().items():
            print(f"{name:30}{_get_help_text(function)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.handler(
            spark or (local_session(args.local) if args.local else get_session()), args
        )
    except (ConvergenceError, DataQualityError, TableExistsError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0
