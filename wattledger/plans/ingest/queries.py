"""Entry points for the ingestion jobs and audits, run against a directory of stored feeds."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.ingest import commodities, fetching, staging
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.sources.feeds import Feeds
from wattledger.sources.quotes import CARBON, GAS, parse_quote_lines, read_quote_files
from wattledger.sources.responses import (
    DATASETS,
    DEMAND_DATASET,
    FUEL_DATASET,
    PRICE_DATASET,
)
from wattledger.sources.scratch import materialise
from wattledger.sources.warehouse import DIM_COMMODITY_PRICES, Warehouse

FIRST_DAY = dt.date(2026, 4, 1)
LAST_DAY = dt.date(2026, 4, 10)


def ingest_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved responses into the three staging tables and return daily statistics for each table."""
    warehouse = Warehouse.scratch(spark)
    staging.load_staging(
        land_responses(Feeds(spark, data_dir), warehouse, *DATASETS), warehouse
    )
    return staging.describe_staging(warehouse)


def ingest_system_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved JSON price responses into the typed price staging table."""
    return _stage_dataset(Feeds(spark, data_dir), PRICE_DATASET)


def ingest_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved JSON generation responses into the typed fuel staging table."""
    return _stage_dataset(Feeds(spark, data_dir), FUEL_DATASET)


def ingest_demand(
    spark: SparkSession, data_dir: str, dataset: str = DEMAND_DATASET
) -> DataFrame:
    """Load the saved JSON demand responses into the demand staging table, accepting either field name."""
    return _stage_dataset(Feeds(spark, data_dir), dataset)


def _stage_dataset(feeds: Feeds, dataset: str) -> DataFrame:
    warehouse = Warehouse.scratch(feeds.spark)
    staging.load_dataset(land_responses(feeds, warehouse, dataset), warehouse, dataset)
    return warehouse.table(staging.get_staging_table(dataset)).read()


def fuel_range_extract(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
    fuels: Sequence[str] | None = ("WIND", "CCGT"),
) -> DataFrame:
    """Read the selected fuels for a range of request dates directly from the response archive."""
    archive = land_responses(
        Feeds(spark, data_dir),
        Warehouse.scratch(spark),
        FUEL_DATASET,
        first=start_date,
        last=end_date,
    )
    return archive.records(FUEL_DATASET, start_date, end_date, fuels)


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved response as usable, empty or failed, and count its records."""
    return fetching.audit_responses(Feeds(spark, data_dir).responses())


def record_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fetched records dropped during staging, by market, dataset and reason."""
    return staging.record_losses(Feeds(spark, data_dir).responses())


def fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each market, dataset and day that has no valid response yet."""
    return fetching.get_backlog(Feeds(spark, data_dir).responses())


def fetch_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch status per market and dataset, including any blocking request."""
    return fetching.get_run_status(Feeds(spark, data_dir).responses())


def demand_publish_window(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
) -> DataFrame:
    """Filter demand by UTC publication date rather than settlement date, matching the API."""
    return fetching.filter_published_between(
        Feeds(spark, data_dir).demand(), start_date, end_date
    )


def ingest_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gas and carbon CSV files into the aligned, gap-filled and validated commodity dimension."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    commodities.load_commodities(
        warehouse,
        land_quotes(feeds, warehouse, GAS),
        land_quotes(feeds, warehouse, CARBON),
    )
    return warehouse.table(DIM_COMMODITY_PRICES).read()


def gas_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gas CSV files and return the mean price per market and day."""
    return _load_daily_quotes(Feeds(spark, data_dir), GAS)


def carbon_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read carbon CSV files with varying schemas and return the mean price per market and day."""
    return _load_daily_quotes(Feeds(spark, data_dir), CARBON)


def _load_daily_quotes(feeds: Feeds, commodity: str) -> DataFrame:
    warehouse = Warehouse.scratch(feeds.spark)
    files = read_quote_files(
        feeds.spark, land_quotes(feeds, warehouse, commodity), commodity
    )
    lines = materialise(parse_quote_lines(files))
    commodities.report_findings(lines, warehouse, [commodity])
    return commodities.aggregate_daily_quotes(lines, commodity)


def quote_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each quote file's resolved price column and how much of its data fails to parse."""
    return commodities.audit_quote_files(Feeds(spark, data_dir).quote_files())


def commodity_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each market's commodity series is quoted, forward-filled or backward-filled."""
    return commodities.build_fill_report(
        parse_quote_lines(Feeds(spark, data_dir).quote_files())
    )
