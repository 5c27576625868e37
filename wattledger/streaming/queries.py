"""Queries that run each streaming job over all available feed files and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.session import small_splits
from wattledger.sources.feeds import FeedStreams
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import STG_SYSTEM_PRICES, Warehouse
from wattledger.streaming import fact, prices, readings, staging
from wattledger.streaming.jobs import start_named_job


def stream_ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream API responses into the price staging table. Refetched responses replace earlier ones."""
    return _run_until_caught_up(spark, data_dir, staging.LIVE_PRICES, STG_SYSTEM_PRICES)


def stream_market_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live fact table, with one row per period, from the price and generation streams."""
    return _run_until_caught_up(spark, data_dir, fact.LIVE_FACT)


def stream_negative_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per period that ever had a negative price, withdrawn once it is no longer negative."""
    with small_splits(spark):
        return _run_until_caught_up(spark, data_dir, prices.ALERTS)


def stream_price_demand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each streamed price to the demand records published within an hour of it."""
    with small_splits(spark):
        return _run_until_caught_up(spark, data_dir, prices.PAIRS)


def stream_wind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind share per market in 30-minute event-time windows."""
    return _run_until_caught_up(spark, data_dir, readings.LIVE_WIND_SHARE).drop(
        "wind_generation_mw"
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each market's generation readings. Gaps between sessions are outages."""
    return _run_until_caught_up(spark, data_dir, readings.FEED_SESSIONS).drop(
        "batch_id"
    )


def stream_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delay metrics for the generation feed. Late readings are routed to a separate table."""
    with small_splits(spark):
        return _run_until_caught_up(spark, data_dir, readings.FEED_DELAYS)


def _run_until_caught_up(
    spark: SparkSession,
    data_dir: str,
    job_table: TableSpec,
    output_table: TableSpec | None = None,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    start_named_job(
        job_table.name, FeedStreams(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.table(output_table or job_table).read()
