"""Entry points that run the approximate reports on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.periods import drop_null_keys
from wattledger.plans.fact.build import build_spreads_from_feeds
from wattledger.plans.sketches import summaries
from wattledger.sources.feeds import Feeds
from wattledger.sources.warehouse import Warehouse


def approx_price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each market's price-duration curve with 99 points, without ranking every row."""
    return summaries.estimate_price_duration(
        drop_null_keys(Feeds(spark, data_dir).prices())
    )


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per market and month, and estimate monthly and overall spread quantiles from them."""
    table = Warehouse.scratch(spark).table(summaries.SPREAD_SKETCHES)
    table.write(
        summaries.build_spread_sketches(
            build_spreads_from_feeds(Feeds(spark, data_dir))
        )
    )
    return summaries.estimate_spread_quantiles(table.read())


def approx_fuel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct markets and settlement periods each fuel covers, per month and overall."""
    return summaries.estimate_fuel_coverage(Feeds(spark, data_dir).readings())


def fact_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of periods, stratified by market and month, for wind vs. price scatter plots."""
    feeds = Feeds(spark, data_dir)
    return summaries.sample_scatter_points(feeds.prices(), feeds.readings())
