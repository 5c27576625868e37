"""Entry points for the gas plant reports, run against a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.fact.build import build_spreads_from_feeds
from wattledger.plans.margins import plant, spreads
from wattledger.sources.feeds import Feeds


def peak_baseload_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly baseload, peak and off-peak prices, clean spark spreads and break-even heat rates."""
    return spreads.compute_load_block_spreads(
        build_spreads_from_feeds(Feeds(spark, data_dir))
    )


def spread_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each month-on-month change in the clean spark spread into power, gas and carbon effects."""
    return spreads.attribute_spread_changes(
        build_spreads_from_feeds(Feeds(spark, data_dir))
    )


def spread_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each market's historical spreads over a grid of heat rates and gas and carbon price levels."""
    return spreads.spread_scenarios(build_spreads_from_feeds(Feeds(spark, data_dir)))


def spread_tail_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spread tail risk and maximum drawdown for a gas plant that runs continuously."""
    feeds = Feeds(spark, data_dir)
    return plant.compute_tail_risk(
        plant.compute_period_spreads(feeds.prices(), feeds.commodities())
    )


def plant_dispatch_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a gas plant's value per MW under optimal dispatch, with a start-up cost of 40 GBP."""
    feeds = Feeds(spark, data_dir)
    return plant.compute_dispatch_value(
        plant.compute_period_spreads(feeds.prices(), feeds.commodities())
    )
