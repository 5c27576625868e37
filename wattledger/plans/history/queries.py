"""Revision and gap-filling reports over a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.history import filling, revisions
from wattledger.sources.feeds import Feeds


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each period's prices with its validity interval."""
    return revisions.build_price_versions(Feeds(spark, data_dir).prices())


def wind_share_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time and final wind share for each price publication."""
    feeds = Feeds(spark, data_dir)
    return revisions.wind_share_as_known(feeds.prices(), feeds.readings())


def calendar_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the commodity dimension to every calendar day, so that weekends have prices."""
    return filling.fill_commodity_calendar(Feeds(spark, data_dir).commodities())


def spreads_on_last_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreads from the latest commodity prices as of each day, including days without a quote."""
    feeds = Feeds(spark, data_dir)
    return filling.compute_spreads_as_of(feeds.prices(), feeds.commodities())


def regular_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free half-hourly UTC demand series per market, with missing periods interpolated."""
    return filling.resample_demand(Feeds(spark, data_dir).demand())
