"""Entry points for the price reports, run against a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.prices import shapes, volatility
from wattledger.sources.feeds import Feeds


def intraday_price_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical intraday shape of price, wind share and clean spark spread by day type."""
    feeds = Feeds(spark, data_dir)
    return shapes.compute_intraday_shape(
        feeds.prices(), feeds.readings(), feeds.commodities()
    )


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily open, high, low and close (OHLC) prices, with volatility and the buy-sell spread."""
    return shapes.compute_daily_bars(Feeds(spark, data_dir).prices())


def similar_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market and day, find the three earlier days with the most similar price curves."""
    return shapes.find_similar_days(Feeds(spark, data_dir).prices())


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's trailing seven-day mean price and volatility, and the half-hourly price change."""
    return volatility.compute_rolling_volatility(Feeds(spark, data_dir).prices())


def smoothed_price_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted mean price and volatility over each market's full history."""
    return volatility.compute_ewma_baseline(Feeds(spark, data_dir).prices())


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect scarcity price spikes relative to each market's monthly median."""
    return volatility.detect_price_spikes(Feeds(spark, data_dir).prices())


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive negative-price periods into episodes, with their duration and minimum and mean price."""
    return volatility.find_negative_price_episodes(Feeds(spark, data_dir).prices())
