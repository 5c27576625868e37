"""Entry points that run the generation, wind and demand reports on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.fact.build import build_fact_from_feeds
from wattledger.plans.supply import demand, fuels, wind
from wattledger.sources.feeds import Feeds


def daily_fuel_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and corrected readings, then compute daily energy and share per fuel."""
    return fuels.daily_fuel_energy(Feeds(spark, data_dir).readings())


def fuel_mix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format generation feed to one row per period, with mean output by fuel group."""
    return fuels.fuel_mix_wide(Feeds(spark, data_dir).readings())


def wind_band_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price, negative-price counts and gas-plant margin by wind share band."""
    return wind.wind_band_spreads(build_fact_from_feeds(Feeds(spark, data_dir)))


def wind_capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the wind capture price with the unweighted average price, per month."""
    feeds = Feeds(spark, data_dir)
    return wind.compute_capture_prices(feeds.prices(), feeds.readings())


def wind_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the steepest four-hour ramp-up and ramp-down in wind output per market and month."""
    return wind.find_steepest_ramps(Feeds(spark, data_dir).readings())


def signal_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly correlations of wind share with price and with the clean spark spread."""
    return wind.signal_correlations(build_fact_from_feeds(Feeds(spark, data_dir)))


def demand_tightness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices by supply-demand tightness, measured in deciles of demand net of wind."""
    feeds = Feeds(spark, data_dir)
    return demand.compute_net_demand_deciles(
        feeds.prices(), feeds.readings(), feeds.demand()
    )


def peak_demand_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top three demand peaks and their prices, with at least ten full days between peaks."""
    feeds = Feeds(spark, data_dir)
    return demand.find_peak_periods(feeds.demand(), feeds.prices())
