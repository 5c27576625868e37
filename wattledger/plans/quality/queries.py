"""Entry points that run the data quality checks on a directory of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.quality import checks
from wattledger.sources.feeds import Feeds


def staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows and the row count of each feed, per market."""
    feeds = Feeds(spark, data_dir)
    return checks.preview_feeds(feeds.prices(), feeds.readings(), feeds.demand())


def missing_period_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every run of half-hours with no price record, including fully missing days."""
    return checks.missing_period_gaps(Feeds(spark, data_dir).prices())


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the three feeds with each other and with the settlement calendar, per day."""
    feeds = Feeds(spark, data_dir)
    return checks.reconcile_feeds(feeds.prices(), feeds.readings(), feeds.demand())


def misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings whose reported settlement period does not match their timestamp."""
    return checks.misfiled_readings(Feeds(spark, data_dir).readings())


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuels whose reported output is stuck at one non-zero value for three hours or more."""
    return checks.stuck_readings(Feeds(spark, data_dir).readings())
