"""Entry points for the migrations, run against a directory of legacy tables."""

from pyspark.sql import DataFrame, SparkSession

from wattledger.plans.migration import legacy
from wattledger.sources.feeds import Feeds
from wattledger.sources.warehouse import Warehouse


def migrate_legacy_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all four legacy tables and reconcile their row counts per market."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    legacy.migrate_store(feeds, warehouse)
    return legacy.reconcile_row_counts(feeds, warehouse)


def migration_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the constraint violations that block each market's migration, without writing any data."""
    return legacy.find_migration_blockers(Feeds(spark, data_dir))


def migrate_system_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the string-typed legacy prices into the typed price staging table."""
    return _run_migration(Feeds(spark, data_dir), legacy.PRICES)


def migrate_fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the string-typed legacy generation readings into the typed fuel staging table."""
    return _run_migration(Feeds(spark, data_dir), legacy.FUEL)


def migrate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the string-typed legacy demand into the typed demand staging table."""
    return _run_migration(Feeds(spark, data_dir), legacy.DEMAND)


def migrate_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy commodity prices into the dimension table, enforcing unique and not-null constraints."""
    return _run_migration(Feeds(spark, data_dir), legacy.COMMODITIES)


def _run_migration(feeds: Feeds, migration: legacy.Migration) -> DataFrame:
    warehouse = Warehouse.scratch(feeds.spark)
    legacy.migrate_table(feeds, warehouse, migration)
    return warehouse.table(migration.target).read()
