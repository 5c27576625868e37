"""Update jobs that run on a directory of stored feeds. Each writes its initial table and then updates it."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattledger.operators.enrich import CSS
from wattledger.operators.generation import filter_valid_readings
from wattledger.operators.periods import get_latest_prices, drop_null_keys
from wattledger.plans.fact.flow import publish_staged
from wattledger.plans.fact.queries import FIRST_BUILD_BEFORE
from wattledger.plans.ingest.commodities import build_commodity_dimension
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.plans.updates import merges, refresh, routine
from wattledger.schemas import FACT, PERIOD, STAGED_FUEL
from wattledger.session import small_splits
from wattledger.sources.feeds import Feeds
from wattledger.sources.quotes import CARBON, GAS, parse_quote_lines
from wattledger.sources.responses import (
    DEMAND_DATASET,
    FUEL_DATASET,
    PRICE_DATASET,
    get_current_entries,
    usable,
)
from wattledger.sources.scratch import materialise
from wattledger.sources.warehouse import (
    DIM_COMMODITY_PRICES,
    FACT_POWER_MARKET,
    STG_DEMAND_INDO,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
    Warehouse,
)


def append_demand_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly fetched demand records to the staging table and return a daily summary."""
    feeds = Feeds(spark, data_dir)
    table = Warehouse.scratch(spark).table(STG_DEMAND_INDO)
    initial_df = drop_null_keys(feeds.demand())
    table.write(initial_df, "fail")
    table.write(
        usable(get_current_entries(feeds.responses(), DEMAND_DATASET)), "append"
    )
    return merges.summarise_append(initial_df, table.read())


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched prices into a table holding the latest price for each settlement period."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _store_prices(feeds, warehouse)
    return merges.upsert_prices(
        merges.deduplicate_fetched_prices(
            get_current_entries(feeds.responses(), PRICE_DATASET)
        ),
        warehouse,
    )


def replace_fuel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the refetched days in the fuel staging table, leaving all other days unchanged."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _store_readings(feeds, warehouse)
    refetched_df = usable(get_current_entries(feeds.responses(), FUEL_DATASET)).select(
        *STAGED_FUEL.names
    )
    return merges.replace_fuel_days(refetched_df, warehouse)


def upsert_commodities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly loaded quotes into the commodity dimension and report the change in daily running cost."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(DIM_COMMODITY_PRICES).write(feeds.commodities())
    return merges.upsert_commodities(
        build_commodity_dimension(parse_quote_lines(feeds.quote_files())), warehouse
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    first_build_before: dt.datetime = FIRST_BUILD_BEFORE,
) -> DataFrame:
    """Build the fact table as of a cutoff time, then incrementally refresh it with the remaining data."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_fact(feeds, warehouse, before=first_build_before)
    refresh.refresh_fact(feeds, warehouse)
    return refresh.fact_with_refresh_flags(warehouse)


def warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the historical data, run the routine update, and compare each fact row with its initial version."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _store_prices(feeds, warehouse)
    _store_readings(feeds, warehouse)
    warehouse.table(DIM_COMMODITY_PRICES).write(feeds.commodities())
    with small_splits(spark):
        publish_staged(warehouse)
    fact_table = warehouse.table(FACT_POWER_MARKET)
    baseline_df = materialise(
        fact_table.read().select(
            *PERIOD, lit(False).alias("is_new"), col(CSS).alias("old_css")
        )
    )

    archive = land_responses(feeds, warehouse, PRICE_DATASET, FUEL_DATASET)
    gas_path = land_quotes(feeds, warehouse, GAS)
    carbon_path = land_quotes(feeds, warehouse, CARBON)
    routine.update_warehouse(archive, gas_path, carbon_path, warehouse)
    comparison_df = (
        fact_table.read()
        .join(baseline_df, list(PERIOD), "left")
        .fillna({"is_new": True})
    )
    return comparison_df.select(*FACT.names, "is_new", "old_css")


def _store_prices(feeds: Feeds, warehouse: Warehouse) -> None:
    with small_splits(feeds.spark):
        warehouse.table(STG_SYSTEM_PRICES).write(
            get_latest_prices(feeds.prices()), regroup=False
        )


def _store_readings(feeds: Feeds, warehouse: Warehouse) -> None:
    with small_splits(feeds.spark):
        warehouse.table(STG_FUEL_MIX).write(
            filter_valid_readings(feeds.readings()), regroup=False
        )
