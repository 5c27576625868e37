"""Build the fact table by enriching prices with per-period wind share, daily costs and spreads."""

import datetime as dt
from dataclasses import asdict
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattledger.operators.enrich import with_spreads, with_wind_pct
from wattledger.operators.joins import LookupJoin, lookup
from wattledger.operators.periods import drop_null_keys
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import FACT
from wattledger.sources.feeds import Feeds
from wattledger.sources.warehouse import FACT_INPUTS, FACT_POWER_MARKET, Warehouse


def build_fact(
    prices: DataFrame,
    readings: DataFrame,
    commodities: DataFrame,
    params: MarketParams = DEFAULTS,
    join: LookupJoin = lookup,
) -> DataFrame:
    """Build one fact row per price row with a non-null date and period, keeping duplicates and revisions."""
    return with_spreads(
        with_wind_pct(drop_null_keys(prices), readings, join), commodities, params, join
    ).select(*FACT.names)


def build_fact_from_feeds(feeds: Feeds, params: MarketParams = DEFAULTS) -> DataFrame:
    """Build the fact table from the stored feeds."""
    return build_fact(feeds.prices(), feeds.readings(), feeds.commodities(), params)


def build_spreads_from_feeds(
    feeds: Feeds, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Build fact rows without ``wind_pct``, for reports that do not need the generation feed."""
    return with_spreads(drop_null_keys(feeds.prices()), feeds.commodities(), params)


def rebuild_with_sql(
    prices: DataFrame,
    readings: DataFrame,
    commodities: DataFrame,
    warehouse: Warehouse,
    params: MarketParams = DEFAULTS,
    catalog_name: str = FACT_POWER_MARKET.name,
) -> None:
    """Run ``rebuild_fact.sql`` to drop and recreate the fact table as ``catalog_name`` in the current database.

    The script is for teams that work in SQL. It differs from :func:`build_fact` in one way: it keeps
    price rows with a null date or period so that the null checks can detect them.
    """
    spark = warehouse.spark
    table = warehouse.table(FACT_POWER_MARKET)
    for df, spec in zip((prices, readings, commodities), FACT_INPUTS, strict=True):
        df.createOrReplaceTempView(spec.name)
    table.recover()
    # Qualify the name so that it cannot resolve to a temporary view.
    qualified_name = f"`{spark.catalog.currentDatabase()}`.`{catalog_name}`"
    sql_args = {
        **asdict(params),
        "table_name": qualified_name,
        "location": table.location.uri(),
    }
    script = files(__package__).joinpath("rebuild_fact.sql").read_text(encoding="utf-8")
    for statement in filter(str.strip, script.split(";")):
        spark.sql(statement, args=sql_args)
    table.declare_columns()


def read_range(
    warehouse: Warehouse,
    start_date: dt.date,
    end_date: dt.date,
    first_period: int,
    last_period: int,
) -> DataFrame:
    """Read fact rows in an inclusive date and period range, pruning month partitions outside it."""
    fact = warehouse.table(FACT_POWER_MARKET).read(start_date, end_date)
    return fact.filter(col("settlement_period").between(first_period, last_period))
