"""Enrich price rows with wind share, fuel costs and spreads."""

from pyspark.sql import DataFrame

from wattledger.functions.spreads import (
    carbon_cost,
    clean_spark_spread,
    gas_cost,
    spark_spread,
)
from wattledger.operators.generation import wind_share
from wattledger.operators.joins import LookupJoin, lookup
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, PERIOD

SBP = "sbp_gbp_mwh"
CSS = "clean_spark_spread_gbp_mwh"


def with_wind_pct(
    df: DataFrame, readings: DataFrame, join: LookupJoin = lookup
) -> DataFrame:
    """Add the ``wind_pct`` of each row's period, or null if the period has no readings."""
    return join(df, wind_share(readings).select(*PERIOD, "wind_pct"), PERIOD)


def compute_daily_costs(
    commodities: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Replace the quoted prices of each market-day with ``gas_gbp_mwh`` and ``carbon_gbp_mwh``."""
    costs = {
        "gas_gbp_mwh": gas_cost("gas_p_per_therm", params),
        "carbon_gbp_mwh": carbon_cost("carbon_eur_per_tco2", "eur_gbp", params),
    }
    return commodities.withColumns(costs).drop(
        "gas_p_per_therm", "carbon_eur_per_tco2", "eur_gbp"
    )


def with_spreads(
    df: DataFrame,
    commodities: DataFrame,
    params: MarketParams = DEFAULTS,
    join: LookupJoin = lookup,
) -> DataFrame:
    """Add gas and carbon costs, the spark spread and the clean spark spread.

    Quotes are joined on the exact date and never forward-filled, so dates without one get null costs and spreads.
    """
    with_costs = join(df, compute_daily_costs(commodities, params), DAY_KEY)
    spread = spark_spread(SBP, "gas_gbp_mwh", params)
    return with_costs.withColumns(
        {
            "spark_spread_gbp_mwh": spread,
            CSS: clean_spark_spread(spread, "carbon_gbp_mwh"),
        }
    )
