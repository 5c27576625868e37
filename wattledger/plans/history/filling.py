"""Optional gap filling for values the fact table leaves null. Quotes are never backfilled from later dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from wattledger.functions.clock import slot_start
from wattledger.operators.daily import forward_fill_quotes, get_quotes_as_of
from wattledger.operators.enrich import CSS, SBP, with_spreads
from wattledger.operators.interpolation import interpolate
from wattledger.operators.periods import (
    drop_null_keys,
    get_latest_demand,
    map_periods_to_slots,
)
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD


def fill_commodity_calendar(commodities: DataFrame) -> DataFrame:
    """Forward-fill the dimension to every day between a market's first and last quote, adding each quote's age."""
    age_days = datediff("date", "quote_date").alias("age_days")
    return forward_fill_quotes(commodities).select(
        *DAY_KEY,
        "quote_date",
        age_days,
        "gas_p_per_therm",
        "carbon_eur_per_tco2",
        "eur_gbp"
    )


def compute_spreads_as_of(
    prices: DataFrame, commodities: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Compute spark and clean spark spreads for each price row using the latest quote on or before its date.

    The as-of lookup runs at daily grain, and its result is equi-joined to the price rows.
    """
    valid_prices = drop_null_keys(prices)
    spreads = with_spreads(
        valid_prices, get_quotes_as_of(valid_prices, commodities), params
    )
    return spreads.select(*PERIOD, SBP, "quote_date", "spark_spread_gbp_mwh", CSS)


def resample_demand(demand: DataFrame) -> DataFrame:
    """Resample each market's demand to a half-hourly UTC series, interpolating gaps by elapsed time."""
    series = interpolate(
        map_periods_to_slots(get_latest_demand(demand)), MARKET_KEY, "demand_mw"
    )
    return series.select(
        *MARKET_KEY, slot_start("slot").alias("start_at"), "demand_mw", "interpolated"
    )
