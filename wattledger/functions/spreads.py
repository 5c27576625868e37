"""Running costs and margins of a gas plant, in GBP per MWh. Nulls propagate and results are not rounded."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from wattledger.functions.columns import ColumnOrName, as_column
from wattledger.params import DEFAULTS, MarketParams


def gas_cost(pence_per_therm: ColumnOrName, params: MarketParams = DEFAULTS) -> Column:
    """Convert a gas price from pence per therm to GBP per thermal MWh."""
    return as_column(pence_per_therm) / 100.0 / params.mwh_per_therm


def carbon_cost(
    eur_per_tonne: ColumnOrName, eur_gbp: ColumnOrName, params: MarketParams = DEFAULTS
) -> Column:
    """Return the carbon allowance cost per electrical MWh. A null exchange rate defaults to ``params.eur_gbp``."""
    exchange_rate = coalesce(eur_gbp, lit(params.eur_gbp))
    return as_column(eur_per_tonne) * exchange_rate * params.emissions_tco2_per_mwh


def spark_spread(
    power_price: ColumnOrName,
    gas_gbp_mwh: ColumnOrName,
    params: MarketParams = DEFAULTS,
) -> Column:
    """Return the power price minus the gas cost of generating one electrical MWh."""
    return as_column(power_price) - as_column(gas_gbp_mwh) * params.heat_rate


def clean_spark_spread(spread: ColumnOrName, carbon_gbp_mwh: ColumnOrName) -> Column:
    """Return the spark spread minus the carbon cost, which is already per electrical MWh, so no heat rate applies."""
    return as_column(spread) - as_column(carbon_gbp_mwh)


def running_cost(quote: Column, params: MarketParams = DEFAULTS) -> Column:
    """Return the total gas and carbon cost per electrical MWh from a struct of daily commodity prices."""
    gas_gbp_mwh = gas_cost(quote["gas_p_per_therm"], params)
    return gas_gbp_mwh * params.heat_rate + carbon_cost(
        quote["carbon_eur_per_tco2"], quote["eur_gbp"], params
    )
