"""Physical and market parameters for costs, spreads and data quality checks."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MarketParams:
    """Parameters for a pipeline run. The defaults describe a combined-cycle gas plant in Great Britain.

    Attributes:
        mwh_per_therm: Thermal MWh per therm of gas.
        heat_rate: Thermal MWh consumed per electrical MWh.
        emissions_tco2_per_mwh: Tonnes of CO2 per electrical MWh.
        eur_gbp: Fallback exchange rate in GBP per EUR, used when no rate is stored.
        first_period: Minimum valid settlement period in the published fact table.
        last_period: Maximum valid settlement period; the day daylight saving time ends has 50.
        min_day_periods: Days with fewer distinct periods than this are reported as short.
    """

    mwh_per_therm: float = 0.0293071
    heat_rate: float = 1.9
    emissions_tco2_per_mwh: float = 0.36
    eur_gbp: float = 0.86
    first_period: int = 1
    last_period: int = 50
    min_day_periods: int = 46


DEFAULTS = MarketParams()
