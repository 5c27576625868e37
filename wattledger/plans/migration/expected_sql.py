"""DuckDB reference queries that compute the expected migration results from the legacy tables."""

from wattledger.plans.expected_sql import (
    KEY_NOT_NULL,
    parse_iso_date,
    number,
    parse_integer,
)

_KEY = f"market_id, {parse_iso_date('settlementdate')} AS date, {parse_integer('settlementperiod')} AS settlement_period"

_PRICES = f"""(
    SELECT {_KEY}, {number("systembuyprice")} AS sbp_gbp_mwh, {number("systemsellprice")} AS ssp_gbp_mwh,
           {KEY_NOT_NULL} AS sound
    FROM legacy_system_prices)"""

_FUEL = f"""(
    SELECT {_KEY}, fueltype AS fuel_type, {number("generation")} AS generation_mw,
           {KEY_NOT_NULL} AND fueltype IS NOT NULL AS sound
    FROM legacy_fuel_mix)"""

_DEMAND = f"(SELECT {_KEY}, {number('demand')} AS demand_mw, {KEY_NOT_NULL} AS sound FROM legacy_demand_indo)"

_COMMODITIES = f"""(
    SELECT *, date IS NOT NULL AND gas_p_per_therm IS NOT NULL AND carbon_eur_per_tco2 IS NOT NULL
              AND count(*) OVER (PARTITION BY market_id, date) = 1 AS sound
    FROM (SELECT market_id, {parse_iso_date("price_date")} AS date, {number("gas_p_therm")} AS gas_p_per_therm,
                 {number("carbon_eur_mwh")} AS carbon_eur_per_tco2, 0.86e0 AS eur_gbp
          FROM legacy_commodity_prices))"""


def _filter_valid_markets(subquery: str) -> str:
    return f"SELECT * EXCLUDE (sound) FROM {subquery} QUALIFY bool_and(sound) OVER (PARTITION BY market_id)"


MIGRATE_SYSTEM_PRICES = _filter_valid_markets(_PRICES)
MIGRATE_FUEL_MIX = _filter_valid_markets(_FUEL)
MIGRATE_DEMAND = _filter_valid_markets(_DEMAND)
MIGRATE_COMMODITIES = _filter_valid_markets(_COMMODITIES)

MIGRATE_LEGACY_STORE = f"""
SELECT table_name, market_id, count(*) AS source_rows, count(*) FILTER (NOT sound) AS bad_rows,
       if(bad_rows = 0, source_rows, 0) AS migrated_rows
FROM (SELECT 'stg_system_prices' AS table_name, market_id, sound FROM {_PRICES}
      UNION ALL SELECT 'stg_fuel_mix', market_id, sound FROM {_FUEL}
      UNION ALL SELECT 'stg_demand_indo', market_id, sound FROM {_DEMAND}
      UNION ALL SELECT 'dim_commodity_prices', market_id, sound FROM {_COMMODITIES})
GROUP BY table_name, market_id
"""

_KEY_VIOLATION = """CASE WHEN date IS NULL THEN 'invalid_date'
                      WHEN settlement_period IS NULL THEN 'invalid_settlement_period' ELSE 'invalid_fuel_type' END"""

MIGRATION_BLOCKERS = f"""
SELECT table_name, market_id, reason, count(*) AS bad_rows
FROM (SELECT 'stg_system_prices' AS table_name, market_id, sound, {_KEY_VIOLATION} AS reason FROM {_PRICES}
      UNION ALL SELECT 'stg_fuel_mix', market_id, sound, {_KEY_VIOLATION} FROM {_FUEL}
      UNION ALL SELECT 'stg_demand_indo', market_id, sound, {_KEY_VIOLATION} FROM {_DEMAND}
      UNION ALL SELECT 'dim_commodity_prices', market_id, sound,
                       CASE WHEN date IS NULL THEN 'invalid_date'
                            WHEN gas_p_per_therm IS NULL THEN 'invalid_gas_p_per_therm'
                            WHEN carbon_eur_per_tco2 IS NULL THEN 'invalid_carbon_eur_per_tco2'
                            ELSE 'repeated_key' END
                FROM {_COMMODITIES})
WHERE NOT sound GROUP BY table_name, market_id, reason
"""
