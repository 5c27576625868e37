"""Expected results of the update queries, as DuckDB SQL over the stored feeds."""

from wattledger.plans.expected_sql import (
    DEMAND,
    FACT,
    FACT_COLUMNS,
    PERIOD_KEY,
    PRICES,
    QUOTES,
    READINGS,
    latest_per_period,
    to_utc,
    with_spreads,
    with_wind,
)
from wattledger.plans.fact.expected_sql import VALID_MARKET_FILTER
from wattledger.plans.ingest.expected_sql import (
    FETCHED_DEMAND,
    FETCHED_FUEL,
    FETCHED_PRICES,
    INGEST_COMMODITIES,
)

APPEND_DEMAND_STAGING = f"""
SELECT market_id, date, count(*) AS row_count, count(*) FILTER (appended) AS appended_rows, sum(demand_mw) AS demand_sum
FROM (SELECT market_id, date, demand_mw, false AS appended FROM {DEMAND}
      UNION ALL SELECT market_id, date, demand_mw, true FROM {FETCHED_DEMAND})
GROUP BY market_id, date
"""

UPSERT_PRICES = f"""
WITH fresh AS (
    SELECT * FROM {FETCHED_PRICES}
    QUALIFY row_number() OVER (PARTITION BY {PERIOD_KEY} ORDER BY request_date DESC, place DESC) = 1
)
SELECT {PERIOD_KEY},
       if(place IS NULL, kept.sbp_gbp_mwh, fresh.sbp_gbp_mwh) AS sbp_gbp_mwh,
       if(place IS NULL, kept.ssp_gbp_mwh, fresh.ssp_gbp_mwh) AS ssp_gbp_mwh,
       CASE WHEN record_id IS NULL THEN 'inserted'
            WHEN place IS NULL THEN 'kept'
            WHEN kept.sbp_gbp_mwh IS DISTINCT FROM fresh.sbp_gbp_mwh THEN 'updated'
            WHEN kept.ssp_gbp_mwh IS DISTINCT FROM fresh.ssp_gbp_mwh THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM {latest_per_period(PRICES)} AS kept FULL JOIN fresh USING ({PERIOD_KEY})
"""


def _daily_fuel_totals(relation: str, measure_col: str) -> str:
    return f"""(
    SELECT market_id, date, {{'row_count': count(*), 'periods': count(DISTINCT settlement_period),
                              'generation_sum': sum({measure_col})}} AS totals
    FROM {relation} GROUP BY market_id, date)"""


REPLACE_FUEL_DAYS = f"""
SELECT market_id, date,
       CASE WHEN fresh.totals IS NULL THEN 'kept' WHEN kept.totals IS NULL THEN 'added' ELSE 'replaced' END AS outcome,
       unnest(coalesce(fresh.totals, kept.totals))
FROM {_daily_fuel_totals(READINGS, "generation_mw")} AS kept
FULL JOIN {_daily_fuel_totals(FETCHED_FUEL, "mw")} AS fresh USING (market_id, date)
"""

_RUNNING_COST = "1.9e0 * gas_p_per_therm / 100 / 0.0293071e0 + carbon_eur_per_tco2 * eur_gbp * 0.36e0"

UPSERT_COMMODITIES = f"""
SELECT *, {_RUNNING_COST} AS new_cost
FROM (
    SELECT market_id, date, coalesce(fresh.gas_p_per_therm, kept.gas_p_per_therm) AS gas_p_per_therm,
           coalesce(fresh.carbon_eur_per_tco2, kept.carbon_eur_per_tco2) AS carbon_eur_per_tco2,
           coalesce(kept.eur_gbp, fresh.eur_gbp) AS eur_gbp,
           CASE WHEN kept.eur_gbp IS NULL THEN 'inserted' WHEN fresh.eur_gbp IS NULL THEN 'kept' ELSE 'matched' END
               AS outcome,
           old_cost
    FROM (SELECT *, {_RUNNING_COST} AS old_cost FROM {QUOTES}) AS kept
    FULL JOIN ({INGEST_COMMODITIES}) AS fresh USING (market_id, date))
"""

INCREMENTAL_FACT_REFRESH = f"""
SELECT {FACT_COLUMNS}, newest >= TIMESTAMP '2026-04-01' AS refreshed
FROM {FACT}
JOIN (SELECT market_id, date, {to_utc("max(published_at)")} AS newest
      FROM (SELECT market_id, date, published_at FROM {PRICES}
            UNION ALL SELECT market_id, date, published_at FROM {READINGS})
      GROUP BY market_id, date) USING (market_id, date)
"""

_UPDATED_READINGS = f"""(
    SELECT {PERIOD_KEY}, fuel_type, generation_mw FROM {READINGS} ANTI JOIN {FETCHED_FUEL} USING (market_id, date)
    UNION ALL SELECT {PERIOD_KEY}, fuel_type, mw FROM {FETCHED_FUEL})"""


def _published_fact_sql(prices: str, readings: str, quotes: str) -> str:
    return f"SELECT {FACT_COLUMNS} FROM {with_wind(with_spreads(prices, quotes), readings)} {VALID_MARKET_FILTER}"


WAREHOUSE_UPDATE = f"""
WITH earlier AS ({_published_fact_sql(latest_per_period(PRICES), READINGS, QUOTES)}),
     updated AS ({_published_fact_sql(f"({UPSERT_PRICES})", _UPDATED_READINGS, f"({UPSERT_COMMODITIES})")})
SELECT shown.*, earlier.market_id IS NULL AS is_new, earlier.clean_spark_spread_gbp_mwh AS old_css
FROM (FROM updated UNION ALL FROM earlier ANTI JOIN updated USING (market_id)) AS shown
LEFT JOIN earlier USING ({PERIOD_KEY})
"""
