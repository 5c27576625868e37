"""Expected results of the revision and gap-filling reports, as DuckDB SQL over the stored feeds."""

from wattledger.plans.expected_sql import (
    PERIOD_KEY,
    LATEST_DEMAND,
    PRICES,
    READINGS,
    map_periods_to_slots,
    slot_to_timestamp,
    to_utc,
)

PRICE_REVISION_HISTORY = f"""
WITH publications AS (
    SELECT * FROM {PRICES} QUALIFY row_number() OVER (PARTITION BY {PERIOD_KEY}, published_at ORDER BY record_id DESC) = 1
), openings AS (
    SELECT * FROM publications
    WINDOW in_order AS (PARTITION BY {PERIOD_KEY} ORDER BY published_at)
    QUALIFY row_number() OVER in_order = 1
        OR sbp_gbp_mwh IS DISTINCT FROM lag(sbp_gbp_mwh) OVER in_order
        OR ssp_gbp_mwh IS DISTINCT FROM lag(ssp_gbp_mwh) OVER in_order
)
SELECT {PERIOD_KEY}, CAST(row_number() OVER in_order AS INT) AS version_no, sbp_gbp_mwh, ssp_gbp_mwh,
       {to_utc("published_at")} AS valid_from, {to_utc("lead(published_at) OVER in_order")} AS valid_to
FROM openings
WINDOW in_order AS (PARTITION BY {PERIOD_KEY} ORDER BY published_at)
"""

WIND_SHARE_AS_KNOWN = f"""
SELECT record_id, {PERIOD_KEY}, 100 * sum(wind) / nullif(sum(generation_mw), 0) AS wind_pct,
       100 * sum(wind) FILTER (known) / nullif(sum(generation_mw) FILTER (known), 0) AS known_wind_pct,
       count(*) FILTER (NOT known) AS later_readings
FROM (SELECT record_id, {PERIOD_KEY}, generation_mw, if(upper(fuel_type) = 'WIND', generation_mw, 0) AS wind,
             reading.published_at <= price.published_at AS known
      FROM (SELECT DISTINCT * FROM {PRICES}) AS price LEFT JOIN {READINGS} AS reading USING ({PERIOD_KEY}))
GROUP BY record_id, {PERIOD_KEY}
"""

CALENDAR_COMMODITIES = """
WITH days AS (
    SELECT market_id, CAST(unnest(generate_series(min(price_date), max(price_date), INTERVAL 1 DAY)) AS DATE) AS date
    FROM commodity_days GROUP BY market_id
)
SELECT days.market_id, date, price_date AS quote_date, CAST(date - price_date AS INT) AS age_days,
       gas_p_per_therm, carbon_eur_per_tco2, eur_gbp
FROM days ASOF JOIN commodity_days AS quotes ON days.market_id = quotes.market_id AND date >= price_date
"""

SPREADS_ON_LAST_QUOTE = f"""
SELECT prices.market_id, date, settlement_period, sbp_gbp_mwh, price_date AS quote_date,
       sbp_gbp_mwh - 1.9e0 * (gas_p_per_therm / 100 / 0.0293071e0) AS spark_spread_gbp_mwh,
       spark_spread_gbp_mwh - carbon_eur_per_tco2 * eur_gbp * 0.36e0 AS clean_spark_spread_gbp_mwh
FROM {PRICES} AS prices
ASOF LEFT JOIN commodity_days AS quotes ON prices.market_id = quotes.market_id AND date >= price_date
"""

REGULAR_DEMAND_SERIES = f"""
WITH known AS (SELECT *, slot AS known_slot FROM {map_periods_to_slots(LATEST_DEMAND)}),
grid AS (SELECT market_id, unnest(generate_series(min(slot), max(slot))) AS slot FROM known GROUP BY market_id),
bracketed AS (
    SELECT *, max(known_slot) OVER earlier AS from_slot, last_value(demand_mw IGNORE NULLS) OVER earlier AS from_mw,
           min(known_slot) OVER later AS to_slot, last_value(demand_mw IGNORE NULLS) OVER later AS to_mw
    FROM grid LEFT JOIN known USING (market_id, slot)
    WINDOW earlier AS (PARTITION BY market_id ORDER BY slot), later AS (PARTITION BY market_id ORDER BY slot DESC)
)
SELECT market_id, {slot_to_timestamp("slot")} AS start_at,
       coalesce(demand_mw, from_mw + (to_mw - from_mw) * (slot - from_slot) / (to_slot - from_slot)) AS demand_mw,
       known_slot IS NULL AS interpolated
FROM bracketed
"""
