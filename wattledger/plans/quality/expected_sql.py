"""Expected results of the data quality checks, as DuckDB SQL over the stored feeds."""

from wattledger.plans.expected_sql import (
    ALL_READINGS,
    DEMAND,
    KEY_NOT_NULL,
    PERIOD_KEY,
    PRICES,
    READINGS,
    midnight_slot,
    map_periods_to_slots,
    slot_to_timestamp,
)

STAGING_PREVIEW = f"""
SELECT feed, market_id,
       CAST(row_number() OVER (PARTITION BY feed, market_id
                               ORDER BY date, settlement_period, fuel_type, measure NULLS LAST) AS INT) AS row_no,
       date, settlement_period, fuel_type, measure, count(*) OVER (PARTITION BY feed, market_id) AS total_rows
FROM (SELECT 'fuel' AS feed, {PERIOD_KEY}, fuel_type, generation_mw AS measure FROM {READINGS}
      UNION ALL SELECT 'prices', {PERIOD_KEY}, NULL, sbp_gbp_mwh FROM {PRICES}
      UNION ALL SELECT 'demand', {PERIOD_KEY}, NULL, demand_mw FROM {DEMAND})
QUALIFY row_no <= 5
"""

MISSING_PERIOD_GAPS = f"""
WITH present AS {map_periods_to_slots(PRICES)},
absent AS (
    SELECT market_id, unnest(range({midnight_slot("min(date)")}, {midnight_slot("max(date) + 1")})) AS slot
    FROM present GROUP BY market_id
    EXCEPT SELECT market_id, slot FROM present
)
SELECT market_id, {slot_to_timestamp("min(slot)")} AS start_at, {slot_to_timestamp("max(slot) + 1")} AS end_at, count(*) AS periods
FROM (SELECT *, slot - row_number() OVER (PARTITION BY market_id ORDER BY slot) AS run FROM absent)
GROUP BY market_id, run
"""

FEED_RECONCILIATION = f"""
WITH periods AS (
    SELECT {PERIOD_KEY}, list(DISTINCT feed) AS feeds,
           CAST({midnight_slot("date + 1")} - {midnight_slot("date")} AS INT) AS expected_periods,
           settlement_period BETWEEN 1 AND expected_periods AS expected
    FROM (SELECT 'price' AS feed, {PERIOD_KEY} FROM {PRICES}
          UNION ALL SELECT 'fuel', {PERIOD_KEY} FROM {ALL_READINGS} WHERE {KEY_NOT_NULL}
          UNION ALL SELECT 'demand', {PERIOD_KEY} FROM {DEMAND})
    GROUP BY {PERIOD_KEY}
)
SELECT market_id, date, expected_periods,
       count(*) FILTER (expected AND list_contains(feeds, 'price')) AS price_periods,
       count(*) FILTER (expected AND list_contains(feeds, 'fuel')) AS fuel_periods,
       count(*) FILTER (expected AND list_contains(feeds, 'demand')) AS demand_periods,
       count(*) FILTER (expected AND len(feeds) = 3) AS complete_periods,
       count(*) FILTER (NOT expected) AS stray_periods
FROM periods GROUP BY market_id, date, expected_periods
"""

MISFILED_READINGS = f"""
SELECT {PERIOD_KEY}, clock_date, clock_period, count(*) AS readings
FROM (SELECT *, CAST(timezone('Europe/London', reading_at) AS DATE) AS clock_date,
             CAST(floor(epoch_us(reading_at) / 1800000000) - {midnight_slot("clock_date")} + 1 AS INT) AS clock_period
      FROM {ALL_READINGS} WHERE {KEY_NOT_NULL})
WHERE date <> clock_date OR settlement_period <> clock_period
GROUP BY {PERIOD_KEY}, clock_date, clock_period
"""

STUCK_READINGS = f"""
WITH flat AS (
    SELECT market_id, upper(fuel_type) AS fuel, slot, min(generation_mw) AS level FROM {map_periods_to_slots(READINGS)}
    GROUP BY market_id, fuel, slot HAVING count(DISTINCT generation_mw) = 1 AND level <> 0
)
SELECT market_id, fuel, {slot_to_timestamp("min(slot)")} AS start_at, {slot_to_timestamp("max(slot) + 1")} AS end_at,
       count(*) AS periods, level AS generation_mw
FROM (SELECT *, slot - row_number() OVER (PARTITION BY market_id, fuel, level ORDER BY slot) AS run FROM flat)
GROUP BY market_id, fuel, level, run HAVING periods >= 6
"""
