"""DuckDB reference queries for each streaming job's expected output after processing a complete feed."""

from wattledger.plans.expected_sql import (
    DEMAND,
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
from wattledger.plans.ingest.expected_sql import INGEST_SYSTEM_PRICES

STREAM_INGEST_PRICES = INGEST_SYSTEM_PRICES

STREAM_MARKET_FACT = f"SELECT {FACT_COLUMNS} FROM {with_wind(with_spreads(latest_per_period(PRICES), QUOTES), READINGS)}"

STREAM_NEGATIVE_PRICE_ALERTS = f"""
SELECT {PERIOD_KEY}, negative_records, first_alert_at, lowest_sbp, if(sbp_gbp_mwh < 0, 'active', 'withdrawn') AS status
FROM (SELECT {PERIOD_KEY}, count(DISTINCT record_id) AS negative_records, {to_utc("min(published_at)")} AS first_alert_at,
             min(sbp_gbp_mwh) AS lowest_sbp
      FROM {PRICES} WHERE sbp_gbp_mwh < 0 GROUP BY {PERIOD_KEY})
JOIN {latest_per_period(PRICES)} USING ({PERIOD_KEY})
"""

STREAM_PRICE_DEMAND_PAIRS = f"""
SELECT DISTINCT price.record_id AS price_record_id, demand.record_id AS demand_record_id,
       price.market_id, price.date, price.settlement_period, sbp_gbp_mwh, demand_mw
FROM {PRICES} AS price LEFT JOIN {DEMAND} AS demand
    ON price.market_id = demand.market_id AND price.date = demand.date
    AND price.settlement_period = demand.settlement_period
    AND abs(epoch_us(price.published_at) - epoch_us(demand.published_at)) <= 3600000000
"""

STREAM_WIND_SHARE = f"""
SELECT market_id, time_bucket(INTERVAL 30 MINUTE, {to_utc("reading_at")}) AS window_start, count(*) AS readings,
       sum(generation_mw) AS total_generation_mw,
       100 * coalesce(sum(generation_mw) FILTER (upper(fuel_type) = 'WIND'), 0) / nullif(total_generation_mw, 0)
           AS wind_pct
FROM fuel_readings WHERE reading_at IS NOT NULL AND fuel_type IS NOT NULL GROUP BY market_id, window_start
"""

STREAM_FEED_SESSIONS = f"""
WITH instants AS (
    SELECT market_id, {to_utc("reading_at")} AS instant, count(*) AS copies,
           coalesce(instant - lag(instant) OVER (PARTITION BY market_id ORDER BY instant) > INTERVAL 45 MINUTE, true)
               AS opens
    FROM fuel_readings WHERE reading_at IS NOT NULL GROUP BY market_id, instant
)
SELECT market_id, min(instant) AS first_reading_at, max(instant) AS last_reading_at,
       CAST(sum(copies) AS BIGINT) AS readings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY market_id ORDER BY instant) AS session_no FROM instants)
GROUP BY market_id, session_no
"""

STREAM_LATE_READINGS = f"""
SELECT market_id, CAST({to_utc("published_at")} AS DATE) AS publish_date, count(*) AS readings,
       count(*) - count(reading_at) AS untimed_readings, count(*) FILTER (delay > 3600) AS late_readings,
       max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT *, CAST(floor((epoch_us(published_at) - epoch_us(reading_at)) / 1000000) AS BIGINT) AS delay
      FROM fuel_readings)
GROUP BY market_id, publish_date
"""
