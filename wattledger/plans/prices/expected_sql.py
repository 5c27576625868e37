"""DuckDB reference queries that compute the expected price reports from the stored feeds."""

from wattledger.plans.expected_sql import (
    FACT,
    PERIOD_KEY,
    MONTH,
    PRICED_PERIODS,
    map_periods_to_slots,
    slot_to_timestamp,
)

INTRADAY_PRICE_SHAPE = f"""
SELECT market_id, if(isodow(date) >= 6, 'weekend', 'weekday') AS day_type, settlement_period, count(*) AS row_count,
       avg(sbp_gbp_mwh) AS avg_sbp, median(sbp_gbp_mwh) AS median_sbp, avg(wind_pct) AS avg_wind_pct,
       avg(css) AS avg_css
FROM {FACT} GROUP BY market_id, day_type, settlement_period
"""

DAILY_PRICE_BARS = f"""
SELECT market_id, date, count(*) AS periods, first(sbp_gbp_mwh ORDER BY settlement_period) AS open_sbp,
       max(sbp_gbp_mwh) AS high_sbp, min(sbp_gbp_mwh) AS low_sbp,
       last(sbp_gbp_mwh ORDER BY settlement_period) AS close_sbp, avg(sbp_gbp_mwh) AS avg_sbp,
       first(settlement_period ORDER BY sbp_gbp_mwh DESC, settlement_period) AS high_period,
       stddev_samp(sbp_gbp_mwh) AS stddev_sbp, avg(sbp_gbp_mwh - ssp_gbp_mwh) AS avg_gap
FROM {PRICED_PERIODS} GROUP BY market_id, date
"""

SIMILAR_PRICE_DAYS = f"""
WITH days AS (
    SELECT market_id, date, list(sbp_gbp_mwh ORDER BY settlement_period) AS curve FROM {PRICED_PERIODS}
    WHERE settlement_period BETWEEN 1 AND 48 GROUP BY market_id, date HAVING count(*) = 48
), pairs AS (
    SELECT later.market_id, later.date, earlier.date AS match_date,
           list_distance(later.curve, earlier.curve) AS distance
    FROM days AS later JOIN days AS earlier ON later.market_id = earlier.market_id AND later.date > earlier.date
)
SELECT market_id, date,
       CAST(row_number() OVER (PARTITION BY market_id, date ORDER BY distance, match_date DESC) AS INT) AS match_no,
       match_date, distance
FROM pairs QUALIFY match_no <= 3
"""

ROLLING_PRICE_VOLATILITY = f"""
SELECT market_id, {slot_to_timestamp("slot")} AS start_at, sbp_gbp_mwh AS sbp,
       sbp_gbp_mwh - max(sbp_gbp_mwh) OVER just_before AS sbp_change, count(*) OVER trailing_week AS week_periods,
       avg(sbp_gbp_mwh) OVER trailing_week AS week_avg, stddev_samp(sbp_gbp_mwh) OVER trailing_week AS week_stddev
FROM {map_periods_to_slots(PRICED_PERIODS)}
WINDOW just_before AS (PARTITION BY market_id ORDER BY slot RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
       trailing_week AS (PARTITION BY market_id ORDER BY slot RANGE BETWEEN 335 PRECEDING AND CURRENT ROW)
"""

PRICE_SPIKES = f"""
WITH centred AS (
    SELECT {PERIOD_KEY}, sbp_gbp_mwh AS sbp, median(sbp_gbp_mwh) OVER (PARTITION BY market_id, {MONTH}) AS month_median
    FROM {PRICED_PERIODS}
), scaled AS (
    SELECT *, median(abs(sbp - month_median)) OVER (PARTITION BY market_id, {MONTH}) AS month_mad FROM centred
)
SELECT *, (sbp - month_median) / (1.4826e0 * month_mad) AS score FROM scaled WHERE month_mad > 0 AND score > 4
"""

NEGATIVE_PRICE_EPISODES = f"""
SELECT market_id, {slot_to_timestamp("min(slot)")} AS start_at, {slot_to_timestamp("max(slot) + 1")} AS end_at, count(*) AS periods,
       min(sbp_gbp_mwh) AS min_sbp, avg(sbp_gbp_mwh) AS avg_sbp
FROM (SELECT *, slot - row_number() OVER (PARTITION BY market_id ORDER BY slot) AS run
      FROM {map_periods_to_slots(PRICED_PERIODS)} WHERE sbp_gbp_mwh < 0)
GROUP BY market_id, run
"""
