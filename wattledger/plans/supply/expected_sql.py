"""Expected results of the generation, wind and demand reports, as DuckDB SQL over the stored feeds."""

from wattledger.plans.expected_sql import (
    FACT,
    PERIOD_KEY,
    LATEST_DEMAND,
    MONTH,
    PRICED_PERIODS,
    READINGS,
    WIND_OUTPUT,
    map_periods_to_slots,
    slot_to_timestamp,
)

DAILY_FUEL_ENERGY = f"""
WITH versions AS (
    SELECT {PERIOD_KEY}, upper(fuel_type) AS fuel, generation_mw,
           row_number() OVER (PARTITION BY {PERIOD_KEY}, fuel, reading_at ORDER BY published_at DESC, generation_mw DESC) = 1
               AS kept
    FROM {READINGS} WHERE generation_mw IS NOT NULL AND reading_at IS NOT NULL
), periods AS (
    SELECT {PERIOD_KEY}, fuel, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (NOT kept) AS other_rows,
           0.5 * avg(generation_mw) FILTER (kept) AS energy
    FROM versions GROUP BY {PERIOD_KEY}, fuel
)
SELECT market_id, date, fuel, CAST(sum(kept_rows) AS BIGINT) AS readings,
       CAST(sum(other_rows) AS BIGINT) AS dropped_rows, sum(energy) AS energy_mwh,
       100 * sum(energy) / nullif(sum(sum(energy)) OVER (PARTITION BY market_id, date), 0) AS share_pct
FROM periods GROUP BY market_id, date, fuel
"""

FUEL_MIX_WIDE = f"""
SELECT {PERIOD_KEY}, sum(mw) FILTER (fuel = 'WIND') AS wind_mw, sum(mw) FILTER (fuel IN ('CCGT', 'OCGT')) AS gas_mw,
       sum(mw) FILTER (fuel = 'NUCLEAR') AS nuclear_mw, sum(mw) FILTER (fuel LIKE 'INT%') AS interconnector_mw,
       sum(mw) FILTER (fuel NOT IN ('WIND', 'CCGT', 'OCGT', 'NUCLEAR') AND fuel NOT LIKE 'INT%') AS other_mw
FROM (SELECT {PERIOD_KEY}, upper(fuel_type) AS fuel, avg(generation_mw) AS mw FROM {READINGS}
      WHERE generation_mw IS NOT NULL GROUP BY {PERIOD_KEY}, fuel)
GROUP BY {PERIOD_KEY}
"""

WIND_BAND_SPREADS = f"""
SELECT market_id, CAST(least(greatest(10 * floor(wind_pct / 10), 0), 90) AS INT) AS wind_band, count(*) AS row_count,
       avg(sbp_gbp_mwh) AS avg_sbp, avg(css) AS avg_css, count(*) FILTER (sbp_gbp_mwh < 0) AS negative_rows,
       count(*) FILTER (css > 0) AS profitable_rows
FROM {FACT} WHERE wind_pct IS NOT NULL GROUP BY market_id, wind_band
"""

WIND_CAPTURE_PRICE = f"""
SELECT market_id, {MONTH} AS month, count(*) AS periods, 0.5 * sum(wind_mw) AS wind_mwh, avg(sbp_gbp_mwh) AS avg_sbp,
       sum(sbp_gbp_mwh * wind_mw) / nullif(sum(wind_mw), 0) AS capture_price,
       capture_price / nullif(avg_sbp, 0) AS capture_rate
FROM {PRICED_PERIODS} JOIN {WIND_OUTPUT} USING ({PERIOD_KEY}) GROUP BY market_id, month
"""

WIND_RAMPS = f"""
WITH wind AS (SELECT *, {MONTH} AS month FROM {map_periods_to_slots(WIND_OUTPUT)}),
steepest AS (
    SELECT later.market_id, later.month, if(later.wind_mw > earlier.wind_mw, 'up', 'down') AS direction,
           {slot_to_timestamp("later.slot")} AS start_at, later.wind_mw, later.wind_mw - earlier.wind_mw AS change_mw
    FROM wind AS later JOIN wind AS earlier ON later.market_id = earlier.market_id AND later.slot = earlier.slot + 8
    WHERE change_mw <> 0
    QUALIFY max(abs(change_mw)) OVER (PARTITION BY later.market_id, later.month, direction) - abs(change_mw) <= 1e-9
)
SELECT * FROM steepest QUALIFY row_number() OVER (PARTITION BY market_id, month, direction ORDER BY start_at) = 1
"""


def _average_rank(column: str) -> str:
    min_rank = f"rank() OVER (PARTITION BY market_id, month ORDER BY {column})"
    return f"{min_rank} + (count(*) OVER (PARTITION BY market_id, month, {column}) - 1) / 2"


def _correlation(left: str, right: str) -> str:
    return f"CASE WHEN count(DISTINCT {left}) > 1 AND count(DISTINCT {right}) > 1 THEN corr({left}, {right}) END"


SIGNAL_CORRELATIONS = f"""
SELECT market_id, month, count(*) AS row_count, {_correlation("wind_pct", "sbp_gbp_mwh")} AS wind_price_corr,
       {_correlation("wind_pct", "css")} AS wind_css_corr,
       {_correlation("wind_rank", "price_rank")} AS wind_price_rank_corr
FROM (SELECT *, {MONTH} AS month, {_average_rank("wind_pct")} AS wind_rank, {_average_rank("sbp_gbp_mwh")} AS price_rank
      FROM {FACT} WHERE wind_pct IS NOT NULL AND css IS NOT NULL)
GROUP BY market_id, month
"""

DEMAND_TIGHTNESS = f"""
SELECT market_id, CAST(10 * (place - 1) // total + 1 AS INT) AS decile, count(*) AS periods,
       avg(residual) AS avg_residual_mw, avg(sbp_gbp_mwh) AS avg_sbp, max(sbp_gbp_mwh) AS max_sbp
FROM (SELECT *, demand_mw - wind_mw AS residual, count(*) OVER (PARTITION BY market_id) AS total,
             row_number() OVER (PARTITION BY market_id ORDER BY residual, date, settlement_period) AS place
      FROM {PRICED_PERIODS} JOIN {LATEST_DEMAND} USING ({PERIOD_KEY}) JOIN {WIND_OUTPUT} USING ({PERIOD_KEY}))
GROUP BY market_id, decile
"""

_HIGHEST_DEMAND_FILTER = "QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY demand_mw DESC, date, settlement_period) = 1"


def _separated_from_peaks(peaks: str) -> str:
    return f"""NOT EXISTS (SELECT 1 FROM {peaks} AS peak
                   WHERE peak.market_id = known.market_id AND abs(peak.date - known.date) < 11)"""


PEAK_DEMAND_PERIODS = f"""
WITH known AS {LATEST_DEMAND},
first_peak AS (SELECT *, 1 AS peak_no FROM known {_HIGHEST_DEMAND_FILTER}),
second_peak AS (SELECT *, 2 AS peak_no FROM known WHERE {_separated_from_peaks("first_peak")} {_HIGHEST_DEMAND_FILTER}),
third_peak AS (
    SELECT *, 3 AS peak_no FROM known WHERE {_separated_from_peaks("first_peak")} AND {_separated_from_peaks("second_peak")} {_HIGHEST_DEMAND_FILTER}
)
SELECT market_id, peak_no, date, settlement_period, demand_mw, sbp_gbp_mwh
FROM (FROM first_peak UNION ALL FROM second_peak UNION ALL FROM third_peak) LEFT JOIN {PRICED_PERIODS} USING ({PERIOD_KEY})
"""
