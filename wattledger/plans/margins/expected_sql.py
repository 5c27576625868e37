"""DuckDB reference queries that compute the expected gas plant reports from the stored feeds."""

from wattledger.plans.expected_sql import (
    MONTH,
    PRICED_PERIODS,
    QUOTES,
    SPREADS,
    with_spreads,
)

_QUOTED_ROWS = f"(SELECT * FROM {SPREADS} WHERE css IS NOT NULL)"
_QUOTED_PERIODS = (
    f"(SELECT * FROM {with_spreads(PRICED_PERIODS, QUOTES)} WHERE css IS NOT NULL)"
)

PEAK_BASELOAD_SPREADS = f"""
SELECT market_id, {MONTH} AS month, load_block, count(*) AS row_count, avg(sbp_gbp_mwh) AS avg_sbp,
       avg(css) AS avg_css, (avg_sbp - avg(carbon)) / nullif(avg(gas), 0) AS implied_heat_rate
FROM (SELECT *, unnest(['baseload', if(isodow(date) <= 5 AND settlement_period BETWEEN 15 AND 38, 'peak', 'offpeak')])
             AS load_block
      FROM {_QUOTED_ROWS})
GROUP BY market_id, month, load_block
"""

SPREAD_ATTRIBUTION = f"""
WITH months AS (
    SELECT market_id, date_trunc('month', date) AS opens, avg(css) AS css, avg(sbp_gbp_mwh) AS power,
           avg(gas) AS gas, avg(carbon) AS carbon
    FROM {_QUOTED_ROWS} GROUP BY market_id, opens
)
SELECT later.market_id, strftime(later.opens, '%Y-%m') AS month, later.css AS avg_css,
       later.css - earlier.css AS css_change, later.power - earlier.power AS power_effect,
       1.9e0 * (earlier.gas - later.gas) AS gas_effect, earlier.carbon - later.carbon AS carbon_effect
FROM months AS later
LEFT JOIN months AS earlier ON later.market_id = earlier.market_id AND later.opens = earlier.opens + INTERVAL 1 MONTH
"""

SPREAD_SCENARIOS = f"""
WITH by_heat_rate AS (SELECT *, unnest([1.7e0, 1.9e0, 2.1e0, 2.6e0]) AS heat_rate FROM {_QUOTED_ROWS}),
by_gas AS (SELECT *, unnest([50, 100, 150]) AS gas_pct FROM by_heat_rate),
by_carbon AS (SELECT *, unnest([50, 100, 200]) AS carbon_pct FROM by_gas)
SELECT market_id, heat_rate, gas_pct, carbon_pct, count(*) AS row_count, avg(margin) AS avg_css,
       count(*) FILTER (margin > 0) AS profitable_rows,
       0.5 * coalesce(sum(margin) FILTER (margin > 0), 0) AS margin_gbp_per_mw
FROM (SELECT *, sbp_gbp_mwh - heat_rate * gas * gas_pct / 100 - carbon * carbon_pct / 100 AS margin FROM by_carbon)
GROUP BY market_id, heat_rate, gas_pct, carbon_pct
"""

SPREAD_TAIL_RISK = f"""
WITH balances AS (
    SELECT *, sum(0.5 * css) OVER (PARTITION BY market_id ORDER BY date, settlement_period) AS balance,
           row_number() OVER (PARTITION BY market_id ORDER BY css)
               <= ceil(count(*) OVER (PARTITION BY market_id) / 20) AS in_tail
    FROM {_QUOTED_PERIODS}
)
SELECT market_id, count(*) AS periods, max(css) FILTER (in_tail) AS css_at_risk,
       avg(css) FILTER (in_tail) AS expected_shortfall, max(greatest(peak, 0) - balance) AS max_drawdown
FROM (SELECT *, max(balance) OVER (PARTITION BY market_id ORDER BY date, settlement_period) AS peak FROM balances)
GROUP BY market_id
"""

PLANT_DISPATCH_VALUE = f"""
SELECT market_id, count(*) AS periods,
       list_max(list_reduce(
           list([0.5e0 * css] ORDER BY date, settlement_period),
           lambda best, gain: [greatest(best[1], best[2]), greatest(best[1] - 40, best[2]) + gain[1]],
           [0e0, -1e300])) AS best_profit,
       sum(greatest(0.5e0 * css, 0)) AS free_start_profit
FROM {_QUOTED_PERIODS} GROUP BY market_id
"""
