"""DuckDB reference SQL that computes the expected results of the fact queries from the stored feeds."""

from wattledger.plans.expected_sql import (
    ALL_PRICES,
    FACT,
    FACT_COLUMNS,
    PERIOD_KEY,
    MONTH,
    PRICES,
    QUOTES,
    READINGS,
    SPREADS,
    round_to_pence,
    to_utc,
    wind_sums,
    with_spreads,
    with_wind,
)
from wattledger.plans.ingest.expected_sql import (
    INGEST_COMMODITIES,
    INGEST_FUEL_MIX,
    INGEST_SYSTEM_PRICES,
)

VALID_MARKET_FILTER = (
    "QUALIFY bool_and(settlement_period BETWEEN 1 AND 50) OVER (PARTITION BY market_id)"
)

MARKET_FACT = f"SELECT {FACT_COLUMNS} FROM {FACT}"

MARKET_FACT_SQL = f"SELECT {FACT_COLUMNS} FROM {with_wind(with_spreads(ALL_PRICES, QUOTES), READINGS)}"

PUBLISH_FACT = f"{MARKET_FACT} {VALID_MARKET_FILTER}"

RAW_TO_FACT = f"""
SELECT {FACT_COLUMNS}
FROM {with_wind(with_spreads(f"({INGEST_SYSTEM_PRICES})", f"({INGEST_COMMODITIES})"), f"({INGEST_FUEL_MIX})")}
{VALID_MARKET_FILTER}
"""

FACT_RANGE_LOOKUP = f"""
{MARKET_FACT}
WHERE date BETWEEN DATE '2026-04-01' AND DATE '2026-04-10' AND settlement_period BETWEEN 33 AND 38
"""

WIND_SHARE = f"SELECT * FROM {wind_sums(READINGS)}"

PRICE_DURATION = f"""
SELECT sbp_gbp_mwh AS price, row_number() OVER (ORDER BY price DESC) AS rank_desc FROM {PRICES} WHERE price IS NOT NULL
"""

NEGATIVE_PRICE_EVENTS = f"""
SELECT {PERIOD_KEY}, {round_to_pence("sbp_gbp_mwh")} AS sbp, {round_to_pence("css")} AS css, {round_to_pence("gas")} AS gas,
       {round_to_pence("carbon")} AS carbon
FROM {SPREADS} WHERE sbp_gbp_mwh < 0
"""

CARBON_QUARTILES = f"""
SELECT costs[1] AS min_value, costs[-1] AS max_value, costs[len(costs) // 4] AS q1,
       costs[len(costs) // 2] AS median, costs[3 * len(costs) // 4] AS q3
FROM (SELECT list(carbon ORDER BY carbon) AS costs FROM {SPREADS} WHERE carbon IS NOT NULL)
"""


def _headline_metrics_sql(publication: int, spreads: str) -> str:
    return f"""
    SELECT {publication} AS publication, ranked_rows, prices[1] AS top_price,
           prices[(ranked_rows + 1) // 2] AS middle_price, negative_rows, {round_to_pence("least_css")} AS lowest_css,
           costs[1] AS carbon_min, costs[len(costs) // 4] AS carbon_q1, costs[len(costs) // 2] AS carbon_median,
           costs[3 * len(costs) // 4] AS carbon_q3, costs[-1] AS carbon_max
    FROM (SELECT count(sbp_gbp_mwh) AS ranked_rows, list(sbp_gbp_mwh ORDER BY sbp_gbp_mwh DESC NULLS LAST) AS prices,
                 count(*) FILTER (sbp_gbp_mwh < 0) AS negative_rows, min(css) FILTER (sbp_gbp_mwh < 0) AS least_css,
                 list(carbon ORDER BY carbon) FILTER (carbon IS NOT NULL) AS costs
          FROM {spreads})"""


_EARLY_SPREADS = (
    f"(SELECT * FROM {SPREADS} WHERE {to_utc('published_at')} < TIMESTAMP '2026-04-01')"
)

SERVE_FACT_VIEWS = f"{_headline_metrics_sql(1, _EARLY_SPREADS)} UNION ALL {_headline_metrics_sql(2, SPREADS)}"

MONTHLY_SUMMARY = f"""
SELECT market_id, {MONTH} AS month, {round_to_pence("avg(sbp_gbp_mwh)")} AS avg_sbp,
       {round_to_pence("avg(wind_pct)")} AS avg_wind_pct, {round_to_pence("avg(css)")} AS avg_css
FROM {FACT} GROUP BY market_id, month
"""

CSS_RANGE = f"SELECT min(css) AS min_css, max(css) AS max_css, {round_to_pence('avg(css)')} AS avg_css FROM {SPREADS}"

LATEST_SPREADS = f"""
SELECT market_id,
       CAST(row_number() OVER (PARTITION BY market_id ORDER BY date, settlement_period, record_id) AS INT) AS row_no,
       date, settlement_period, sbp_gbp_mwh, spread AS spark_spread_gbp_mwh, css AS clean_spark_spread_gbp_mwh
FROM (SELECT * FROM {SPREADS}
      QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY (date, settlement_period, record_id) DESC) <= 10)
"""

_ROLLUP_MEASURES = """count(*) AS row_count, count(*) FILTER (sbp_gbp_mwh < 0) AS negative_rows,
       avg(sbp_gbp_mwh) AS avg_sbp, avg(wind_pct) AS avg_wind_pct, avg(css) AS avg_css"""

DASHBOARD_ROLLUP = f"""
WITH fact AS (SELECT *, {MONTH} AS month FROM {FACT})
SELECT 'market_day' AS grain, market_id, month, date, {_ROLLUP_MEASURES} FROM fact GROUP BY market_id, month, date
UNION ALL SELECT 'market_month', market_id, month, NULL, {_ROLLUP_MEASURES} FROM fact GROUP BY market_id, month
UNION ALL SELECT 'market', market_id, NULL, NULL, {_ROLLUP_MEASURES} FROM fact GROUP BY market_id
UNION ALL SELECT 'month', NULL, month, NULL, {_ROLLUP_MEASURES} FROM fact GROUP BY month
UNION ALL SELECT 'total', NULL, NULL, NULL, {_ROLLUP_MEASURES} FROM fact HAVING count(*) > 0
"""

_DAY_PERIODS = f"""(
    SELECT market_id, date, count(DISTINCT settlement_period) AS periods FROM {ALL_PRICES}
    WHERE date IS NOT NULL GROUP BY market_id, date)"""

VALIDATE_FACT = f"""
WITH markets AS (SELECT market_id FROM price_records UNION SELECT market_id FROM commodity_days),
counts AS (
    SELECT market_id, CAST(count(record_id) = 0 AS BIGINT) AS empty,
           2 * count(record_id) - count(date) - count(settlement_period) AS null_cells,
           count(record_id) - count(*) FILTER (settlement_period BETWEEN 1 AND 50) AS outside
    FROM markets LEFT JOIN {ALL_PRICES} USING (market_id) GROUP BY market_id
)
SELECT market_id, 'not_empty' AS check_name, 'error' AS severity, empty AS violations, empty > 0 AS stops_run
FROM counts
UNION ALL SELECT market_id, 'null_keys', 'error', null_cells, null_cells > 0 FROM counts
UNION ALL SELECT market_id, 'period_range', 'error', outside, null_cells = 0 AND outside > 0 FROM counts
UNION ALL SELECT market_id, 'short_days', 'warning', count(*) FILTER (periods < 46), false
FROM markets LEFT JOIN {_DAY_PERIODS} USING (market_id) GROUP BY market_id
"""

SHORT_DAYS = f"SELECT * FROM {_DAY_PERIODS} WHERE periods BETWEEN 1 AND 45"

DAILY_ROW_COUNTS = f"SELECT market_id, date, count(*) AS row_count FROM {PRICES} GROUP BY market_id, date"

NULL_PROFILE = """
SELECT nullif(count(*), 0) - count(settlement_date) AS null_date,
       nullif(count(*), 0) - count(settlement_period) AS null_settlement_period,
       nullif(count(*), 0) - count(sbp_gbp_mwh) AS null_sbp,
       nullif(count(*), 0) - count(ssp_gbp_mwh) AS null_ssp
FROM price_records
"""

COMMODITY_COVERAGE = f"""
SELECT market_id, count(*) AS total_rows, count(*) - count(gas) AS missing_gas,
       count(*) - count(carbon) AS missing_carbon, count(DISTINCT date) FILTER (gas IS NULL) AS missing_dates,
       missing_gas > 0 AS any_missing, missing_gas = total_rows AS all_missing
FROM {SPREADS} GROUP BY market_id
"""
