"""Expected results of the ingest queries, as DuckDB SQL over the stored feeds."""

from wattledger.plans.expected_sql import (
    DEMAND,
    KEY_NOT_NULL,
    PERIOD_KEY,
    parse_iso_date,
    number,
    to_utc,
    parse_integer,
)

_CLASSIFIED_RESPONSES = """(
    SELECT *, CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
                   WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                   WHEN coalesce(json_type(document, '$.data'), '') NOT IN ('ARRAY', 'NULL') THEN 'no_data'
                   WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
                   ELSE 'empty' END AS verdict
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses))"""


def _json_field(name: str) -> str:
    return f"json_extract_string(record, '$.{name}')"


def _records_sql(dataset: str, measures: str, condition: str = KEY_NOT_NULL) -> str:
    return f"""(
    WITH chosen AS (
        SELECT market_id, request_date, json_extract(document, '$.data[*]') AS records FROM {_CLASSIFIED_RESPONSES}
        WHERE dataset = '{dataset}' AND verdict IN ('ok', 'empty')
        QUALIFY row_number() OVER (PARTITION BY market_id, request_date ORDER BY fetched_at DESC, response_id DESC) = 1
    ), typed AS (
        SELECT market_id, request_date, place, {parse_iso_date(_json_field("settlementDate"))} AS date,
               {parse_integer(_json_field("settlementPeriod"))} AS settlement_period, {measures}
        FROM (SELECT market_id, request_date, unnest(records) AS record, unnest(range(len(records))) AS place
              FROM chosen)
    )
    SELECT * FROM typed WHERE {condition})"""


FETCHED_PRICES = _records_sql(
    "system-prices",
    f"{number(_json_field('systemBuyPrice'))} AS sbp_gbp_mwh, {number(_json_field('systemSellPrice'))} AS ssp_gbp_mwh",
)
FETCHED_FUEL = f"""(
    SELECT * FROM {_records_sql("FUELINST", f"{_json_field('fuelType')} AS fuel_type, {number(_json_field('generation'))} AS mw")}
    WHERE fuel_type IS NOT NULL)"""
FETCHED_DEMAND = _records_sql(
    "INDO",
    f"coalesce({number(_json_field('demand'))}, {number(_json_field('nationalDemand'))}) AS demand_mw",
)

INGEST_SYSTEM_PRICES = (
    f"SELECT {PERIOD_KEY}, sbp_gbp_mwh, ssp_gbp_mwh FROM {FETCHED_PRICES}"
)

INGEST_FUEL_MIX = (
    f"SELECT {PERIOD_KEY}, fuel_type, mw AS generation_mw FROM {FETCHED_FUEL}"
)

INGEST_DEMAND = f"SELECT {PERIOD_KEY}, demand_mw FROM {FETCHED_DEMAND}"

INGEST_STAGING = f"""
SELECT table_name, market_id, date, count(*) AS row_count, count(DISTINCT settlement_period) AS periods,
       count(*) - count(measure) AS null_values, sum(measure) AS value_sum
FROM (SELECT 'stg_system_prices' AS table_name, {PERIOD_KEY}, sbp_gbp_mwh AS measure FROM {FETCHED_PRICES}
      UNION ALL SELECT 'stg_fuel_mix', {PERIOD_KEY}, mw FROM {FETCHED_FUEL}
      UNION ALL SELECT 'stg_demand_indo', {PERIOD_KEY}, demand_mw FROM {FETCHED_DEMAND})
GROUP BY table_name, market_id, date
"""

FUEL_RANGE_EXTRACT = f"""
{INGEST_FUEL_MIX}
WHERE request_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-10' AND fuel_type IN ('WIND', 'CCGT')
"""

RESPONSE_AUDIT = f"""
SELECT response_id, market_id, dataset, request_date, verdict,
       CAST(CASE verdict WHEN 'ok' THEN json_array_length(document, '$.data') WHEN 'empty' THEN 0 END AS BIGINT)
           AS record_count
FROM {_CLASSIFIED_RESPONSES}
"""


def _record_outcomes_sql(dataset: str) -> str:
    return f"""
    SELECT market_id, '{dataset}' AS dataset,
           CASE WHEN date IS NULL THEN 'invalid_date' WHEN settlement_period IS NULL THEN 'invalid_settlement_period'
                WHEN dataset = 'FUELINST' AND fuel IS NULL THEN 'invalid_fuel_type' ELSE 'staged' END AS outcome
    FROM {_records_sql(dataset, f"{_json_field('fuelType')} AS fuel", "true")}"""


RECORD_LOSSES = f"""
SELECT market_id, dataset, outcome, count(*) AS records,
       100e0 * records / sum(records) OVER (PARTITION BY market_id, dataset) AS share_pct
FROM ({_record_outcomes_sql("system-prices")} UNION ALL {_record_outcomes_sql("FUELINST")} UNION ALL {_record_outcomes_sql("INDO")})
GROUP BY market_id, dataset, outcome
"""

_EXPECTED_REQUESTS_CTE = """days AS (
    SELECT market_id, CAST(unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM api_responses GROUP BY market_id
), needed AS (
    SELECT market_id, unnest(['system-prices', 'FUELINST', 'INDO']) AS dataset, day AS request_date FROM days
)"""

FETCH_BACKLOG = f"""
WITH {_EXPECTED_REQUESTS_CTE}
SELECT market_id, dataset, request_date, count(response_id) AS attempts, {to_utc("max(fetched_at)")} AS last_fetched_at
FROM needed LEFT JOIN {_CLASSIFIED_RESPONSES} USING (market_id, dataset, request_date)
GROUP BY market_id, dataset, request_date
HAVING count(*) FILTER (verdict IN ('ok', 'empty')) = 0
"""

FETCH_RUN_STATUS = f"""
WITH {_EXPECTED_REQUESTS_CTE}, requests AS (
    SELECT market_id, dataset, request_date, http_status,
           CASE WHEN bool_or(verdict IN ('ok', 'empty')) OVER (PARTITION BY market_id, dataset, request_date) THEN NULL
                WHEN response_id IS NULL THEN 'not_tried' WHEN http_status IS NULL THEN 'connection_error'
                WHEN http_status >= 400 THEN 'http_error' ELSE 'bad_response' END AS error
    FROM needed LEFT JOIN {_CLASSIFIED_RESPONSES} USING (market_id, dataset, request_date)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY market_id, dataset, request_date ORDER BY fetched_at DESC, response_id DESC)
), counts AS (
    SELECT market_id, dataset, count(*) - count(error) AS answered_days,
           count(*) FILTER (error <> 'not_tried') AS failed_days, count(*) FILTER (error = 'not_tried') AS untried_days
    FROM requests GROUP BY market_id, dataset
), stops AS (
    SELECT DISTINCT ON (market_id, dataset) market_id, dataset, request_date AS stop_date, error, http_status,
           1 = rank() OVER (PARTITION BY market_id ORDER BY dataset <> 'system-prices', dataset) AS is_first
    FROM requests WHERE error IS NOT NULL ORDER BY request_date
)
SELECT * EXCLUDE (is_first), coalesce(is_first, false) AS stops_run
FROM counts LEFT JOIN stops USING (market_id, dataset)
"""

DEMAND_PUBLISH_WINDOW = f"""
SELECT market_id, CAST(stamp AS DATE) AS publish_date, date, settlement_period, demand_mw
FROM (SELECT *, {to_utc("published_at")} AS stamp FROM {DEMAND})
WHERE publish_date BETWEEN DATE '2026-04-01' AND DATE '2026-04-10' AND CAST(stamp AS TIME) <= TIME '23:59:59'
"""


def _split_csv_line(line: str) -> str:
    fields = f"""regexp_extract_all({line} || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)"""
    return f"""list_transform({fields}, lambda cell: trim(regexp_replace(trim(cell), '^"(.*)"$', '\\1')))"""


_QUOTE_FILES = f"""(
    SELECT file_id, market_id, commodity,
           string_split(replace(ltrim(csv_text, chr(65279)), chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           {_split_csv_line("lines[1]")} AS headers,
           CASE WHEN NOT list_contains(headers, 'Date') OR commodity NOT IN ('gas', 'carbon') THEN NULL
                WHEN commodity = 'carbon' AND list_contains(headers, 'Price (EUR/t)') THEN 'Price (EUR/t)'
                WHEN commodity = 'carbon' AND list_contains(headers, 'Price (EUR/tonne)') THEN 'Price (EUR/tonne)'
                WHEN commodity = 'carbon' AND list_contains(headers, 'Price (EUR/MWhe)') THEN 'Price (EUR/MWhe)'
                WHEN list_contains(headers, 'Price') THEN 'Price' END AS price_column
    FROM quote_files)"""

_QUOTE_LINES = f"""(
    WITH texts AS (
        SELECT file_id, market_id, commodity, {_split_csv_line("line")} AS cells,
               cells[list_position(headers, 'Date')] AS day_text,
               replace(cells[list_position(headers, price_column)], ',', if(commodity = 'gas', '', ',')) AS price_text
        FROM (SELECT *, unnest(lines[2:]) AS line FROM {_QUOTE_FILES} WHERE price_column IS NOT NULL)
        WHERE line <> ''
    )
    SELECT file_id, market_id, commodity, {number("price_text")} AS price,
           CASE WHEN regexp_full_match(day_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                THEN CAST(try_strptime(day_text, '%m/%d/%Y') AS DATE) ELSE {parse_iso_date("day_text")} END AS date
    FROM texts)"""

GAS_DAILY_QUOTES = f"""
SELECT market_id, date, avg(price) AS gas_p_per_therm, count(price) AS quotes
FROM {_QUOTE_LINES} WHERE commodity = 'gas' AND date IS NOT NULL GROUP BY market_id, date
"""

CARBON_DAILY_QUOTES = f"""
SELECT market_id, date, avg(price) AS carbon_eur_per_tco2, count(price) AS quotes
FROM {_QUOTE_LINES} WHERE commodity = 'carbon' AND date IS NOT NULL GROUP BY market_id, date
"""

INGEST_COMMODITIES = f"""
SELECT market_id, date, gas AS gas_p_per_therm, carbon AS carbon_eur_per_tco2, 0.86e0 AS eur_gbp
FROM (
    SELECT market_id, date,
           coalesce(last_value(gas_p_per_therm IGNORE NULLS) OVER earlier,
                    last_value(gas_p_per_therm IGNORE NULLS) OVER later) AS gas,
           coalesce(last_value(carbon_eur_per_tco2 IGNORE NULLS) OVER earlier,
                    last_value(carbon_eur_per_tco2 IGNORE NULLS) OVER later) AS carbon
    FROM ({GAS_DAILY_QUOTES}) FULL JOIN ({CARBON_DAILY_QUOTES}) USING (market_id, date)
    WINDOW earlier AS (PARTITION BY market_id ORDER BY date), later AS (PARTITION BY market_id ORDER BY date DESC))
WHERE gas IS NOT NULL AND carbon IS NOT NULL
"""

COMMODITY_FILL_REPORT = f"""
WITH lines AS (SELECT * FROM {_QUOTE_LINES} WHERE date IS NOT NULL),
quoted AS (SELECT DISTINCT market_id, commodity, date FROM lines WHERE price IS NOT NULL),
days AS (SELECT DISTINCT market_id, unnest(['gas', 'carbon']) AS commodity, date FROM lines)
SELECT days.market_id, days.commodity, count(*) FILTER (days.date = quoted.date) AS quoted_days,
       count(*) FILTER (days.date > quoted.date) AS carried_days,
       if(quoted_days > 0, count(*) - count(quoted.date), 0) AS backfilled_days,
       if(quoted_days > 0, 0, count(*)) AS unfilled_days, CAST(max(days.date - quoted.date) AS INT) AS max_age_days
FROM days ASOF LEFT JOIN quoted
    ON days.market_id = quoted.market_id AND days.commodity = quoted.commodity AND days.date >= quoted.date
GROUP BY days.market_id, days.commodity
"""

QUOTE_FILE_AUDIT = f"""
SELECT file_id, files.market_id, files.commodity, price_column,
       if(price_column IS NULL, NULL, count(lines.market_id)) AS line_count,
       if(price_column IS NULL, NULL, count(lines.market_id) - count(date)) AS bad_dates,
       if(price_column IS NULL, NULL, count(date) FILTER (price IS NULL)) AS null_prices,
       count(date) FILTER (price IS NOT NULL) > 0 AS usable
FROM {_QUOTE_FILES} AS files LEFT JOIN {_QUOTE_LINES} AS lines USING (file_id)
GROUP BY file_id, files.market_id, files.commodity, price_column
"""
