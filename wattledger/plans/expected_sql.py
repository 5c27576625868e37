"""DuckDB SQL fragments shared by the ``expected_sql`` modules.

They favour easily verified, single-node logic over performance, and read each stored feed
through a view of the same name. The library itself never executes them.
"""

PERIOD_KEY = "market_id, date, settlement_period"
KEY_NOT_NULL = "date IS NOT NULL AND settlement_period IS NOT NULL"
MONTH = "strftime(date, '%Y-%m')"

FACT_COLUMNS = f"""{PERIOD_KEY}, sbp_gbp_mwh, ssp_gbp_mwh, wind_pct, gas AS gas_gbp_mwh, carbon AS carbon_gbp_mwh,
       spread AS spark_spread_gbp_mwh, css AS clean_spark_spread_gbp_mwh"""


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite decimal number, or null if invalid."""
    pattern = r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"CASE WHEN ({number(expr)}) % 1 = 0 THEN TRY_CAST({number(expr)} AS INTEGER) END"


def parse_iso_date(expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, or null if invalid."""
    matches_format = f"regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'"
    return f"CASE WHEN {matches_format} THEN TRY_CAST(left({expr}, 10) AS DATE) END"


def round_to_pence(expr: str) -> str:
    """Return SQL that rounds a value's string representation to two decimal places, half away from zero."""
    return f"CAST(round(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def midnight_slot(date: str) -> str:
    """Return SQL for the number of half-hours from the Unix epoch to midnight on ``date``, London time."""
    return f"(epoch_us(timezone('Europe/London', CAST({date} AS TIMESTAMP))) // 1800000000)"


def slot_to_timestamp(slot: str) -> str:
    """Return SQL for the UTC start timestamp of a half-hour slot."""
    return f"make_timestamp(CAST({slot} AS BIGINT) * 1800000000)"


def map_periods_to_slots(relation: str) -> str:
    """Return a subquery that keeps rows whose period is valid for their date and adds ``slot``."""
    return f"""(
    SELECT *, {midnight_slot("date")} + settlement_period - 1 AS slot FROM {relation}
    WHERE settlement_period BETWEEN 1 AND {midnight_slot("date + 1")} - {midnight_slot("date")})"""


def latest_per_period(relation: str) -> str:
    """Return a subquery that deduplicates by period key, keeping the latest record."""
    return f"""(
    SELECT * FROM {relation}
    QUALIFY row_number() OVER (PARTITION BY {PERIOD_KEY} ORDER BY published_at DESC, record_id DESC) = 1)"""


def wind_sums(readings: str) -> str:
    """Return a subquery for total generation, wind generation and wind share per period."""
    return f"""(
    SELECT {PERIOD_KEY}, sum(generation_mw) AS total_generation_mw,
           sum(CASE WHEN upper(fuel_type) = 'WIND' THEN generation_mw ELSE 0 END) AS wind_generation_mw,
           100 * wind_generation_mw / nullif(total_generation_mw, 0) AS wind_pct
    FROM {readings} GROUP BY {PERIOD_KEY})"""


def with_wind(prices: str, readings: str) -> str:
    """Return a subquery that left-joins ``wind_pct`` to ``prices`` on the period key."""
    return f"(SELECT priced.*, wind_pct FROM {prices} AS priced LEFT JOIN {wind_sums(readings)} USING ({PERIOD_KEY}))"


def with_spreads(prices: str, quotes: str) -> str:
    """Return a subquery that adds daily ``gas`` and ``carbon`` costs, ``spread`` and ``css`` to ``prices``."""
    return f"""(
    SELECT priced.*, gas_p_per_therm / 100 / 0.0293071e0 AS gas, carbon_eur_per_tco2 * eur_gbp * 0.36e0 AS carbon,
           sbp_gbp_mwh - 1.9e0 * gas AS spread, spread - carbon AS css
    FROM {prices} AS priced LEFT JOIN {quotes} USING (market_id, date))"""


ALL_PRICES = (
    "(SELECT * EXCLUDE (settlement_date), settlement_date AS date FROM price_records)"
)
ALL_READINGS = (
    "(SELECT * EXCLUDE (settlement_date), settlement_date AS date FROM fuel_readings)"
)
ALL_DEMAND = (
    "(SELECT * EXCLUDE (settlement_date), settlement_date AS date FROM demand_records)"
)
QUOTES = "(SELECT * EXCLUDE (price_date), price_date AS date FROM commodity_days)"

PRICES = f"(SELECT * FROM {ALL_PRICES} WHERE {KEY_NOT_NULL})"
READINGS = (
    f"(SELECT * FROM {ALL_READINGS} WHERE {KEY_NOT_NULL} AND fuel_type IS NOT NULL)"
)
DEMAND = f"(SELECT * FROM {ALL_DEMAND} WHERE {KEY_NOT_NULL})"

PRICED_PERIODS = f"(SELECT {PERIOD_KEY}, sbp_gbp_mwh, ssp_gbp_mwh FROM {latest_per_period(PRICES)} WHERE sbp_gbp_mwh IS NOT NULL)"
LATEST_DEMAND = f"(SELECT {PERIOD_KEY}, demand_mw FROM {latest_per_period(DEMAND)} WHERE demand_mw IS NOT NULL)"
WIND_OUTPUT = f"""(
    SELECT {PERIOD_KEY}, avg(generation_mw) AS wind_mw FROM {READINGS}
    WHERE upper(fuel_type) = 'WIND' AND generation_mw IS NOT NULL GROUP BY {PERIOD_KEY})"""

SPREADS = with_spreads(PRICES, QUOTES)
FACT = with_wind(SPREADS, READINGS)
