"""Test the supply, margin, quality and dry-run reports against hand-calculated results."""

import math

import pytest

from tests.compare import assert_same_rows
from tests.rows import (
    april,
    demand,
    make_legacy_rows,
    period_start,
    price,
    make_quote,
    make_quote_file,
    make_reading,
    record,
    response,
    stored,
)
from wattledger.catalog import get_all_queries

# DAY is a Wednesday. A gas plant's running cost is 1.9 * 10 + 9 = 28 on DAY and 1.9 * 20 + 9 = 47 the day before.
DAY, EVE = april(1), april(0)
QUOTES = [make_quote(DAY, 29.3071, 25.0, 1.0), make_quote(EVE, 58.6142, 25.0, 1.0)]

# Price, demand and generation by fuel for each settlement period of DAY. The clean spark spreads
# are -40, 100, -20 and 60. The previous day has a single price, 57, with a spread of 10.
PERIODS = {
    14: (-12.0, 100.0, {"WIND": 80.0, "CCGT": 20.0}),
    15: (128.0, 200.0, {"WIND": 10.0, "CCGT": 90.0}),
    16: (8.0, 110.0, {"WIND": 60.0, "CCGT": 30.0, "INTFR": 10.0}),
    23: (88.0, 150.0, {"WIND": 30.0, "NUCLEAR": 70.0}),
}

# Deviations from the mean are 35, -35, 15 and -15 for wind, and -65, 75, -45 and 35 for price.
CORRELATION = -6100 / math.sqrt(2900 * 13100)

EXPECTED = {
    "daily_fuel_energy": [
        (1, DAY, "WIND", 4, 0, 90.0, 45.0),
        (1, DAY, "CCGT", 3, 0, 70.0, 35.0),
        (1, DAY, "INTFR", 1, 0, 5.0, 2.5),
        (1, DAY, "NUCLEAR", 1, 0, 35.0, 17.5),
    ],
    "fuel_mix_wide": [
        (1, DAY, 14, 80.0, 20.0, None, None, None),
        (1, DAY, 15, 10.0, 90.0, None, None, None),
        (1, DAY, 16, 60.0, 30.0, None, 10.0, None),
        (1, DAY, 23, 30.0, None, 70.0, None, None),
    ],
    "wind_band_spreads": [
        (1, 80, 1, -12.0, -40.0, 1, 0),
        (1, 10, 1, 128.0, 100.0, 0, 1),
        (1, 60, 1, 8.0, -20.0, 0, 0),
        (1, 30, 1, 88.0, 60.0, 0, 1),
    ],
    "wind_capture_price": [(1, "2026-04", 4, 90.0, 53.0, 3440 / 180, 3440 / 180 / 53)],
    "wind_ramps": [(1, "2026-04", "up", period_start(DAY, 23), 30.0, 20.0)],
    "signal_correlations": [(1, "2026-04", 4, CORRELATION, CORRELATION, -1.0)],
    "demand_tightness": [
        (1, 1, 1, 20.0, -12.0, -12.0),
        (1, 3, 1, 50.0, 8.0, 8.0),
        (1, 6, 1, 120.0, 88.0, 88.0),
        (1, 8, 1, 190.0, 128.0, 128.0),
    ],
    "peak_demand_periods": [
        (1, 1, DAY, 15, 200.0, 128.0),
        (1, 2, april(20), 1, 120.0, None),
    ],
    "peak_baseload_spreads": [
        (1, "2026-03", "baseload", 1, 57.0, 10.0, 2.4),
        (1, "2026-03", "offpeak", 1, 57.0, 10.0, 2.4),
        (1, "2026-04", "baseload", 4, 53.0, 25.0, 4.4),
        (1, "2026-04", "peak", 3, 224 / 3, 140 / 3, 197 / 30),
        (1, "2026-04", "offpeak", 1, -12.0, -40.0, -2.1),
    ],
    "spread_attribution": [
        (1, "2026-03", 10.0, None, None, None, None),
        (1, "2026-04", 25.0, 15.0, -4.0, 19.0, 0.0),
    ],
    "spread_scenarios": [(1, 2.1, 150, 200, 5, -2.0, 2, 58.5)],
    "spread_tail_risk": [(1, 5, -40.0, -40.0, 20.0)],
    # A single start-up costs 40 and earns 50 - 10 + 30. With no start-up cost, the plant would earn 5 + 50 + 30.
    "plant_dispatch_value": [(1, 5, 30.0, 85.0)],
    "staging_preview": [
        ("fuel", 1, 1, DAY, 14, "CCGT", 20.0, 9),
        ("fuel", 1, 2, DAY, 14, "WIND", 80.0, 9),
        ("fuel", 1, 3, DAY, 15, "CCGT", 90.0, 9),
        ("fuel", 1, 4, DAY, 15, "WIND", 10.0, 9),
        ("fuel", 1, 5, DAY, 16, "CCGT", 30.0, 9),
    ],
    "missing_period_gaps": [
        (1, period_start(EVE, 1), period_start(EVE, 48), 47),
        (1, period_start(DAY, 1), period_start(DAY, 14), 13),
        (1, period_start(DAY, 17), period_start(DAY, 23), 6),
        (1, period_start(DAY, 24), period_start(april(2), 1), 25),
    ],
    "feed_reconciliation": [
        (1, EVE, 48, 1, 0, 0, 0, 0),
        (1, DAY, 48, 4, 4, 4, 4, 0),
        (1, april(20), 48, 0, 0, 1, 0, 0),
    ],
    "misfiled_readings": [(1, DAY, 23, DAY, 24, 1)],
    "stuck_readings": [(2, "COAL", period_start(DAY, 1), period_start(DAY, 7), 6, 5.0)],
    # For prices 100, 120 and 101, the variance rises to 0.95 * 0.05 * 20 * 20, then decays by a factor of 0.95.
    "smoothed_price_baseline": [
        (2, DAY, 1, 100.0, 100.0, 0.0),
        (2, DAY, 2, 120.0, 101.0, math.sqrt(19)),
        (2, april(90), 1, 101.0, 101.0, math.sqrt(18.05)),
    ],
    "record_losses": [
        (1, "FUELINST", "staged", 2, 50.0),
        (1, "FUELINST", "invalid_date", 1, 25.0),
        (1, "FUELINST", "invalid_fuel_type", 1, 25.0),
    ],
    "commodity_fill_report": [(1, "gas", 1, 1, 1, 0, 4), (1, "carbon", 2, 1, 0, 0, 1)],
    "migration_blockers": [
        ("stg_demand_indo", 1, "invalid_date", 1),
        ("stg_demand_indo", 1, "invalid_settlement_period", 2),
        ("dim_commodity_prices", 1, "repeated_key", 2),
    ],
}

# Per-query filters applied before comparing results. The default is market_id = 1.
RESULT_FILTERS = {
    "spread_scenarios": "market_id = 1 AND heat_rate = 2.1 AND gas_pct = 150 AND carbon_pct = 200",
    "staging_preview": "market_id = 1 AND feed = 'fuel'",
    "stuck_readings": "true",
    "smoothed_price_baseline": "market_id = 2",
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    # The nuclear reading's measurement time falls one period after its reported settlement period.
    readings = [
        make_reading(
            DAY,
            period,
            fuel,
            mw,
            measured=period_start(DAY, period + (fuel == "NUCLEAR")),
        )
        for period, (_, _, generation_by_fuel) in PERIODS.items()
        for fuel, mw in generation_by_fuel.items()
    ]
    for fuel, stuck_periods in (("COAL", 6), ("OIL", 5)):
        readings += [
            make_reading(DAY, period + 1, fuel, 5.0, market=2)
            for period in range(stuck_periods)
        ]
    prices = [
        price(EVE, 48, 57.0),
        *(price(DAY, period, values[0]) for period, values in PERIODS.items()),
    ]
    prices += [
        price(*row[1:4], market=2) for row in EXPECTED["smoothed_price_baseline"]
    ]
    records = [
        record(DAY, 1, fuelType="WIND"),
        record(DAY, 2, fuelType="WIND"),
        record(None, None),
        record(DAY, 3),
    ]
    legacy_demand = [
        (1, "2026-04-01", period, "5") for period in ("1", "1.5", None)
    ] + [(1, "soon", None, "5")]
    return stored(
        spark,
        tmp_path_factory.mktemp("worked"),
        price_records=prices,
        fuel_readings=readings,
        demand_records=[
            demand(april(20), 1, 120.0),
            *(demand(DAY, period, values[1]) for period, values in PERIODS.items()),
        ],
        commodity_days=QUOTES,
        api_responses=[response("FUELINST", DAY, records)],
        quote_files=[
            make_quote_file("gas", "Date,Price\n4/2/2026,90"),
            make_quote_file("carbon", "Date,Price\n4/1/2026,70\n4/6/2026,71"),
        ],
        legacy_demand_indo=make_legacy_rows("legacy_demand_indo", legacy_demand),
        legacy_commodity_prices=make_legacy_rows(
            "legacy_commodity_prices", [(1, "2026-04-01", "90", "70")] * 2
        ),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_results(name, worked):
    result_df = get_all_queries()[name](worked.spark, worked.folder)
    assert_same_rows(
        result_df.filter(RESULT_FILTERS.get(name, "market_id = 1")), EXPECTED[name]
    )
