"""Small feeds that cover edge cases. All data is synthetic, including the corrupted text.

Market 1 spans both DST transitions, a year boundary and long gaps. Market 2 has whole-pound prices,
which produce many ties, and out-of-range periods. Market 3 has constant prices and no quotes. Market 4
has only quotes, market 5 only rows with null keys, and market 6 is heavily skewed towards one period.
"""

import datetime as dt
import random

from tests.rows import (
    april,
    demand,
    later,
    make_legacy_rows,
    next_id,
    period_start,
    price,
    make_quote,
    make_quote_file,
    make_reading,
    record,
    response,
)

DST_END_DATE = dt.date(2025, 10, 26)
DST_START_DATE = dt.date(2026, 3, 29)

_DATES_BY_MARKET = {
    1: [
        *(DST_END_DATE + dt.timedelta(days=offset) for offset in (-1, 0, 1)),
        dt.date(2025, 12, 31),
        dt.date(2026, 1, 1),
        *map(april, range(-3, 3)),
    ],
    2: [april(day) for day in (-1, 0, 1, 2, 4)],
    3: [april(day) for day in (0, 1, 2)],
}


def make_edge_case_feeds() -> dict[str, list[dict]]:
    """Return shuffled rows for every feed, keyed by feed name."""
    rng = random.Random(7)
    prices, readings, demands = _make_baseline_rows(rng)
    _add_revisions(rng, prices, readings, demands)
    _add_edge_case_rows(prices, readings, demands)
    _add_skewed_period(prices, readings, demands)
    feeds = {
        "price_records": prices,
        "fuel_readings": readings,
        "demand_records": demands,
        "commodity_days": _make_quotes(rng),
        "api_responses": _make_responses(),
        "quote_files": _make_quote_files(),
        **_make_legacy_tables(),
    }
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds


def _make_baseline_rows(rng: random.Random) -> tuple[list, list, list]:
    prices, readings, demands = [], [], []
    for market, date in (
        (market, date) for market, dates in _DATES_BY_MARKET.items() for date in dates
    ):
        has_gaps = date.day % 3 == 1 and date != april(1)
        for period in range(
            1, {DST_END_DATE: 50, DST_START_DATE: 46}.get(date, 48) + 1
        ):
            if has_gaps and rng.random() < 0.15:
                continue
            start = period_start(date, period)
            base_price = (
                30
                - abs(period - 26) * 1.5
                + rng.gauss(0, 4)
                + (100 if 30 <= period <= 36 else 0)
            )
            sbp = {
                1: round(base_price, 2),
                2: float(round(base_price / 10) * 10),
                3: 55.5,
            }[market]
            prices.append(
                price(date, period, sbp, market=market, published=later(45, start))
            )
            mw = float(900 + 10 * period + 50 * rng.randint(0, 3))
            delay = rng.choice((30, 105, 106))
            demands.append(
                demand(date, period, mw, market=market, published=later(delay, start))
            )
            outputs = [
                ("WIND", rng.randint(0, 9) * 50),
                ("Wind", 100),
                ("CCGT", 500 + period),
                ("NUCLEAR", 300),
            ]
            for step, (fuel, output) in enumerate(
                [*outputs, ("INTEAST", rng.randint(-200, 200))]
            ):
                timestamps = {
                    "measured": later(5 * step, start),
                    "published": later(20 * step + 5, start),
                }
                readings.append(
                    make_reading(
                        date, period, fuel, float(output), market=market, **timestamps
                    )
                )
    return prices, readings, demands


def _add_revisions(
    rng: random.Random, prices: list, readings: list, demands: list
) -> None:
    for rows, value_col in ((prices, "sbp_gbp_mwh"), (demands, "demand_mw")):
        for row in rng.sample(
            [row for row in rows if row["settlement_date"].day % 3 != 0], 40
        ):
            value = rng.choice((None, 0.0, -0.001, row[value_col], 2500.0))
            published_at = later(rng.choice((0, -5, 60, 9000)), row["published_at"])
            rows += [
                row,
                {
                    **row,
                    value_col: value,
                    "published_at": published_at,
                    "record_id": next_id(),
                },
            ]
    for row in rng.sample(readings, 120):
        null_col = rng.choice(
            (
                "settlement_date",
                "settlement_period",
                "fuel_type",
                "generation_mw",
                "reading_at",
            )
        )
        revision = {
            "generation_mw": 77.0,
            "published_at": later(rng.choice((0, 61, 20000)), row["published_at"]),
        }
        readings += [row, {**row, null_col: None}, {**row, **revision}]


def _add_edge_case_rows(prices: list, readings: list, demands: list) -> None:
    for period in (-(2**31), -64, -1, 0, 49, 51, 64, 65, 99, 2**31 - 1):
        prices.append(price(april(1), period, 40.0, market=2))
        demands.append(demand(april(1), period, 5000.0, market=2))
        readings.append(make_reading(april(1), period, "WIND", 10.0, market=2))
    for fuel in (" WIND", "WIND_OFFSHORE", "", "Éolien", "ocgt", "INT"):
        readings.append(make_reading(april(2), 3, fuel, 11.0))
    edge_case_outputs = (
        {"WIND": None},
        {"CCGT": None},
        {"WIND": 5.0, "PS": -5.0},
        {"WIND": 9.0, "PS": -10.0},
    )
    for period, outputs in enumerate(edge_case_outputs, 1):
        readings += [
            make_reading(april(4), period, fuel, mw, market=6)
            for fuel, mw in outputs.items()
        ]
        prices.append(
            price(april(4), period, None if period == 2 else -1.0, None, market=6)
        )
    for date, period, market in (
        (None, 1, 1),
        (april(1), None, 1),
        (None, None, 5),
        (april(7), None, 5),
    ):
        prices.append(price(date, period, 12.0, market=market))
        demands.append(demand(date, period, 12.0, market=market))
    midnight = dt.datetime(2026, 4, 3, tzinfo=dt.UTC)
    demands += [
        demand(april(2), 1, 800.0, published=later(seconds / 60, midnight))
        for seconds in (-1, -0.4, 0)
    ]


def _add_skewed_period(prices: list, readings: list, demands: list) -> None:
    for step in range(150):
        prices.append(
            price(
                april(4),
                9,
                float(step * step // 7 % 3 - 1),
                market=6,
                published=later(17 * step),
            )
        )
        demands.append(
            demand(april(4), 9, float(step), market=6, published=later(25 * step))
        )
        readings += [
            make_reading(
                april(4),
                9,
                "WIND" if step % 3 else "PS",
                5.0,
                market=6,
                published=later(30 * step),
            )
        ] * 12
    prices += [prices[-1]] * 400


def _make_quotes(rng: random.Random) -> list[dict]:
    market_dates = [
        (market, date)
        for market in (1, 2)
        for date in _DATES_BY_MARKET[market]
        if date.weekday() != 5
    ]
    quotes = []
    for market, date in [*market_dates, (4, april(1)), (4, april(9))]:
        gas = rng.randint(280, 440) / 4
        carbon = rng.randint(240, 300) / 4
        quotes.append(
            make_quote(date, gas, carbon, rng.choice((0.86, 0.875)), market=market)
        )
    return quotes


_RAW_NUMERIC_VALUES = (
    7.5,
    "7.5",
    " -7.5 ",
    "1.2e+02",
    ".5",
    "5.",
    "+3",
    None,
    "",
    "NaN",
    "1d",
    "1,234.5",
    "1e999",
    True,
    [1],
)
_BAD_BODIES = (
    None,
    "",
    "<html>down</html>",
    '{"data": [{"settlementDate": "2026',
    "[]",
    "null",
    '{"data": []} trailing',
    '{"data": []}{"data": []}',
    "{'data': []}",
    '{"Data": []}',
    '{"data": {}}',
    '{"data": ""}',
    '{"detail": {"data": []}}',
)


def _make_responses() -> list[dict]:
    keys = [
        (april(1), period)
        for period in (1, "2", "3.0", " 4 ", 5.0, "6.5", "x", None, 3e10)
    ]
    keys += [
        (date, 7)
        for date in (
            "2026-04-01T23:30:00-05:00",
            "2026-02-30",
            "2026-4-1",
            "04/01/2026",
            None,
        )
    ]
    rows = []
    for dataset, measure, extra_fields in (
        ("system-prices", "systemBuyPrice", {"systemSellPrice": 1}),
        ("FUELINST", "generation", {"fuelType": "WIND"}),
        ("INDO", "demand", {"nationalDemand": 99}),
        ("TOTALDEM", "demand", {}),
    ):

        def make_records(
            date, value, periods=(1, 2), measure=measure, extra_fields=extra_fields
        ):
            return [
                record(date, period, **{measure: value}, **extra_fields)
                for period in periods
            ]

        edge_cases = [
            record(date, period, **{measure: 50}, **extra_fields)
            for date, period in keys
        ]
        edge_cases += [
            record(april(1), 10 + i, **{measure: value}, **extra_fields)
            for i, value in enumerate(_RAW_NUMERIC_VALUES)
        ]
        edge_cases += [
            edge_cases[0],
            record(april(1), 30),
            record(april(1), 1, fuelType="Wind", generation=3),
            5,
            None,
            {},
        ]
        rows += [
            response(dataset, april(1), make_records(april(1), 1), fetched=later(-10)),
            response(dataset, april(1), edge_cases),
            response(
                dataset,
                april(1),
                make_records(april(1), 2),
                status=500,
                fetched=later(10),
            ),
            response(dataset, april(2), make_records(april(2), 3)),
            response(
                dataset, april(2), make_records(april(2), 4) + make_records(april(1), 5)
            ),
            response(dataset, april(3), make_records(april(3), 6), fetched=later(1e-6)),
            response(dataset, april(3), make_records(april(3), 7)),
            response(dataset, april(5), make_records(april(5), 8)),
            response(dataset, april(5), '{"data": null}', status=304, fetched=later(1)),
            *(response(dataset, april(6), body) for body in _BAD_BODIES),
            response(dataset, april(7), make_records(april(7), 9), status=None),
            response(dataset, april(11), make_records(april(11), 10)),
            response(dataset, april(0), make_records(april(0), 11, (1, 51)), market=2),
            response(dataset, april(1), [], market=2),
            response(
                dataset,
                april(1),
                [record(april(1), 1, **{measure: 55.5}, systemSellPrice=55.5)],
                market=3,
            ),
        ]
    return rows


def _make_quote_files() -> list[dict]:
    return [
        make_quote_file(
            "gas",
            '\ufeff"Date"," Price ","Vol."\r\n"04/02/2026","1,102.5",""\r\n\r\n"4/1/2026","98","1K"\r\n',
        ),
        make_quote_file(
            "gas",
            'Note,Price,Date\n"a, ""b""",98.01,2026-04-01T10:00:00\n,NaN,04/08/2026\n,1,02/30/2026\nEnd',
        ),
        make_quote_file("gas", "Date,price\n04/03/2026,1\n"),
        make_quote_file(
            "carbon",
            'Date,Price,Price (EUR/t)\n04/02/2026,1,70\n04/03/2026,1,"71,25"\n04/06/2026,1\n \n',
        ),
        make_quote_file(
            "carbon",
            " Date , Price (EUR/MWhe) \n2026-04-02, 7.2e1 \n2026-04-07,74\n13/01/2026,5",
        ),
        make_quote_file("gas", "Date,Price\n04/01/2026,90\n", market=2),
        make_quote_file("carbon", "Date,Price\n04/01/2026,1d\n", market=2),
        make_quote_file("carbon", "Date,Price (EUR/tonne)\n04/01/2026,70\n", market=3),
        make_quote_file("Gas", "Date,Price\n04/01/2026,90\n", market=3),
        *(
            make_quote_file("gas", text, market=4)
            for text in (None, "", "Date,Price", "<html></html>", "Day,Price\n1,2")
        ),
    ]


def _make_legacy_tables() -> dict[str, list[dict]]:
    valid_keys = [
        (1, "2025-01-31T23:30:00-05:00", " 3.0 "),
        (1, "2025-02-01", "51"),
        (1, "2025-02-01", "51"),
    ]
    keys_with_errors = [
        (2, "2025-02-01", "1"),
        (2, "2025-02-30", "1"),
        (3, "2025-02-01", "3.7"),
        (3, None, None),
    ]
    keys = [*valid_keys, *keys_with_errors, (4, "2025-02-01", "2")]
    values = ["1e2", " -5.5 ", " -5.5 ", "", "NaN", None, "1", "12abc"]
    keyed_values = list(zip(keys, values, strict=True))
    commodities = [
        (1, "2025-01-01 10:00:00", " 90.5 ", "7e1"),
        (2, "2025-01-01", "90", "70"),
        (2, "2025-01-01T00:00:00Z", "90", "n/a"),
        (2, "2025-01-02", "90", "70"),
        (3, None, "90", "70"),
        (3, None, "90", "70"),
        (4, "2025-01-01", None, "70"),
    ]
    tables = {
        "legacy_system_prices": [(*key, value, "1d") for key, value in keyed_values],
        "legacy_fuel_mix": [
            (*key, None if key[0] == 4 else "", value) for key, value in keyed_values
        ],
        "legacy_demand_indo": [(*key, value) for key, value in keyed_values],
        "legacy_commodity_prices": commodities,
    }
    return {name: make_legacy_rows(name, rows) for name, rows in tables.items()}
