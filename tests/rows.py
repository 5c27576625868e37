"""Test helpers for building feed rows and writing them to the library's input directories."""

import datetime as dt
import itertools
import json
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wattledger.schemas import FEED_SCHEMAS
from wattledger.sources.feeds import Feeds

NOON = dt.datetime(2026, 4, 5, 12, tzinfo=dt.UTC)

_ids = itertools.count(1)


def next_id() -> int:
    """Return the next monotonically increasing ID."""
    return next(_ids)


def april(day: int) -> dt.date:
    """Return the given day of April 2026. Out-of-range days roll over, so 0 is 31 March."""
    return dt.date(2026, 3, 31) + dt.timedelta(days=day)


def later(minutes: float, start: dt.datetime = NOON) -> dt.datetime:
    return start + dt.timedelta(minutes=minutes)


def period_start(date: dt.date, period: int) -> dt.datetime:
    midnight = dt.datetime.combine(
        date, dt.time(), ZoneInfo("Europe/London")
    ).astimezone(dt.UTC)
    return later(30 * (period - 1), midnight)


def _make_common_fields(market, date, period, published) -> dict:
    return {
        "market_id": market,
        "settlement_date": date,
        "settlement_period": period,
        "published_at": published,
    }


def price(date, period, sbp, ssp="same", *, market=1, published=NOON) -> dict:
    prices = {"sbp_gbp_mwh": sbp, "ssp_gbp_mwh": sbp if ssp == "same" else ssp}
    return {
        **_make_common_fields(market, date, period, published),
        "record_id": next_id(),
        **prices,
    }


def make_reading(
    date, period, fuel, mw, *, market=1, measured=NOON, published=NOON
) -> dict:
    return {
        **_make_common_fields(market, date, period, published),
        "fuel_type": fuel,
        "generation_mw": mw,
        "reading_at": measured,
    }


def demand(date, period, mw, *, market=1, published=NOON) -> dict:
    return {
        **_make_common_fields(market, date, period, published),
        "record_id": next_id(),
        "demand_mw": mw,
    }


def make_quote(date, gas, carbon, fx_rate=0.86, *, market=1) -> dict:
    prices = {"gas_p_per_therm": gas, "carbon_eur_per_tco2": carbon, "eur_gbp": fx_rate}
    return {"market_id": market, "price_date": date, **prices}


def record(date, period, **fields) -> dict:
    """Build a single record for an API response body."""
    return {"settlementDate": date and str(date), "settlementPeriod": period, **fields}


def response(dataset, date, body, *, market=1, status=200, fetched=NOON) -> dict:
    """Build an archived API response. A list body is serialized as a valid JSON payload with those records."""
    return {
        "response_id": next_id(),
        "market_id": market,
        "dataset": dataset,
        "request_date": date,
        "fetched_at": fetched,
        "http_status": status,
        "body": json.dumps({"data": body}) if isinstance(body, list) else body,
    }


def make_quote_file(commodity, csv_text, *, market=1) -> dict:
    metadata = {
        "market_id": market,
        "commodity": commodity,
        "file_name": "quotes.csv",
        "received_at": NOON,
    }
    return {"file_id": next_id(), **metadata, "csv_text": csv_text}


def make_legacy_rows(table_name: str, rows: list[tuple]) -> list[dict]:
    """Build legacy rows from tuples given in the table's column order."""
    return [dict(zip(FEED_SCHEMAS[table_name].names, row, strict=True)) for row in rows]


def append_to_feeds(data_dir: Path, **feeds: list[dict]) -> None:
    """Append one Parquet file to each of the given feeds."""
    for name, rows in feeds.items():
        feed_dir = data_dir / f"{name}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, to_arrow_schema(FEED_SCHEMAS[name]))
        pq.write_table(table, feed_dir / f"part-{next_id():08d}.parquet")


def stored(spark, data_dir: Path, **feeds: list[dict]) -> Feeds:
    """Write all feeds to `data_dir` and return a reader for them. Unspecified feeds are empty."""
    append_to_feeds(data_dir, **{name: feeds.get(name, []) for name in FEED_SCHEMAS})
    return Feeds(spark, str(data_dir))
