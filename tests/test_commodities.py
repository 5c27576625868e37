"""Tests for loading the commodity dimension from CSV files. All quotes are synthetic."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import april, make_quote_file, stored
from wattledger.errors import DataQualityError
from wattledger.plans.ingest.commodities import (
    QUOTE_FINDINGS,
    validate_dimension,
    load_commodities,
)
from wattledger.plans.ingest.landing import land_quotes
from wattledger.schemas import COMMODITIES
from wattledger.sources.warehouse import DIM_COMMODITY_PRICES


def write_files(base_dir, files: dict[str, str]) -> tuple[str, str]:
    for name, text in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir / "gas"), str(base_dir / "carbon")


def test_load_aligns_gas_and_carbon_by_date_and_fills_gaps(warehouse, tmp_path):
    paths = write_files(
        tmp_path,
        {
            "gas": '\ufeff"Date","Price","Vol."\r\n"04/02/2026","1,002.5",""\r\n"04/01/2026","96.25",""\r\n',
            "carbon": "Price,Price (EUR/t),Date\n1,70,2026-04-02\n1,72,2026-04-02\n1,74,2026-04-03\n",
        },
    )
    report = load_commodities(warehouse, *paths, market_id=7, strict=True)
    assert (report.rows, report.findings) == (3, {})
    assert_same_rows(
        warehouse.table(DIM_COMMODITY_PRICES).read(),
        [
            (7, april(1), 96.25, 71.0, 0.86),
            (7, april(2), 1002.5, 71.0, 0.86),
            (7, april(3), 1002.5, 74.0, 0.86),
        ],
    )
    with pytest.raises(ValueError, match="market_id"):
        load_commodities(warehouse, *paths)


def test_failed_market_is_reported_and_retains_existing_rows(
    spark, warehouse, tmp_path, caplog
):
    table = warehouse.table(DIM_COMMODITY_PRICES)
    existing_rows = [(market, april(-5), 1.0, 2.0, 0.9) for market in (1, 2)]
    table.write(spark.createDataFrame(existing_rows, COMMODITIES))
    paths = write_files(
        tmp_path,
        {
            "gas/market_id=1/a.csv": "Date,Price\n4/1/2026,90\nEnd of export\n",
            "gas/market_id=1/b.csv": "<html>Please sign in</html>",
            "carbon/market_id=1/a.csv": "Date,Price (EUR/MWhe)\n4/1/2026,70\n",
            "gas/market_id=2/a.csv": "Date,Price\n4/1/2026,90\n",
            "carbon/market_id=2/a.csv": 'Date,Price\n4/1/2026,"71,25"\n',
        },
    )
    with pytest.raises(DataQualityError, match="lack a gas or carbon series"):
        load_commodities(warehouse, *paths, strict=True)
    assert_same_rows(table.read(), existing_rows)

    assert load_commodities(warehouse, *paths).rows == 1
    assert_same_rows(table.read(), [(1, april(1), 90.0, 70.0, 0.86), existing_rows[1]])
    assert "per MWh" in caplog.text
    assert_same_rows(
        warehouse.table(QUOTE_FINDINGS).read().drop("file_id", "file_name"),
        [
            (1, "gas", "skipped_line", "End of export"),
            (1, "gas", "skipped_file", None),
            (1, "carbon", "per_mwh_header", None),
            (2, "carbon", "empty_series", None),
        ],
    )


def test_downloads_are_compacted_and_findings_reference_source_file(
    spark, warehouse, tmp_path
):
    valid_files = [
        make_quote_file(name, "Date,Price\n4/1/2026,90", market=market)
        for name in ("gas", "carbon")
        for market in range(50)
    ]
    invalid_files = [
        make_quote_file("gas", "<html>"),
        make_quote_file("gas", None),
        make_quote_file("gas", "Date,Price\nsoon,1"),
    ]
    feeds = stored(spark, tmp_path / "feeds", quote_files=valid_files + invalid_files)
    paths = [land_quotes(feeds, warehouse, name) for name in ("gas", "carbon")]

    assert [len(list(Path(path).glob("*.json"))) for path in paths] == [1, 1]
    assert load_commodities(warehouse, *paths).rows == 50
    findings = ("skipped_file", "skipped_file", "skipped_line")
    assert_same_rows(
        warehouse.table(QUOTE_FINDINGS)
        .read()
        .select("finding", "file_id", "file_name"),
        [
            (finding, file["file_id"], "quotes.csv")
            for finding, file in zip(findings, invalid_files, strict=True)
        ],
    )


@pytest.mark.parametrize(
    "flawed", [(1, april(1), 2.0, 3.0, 0.86), (1, april(2), None, 3.0, 0.86)]
)
def test_validate_dimension_rejects_duplicate_dates_and_nulls(flawed, spark):
    with pytest.raises(DataQualityError):
        validate_dimension(
            spark.createDataFrame([(1, april(1), 2.0, 3.0, 0.86), flawed], COMMODITIES)
        )
