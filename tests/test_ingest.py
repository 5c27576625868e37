"""Tests for fetching, archiving and staging API responses. All responses are synthetic."""

import io
import json
import urllib.error
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows, collect_rows
from tests.rows import april, later, record, response
from tests.stops import SimulatedCrash
from wattledger.errors import DataQualityError, TableExistsError
from wattledger.plans.ingest import fetching
from wattledger.plans.ingest.staging import (
    LoadOptions,
    LoadReport,
    load_dataset,
    load_staging,
    get_rejects_table,
)
from wattledger.schemas import STAGED_FUEL, FEED_SCHEMAS
from wattledger.sources.responses import (
    DATASETS,
    FUEL_DATASET,
    PRICE_DATASET,
    ResponseArchive,
)
from wattledger.sources.service import Service, http_transport
from wattledger.sources.warehouse import (
    STG_DEMAND_INDO,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
)


@pytest.fixture
def archive_of(spark, tmp_path):
    def save_responses(*responses: dict) -> ResponseArchive:
        archive = ResponseArchive(spark, str(tmp_path / "archive"))
        archive.save(
            spark.createDataFrame(list(responses), FEED_SCHEMAS["api_responses"])
        )
        return archive

    return save_responses


def fuel_day(day: int) -> dict:
    fuels = ("WIND", "Wind", "CCGT")
    return response(
        FUEL_DATASET,
        april(day),
        [record(april(day), 1, fuelType=fuel, generation=day) for fuel in fuels],
    )


def test_invalid_responses_and_records_are_rejected_with_reasons(archive_of, warehouse):
    records = [
        record(april(1), "3.0", systemBuyPrice="1d", systemSellPrice=7),
        record(april(1), 3.7),
        record(None, 1),
    ]
    archive = archive_of(
        response(PRICE_DATASET, april(1), records),
        response(PRICE_DATASET, april(1), [], status=503, fetched=later(5)),
        response(PRICE_DATASET, april(2), '{"data": ['),
        response(PRICE_DATASET, april(3), '{"error": "x"}'),
    )
    assert load_dataset(archive, warehouse, PRICE_DATASET) == LoadReport(
        "stg_system_prices", 1, 5
    )
    assert_same_rows(
        warehouse.table(STG_SYSTEM_PRICES).read(), [(1, april(1), 3, None, 7.0)]
    )
    rejects = {
        row.reason: row
        for row in warehouse.table(get_rejects_table(STG_SYSTEM_PRICES))
        .read()
        .collect()
    }
    assert {reason: row.position for reason, row in rejects.items()} == {
        "invalid_settlement_period": 1,
        "invalid_date": 2,
        "http_error": None,
        "bad_json": None,
        "no_data": None,
    }
    assert json.loads(rejects["invalid_settlement_period"].record) == records[1]


def test_malformed_records_do_not_affect_valid_records_in_same_response(
    archive_of, warehouse
):
    malformed = [
        None,
        7,
        "text",
        [1],
        '{"cut',
        "{},{}",
        "{}]",
        '{"settlementPeriod":',
        {"settlementDate": {"a": [1]}},
    ]
    bad_by_day = {april(day): bad for day, bad in enumerate(malformed, start=1)}
    records = {
        day: [record(day, 1, systemBuyPrice=5), bad, record(day, 2), bad]
        for day, bad in bad_by_day.items()
    }
    archive = archive_of(
        *(response(PRICE_DATASET, day, records[day]) for day in bad_by_day)
    )
    load_dataset(archive, warehouse, PRICE_DATASET)
    expected_rows = [
        (1, day, period, price, None)
        for day in bad_by_day
        for period, price in ((1, 5.0), (2, None))
    ]
    assert_same_rows(warehouse.table(STG_SYSTEM_PRICES).read(), expected_rows)
    rejects_df = (
        warehouse.table(get_rejects_table(STG_SYSTEM_PRICES))
        .read()
        .select("request_date", "position")
    )
    assert_same_rows(
        rejects_df, [(day, position) for day in bad_by_day for position in (1, 3)]
    )


def test_strict_load_raises_on_invalid_response_and_leaves_table_unchanged(
    archive_of, warehouse
):
    load_dataset(
        archive_of(fuel_day(1)), warehouse, FUEL_DATASET, LoadOptions(strict=True)
    )
    archive = archive_of(fuel_day(2), response(FUEL_DATASET, april(3), "{}"))
    with pytest.raises(DataQualityError, match=r"2026-04-03.*no_data"):
        load_dataset(archive, warehouse, FUEL_DATASET, LoadOptions(strict=True))
    assert warehouse.table(STG_FUEL_MIX).read().count() == 3

    updated_archive = archive_of(fuel_day(3))
    assert (
        load_dataset(
            updated_archive, warehouse, FUEL_DATASET, LoadOptions(strict=True)
        ).rows
        == 9
    )


def test_strict_load_tolerates_failure_after_successful_response(archive_of, warehouse):
    archive = archive_of(
        fuel_day(1),
        response(FUEL_DATASET, april(1), None, status=503, fetched=later(5)),
    )
    assert (
        load_dataset(archive, warehouse, FUEL_DATASET, LoadOptions(strict=True)).rows
        == 3
    )


def test_body_with_trailing_content_is_classified_as_bad_json(archive_of):
    bodies = [
        '{"data":[{"a":1}]},"meta":{}',
        '{"data":[]},"x":1',
        '{"data":[]},"complete":true}',
        '{"data":[]},0]',
    ]
    archive = archive_of(*(response(PRICE_DATASET, april(1), body) for body in bodies))
    assert [
        row.verdict for row in fetching.audit_responses(archive.read()).collect()
    ] == ["bad_json"] * len(bodies)


def test_missing_archive_path_raises_without_truncating_table(archive_of, warehouse):
    archive = archive_of(fuel_day(1))
    load_dataset(archive, warehouse, FUEL_DATASET)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load_dataset(
            ResponseArchive(archive.spark, f"{archive.path}s"), warehouse, FUEL_DATASET
        )
    assert warehouse.table(STG_FUEL_MIX).read().count() == 3


def test_load_options_control_date_range_fuels_demand_dataset_and_write_mode(
    archive_of, warehouse
):
    archive = archive_of(
        *map(fuel_day, (1, 2, 3)),
        response("INDO", april(2), [record(april(2), 1, demand=1)]),
        response(
            "TOTALDEM", april(2), [record(april(2), 1, demand="n/a", nationalDemand=2)]
        ),
    )
    options = LoadOptions(april(2), april(2), ["WIND"], "TOTALDEM", "fail")
    assert [report.rows for report in load_staging(archive, warehouse, options)] == [
        0,
        1,
        1,
    ]
    assert_same_rows(warehouse.table(STG_DEMAND_INDO).read(), [(1, april(2), 1, 2.0)])

    with pytest.raises(TableExistsError):
        load_staging(archive, warehouse, options)
    load_dataset(
        archive,
        warehouse,
        FUEL_DATASET,
        LoadOptions(first=april(3), fuels=["CCGT"], mode="append"),
    )
    staged_df = warehouse.table(STG_FUEL_MIX).read()
    assert_same_rows(
        staged_df, [(1, april(2), 1, "WIND", 2.0), (1, april(3), 1, "CCGT", 3.0)]
    )


def test_archive_prunes_partitions_outside_date_range(archive_of):
    archive = archive_of(*map(fuel_day, (1, 2, 3)))
    for file in Path(archive.path).glob("*/request_date=2026-04-03/*.json.gz"):
        file.write_text("made-up damage, which fails any read of this file")
    assert archive.records(FUEL_DATASET, april(1), april(2), ["WIND"]).count() == 2
    assert archive.records(FUEL_DATASET, april(1), april(2), []).count() == 6
    assert archive.records(FUEL_DATASET, last=april(2)).count() == 6
    reversed_range_df = archive.records(FUEL_DATASET, april(2), april(1))
    assert (
        reversed_range_df.isEmpty() and reversed_range_df.columns == STAGED_FUEL.names
    )


def test_archive_round_trip_is_lossless(archive_of):
    edge_case = response(
        "x y",
        april(1),
        'line\r\nbreak "é" \x00',
        status=None,
        fetched=later(1 / 60_000_000),
    )
    assert_same_rows(archive_of(edge_case).read(), [tuple(edge_case.values())])


def test_builds_dataset_specific_urls(spark):
    markets_df = spark.createDataFrame([(7,)], "market_id long")
    service = Service("https://zone-{market_id}.invalid/v1/", fuels=["WIND", "A B"])
    urls_df = fetching.build_requests_between(markets_df, april(1), april(1)).select(
        "dataset", service.url()
    )
    assert {
        dataset: url.removeprefix("https://zone-7.invalid/v1/")
        for dataset, url in collect_rows(urls_df)
    } == {
        "system-prices": "balancing/settlement/system-prices/2026-04-01?format=json",
        "FUELINST": "datasets/FUELINST?format=json&settlementDateFrom=2026-04-01&settlementDateTo=2026-04-01"
        "&fuelType=WIND&fuelType=A+B",
        "INDO": "datasets/INDO?format=json&publishDateTimeFrom=2026-04-01T00:00:00Z"
        "&publishDateTimeTo=2026-04-01T23:59:59Z",
    }
    assert fetching.build_requests_between(markets_df, april(2), april(1)).isEmpty()


def test_fetch_sends_each_request_once_and_retries_only_failures_on_rerun(
    spark, tmp_path
):
    request_log = tmp_path / "calls.txt"

    def fetch(outage: str) -> list[str]:
        def transport(url):
            with request_log.open("a") as log_file:
                log_file.write(f"{url}\n")
            return (None, None) if outage in url else (200, '{"data": []}')

        request_log.write_text("")
        fetching.fetch_missing(
            archive, Service("https://service.invalid", transport), requests_df
        )
        return request_log.read_text().split()

    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    requests_df = fetching.build_requests_between(
        spark.range(1).toDF("market_id"), april(1), april(2)
    )
    assert len(fetch(outage="INDO")) == 2 * len(DATASETS)
    assert_same_rows(
        fetching.get_backlog(archive.read()).select("dataset", "attempts"),
        [("INDO", 1)] * 2,
    )
    assert ["INDO" in url for url in fetch(outage="nothing")] == [True, True]
    assert fetching.get_backlog(archive.read()).isEmpty()
    assert archive.read().select("response_id").distinct().count() == 8


def test_fuel_filtered_response_does_not_satisfy_unfiltered_request(spark, tmp_path):
    readings = [
        record(april(1), 1, fuelType=fuel, generation=1) for fuel in ("WIND", "CCGT")
    ]

    def transport(url):
        return 200, json.dumps(
            {"data": readings[:1] if "fuelType=WIND" in url else readings}
        )

    def fetch(*fuels: str) -> int:
        return fetching.fetch_missing(
            archive,
            Service("https://service.invalid", transport, fuels=fuels),
            requests_df,
        )

    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    requests_df = fetching.build_requests_between(
        spark.range(1).toDF("market_id"), april(1), april(1), [FUEL_DATASET]
    )
    assert [fetch("WIND"), fetch("WIND")] == [1, 0]
    assert (
        archive.records(FUEL_DATASET).isEmpty()
        and archive.records(FUEL_DATASET, fuels=["WIND"]).count() == 1
    )
    assert [fetch(), fetch("CCGT")] == [1, 0]
    assert_same_rows(
        archive.records(FUEL_DATASET).select("fuel_type"), [("WIND",), ("CCGT",)]
    )


def test_interrupted_fetch_resumes_without_losing_saved_responses(spark, tmp_path):
    archive = ResponseArchive(spark, str(tmp_path / "archive"))
    original_save = ResponseArchive.save
    service = Service(
        "https://service.invalid", lambda url: (200, '{"data": []}'), connections=2
    )
    requests_df = fetching.build_requests_between(
        spark.range(4).toDF("market_id"), april(1), april(2)
    )

    def save_then_crash(*args):
        original_save(*args)
        raise SimulatedCrash

    with mock.patch.object(ResponseArchive, "save", save_then_crash), pytest.raises(
        SimulatedCrash
    ):
        fetching.fetch_missing(archive, service, requests_df, requests_per_save=8)
    saved_count = archive.read().count()
    assert 0 < saved_count < 24
    assert (
        fetching.fetch_missing(archive, service, requests_df, requests_per_save=8)
        == 24 - saved_count
    )
    assert archive.read().count() == 24


def test_http_transport_uses_20_second_timeout_and_does_not_raise_on_errors():
    ok_response = mock.MagicMock(status=200, read=lambda: "é".encode())
    http_error = urllib.error.HTTPError(
        "https://service.invalid", 429, "busy", None, io.BytesIO(b"slow down")
    )
    with mock.patch(
        "urllib.request.urlopen", side_effect=[ok_response, http_error, TimeoutError()]
    ) as mock_urlopen:
        get = http_transport()
        assert [get("https://service.invalid") for _ in range(3)] == [
            (200, "é"),
            (429, "slow down"),
            (None, None),
        ]
    assert mock_urlopen.call_args.kwargs == {"timeout": 20}
