"""Test that merges and refreshes rewrite only affected data and recover from interruptions."""

import gzip
from pathlib import Path
from unittest import mock

import pytest

from tests.compare import assert_same_rows, list_partition_files
from tests.reads import rows_read
from tests.rows import (
    april,
    append_to_feeds,
    later,
    price,
    make_quote,
    make_quote_file,
    make_reading,
    record,
    response,
    stored,
)
from tests.shuffles import planned_writes, count_column_shuffles
from tests.stops import stopped_before_writing, stopped_while_installing
from wattledger.errors import DataQualityError
from wattledger.operators import dealing
from wattledger.plans.fact.build import build_fact_from_feeds
from wattledger.plans.fact.flow import publish_staged
from wattledger.plans.fact.publish import publish_fact
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.plans.ingest.staging import get_rejects_table
from wattledger.plans.updates import merges, queries, refresh, routine
from wattledger.schemas import COMMODITIES, STAGED_FUEL, STAGED_PRICES
from wattledger.sources.tables import Table
from wattledger.sources.warehouse import (
    DIM_COMMODITY_PRICES,
    FACT_POWER_MARKET,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
)

MARCH_PARTITION = "month=2026-03-01"


def test_interrupted_price_upsert_can_be_rerun(spark, warehouse):
    table = warehouse.table(STG_SYSTEM_PRICES)
    retained_rows = [(1, april(0), 1, 1.0, 1.0), (2, april(1), 1, 2.0, 2.0)]
    table.write(
        spark.createDataFrame(
            [*retained_rows, (1, april(1), 1, 3.0, 3.0)], STAGED_PRICES
        )
    )
    march_files = list_partition_files(table)[MARCH_PARTITION]
    incoming_rows = [(1, april(1), 1, None, None), (1, april(1), 2, 4.0, None)]

    with stopped_while_installing(table.spec.name):
        merges.upsert_prices(
            spark.createDataFrame(incoming_rows, STAGED_PRICES), warehouse
        )
    merged_df = merges.upsert_prices(
        spark.createDataFrame(incoming_rows, STAGED_PRICES), warehouse
    )
    assert_same_rows(
        merged_df,
        [(*row, "kept") for row in retained_rows]
        + [(*row, "unchanged") for row in incoming_rows],
    )
    assert list_partition_files(table)[MARCH_PARTITION] == march_files


def test_replace_fuel_days_is_idempotent(spark, warehouse):
    table = warehouse.table(STG_FUEL_MIX)
    retained_rows = [(1, april(0), 1, "WIND", 1.0), (1, april(2), 1, "WIND", 2.0)]
    table.write(
        spark.createDataFrame(
            retained_rows + [(1, april(1), 1, "WIND", 3.0)] * 3, STAGED_FUEL
        )
    )
    march_files = list_partition_files(table)[MARCH_PARTITION]
    incoming_rows = [(1, april(1), 2, "CCGT", 4.0)] * 2
    for _ in range(2):
        merges.replace_fuel_days(
            spark.createDataFrame(incoming_rows, STAGED_FUEL), warehouse
        )
        assert_same_rows(table.read(), retained_rows + incoming_rows)
    assert list_partition_files(table)[MARCH_PARTITION] == march_files


def test_commodity_upsert_with_duplicate_keys_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(DIM_COMMODITY_PRICES)
    row = (1, april(1), 90.0, 70.0, 0.86)
    table.write(spark.createDataFrame([row], COMMODITIES))
    with pytest.raises(DataQualityError, match="1 repeated"):
        merges.upsert_commodities(
            spark.createDataFrame([(1, april(2), 1.0, 1.0, 0.86)] * 2, COMMODITIES),
            warehouse,
        )
    assert_same_rows(table.read(), [row])


def test_update_warehouse_publishes_revisions_and_recovers_from_interruption(
    spark, warehouse, tmp_path
):
    staged_rows = [
        (1, april(-40), 1, 50.0, 50.0),
        (1, april(1), 1, 5.0, 5.0),
        (1, april(1), 1, 6.0, 6.0),
    ]
    warehouse.table(STG_SYSTEM_PRICES).write(
        spark.createDataFrame(staged_rows, STAGED_PRICES)
    )
    publish_staged(warehouse)
    feeds = stored(
        spark,
        tmp_path / "feeds",
        api_responses=[
            response(
                "system-prices", april(1), [record(april(1), 1, systemBuyPrice=99)]
            ),
            response(
                "FUELINST",
                april(1),
                [record(april(1), 1, fuelType="WIND", generation=5)],
            ),
        ],
        quote_files=[
            make_quote_file(name, f"Date,Price\n{april(-40)},29.3071")
            for name in ("gas", "carbon")
        ],
    )
    sources = land_responses(feeds, warehouse), *(
        land_quotes(feeds, warehouse, name) for name in ("gas", "carbon")
    )

    with stopped_while_installing(STG_SYSTEM_PRICES.name):
        routine.update_warehouse(*sources, warehouse)
    assert routine.update_warehouse(*sources, warehouse).rows == 2
    published_df = (
        warehouse.table(FACT_POWER_MARKET)
        .read()
        .select("date", "sbp_gbp_mwh", "wind_pct", "gas_gbp_mwh")
    )
    assert_same_rows(
        published_df, [(april(-40), 50.0, None, 10.0), (april(1), 99.0, 100.0, None)]
    )


def test_merge_scans_records_and_resolves_partitions_once(spark, warehouse, tmp_path):
    valid = [record(april(1), 1, fuelType="WIND", generation=5)] * 1000
    # Synthetic bad input: a record with no date, one with no fuel type, and a truncated response body.
    invalid = [record(None, 1, fuelType="WIND"), record(april(1), 1)]
    responses = [
        response("FUELINST", april(1), valid + invalid),
        response("FUELINST", april(2), '{"data": ['),
    ]
    archive = land_responses(
        stored(spark, tmp_path / "feeds", api_responses=responses), warehouse
    )

    partitions_patch = mock.patch.object(
        Table, "partitions_of", autospec=True, side_effect=Table.partitions_of
    )
    with rows_read(spark) as row_counts, partitions_patch as partitions_spy:
        routine.merge_responses(archive, warehouse)
    assert 1000 < sum(row_counts) < 2000
    assert [call.args[0].spec for call in partitions_spy.call_args_list] == [
        STG_SYSTEM_PRICES,
        STG_FUEL_MIX,
    ]
    assert_same_rows(
        warehouse.table(STG_FUEL_MIX).read(), [(1, april(1), 1, "WIND", 5.0)] * 1000
    )
    rejects_df = (
        warehouse.table(get_rejects_table(STG_FUEL_MIX))
        .read()
        .select("request_date", "position", "reason")
    )
    assert_same_rows(
        rejects_df,
        [
            (april(1), 1000, "invalid_date"),
            (april(1), 1001, "invalid_fuel_type"),
            (april(2), None, "bad_json"),
        ],
    )
    assert warehouse.table(STG_SYSTEM_PRICES).read().isEmpty()


def test_readings_are_written_without_shuffle(spark, tmp_path):
    feeds = stored(
        spark,
        tmp_path,
        fuel_readings=[make_reading(april(day), 1, "WIND", 1.0) for day in (0, 1)],
    )
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with planned_writes(STG_FUEL_MIX.name) as plans:
        assert queries.replace_fuel_days(spark, feeds.folder).count() == 2
    assert [count_column_shuffles("generation_mw", plan) for plan in plans] == [0]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


@pytest.mark.parametrize(("copies", "crowded"), [(1, False), (4, True)])
def test_publish_shuffles_prices_once_unless_a_day_is_oversized(
    copies, crowded, spark, warehouse, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 3)
    settings({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    market_days = [(market, april(day)) for market in range(8) for day in (-40, 0, 1)]
    feeds = stored(
        spark,
        tmp_path / "feeds",
        price_records=[
            price(day, 1, 50.0, market=market) for market, day in market_days
        ]
        * copies,
        fuel_readings=[
            make_reading(day, 1, "WIND", 1.0, market=market)
            for market, day in [*market_days[2:], (1, april(9))]
        ],
        commodity_days=[
            make_quote(day, 90.0 + market, 70.0, market=market)
            for market, day in market_days[:-2]
        ],
    )
    with planned_writes(FACT_POWER_MARKET.name) as plans:
        publish_fact(feeds.prices(), feeds.readings(), feeds.commodities(), warehouse)
    assert [count_column_shuffles("sbp_gbp_mwh", plan) > 1 for plan in plans] == [
        crowded
    ]
    assert_same_rows(
        warehouse.table(FACT_POWER_MARKET).read(), build_fact_from_feeds(feeds)
    )


def test_archive_writes_gzip_and_also_reads_uncompressed_files(
    spark, warehouse, tmp_path
):
    api_response = response(
        "FUELINST",
        april(1),
        [record(april(1), 1, fuelType="WIND", generation=mw) for mw in range(999)],
    )
    archive = land_responses(
        stored(spark, tmp_path / "feeds", api_responses=[api_response]), warehouse
    )
    (part_file,) = Path(archive.path).glob("*/*/part-*")
    assert part_file.stat().st_size < len(api_response["body"]) / 10

    part_file.with_name("plain.json").write_bytes(
        gzip.decompress(part_file.read_bytes())
    )
    assert_same_rows(archive.read().select("body"), [(api_response["body"],)] * 2)


def test_incremental_refresh_applies_all_new_data_after_interruptions(
    spark, warehouse, tmp_path
):
    days = [april(-70), april(-40), april(0), april(1), april(2)]
    feeds_dir = tmp_path / "stored feeds"
    feeds = stored(
        spark,
        feeds_dir,
        price_records=[price(day, 1, 50.0) for day in days],
        fuel_readings=[make_reading(day, 1, "CCGT", 30.0) for day in days],
        commodity_days=[make_quote(day, 90.0, 70.0) for day in days[1:]],
    )
    assert refresh.refresh_fact(feeds, warehouse) == refresh.RefreshReport(2, True, 5)
    table = warehouse.table(FACT_POWER_MARKET)
    march_files = list_partition_files(table)[MARCH_PARTITION]
    # Late-arriving data: the second price and the reading were published before any row in the fact table.
    append_to_feeds(
        feeds_dir,
        price_records=[
            price(april(1), 1, 60.0, published=later(10)),
            price(april(2), 1, 7.0, market=2, published=later(-1)),
        ],
        fuel_readings=[make_reading(april(-40), 1, "WIND", 10.0, published=later(-1))],
        commodity_days=[make_quote(april(-70), 80.0, 60.0)],
    )
    for interruption in (
        stopped_while_installing(table.spec.name),
        stopped_before_writing(refresh.APPLIED_FILES.name),
    ):
        with interruption:
            refresh.refresh_fact(feeds, warehouse)

    assert refresh.refresh_fact(feeds, warehouse).new_files == 2
    assert refresh.refresh_fact(feeds, warehouse) == refresh.RefreshReport(0, False, 0)
    assert_same_rows(table.read(), build_fact_from_feeds(feeds))
    assert list_partition_files(table)[MARCH_PARTITION] == march_files
    refreshed_df = (
        refresh.fact_with_refresh_flags(warehouse)
        .filter("refreshed")
        .select("market_id", "date")
    )
    assert_same_rows(
        refreshed_df, [(1, april(-40)), (1, april(1)), (1, april(1)), (2, april(2))]
    )

    max(feeds_dir.glob("fuel_readings.parquet/*")).unlink()
    assert refresh.refresh_fact(feeds, warehouse).built_whole
    assert_same_rows(table.read(), build_fact_from_feeds(feeds))
