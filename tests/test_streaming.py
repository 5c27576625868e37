"""Test that streaming results are independent of arrival order, micro-batch boundaries and restarts."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct

from tests.awkward import make_edge_case_feeds
from tests.compare import assert_matches_sql, assert_same_rows, list_partition_files
from tests.rows import (
    NOON,
    april,
    append_to_feeds,
    later,
    price,
    make_reading,
    record,
    response,
    stored,
)
from tests.shuffles import planned_writes, count_column_shuffles
from tests.stops import stopped_after_applying, stopped_while_installing
from wattledger.operators import dealing
from wattledger.plans.fact.flow import publish_staged
from wattledger.schemas import FEED_SCHEMAS
from wattledger.sources.feeds import FeedStreams
from wattledger.sources.responses import PRICE_DATASET, ResponseArchive
from wattledger.sources.tables import resolve_bucket_count
from wattledger.sources.warehouse import FACT_POWER_MARKET, STG_SYSTEM_PRICES
from wattledger.streaming import expected_sql, fact, prices, readings, staging
from wattledger.streaming.jobs import start_named_job

JOBS = [
    (staging.LIVE_PRICES, expected_sql.STREAM_INGEST_PRICES),
    (fact.LIVE_FACT, expected_sql.STREAM_MARKET_FACT),
    (prices.ALERTS, expected_sql.STREAM_NEGATIVE_PRICE_ALERTS),
    (prices.PAIRS, expected_sql.STREAM_PRICE_DEMAND_PAIRS),
    (readings.LIVE_WIND_SHARE, expected_sql.STREAM_WIND_SHARE),
    (readings.FEED_SESSIONS, expected_sql.STREAM_FEED_SESSIONS),
    (readings.FEED_DELAYS, expected_sql.STREAM_LATE_READINGS),
]


@pytest.fixture
def catch_up(spark, warehouse, tmp_path):
    """Return a function that appends rows to the feeds, then restarts a job and processes all available data."""

    def run_job(spec, **feeds):
        append_to_feeds(tmp_path, **feeds)
        start_named_job(
            spec.name, FeedStreams(spark, str(tmp_path)), warehouse
        ).awaitTermination()
        return (
            warehouse.table(spec)
            .read()
            .drop("request_date", "wind_generation_mw", "batch_id")
        )

    stored(spark, tmp_path)
    return run_job


@pytest.mark.parametrize(("spec", "sql"), JOBS, ids=[spec.name for spec, _ in JOBS])
def test_stream_matches_batch_result_with_out_of_order_data_and_restarts(
    spec, sql, catch_up, tmp_path
):
    feeds = make_edge_case_feeds()
    append_to_feeds(tmp_path, commodity_days=feeds.pop("commodity_days"))
    batches = [
        {name: rows[start::3] for name, rows in feeds.items()} for start in range(3)
    ]

    with stopped_after_applying():
        catch_up(spec, **batches[0])
    catch_up(spec, **batches[1])
    with stopped_while_installing(spec.name):
        catch_up(spec, **batches[2])
    assert assert_matches_sql(catch_up(spec), sql, tmp_path) > 0


def test_late_reading_merges_two_sessions_across_months(catch_up):
    start = later(-4 * 1440 - 13 * 60)

    def make_readings_at(*minutes):
        return [
            make_reading(None, None, None, None, measured=later(minute, start))
            for minute in minutes
        ]

    sessions_df = catch_up(
        readings.FEED_SESSIONS, fuel_readings=make_readings_at(0, 45, 135, 180.001)
    )
    assert sessions_df.count() == 3
    assert_same_rows(
        catch_up(readings.FEED_SESSIONS, fuel_readings=make_readings_at(90, 90)),
        [
            (1, start, later(135, start), 5),
            (1, later(180.001, start), later(180.001, start), 1),
        ],
    )


def test_late_readings_are_recorded_once_without_rewriting_other_days(
    catch_up, warehouse
):
    on_time, late, yesterday = (
        make_reading(april(5), 1, "WIND", 1.0, published=later(delay))
        for delay in (60.01, 61, -1440)
    )
    catch_up(readings.FEED_DELAYS, fuel_readings=[on_time, late, late, yesterday])
    before = list_partition_files(warehouse.table(readings.SEEN_READINGS))

    catch_up(readings.FEED_DELAYS, fuel_readings=[late])
    late_df = warehouse.table(readings.LATE_READINGS).read()
    assert_same_rows(late_df, [(1, april(5), 1, "WIND", 1.0, NOON, later(61), 3660)])
    assert (
        list_partition_files(warehouse.table(readings.SEEN_READINGS))["day=2026-04-04"]
        == before["day=2026-04-04"]
    )


def test_delay_monitor_reads_feed_once_and_skips_distinct_estimate_for_small_days(
    spark, warehouse, tmp_path
):
    rows = [
        make_reading(april(5), 1, "WIND", 1.0, published=later(delay))
        for delay in range(100)
    ]
    feeds = FeedStreams(spark, stored(spark, tmp_path, fuel_readings=rows).folder)
    with mock.patch.object(
        F, "approx_count_distinct", side_effect=approx_count_distinct
    ) as approx_count_spy:
        query = start_named_job(readings.FEED_DELAYS.name, feeds, warehouse)
        query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert not approx_count_spy.called
    assert_same_rows(
        warehouse.table(readings.FEED_DELAYS).read(), [(1, april(5), 100, 0, 39, 5940)]
    )


def test_delay_monitor_handles_empty_batches_and_deduplicates_rows_with_nulls(
    catch_up, warehouse, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 4)
    assert catch_up(readings.FEED_DELAYS).isEmpty()
    late = make_reading(None, None, None, None, market=None, published=later(61))
    unpublished = make_reading(april(5), 1, "WIND", 1.0, published=None)
    for copies in (9, 1):
        delays_df = catch_up(
            readings.FEED_DELAYS, fuel_readings=[late, late] + [unpublished] * copies
        )
        assert_same_rows(
            delays_df, [(None, april(5), 1, 0, 1, 3660), (1, None, 1, 0, 0, None)]
        )
    assert warehouse.table(readings.LATE_READINGS).read().count() == 1


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (900, 2)])
def test_readings_write_bounds_file_size_and_shuffles_once_unless_mostly_duplicates(
    copies, shuffles, catch_up, warehouse, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 100)
    distinct_rows = [make_reading(april(5), 1, "WIND", float(mw)) for mw in range(200)]
    duplicate_rows = [make_reading(None, None, None, None, measured=None)] * copies
    with planned_writes(readings.SEEN_READINGS.name) as plans:
        catch_up(readings.FEED_DELAYS, fuel_readings=distinct_rows + duplicate_rows)
    assert [count_column_shuffles("generation_mw", plan) for plan in plans] == [
        shuffles
    ]
    assert len(
        list_partition_files(warehouse.table(readings.SEEN_READINGS))["day=2026-04-05"]
    ) in (4, 5)

    delays_df = catch_up(
        readings.FEED_DELAYS, fuel_readings=distinct_rows[:5] + duplicate_rows
    )
    assert_same_rows(delays_df, [(1, april(5), 201, 1, 0, 0)])


def test_single_market_batch_rewrites_only_its_bucket(catch_up, warehouse):
    resolve_bucket_count(warehouse.root, 10)
    catch_up(
        fact.LIVE_FACT,
        price_records=[
            price(april(5), 1, 50.0, market=market) for market in range(160)
        ],
    )
    fact_table = warehouse.table(fact.LIVE_FACT)
    state_table = warehouse.table(fact.PERIOD_STATE)
    fact_before = list_partition_files(fact_table)
    state_before = list_partition_files(state_table)["day=2026-04-05"]

    fact_df = catch_up(
        fact.LIVE_FACT,
        fuel_readings=[make_reading(april(5), 1, "WIND", 1.0, market=40)],
    )
    assert fact_df.count() == 160
    assert_same_rows(
        fact_df.filter("wind_pct IS NOT NULL").select("market_id", "wind_pct"),
        [(40, 100.0)],
    )
    assert (
        sorted(
            files == fact_before[path]
            for path, files in list_partition_files(fact_table).items()
        )
        == [False] + [True] * 9
    )
    assert list_partition_files(state_table)["day=2026-04-05"] > state_before
    with pytest.raises(ValueError, match="buckets"):
        resolve_bucket_count(warehouse.root, 4)


def test_restaging_day_preserves_records_from_other_requests(catch_up, warehouse):
    def make_response(request_day, minute, prices_by_day):
        records = [
            record(april(day), 1, systemBuyPrice=sbp)
            for day, sbp in prices_by_day.items()
        ]
        return response(
            PRICE_DATASET, april(request_day), records, fetched=later(minute)
        )

    catch_up(
        staging.LIVE_PRICES,
        api_responses=[
            make_response(1, 0, {1: 5, 3: 6}),
            make_response(2, 0, {1: 7, 2: 8}),
        ],
    )
    catch_up(staging.LIVE_PRICES, api_responses=[make_response(1, 9, {1: 99})])
    publish_staged(warehouse)
    published_df = (
        warehouse.table(FACT_POWER_MARKET).read().select("date", "sbp_gbp_mwh")
    )
    assert_same_rows(published_df, [(april(1), 99.0), (april(1), 7.0), (april(2), 8.0)])


def test_newer_empty_response_clears_day_despite_stale_or_failed_responses(
    spark, warehouse, tmp_path
):
    archive = ResponseArchive(spark, str(tmp_path / "archive"))

    def stage_and_count(*responses):
        archive.save(
            spark.createDataFrame(list(responses), FEED_SCHEMAS["api_responses"])
        )
        staging.start_price_staging(archive.stream(), warehouse).awaitTermination()
        return warehouse.table(STG_SYSTEM_PRICES).read().count()

    def make_response(minute, body, status=200):
        return response(
            PRICE_DATASET, april(1), body, status=status, fetched=later(minute)
        )

    rows = [record(april(1), 1, systemBuyPrice=5)]
    assert stage_and_count(make_response(0, rows)) == 1
    assert stage_and_count(make_response(10, [])) == 0
    assert (
        stage_and_count(make_response(5, rows), make_response(20, rows, status=500))
        == 0
    )
    assert_same_rows(
        warehouse.table(staging.LIVE_PRICE_REJECTS).read().select("reason"),
        [("http_error",)],
    )
