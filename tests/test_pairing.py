"""Tests for the price-demand join when frequent revisions of one period skew the join key."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from tests.compare import assert_same_rows, get_final_plan
from wattledger.operators import dealing
from wattledger.sources.scratch import Scratch
from wattledger.streaming.prices import pair_prices_with_demand


def published(spark, records: list[tuple[int, int]]) -> DataFrame:
    """Build price or demand records with sequential IDs from (period, publication time in seconds) tuples."""
    rows = [(record_id, *record) for record_id, record in enumerate(records)]
    return spark.createDataFrame(
        rows, "record_id long, settlement_period int, second long"
    ).selectExpr(
        "*",
        "1L AS market_id",
        "DATE'2026-04-01' AS date",
        "timestamp_seconds(second) AS published_at",
        "1D AS sbp_gbp_mwh",
        "2D AS demand_mw",
    )


@pytest.mark.parametrize("tile_records", [2, 1000])
def test_tiled_join_emits_each_pair_and_unmatched_price_once(spark, tile_records):
    rng = random.Random(0)
    prices = [
        (period, price_ts) for period in (1, 2, 3) for price_ts in range(-40, 40)
    ] + [(4, 0), (4, 25)]
    demand = (
        [(1, rng.choice((-20, -19, 13, 30))) for _ in range(30)]
        + [(2, 9)]
        + [(4, 10)] * 9
        + [(5, 0)] * 5
    )
    expected = []
    for price_id, (period, price_ts) in enumerate(prices):
        demand_ids = [
            i
            for i, (demand_period, ts) in enumerate(demand)
            if demand_period == period and abs(ts - price_ts) <= 10
        ]
        expected += [(price_id, demand_id) for demand_id in demand_ids or [None]]

    pairs_df = pair_prices_with_demand(
        published(spark, prices),
        published(spark, demand),
        Scratch(spark),
        10,
        tile_records,
    )
    assert_same_rows(pairs_df.select("price_record_id", "demand_record_id"), expected)


@pytest.mark.parametrize(("prices", "demand"), [(400, 400), (4000, 1), (1, 4000)])
def test_skewed_hour_is_joined_across_partitions(spark, settings, prices, demand):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    feeds = (published(spark, [(1, 0)] * count) for count in (prices, demand))
    pairs_df = pair_prices_with_demand(*feeds, Scratch(spark), tile_records=50)
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == prices * demand
    assert max(partition_sizes) < sum(partition_sizes) / 2


@pytest.mark.parametrize("tile_records", [2, 2000], ids=["busy day", "quiet day"])
def test_partitions_scale_with_row_count_and_small_days_are_not_exploded(
    spark, monkeypatch, tile_records
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 100)
    # Materialize the inputs, as in the real job. Otherwise Spark would optimize away the constant join keys.
    feeds = (
        Scratch(spark).keep(published(spark, [(period, 0) for period in range(1000)]))
        for _ in range(2)
    )
    pairs_df = pair_prices_with_demand(
        *feeds, Scratch(spark), tile_records=tile_records
    )
    partition_sizes = [
        row["count"] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000
    assert max(partition_sizes) <= 100
    assert ("Generate" in get_final_plan(pairs_df)) == (tile_records == 2)


def test_large_and_small_days_are_each_joined_once(spark):
    market_id = (col("settlement_period") > 1).cast("long")
    prices_df = published(spark, [(1, 0), (1, 5), (1, 99), (2, 0), (3, 0)]).withColumn(
        "market_id", market_id
    )
    demand_df = published(spark, [(1, 10), (1, 11), (2, -10), (3, 11)]).withColumn(
        "market_id", market_id
    )
    pairs_df = pair_prices_with_demand(
        prices_df, demand_df, Scratch(spark), 10, tile_records=4
    )
    expected = [(0, 0), (1, 0), (1, 1), (2, None), (3, 2), (4, None)]
    assert_same_rows(pairs_df.select("price_record_id", "demand_record_id"), expected)
