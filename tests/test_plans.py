"""Tests for the physical plan properties that performance at scale depends on."""

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tests.compare import assert_matches_sql, get_final_plan
from tests.rows import april, later, make_reading, stored
from wattledger.catalog import get_all_queries
from wattledger.operators import dealing
from wattledger.operators.joins import sort_rows
from wattledger.plans.fact import views
from wattledger.plans.fact.build import build_fact, build_fact_from_feeds
from wattledger.plans.supply import fuels
from wattledger.plans.supply.expected_sql import DAILY_FUEL_ENERGY
from wattledger.schemas import PERIOD
from wattledger.sources.responses import ResponseArchive

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(awkward, settings):
    """Return a function that gets a named query's final physical plan, with automatic broadcast joins disabled."""
    settings({**NO_BROADCASTS, "spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_final_plan(
        get_all_queries()[name](awkward.spark, awkward.folder)
    )


def count_table_scans(plan: str) -> Counter:
    return Counter(re.findall(r"FileScan parquet .*?/(\w+)\.parquet", plan))


def max_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_prices(spark, num_rows: int):
    """Build a price DataFrame in which 90% of rows share the same period key and buy price."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 0) AS market_id",
        "DATE'2026-04-01' AS date",
        "1 AS settlement_period",
        "double(market_id) AS sbp_gbp_mwh",
        "double(hash(id)) AS ssp_gbp_mwh",
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_summary",
        "price_duration",
        "carbon_quartiles",
        "validate_fact",
        "regular_demand_series",
        "rolling_price_volatility",
        "smoothed_price_baseline",
        "negative_price_episodes",
        "stuck_readings",
        "wind_ramps",
        "price_revision_history",
        "wind_share_as_known",
        "demand_tightness",
        "spread_tail_risk",
        "plant_dispatch_value",
    ],
)
def test_query_scans_each_feed_once_and_uses_only_native_operators(name, plan_of):
    plan = plan_of(name)
    assert set(count_table_scans(plan).values()) == {1}
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", plan)


def test_fact_build_prunes_columns_and_pushes_down_filters(awkward, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_final_plan(build_fact_from_feeds(awkward))
    assert "IsNotNull(fuel_type)" in plan
    assert not re.search("published_at|reading_at|record_id", plan)


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of("latest_spreads"))


def test_publication_window_filter_is_pushed_down(plan_of):
    assert "GreaterThanOrEqual(published_at" in plan_of("demand_publish_window")


def test_negative_price_filter_is_pushed_down(plan_of):
    assert "LessThan(sbp_gbp_mwh,0.0)" in plan_of("negative_price_events")


def test_request_date_filter_is_pushed_down_to_both_scans(plan_of):
    with mock.patch.object(
        ResponseArchive, "save", autospec=True, side_effect=ResponseArchive.save
    ) as save_spy:
        assert re.search(
            r"PartitionFilters: \[[^]]*request_date#\d+ >= 2026-04-01",
            plan_of("fuel_range_extract"),
        )
    assert "GreaterThanOrEqual(request_date,2026-04-01)" in get_final_plan(
        save_spy.call_args.args[1]
    )


def test_similar_price_days_joins_on_composite_keys(plan_of):
    join_keys = re.findall(r"Join \[(.*?)\]", plan_of("similar_price_days"))
    assert join_keys and all("," in keys for keys in join_keys)


def test_daily_energy_shuffles_once_and_scales_partitions_with_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 40)
    for num_tasks in (2, 6):
        rows = [
            make_reading(april(day), 1, "WIND", 1.0) for day in range(10 * num_tasks)
        ]
        plan = get_final_plan(
            fuels.daily_fuel_energy(
                stored(spark, tmp_path / str(num_tasks), fuel_readings=rows).readings()
            )
        )
        assert re.findall(r"Exchange \w+\(.*, (\d+)\)", plan) == [str(num_tasks)]


def test_skewed_day_of_readings_is_not_shuffled_to_one_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 40)
    skewed_rows = [
        make_reading(april(1), 1, "WIND", float(mw), measured=later(mw % 7))
        for mw in range(30)
    ] * 2
    normal_rows = [
        make_reading(april(2), 1, "WIND", 1.0),
        make_reading(april(1), 1, "WIND", 2.0, market=2),
    ]
    feeds = stored(
        spark,
        tmp_path,
        fuel_readings=[
            *skewed_rows,
            make_reading(april(1), 2, "CCGT", 5.0),
            *normal_rows,
        ],
    )
    df_class = type(feeds.readings())
    with mock.patch.object(
        df_class, "repartition", autospec=True, side_effect=df_class.repartition
    ) as repartition_spy:
        energy_df = fuels.daily_fuel_energy(feeds.readings())
    assert [call.args[0].count() for call in repartition_spy.call_args_list] == [
        len(normal_rows)
    ]
    assert assert_matches_sql(energy_df, DAILY_FUEL_ENERGY, tmp_path) == 4


@pytest.mark.parametrize(("copies", "fuels_found"), [(0, 0), (1, 2), (9, 2)])
def test_daily_energy_ignores_nulls_and_duplicates_at_any_volume(
    copies, fuels_found, spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dealing, "TASK_ROWS", 40)
    valid_row = make_reading(april(1), 1, "WIND", 1.0)
    nullable_columns = (
        "settlement_date",
        "settlement_period",
        "fuel_type",
        "generation_mw",
        "reading_at",
    )
    edge_case_rows = [
        make_reading(april(1), 1, "wind", 1.0),
        make_reading(april(1), 99, "", -1.0),
    ]
    rows = [
        valid_row,
        *edge_case_rows,
        *({**valid_row, column: None} for column in nullable_columns),
    ]
    energy_df = fuels.daily_fuel_energy(
        stored(spark, tmp_path, fuel_readings=rows * copies).readings()
    )
    assert assert_matches_sql(energy_df, DAILY_FUEL_ENERGY, tmp_path) == fuels_found


def test_skewed_period_is_split_in_both_fact_joins(spark, awkward, settings, tmp_path):
    settings(
        {
            **NO_BROADCASTS,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    make_skewed_prices(spark, 30_000).write.parquet(str(tmp_path / "prices"))
    fact_df = build_fact(
        spark.read.parquet(str(tmp_path / "prices")),
        awkward.readings(),
        awkward.commodities(),
    )
    assert get_final_plan(fact_df).count("SortMergeJoin(skew=true)") == 2


def test_skewed_price_is_ranked_across_partitions(spark):
    curve_df = views.price_duration(make_skewed_prices(spark, 2_000_000))
    assert max_partition_share(curve_df) < 0.5
    stats = curve_df.agg(
        count_distinct("rank_desc"), F.min("rank_desc"), F.max("rank_desc"), count("*")
    ).first()
    assert tuple(stats) == (2_000_000, 1, 2_000_000, 2_000_000)


def test_duplicate_keys_are_sorted_across_partitions(spark, settings):
    settings(NO_COALESCING)
    assert (
        max_partition_share(sort_rows(make_skewed_prices(spark, 40_000), PERIOD)) < 0.5
    )
