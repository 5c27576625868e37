"""Tests for the fact table, its views and publishing, using hand-calculated expected values."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import add_months, lit

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_partition_files,
    collect_rows,
)
from tests.rows import april, price, make_quote, make_reading, stored
from tests.stops import stopped_before_writing, stopped_while_installing
from wattledger.errors import DataQualityError
from wattledger.params import MarketParams
from wattledger.plans.fact import (
    build,
    expected_sql,
    flow,
    queries,
    reports,
    validation,
    views,
)
from wattledger.plans.fact.publish import (
    FACT_CHECKS,
    FACT_SHORT_DAYS,
    PublishReport,
    publish_fact,
)
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.sources.warehouse import FACT_POWER_MARKET, STG_FUEL_MIX

FACT_ROWS = [
    (1, april(1), 1, 80.0, 78.0, 40.0, 33.435584, 21.9816, 16.472391, -5.509209),
    (1, april(1), 2, -12.5, -12.5, 120.0, 33.435584, 21.9816, -76.027609, -98.009209),
    (1, april(1), 3, None, 60.0, None, 33.435584, 21.9816, None, None),
    (1, april(2), 1, 100.0, 100.0, 0.0, 34.834562, 21.9816, 33.814332, 11.832732),
    (1, april(4), 1, 55.0, 55.0, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    fuel_mix = {
        (april(1), 1): {"WIND": 3000, "wind": 1000, "CCGT": 6000},
        (april(1), 2): {"WIND": 600, "INTFR": -100},
        (april(1), 3): {"CCGT": 500, "INTFR": -500},
        (april(2), 1): {"CCGT": 7000},
        (april(3), 1): {"WIND": 1},
    }
    return stored(
        spark,
        tmp_path_factory.mktemp("worked"),
        price_records=[price(*row[1:5]) for row in reversed(FACT_ROWS)]
        + [price(april(1), None, 1.0)],
        fuel_readings=[
            make_reading(*key, fuel, float(mw))
            for key in fuel_mix
            for fuel, mw in fuel_mix[key].items()
        ],
        commodity_days=[
            make_quote(april(1), 97.99, 71.0),
            make_quote(april(2), 102.09, 71.0),
            make_quote(april(3), 102.09, 74.0),
        ],
    )


def read_fact_inputs(feeds):
    return feeds.prices(), feeds.readings(), feeds.commodities()


def test_fact_matches_expected_rows_in_time_order(worked):
    fact_rows = collect_rows(queries.market_fact(worked.spark, worked.folder))
    assert_same_rows(fact_rows, FACT_ROWS, 1e-6)
    assert [row[:3] for row in fact_rows] == [row[:3] for row in FACT_ROWS]


def test_views_and_summaries_match_expected_values(worked):
    spark = worked.spark
    fact_df = build.build_fact_from_feeds(worked)
    spark.range(1).createOrReplaceTempView("price_duration")
    views.register_views(fact_df)
    assert_same_rows(
        spark.table("price_duration"), [(100.0, 1), (80.0, 2), (55.0, 3), (-12.5, 4)]
    )
    assert_same_rows(
        spark.table("negative_price_events"),
        [(1, april(1), 2, -12.5, -98.01, 33.44, 21.98)],
    )
    assert_same_rows(spark.table("carbon_quartiles"), [(21.9816,) * 5])
    assert_same_rows(
        reports.css_range(fact_df), [(-98.009209, 11.832732, -30.56)], 1e-6
    )
    assert_same_rows(
        reports.monthly_summary(fact_df), [(1, "2026-04", 55.63, 53.33, -30.56)]
    )


def test_both_builds_apply_market_params_and_only_sql_keeps_null_keys(
    worked, warehouse
):
    params = MarketParams(
        mwh_per_therm=0.03, heat_rate=2.5, emissions_tco2_per_mwh=0.5, eur_gbp=0.8
    )
    prices_df, readings_df, commodities_df = read_fact_inputs(worked)
    inputs = (
        prices_df,
        readings_df,
        commodities_df.withColumn("eur_gbp", lit(None).cast("double")),
    )
    fact_df = build.build_fact(*inputs, params)
    assert fact_df.where("sbp_gbp_mwh = 80").first()[-1] == pytest.approx(
        80 - 0.9799 / 0.03 * 2.5 - 71 * 0.8 * 0.5
    )

    table = warehouse.table(FACT_POWER_MARKET)
    table.write(fact_df.withColumn("date", add_months("date", -3)))
    build.rebuild_with_sql(*inputs, warehouse, params)
    assert (
        worked.spark.table("default.fact_power_market").count()
        == table.read().count()
        == len(FACT_ROWS) + 1
    )
    assert_same_rows(table.read().where("settlement_period IS NOT NULL"), fact_df, 0)


@pytest.mark.parametrize("route", ["dataframe", "sql"])
def test_fact_files_are_partitioned_by_month_and_sorted_by_date_and_period(
    route, awkward, warehouse
):
    table = warehouse.table(FACT_POWER_MARKET)
    if route == "sql":
        build.rebuild_with_sql(*read_fact_inputs(awkward), warehouse)
    else:
        table.write(build.build_fact_from_feeds(awkward))
    files = list(Path(table.location.path).glob("month=2*/*.parquet"))
    assert len(files) >= 5
    for file in files:
        keys = pd.read_parquet(file, columns=["date", "settlement_period"]).dropna()
        assert pd.MultiIndex.from_frame(keys).is_monotonic_increasing
        assert {f"month={date.replace(day=1)}" for date in keys.date} == {
            file.parent.name
        }


def test_negative_price_events_filter_and_sort_on_unrounded_price(spark, tmp_path):
    prices = [
        price(april(1), period, sbp)
        for period, sbp in enumerate((0.0, -0.001, -7.001, -7.004, -2.125), 1)
    ]
    events_df = queries.negative_price_events(
        spark, stored(spark, tmp_path, price_records=prices).folder
    )
    assert [(row[2], str(row[3])) for row in collect_rows(events_df)] == [
        (4, "-7.0"),
        (3, "-7.0"),
        (5, "-2.13"),
        (2, "0.0"),
    ]


@pytest.mark.parametrize(
    ("count", "quartiles"),
    [(1, (None, None, None)), (2, (None, 1, 1)), (3, (None, 1, 2)), (7, (1, 3, 5))],
)
def test_quartiles_use_truncated_ranks(count, quartiles, spark):
    costs_df = spark.range(1, count + 1).selectExpr("double(id) AS carbon_gbp_mwh")
    assert_same_rows(views.carbon_quartiles(costs_df), [(1, count, *quartiles)])


def test_strict_checks_raise_on_errors_and_only_warn_on_short_days(spark, caplog):
    def run_checks(periods):
        rows = [(1, april(1), period) for period in periods]
        fact_df = spark.createDataFrame(
            rows, "market_id long, date date, settlement_period int"
        )
        return validation.enforce_checks(
            validation.check_markets(validation.build_daily_profile(fact_df), fact_df)
        )

    assert run_checks(range(5, 51)) == 0 and not caplog.text
    assert run_checks([*range(1, 46), 1]) == 0 and "short" in caplog.text
    for periods, check_name in (
        ([51], "period_range"),
        ([0, None], "null_keys"),
        ([], "not_empty"),
    ):
        with pytest.raises(DataQualityError, match=check_name):
            run_checks(periods)


def test_market_failing_validation_keeps_previously_published_rows(
    spark, warehouse, tmp_path
):
    def read_published():
        return (
            warehouse.table(FACT_POWER_MARKET)
            .read()
            .select("market_id", "date", "sbp_gbp_mwh")
        )

    first_batch = [
        price(april(day), 1, 1.0, market=market)
        for market, day in ((1, -50), (1, 1), (2, 1), (3, 1))
    ]
    assert (
        publish_fact(
            *read_fact_inputs(
                stored(spark, tmp_path / "first", price_records=first_batch)
            ),
            warehouse,
        ).rows
        == 4
    )
    rows_before = collect_rows(read_published())

    second_batch = [
        price(april(2), 1, 2.0),
        price(april(2), 51, 2.0, market=2),
        price(None, 1, 2.0, market=3),
    ]
    inputs = read_fact_inputs(
        stored(spark, tmp_path / "second", price_records=second_batch)
    )
    with pytest.raises(DataQualityError, match="period_range"):
        publish_fact(*inputs, warehouse, strict=True)
    assert_same_rows(read_published(), rows_before)

    with stopped_while_installing(FACT_POWER_MARKET.name):
        publish_fact(*inputs, warehouse)
    assert publish_fact(*inputs, warehouse) == PublishReport(rows=1, failed_markets=2)
    assert_same_rows(
        read_published(), [(1, april(2), 2.0), (2, april(1), 1.0), (3, april(1), 1.0)]
    )
    failures_df = (
        warehouse.table(FACT_CHECKS)
        .read()
        .where("stops_run")
        .select("market_id", "check_name")
    )
    assert_same_rows(failures_df, [(2, "period_range"), (3, "not_empty")])
    assert_same_rows(
        warehouse.table(FACT_SHORT_DAYS).read(), [(1, april(2), 1), (2, april(2), 1)]
    )


def test_publish_after_sql_build_removes_null_date_rows(spark, warehouse, tmp_path):
    inputs = read_fact_inputs(
        stored(
            spark,
            tmp_path / "feeds",
            price_records=[price(april(1), 1, 5.0), price(None, 1, 6.0)],
        )
    )
    build.rebuild_with_sql(*inputs, warehouse)
    assert publish_fact(*inputs, warehouse).rows == 1
    assert_same_rows(
        warehouse.table(FACT_POWER_MARKET).read().select("date"), [(april(1),)]
    )


def test_served_views_reflect_fact_updates_in_every_session(worked, awkward, warehouse):
    table = warehouse.table(FACT_POWER_MARKET)
    sessions = (worked.spark, worked.spark.newSession())
    views.register_views(build.build_fact_from_feeds(awkward))
    views.serve_views(warehouse)
    assert all(session.table("price_duration").isEmpty() for session in sessions)

    for feeds in (worked, awkward):
        publish_fact(*read_fact_inputs(feeds), warehouse)
        for name, build_view in views.VIEWS.items():
            expected = collect_rows(build_view(table.read()))
            for session in sessions:
                assert_same_rows(session.table(name), expected)


def test_flow_resumes_from_failed_stage(awkward, warehouse):
    sources = land_responses(awkward, warehouse), *(
        land_quotes(awkward, warehouse, name) for name in ("gas", "carbon")
    )
    with stopped_before_writing("dim_commodity_prices"):
        flow.run_flow(*sources, warehouse, "monday")
    staged_files = list_partition_files(warehouse.table(STG_FUEL_MIX))

    assert flow.run_flow(*sources, warehouse, "monday") == [
        "dim_commodity_prices",
        "fact_power_market",
    ]
    assert flow.run_flow(*sources, warehouse, "monday") == []
    assert list_partition_files(warehouse.table(STG_FUEL_MIX)) == staged_files
    fact_df = warehouse.table(FACT_POWER_MARKET).read()
    assert_matches_sql(fact_df, expected_sql.RAW_TO_FACT, awkward.folder)
    assert (
        awkward.spark.table("price_duration").count()
        == fact_df.where("sbp_gbp_mwh IS NOT NULL").count()
    )
    with pytest.raises(ValueError, match="run id"):
        flow.run_flow(*sources, warehouse, "../elsewhere")
