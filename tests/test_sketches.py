"""Test that approximate reports match exact results within their error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import length

from tests.compare import assert_same_rows, fetch_sql_pandas
from wattledger.plans.expected_sql import (
    MONTH,
    PRICED_PERIODS,
    PRICES,
    READINGS,
    SPREADS,
    with_wind,
)
from wattledger.plans.sketches import queries, summaries


@pytest.fixture(params=["awkward", pytest.param("sample", marks=pytest.mark.sample)])
def feeds(request):
    return request.getfixturevalue(request.param)


def test_approx_price_duration_returns_observed_prices_within_rank_tolerance(feeds):
    points = (
        queries.approx_price_duration(feeds.spark, feeds.folder)
        .toPandas()
        .sort_values("exceed_pct")
    )
    by_market = (
        fetch_sql_pandas(feeds, f"FROM {PRICES} WHERE sbp_gbp_mwh IS NOT NULL")
        .groupby("market_id")
        .sbp_gbp_mwh
    )
    assert len(points) == 99 * by_market.ngroups
    for market, prices in by_market:
        curve = points[points.market_id == market]
        prices = prices.to_numpy()[:, None]
        assert list(curve.exceed_pct) == list(range(1, 100))
        assert set(curve.row_count) == {len(prices)}
        assert (
            curve.price.is_monotonic_decreasing
            and curve.price.isin(prices.ravel()).all()
        )
        assert (
            (prices > curve.price.values).sum(axis=0)
            <= len(prices) * (curve.exceed_pct + 0.5) / 100 + 1
        ).all()
        assert (
            (prices >= curve.price.values).sum(axis=0)
            >= len(prices) * (curve.exceed_pct - 0.5) / 100 - 1
        ).all()


def test_spread_quantile_rank_error_is_within_two_percent(feeds):
    quantiles = (
        queries.approx_spread_quantiles(feeds.spark, feeds.folder)
        .toPandas()
        .sort_values("pct")
    )
    spreads = fetch_sql_pandas(
        feeds, f"SELECT {MONTH} AS month, css FROM {SPREADS} WHERE css IS NOT NULL"
    )
    assert set(quantiles.month) == {"all", *spreads.month}
    for month, month_quantiles in quantiles.groupby("month"):
        values = (spreads if month == "all" else spreads[spreads.month == month]).css
        assert (
            list(month_quantiles.pct) == [5, 25, 50, 75, 95]
            and month_quantiles.css_quantile.is_monotonic_increasing
        )
        for row in month_quantiles.itertuples():
            assert row.row_count == len(values)
            assert (values < row.css_quantile - 1e-9).sum() <= len(values) * (
                row.pct + 2
            ) / 100 + 1
            assert (values <= row.css_quantile + 1e-9).sum() >= len(values) * (
                row.pct - 2
            ) / 100 - 1


def test_serialized_sketch_size_is_bounded(spark):
    spreads_df = spark.range(1_000_000).selectExpr(
        "1L AS market_id",
        "DATE'2026-04-01' AS date",
        "double(id) AS clean_spark_spread_gbp_mwh",
    )
    assert (
        summaries.build_spread_sketches(spreads_df).select(length("sketch")).first()[0]
        < 25_000
    )


def test_fuel_coverage_is_within_five_percent(feeds):
    exact = fetch_sql_pandas(
        feeds,
        f"""SELECT fuel, coalesce(month, 'all') AS month, count(*) AS readings, count(DISTINCT market_id) AS markets,
                   count(DISTINCT (market_id, date, settlement_period)) AS market_periods
            FROM (SELECT *, upper(fuel_type) AS fuel, {MONTH} AS month FROM {READINGS})
            GROUP BY GROUPING SETS ((fuel, month), (fuel))""",
    )
    estimated = queries.approx_fuel_coverage(feeds.spark, feeds.folder).toPandas()
    merged = exact.merge(
        estimated,
        on=["fuel", "month"],
        how="outer",
        suffixes=("", "_estimate"),
        validate="1:1",
    )
    assert (merged.readings == merged.readings_estimate).all()
    for column in ("markets", "market_periods"):
        assert (
            (merged[column] - merged[f"{column}_estimate"]).abs()
            <= np.maximum(2, 0.05 * merged[column])
        ).all()


def test_duplicate_readings_do_not_change_distinct_count_estimates(spark):
    df = spark.range(0, 100_000, 1, 1).selectExpr(
        "id AS market_id",
        "DATE'2026-04-01' AS date",
        "1 AS settlement_period",
        "'wind' AS fuel_type",
    )
    estimates_df = summaries.estimate_fuel_coverage(df).drop("readings")
    assert_same_rows(
        summaries.estimate_fuel_coverage(df.union(df).repartition(5)).drop("readings"),
        estimates_df,
    )
    assert estimates_df.first().markets == pytest.approx(100_000, rel=0.05)


def test_scatter_sample_is_uniform_weighted_and_deterministic(feeds):
    sample_df = queries.fact_scatter_sample(feeds.spark, feeds.folder)
    sampled = sample_df.toPandas().astype({"date": "datetime64[us]"})
    key_columns = ["market_id", "date", "settlement_period"]
    periods = fetch_sql_pandas(
        feeds,
        f"SELECT *, {MONTH} AS month FROM {with_wind(PRICED_PERIODS, READINGS)} WHERE wind_pct IS NOT NULL",
    ).merge(
        sampled,
        on=[*key_columns, "sbp_gbp_mwh", "wind_pct"],
        how="left",
        validate="1:1",
    )
    assert periods.weight.count() == len(sampled)
    for _, stratum in periods.groupby(["market_id", "month"]):
        sample_size = min(len(stratum), 200)
        assert list(stratum.weight.dropna()) == pytest.approx(
            [len(stratum) / sample_size] * sample_size
        )
        if len(stratum) > 200:
            for sort_columns in (key_columns, ["sbp_gbp_mwh", *key_columns]):
                assert (
                    60
                    <= stratum.sort_values(sort_columns)
                    .weight[: len(stratum) // 2]
                    .count()
                    <= 140
                )
    assert_same_rows(
        summaries.sample_scatter_points(
            feeds.prices().repartition(5), feeds.readings()
        ),
        sample_df,
    )
