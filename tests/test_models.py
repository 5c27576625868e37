"""Tests for fitted models, checked against brute-force solutions or evaluated on held-out dates."""

import datetime as dt
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, spark_partition_id, when

from tests.compare import assert_same_rows, fetch_sql_pandas, fetch_sql_rows
from tests.rows import april, demand, price, make_quote, make_reading, stored
from wattledger.errors import ConvergenceError
from wattledger.models import clustering, negative_prices, queries, regimes
from wattledger.models.demand_forecast import build_demand_examples
from wattledger.models.features import build_period_conditions
from wattledger.models.negative_prices import build_classifier_examples
from wattledger.models.price_forecast import build_price_examples
from wattledger.models.robust import fit_huber_lines
from wattledger.models.training import train
from wattledger.plans.expected_sql import (
    PERIOD_KEY,
    LATEST_DEMAND,
    PRICED_PERIODS,
    QUOTES,
    READINGS,
    with_spreads,
    with_wind,
)

PERIODS = with_wind(with_spreads(PRICED_PERIODS, QUOTES), READINGS)


def make_consecutive_periods(count: int) -> list[tuple[dt.date, int]]:
    """Return consecutive (date, period) keys, with only ten per day so they can span multiple months."""
    return [(april(i // 10 - 20), i % 10 + 1) for i in range(count)]


@pytest.mark.parametrize(
    "source", ["awkward", pytest.param("sample", marks=pytest.mark.sample)]
)
def test_regression_matches_numpy_least_squares(source, request):
    feeds = request.getfixturevalue(source)
    observations = fetch_sql_pandas(
        feeds,
        f"FROM {PERIODS} JOIN {LATEST_DEMAND} USING ({PERIOD_KEY}) WHERE wind_pct BETWEEN 0 AND 100 AND gas IS NOT NULL",
    )
    expected = []
    for market, rows in observations.groupby("market_id"):
        if len(rows) >= 100:
            design_matrix = np.column_stack(
                [np.ones(len(rows)), rows.wind_pct, rows.demand_mw / 1000, rows.gas]
            )
            coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, rows.sbp_gbp_mwh)
            fit = [
                *coefficients,
                np.sqrt(
                    np.mean((design_matrix @ coefficients - rows.sbp_gbp_mwh) ** 2)
                ),
            ]
            expected.append((market, len(rows), *(fit if rank == 4 else [None] * 5)))
    assert expected
    assert_same_rows(
        queries.price_driver_regression(feeds.spark, feeds.folder), expected, 1e-7
    )


def test_regression_returns_null_when_rank_deficient(spark, tmp_path):
    feeds = {
        "price_records": [],
        "fuel_readings": [],
        "demand_records": [],
        "commodity_days": [],
    }
    for market, count in ((1, 120), (2, 120), (3, 120), (4, 99)):
        for i, (date, period) in enumerate(make_consecutive_periods(count)):
            wind = float(i * 7 % 90)
            gas = 90.1 if market == 1 else 90.0 + date.day
            demand_mw = 3000 - 13.3 * wind if market == 2 else 1000.0 + i * i % 700
            feeds["price_records"].append(
                price(date, period, 5 - wind / 2 + demand_mw / 100, market=market)
            )
            feeds["fuel_readings"].append(
                make_reading(date, period, "WIND", wind, market=market)
            )
            feeds["fuel_readings"].append(
                make_reading(date, period, "CCGT", 100 - wind, market=market)
            )
            feeds["demand_records"].append(
                demand(date, period, demand_mw, market=market)
            )
            if period == 1:
                feeds["commodity_days"].append(
                    make_quote(date, gas, 70.0, market=market)
                )
    result_df = queries.price_driver_regression(
        spark, stored(spark, tmp_path, **feeds).folder
    )
    constant_gas = (1, 120, *[None] * 5)
    collinear = (2, 120, *[None] * 5)
    exact_fit = (3, 120, 5.0, -0.5, 10.0, 0.0, 0.0)
    assert_same_rows(result_df, [constant_gas, collinear, exact_fit], 1e-6)


def huber_loss(residuals: np.ndarray) -> float:
    return np.where(
        abs(residuals) <= 10, residuals**2 / 2, 10 * (abs(residuals) - 5)
    ).mean()


def find_min_huber_loss(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum Huber loss of a linear fit using nested ternary search, which only assumes convexity."""

    def minimize(objective, low, high):
        for _ in range(70):
            left = low + (high - low) / 3
            right = high - (high - low) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return minimize(
        lambda slope: minimize(
            lambda intercept: huber_loss(y - intercept - slope * x), -1e5, 1e5
        ),
        -1e3,
        1e3,
    )


def test_huber_regression_converges_to_minimum_loss(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(0, 100, 400)
    high_leverage_x = np.r_[np.zeros(399), 80.0]
    samples_by_market = {
        1: (x, 90 - x + rng.normal(0, 8, 400) + 2000 * (rng.random(400) < 0.05)),
        2: (x, 50 + 300 * rng.standard_cauchy(400)),
        3: (x, 20 - x / 4),
        4: (high_leverage_x, rng.normal(60, 30, 400)),
        5: (x, np.where(np.arange(400) % 2, 500.0, -500.0)),
        6: (np.full(400, 30.0), x),
        7: (x[:99], x[:99]),
    }
    rows = [
        (market, *key, float(wind), float(sbp))
        for market, (wind_shares, prices) in samples_by_market.items()
        for key, wind, sbp in zip(
            make_consecutive_periods(400), wind_shares, prices, strict=False
        )
    ]
    schema = "market_id long, date date, settlement_period int, wind_pct double, sbp_gbp_mwh double"
    fits = fit_huber_lines(spark.createDataFrame(rows, schema)).collect()

    assert sorted(fit.market_id for fit in fits) == [1, 2, 3, 4, 5]
    for fit in fits:
        wind_shares, prices = samples_by_market[fit.market_id]
        assert fit.periods == 400
        assert fit.mean_loss == pytest.approx(
            huber_loss(prices - fit.intercept - fit.slope * wind_shares), abs=1e-9
        )
        assert (
            fit.mean_loss <= find_min_huber_loss(wind_shares, prices) * 1.0001 + 1e-12
        )


def test_robust_fit_is_insensitive_to_outlier_magnitude(spark, tmp_path):
    feeds = {"price_records": [], "fuel_readings": []}
    for i, key in enumerate(make_consecutive_periods(102)):
        wind = 20.0 + i % 2 * 40
        feeds["price_records"].append(
            price(*key, 100 - wind if i > 1 else 9000.0 - i * 5000)
        )
        feeds["fuel_readings"] += [
            make_reading(*key, "WIND", wind),
            make_reading(*key, "CCGT", 100 - wind),
        ]
    (fit,) = queries.robust_wind_price_fit(
        spark, stored(spark, tmp_path, **feeds).folder
    ).collect()

    # Each wind share has 50 inliers and one outlier, whose influence is capped at the Huber threshold (10), so the fit rises by 0.2.
    min_loss = (
        100 * 0.2**2 / 2 + 10 * (9000 - 80.2 - 5) + 10 * (4000 - 40.2 - 5)
    ) / 102
    assert (fit.periods, fit.mean_loss) == (102, pytest.approx(min_loss, rel=1e-4))
    assert [fit.intercept + fit.slope * wind for wind in (20, 60)] == pytest.approx(
        [80.2, 40.2], abs=0.1
    )


def test_fit_raises_convergence_error_at_max_iterations(spark, tmp_path):
    training_df = spark.range(200).selectExpr(
        "1L AS market_id",
        "date_sub(DATE'2026-03-01', int(id)) AS date",
        "double(id % 100) AS wind_pct",
        "double(hash(id) % 500) AS sbp_gbp_mwh",
        "double(id % 3 = 0) AS label",
        "array(wind_pct, sbp_gbp_mwh) AS inputs",
    )
    with pytest.raises(ConvergenceError):
        fit_huber_lines(training_df, max_passes=1)
    with pytest.raises(ConvergenceError):
        clustering.fit_kmeans(training_df, "inputs", 5, seed=0, max_passes=1)
    with pytest.raises(ConvergenceError):
        train(
            training_df,
            queries.CUTOFF,
            LogisticRegression(maxIter=1),
            str(tmp_path / "model"),
            (0.0, 1.0),
            2,
        )
    assert not (tmp_path / "model").exists()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.sample
def test_classifier_meets_auc_and_brier_score_thresholds_on_holdout(sample):
    predictions = queries.negative_price_classifier(
        sample.spark, sample.folder
    ).toPandas()
    periods = fetch_sql_pandas(sample, f"FROM {PRICED_PERIODS}")
    train_mask = periods.date < "2026-04-01"
    base_rate = (periods.sbp_gbp_mwh[train_mask] < 0).mean()

    assert len(predictions) == (~train_mask).sum()
    assert roc_auc(predictions.is_negative, predictions.probability) >= 0.9
    brier_score = ((predictions.probability - predictions.is_negative) ** 2).mean()
    assert brier_score <= 0.9 * ((base_rate - predictions.is_negative) ** 2).mean()


@pytest.mark.parametrize("history", [[], [10.0] * 40], ids=["no history", "one label"])
def test_classifier_scores_with_missing_features_and_empty_or_single_class_history(
    history, spark, tmp_path
):
    training_prices = [
        price(april(0), period, sbp) for period, sbp in enumerate(history, 1)
    ]
    feeds = stored(
        spark,
        tmp_path,
        price_records=[*training_prices, price(april(1), 1, -5.0, market=9)],
    )
    (prediction,) = queries.negative_price_classifier(spark, feeds.folder).collect()
    assert prediction.is_negative
    assert 0 <= prediction.probability <= 0.5


def test_classifier_trains_on_all_examples_with_bounded_partition_size(
    spark, tmp_path, monkeypatch
):
    training_prices = [
        price(april(0), 1, market % 3 - 1.0, market=market) for market in range(1000)
    ]
    feeds = stored(
        spark, tmp_path, price_records=[*training_prices, price(april(1), 1, -5.0)]
    )
    partition_sizes = []
    original_fit = LogisticRegression.fit

    def record_sizes_and_fit(estimator, df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "fit", record_sizes_and_fit)
    monkeypatch.setattr(negative_prices, "EXAMPLES_PER_FILE", 10)
    assert queries.negative_price_classifier(spark, feeds.folder).count() == 1
    assert sum(partition_sizes) == 1000 + 2
    assert max(partition_sizes) <= 16 * 10


@pytest.mark.sample
def test_price_forecast_beats_market_mean_baseline(sample):
    forecast_df = queries.price_forecast(sample.spark, sample.folder)
    expected_query = f"""
        SELECT {PERIOD_KEY}, sbp_gbp_mwh, avg(sbp_gbp_mwh) FILTER (date < '2026-04-01') OVER (PARTITION BY market_id) AS mean
        FROM {PRICED_PERIODS} QUALIFY date >= '2026-04-01' AND mean IS NOT NULL"""
    assert_same_rows(
        forecast_df.drop("predicted_sbp"), fetch_sql_rows(sample, expected_query)
    )
    rows = forecast_df.toPandas()
    assert np.isfinite(rows.predicted_sbp).all()
    assert (
        abs(rows.predicted_sbp - rows.actual_sbp).mean()
        <= 0.6 * abs(rows.baseline_sbp - rows.actual_sbp).mean()
    )


@pytest.mark.sample
def test_demand_forecast_beats_period_mean_baseline(sample):
    forecast_df = queries.demand_forecast(sample.spark, sample.folder)
    expected_query = f"""
        SELECT {PERIOD_KEY}, demand_mw,
               avg(demand_mw) FILTER (date < '2026-04-01') OVER (PARTITION BY market_id, settlement_period) AS mean
        FROM {LATEST_DEMAND} QUALIFY date >= '2026-04-01' AND mean IS NOT NULL"""
    assert_same_rows(
        forecast_df.drop("predicted_mw"), fetch_sql_rows(sample, expected_query)
    )
    rows = forecast_df.toPandas()
    assert (rows.predicted_mw >= 0).all()
    assert (
        abs(rows.predicted_mw - rows.actual_mw).mean()
        <= 0.8 * abs(rows.baseline_mw - rows.actual_mw).mean()
    )


def perturb_from_date(df, column: str, start_date: dt.date):
    return df.withColumn(
        column,
        when(col("date") >= start_date, col(column) * 3 + 1).otherwise(col(column)),
    )


def collect_features_until(examples_df, end_date: dt.date) -> list[tuple]:
    rows = examples_df.where(col("date") <= end_date).collect()
    return [
        (row.market_id, row.date, row.settlement_period, *row.inputs) for row in rows
    ]


def test_features_have_no_target_leakage(awkward):
    cutoff = queries.CUTOFF

    def collect_price_features(prices_df):
        conditions_df = build_period_conditions(
            prices_df, awkward.readings(), awkward.demand()
        )
        examples_df = build_price_examples(conditions_df, awkward.commodities(), cutoff)
        return collect_features_until(examples_df, cutoff), collect_features_until(
            build_classifier_examples(conditions_df, cutoff), april(30)
        )

    perturbed_df = perturb_from_date(awkward.prices(), "sbp_gbp_mwh", cutoff)
    for original, perturbed in zip(
        collect_price_features(awkward.prices()),
        collect_price_features(perturbed_df),
        strict=True,
    ):
        assert_same_rows(original, perturbed)
    assert_same_rows(
        collect_features_until(build_demand_examples(awkward.demand(), cutoff), cutoff),
        collect_features_until(
            build_demand_examples(
                perturb_from_date(awkward.demand(), "demand_mw", cutoff), cutoff
            ),
            cutoff,
        ),
    )


@pytest.mark.sample
def test_price_shapes_form_six_compact_and_deterministic_clusters(sample, warehouse):
    daily_prices = fetch_sql_pandas(
        sample,
        f"""SELECT market_id, date, list(sbp_gbp_mwh ORDER BY settlement_period) AS curve FROM {PRICED_PERIODS}
            WHERE settlement_period BETWEEN 1 AND 48 GROUP BY ALL
            HAVING count(*) = 48 AND min(sbp_gbp_mwh) < max(sbp_gbp_mwh) ORDER BY market_id, date""",
    )
    curves = np.stack(daily_prices.curve)
    shapes = (curves - curves.mean(axis=1, keepdims=True)) / curves.std(
        axis=1, keepdims=True
    )
    result = (
        clustering.cluster_shapes(sample.prices(), warehouse)
        .orderBy("market_id", "date")
        .toPandas()
    )
    centroids = np.array(
        [shapes[result.cluster_id == cluster].mean(axis=0) for cluster in range(6)]
    )
    squared_distances = np.square(shapes[:, None, :] - centroids).sum(axis=2)

    np.testing.assert_allclose(
        result.distance,
        squared_distances[np.arange(len(shapes)), result.cluster_id],
        atol=1e-9,
    )
    assert (squared_distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    assert result.distance.sum() <= 0.85 * np.square(shapes - shapes.mean(axis=0)).sum()
    saved_centroids = (
        warehouse.table(clustering.MEAN_SHAPES).read().orderBy("cluster_id").collect()
    )
    np.testing.assert_allclose(
        [row.mean_shape for row in saved_centroids], centroids, atol=1e-9
    )
    rerun_df = clustering.cluster_shapes(
        sample.prices().repartition(7), warehouse
    ).orderBy("market_id", "date")
    assert list(rerun_df.toPandas().cluster_id) == list(result.cluster_id)


def test_clustering_excludes_constant_price_and_incomplete_days(spark, tmp_path):
    rows = [price(april(1), period, float(period)) for period in range(1, 51)]
    rows += [price(april(2), period, 5.0) for period in range(1, 49)]
    rows += [price(april(3), period, float(period)) for period in range(2, 50)]
    result_df = queries.price_shape_clusters(
        spark, stored(spark, tmp_path, price_records=rows).folder
    )
    assert_same_rows(result_df, [(1, april(1), 0, 0.0)])


def test_regime_detection_recovers_known_segments_and_ignores_one_day_outlier(
    spark, tmp_path
):
    daily_regimes = (
        [("balanced", 70, 35)] * 21
        + [("wind_glut", 10, 80)] * 14
        + [("scarcity", 160, 5)] * 14
    )
    daily_regimes[10] = ("balanced", 125, 20)
    rng = np.random.default_rng(5)
    feeds = {"price_records": [], "fuel_readings": [], "commodity_days": []}
    for market, scale in ((1, 1), (2, 4)):
        feeds["commodity_days"].append(make_quote(april(1), 90.0, 70.0, market=market))
        for day, (_, sbp, wind) in enumerate(daily_regimes, 1):
            feeds["price_records"].append(
                price(april(day), 1, scale * rng.normal(sbp, 3), market=market)
            )
            feeds["fuel_readings"].append(
                make_reading(april(day), 1, "WIND", float(wind), market=market)
            )
            feeds["fuel_readings"].append(
                make_reading(april(day), 1, "CCGT", 100.0 - wind, market=market)
            )
    segments_df = queries.market_regimes(spark, stored(spark, tmp_path, **feeds).folder)
    expected = [
        (1, "balanced", None, april(1), april(21), 21),
        (2, "wind_glut", "balanced", april(22), april(35), 14),
        (3, "scarcity", "wind_glut", april(36), april(49), 14),
    ]
    assert_same_rows(
        segments_df.select(segments_df.columns[:7]),
        [(market, *segment) for market in (1, 2) for segment in expected],
    )


@pytest.mark.sample
def test_regime_segments_meet_minimum_duration(sample):
    segments = queries.market_regimes(sample.spark, sample.folder).toPandas()
    multi_segment_markets = segments[segments.duplicated("market_id", keep=False)]
    assert (
        multi_segment_markets.regime.nunique() > 1
        and multi_segment_markets.days.min() >= regimes.MIN_REGIME_DAYS
    )


@pytest.mark.parametrize("min_days", [1, 2, 3, 7])
def test_min_cost_path_matches_exhaustive_search(min_days):
    rng = np.random.default_rng(1)
    min_run_length = min(min_days, 6)
    valid_paths = [
        path
        for path in np.ndindex(*[3] * 6)
        if all(len([*run]) >= min_run_length for _, run in groupby(path))
    ]
    for _ in range(20):
        costs = rng.uniform(0, 3, (6, 3))

        def compute_cost(path, costs=costs):
            return costs[np.arange(6), path].sum() + 1.2 * np.count_nonzero(
                np.diff(path)
            )

        best_path = regimes.find_min_cost_path(costs, 1.2, min_days)
        assert tuple(best_path) in valid_paths and compute_cost(
            best_path
        ) == pytest.approx(min(map(compute_cost, valid_paths)))
