"""Fit the models to a directory of stored feeds. Forecasts use a cutoff date for the train/test split."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wattledger.models import clustering, negative_prices, regimes, regression, robust
from wattledger.models.demand_forecast import (
    build_demand_examples,
    forecast_demand,
    train_demand_model,
)
from wattledger.models.features import build_period_conditions
from wattledger.models.price_forecast import (
    forecast_prices,
    build_price_examples,
    train_price_model,
)
from wattledger.sources.feeds import Feeds
from wattledger.sources.scratch import Scratch, materialise
from wattledger.sources.warehouse import Warehouse

CUTOFF = dt.date(2026, 4, 1)


def price_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each market's price on wind share, demand and gas cost."""
    feeds = Feeds(spark, data_dir)
    return regression.fit_price_regression(
        feeds.prices(), feeds.readings(), feeds.demand(), feeds.commodities()
    )


def robust_wind_price_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of wind share on price per market using Huber regression, which is robust to spikes."""
    feeds = Feeds(spark, data_dir)
    return robust.fit_huber_lines(
        regression.get_wind_price_points(feeds.prices(), feeds.readings())
    )


def negative_price_classifier(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Train a negative price classifier on wind, demand and calendar features, and score the test periods."""
    feeds = Feeds(spark, data_dir)
    path = Scratch(spark).folder.path
    with Scratch(spark) as scratch:
        periods = negative_prices.build_classifier_examples(
            scratch.keep(_load_period_conditions(feeds)), cutoff
        )
        examples = materialise(periods, negative_prices.EXAMPLES_PER_FILE)
    negative_prices.train_classifier(examples, cutoff, path)
    return negative_prices.classify_periods(examples, cutoff, path)


def price_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Predict buy prices from generation, demand, commodity prices and lagged prices."""
    feeds = Feeds(spark, data_dir)
    path = Scratch(spark).folder.path
    with Scratch(spark) as scratch:
        examples = materialise(
            build_price_examples(
                scratch.keep(_load_period_conditions(feeds)),
                feeds.commodities(),
                cutoff,
            )
        )
    train_price_model(examples, cutoff, path)
    return forecast_prices(examples, cutoff, path)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: dt.date = CUTOFF
) -> DataFrame:
    """Forecast each market's half-hourly demand one day ahead."""
    examples = materialise(
        build_demand_examples(Feeds(spark, data_dir).demand(), cutoff)
    )
    path = Scratch(spark).folder.path
    train_demand_model(examples, cutoff, path)
    return forecast_demand(examples, cutoff, path)


def price_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the days of all markets into six typical intraday price shapes."""
    return clustering.cluster_shapes(
        Feeds(spark, data_dir).prices(), Warehouse.scratch(spark)
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect market regimes, such as wind glut or scarcity, and their transition dates."""
    feeds = Feeds(spark, data_dir)
    return regimes.find_regimes(
        regimes.compute_daily_z_scores(
            _load_period_conditions(feeds), feeds.commodities()
        )
    )


def _load_period_conditions(feeds: Feeds) -> DataFrame:
    return build_period_conditions(feeds.prices(), feeds.readings(), feeds.demand())
