"""Intraday price shapes, daily OHLC bars and similar-day search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    stddev_samp,
    struct,
    when,
)

from wattledger.functions.clock import is_weekend
from wattledger.functions.columns import all_not_null
from wattledger.operators.enrich import CSS, SBP
from wattledger.operators.neighbours import find_nearest_earlier_days
from wattledger.operators.periods import (
    get_latest_prices,
    build_daily_price_curves,
    drop_null_keys,
)
from wattledger.operators.ranking import median_value, rank_distinct_values
from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.fact.build import build_fact
from wattledger.schemas import DAY_KEY, MARKET_KEY


def compute_intraday_shape(
    prices: DataFrame,
    readings: DataFrame,
    commodities: DataFrame,
    params: MarketParams = DEFAULTS,
) -> DataFrame:
    """Compute mean metrics and the exact median price per market, period and day type (weekday or weekend).

    The median is computed directly from the prices, so the fact table joins run only once.
    """
    group_cols = [*MARKET_KEY, "weekend", "settlement_period"]
    fact = build_fact(prices, readings, commodities, params).withColumn(
        "weekend", is_weekend("date")
    )
    means = fact.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg(SBP).alias("avg_sbp"),
        avg("wind_pct").alias("avg_wind_pct"),
        avg(CSS).alias("avg_css"),
    )
    ranked = rank_distinct_values(
        drop_null_keys(prices).withColumn("weekend", is_weekend("date")),
        SBP,
        group_cols,
    )
    medians = ranked.groupBy(*group_cols).agg(median_value(SBP).alias("median_sbp"))
    day_type = when(col("weekend"), "weekend").otherwise("weekday").alias("day_type")
    return means.join(medians, group_cols, "left").select(
        *MARKET_KEY,
        day_type,
        "settlement_period",
        "row_count",
        "avg_sbp",
        "median_sbp",
        "avg_wind_pct",
        "avg_css"
    )


def compute_daily_bars(prices: DataFrame) -> DataFrame:
    """Compute daily OHLC bars from the latest prices, with standard deviation and mean buy-sell spread."""
    period = col("settlement_period")
    return (
        get_latest_prices(prices)
        .filter(all_not_null(SBP))
        .groupBy(*DAY_KEY)
        .agg(
            count("*").alias("periods"),
            min_by(SBP, period).alias("open_sbp"),
            F.max(SBP).alias("high_sbp"),
            F.min(SBP).alias("low_sbp"),
            max_by(SBP, period).alias("close_sbp"),
            avg(SBP).alias("avg_sbp"),
            min_by(period, struct(-col(SBP), period)).alias("high_period"),
            stddev_samp(SBP).alias("stddev_sbp"),
            avg(col(SBP) - col("ssp_gbp_mwh")).alias("avg_gap"),
        )
    )


def find_similar_days(prices: DataFrame, top_k: int = 3) -> DataFrame:
    """For each day with a complete price curve, find the ``top_k`` most similar earlier days in the same market."""
    return find_nearest_earlier_days(build_daily_price_curves(prices), top_k)
