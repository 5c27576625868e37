"""Features shared by the pooled models. Each model covers all markets, so features are scale-invariant."""

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, cos, last, sin, try_divide, when

from wattledger.functions.clock import STANDARD_PERIODS_PER_DAY, is_weekend
from wattledger.functions.columns import clamp
from wattledger.operators.enrich import SBP
from wattledger.operators.generation import (
    filter_valid_readings,
    generation_sums,
    is_wind,
    wind_pct,
)
from wattledger.operators.joins import lookup
from wattledger.operators.periods import get_latest_demand, get_priced_periods
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD

_CONDITION_COLUMNS = ("wind_pct", "wind_mw", "demand_mw")


def build_period_conditions(
    prices: DataFrame, readings: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return one row per period in any feed, with its price, ``wind_pct``, ``demand_mw`` and ``wind_cover``.

    Wind cover is wind output as a fraction of demand. Missing or implausible wind and demand values,
    such as zero demand, are forward-filled within the same day and never backfilled.
    """
    wind_share = wind_pct()
    generation = (
        filter_valid_readings(readings)
        .groupBy(*PERIOD)
        .agg(
            *generation_sums(),
            avg(when(is_wind(), col("generation_mw"))).alias("wind_mw"),
        )
        .select(
            *PERIOD,
            when(wind_share.between(0, 200), wind_share).alias("wind_pct"),
            "wind_mw",
        )
    )
    feeds = [
        get_priced_periods(prices),
        generation,
        get_latest_demand(demand).filter(col("demand_mw") > 0),
    ]
    periods = (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True), feeds
        )
        .repartition(*DAY_KEY)
        .groupBy(*PERIOD)
        .agg(*(F.max(name).alias(name) for name in (SBP, *_CONDITION_COLUMNS)))
    )
    intraday_window = (
        Window.partitionBy(*DAY_KEY)
        .orderBy("settlement_period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = periods.withColumns(
        {
            name: last(name, ignorenulls=True).over(intraday_window)
            for name in _CONDITION_COLUMNS
        }
    )
    wind_cover = coalesce(try_divide("wind_mw", "demand_mw"), col("wind_pct") / 100)
    return filled_df.withColumn("wind_cover", clamp(wind_cover, 0.0, 1.5)).drop(
        "wind_mw"
    )


def with_market_means(df: DataFrame, cutoff: dt.date, *columns: str) -> DataFrame:
    """Add each column's per-market mean before the cutoff as ``mean_NAME``; null for markets with no earlier data."""
    means = [avg(name).alias(f"mean_{name}") for name in columns]
    return lookup(
        df, df.filter(col("date") < cutoff).groupBy(*MARKET_KEY).agg(*means), MARKET_KEY
    )


def calendar_features() -> dict[str, Column]:
    """Return a weekend flag and Fourier terms for the first three harmonics of the time of day."""
    angle = col("settlement_period") * (2 * math.pi / STANDARD_PERIODS_PER_DAY)
    fourier_terms = {
        f"{func.__name__}_{harmonic}": func(angle * harmonic)
        for harmonic in (1, 2, 3)
        for func in (sin, cos)
    }
    return {"weekend": is_weekend("date"), **fourier_terms}


def demand_excess() -> Column:
    """Return the relative deviation of demand from the market mean, clamped to [-1, 1]."""
    return clamp(try_divide("demand_mw", "mean_demand_mw") - 1, -1.0, 1.0)
