"""Forecast day-ahead demand as a relative deviation from a per-period baseline.

The baseline is the market's mean demand in that settlement period before the cutoff. All features
come from the calendar and from earlier dates.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    try_divide,
    unix_date,
    when,
)

from wattledger.functions.clock import is_weekend
from wattledger.functions.columns import all_not_null, clamp
from wattledger.models.training import build_feature_vector, score, train
from wattledger.operators.periods import get_latest_demand
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD

# Lookback windows, as inclusive day offsets from the forecast date.
_LOOKBACKS = {"yesterday": (-1, -1), "week_ago": (-7, -7), "past_week": (-7, -1)}


def _build_features() -> dict[str, Column]:
    features = {"weekend": is_weekend("date")}
    for lookback in _LOOKBACKS:
        features |= {
            f"{lookback}_period": coalesce(f"{lookback}_period", f"{lookback}_day"),
            f"{lookback}_day": col(f"{lookback}_day"),
            # Weekend demand is a poor predictor of weekday demand, so include the window's share of weekend days.
            f"{lookback}_weekend": col(f"{lookback}_weekend"),
            f"{lookback}_unknown": col(f"{lookback}_day").isNull(),
        }
    return features


def _lookback_averages(
    value: Column, partition_cols: list[str], suffix: str
) -> dict[str, Column]:
    date_window = Window.partitionBy(*partition_cols).orderBy(unix_date("date"))
    return {
        f"{lookback}_{suffix}": avg(value).over(date_window.rangeBetween(*bounds))
        for lookback, bounds in _LOOKBACKS.items()
    }


def build_demand_examples(demand: DataFrame, cutoff: dt.date) -> DataFrame:
    """Build the features and label for each period that has a demand value and a baseline.

    Each window partition, whether by market or by market and settlement period, holds one row per day.
    """
    market_period_key = [*MARKET_KEY, "settlement_period"]
    baseline = avg(when(col("date") < cutoff, col("demand_mw"))).over(
        Window.partitionBy(*market_period_key)
    )
    # Zero demand indicates a feed error: these rows are still scored, but excluded from training.
    relative_deviation = when(
        col("demand_mw") > 0,
        clamp(try_divide("demand_mw", "baseline_mw") - 1, -1.0, 1.0),
    )
    periods = (
        get_latest_demand(demand)
        .withColumn("baseline_mw", baseline)
        .filter(all_not_null("baseline_mw"))
        .withColumn("label", relative_deviation)
    )
    daily_means = periods.groupBy(*DAY_KEY).agg(avg("label").alias("excess"))
    weekend_flag = when(all_not_null("excess"), is_weekend("date").cast("double"))
    daily_features = daily_means.withColumns(
        _lookback_averages(col("excess"), list(MARKET_KEY), "day")
        | _lookback_averages(weekend_flag, list(MARKET_KEY), "weekend")
    )
    return (
        periods.withColumns(
            _lookback_averages(col("label"), market_period_key, "period")
        )
        .join(daily_features, list(DAY_KEY))
        .select(
            *PERIOD,
            col("demand_mw").alias("actual_mw"),
            "baseline_mw",
            "label",
            build_feature_vector(_build_features()),
        )
    )


def train_demand_model(examples: DataFrame, cutoff: dt.date, path: str) -> None:
    """Fit a ridge regression in one pass over the examples before the cutoff, and save it."""
    train(
        examples,
        cutoff,
        LinearRegression(solver="normal", regParam=1e-5),
        path,
        (0.0,),
        len(_build_features()),
    )


def forecast_demand(examples: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Return the actual, baseline and predicted demand for each period on or after the cutoff."""
    predicted = greatest(col("baseline_mw") * (1 + col("prediction")), lit(0.0))
    return score(examples, cutoff, path).select(
        *PERIOD, "actual_mw", "baseline_mw", predicted.alias("predicted_mw")
    )
