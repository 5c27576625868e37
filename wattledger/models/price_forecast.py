"""Forecast half-hourly buy prices as deviations from each market's mean.

A period's actual wind and demand are used as proxies for their forecasts. Lagged power prices come
only from earlier dates, and commodity prices are taken as of the period's date.
"""

import datetime as dt

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, greatest, lit, struct, unix_date

from wattledger.functions.columns import all_not_null, clamp
from wattledger.functions.spreads import running_cost
from wattledger.models.features import (
    calendar_features,
    demand_excess,
    with_market_means,
)
from wattledger.models.training import build_feature_vector, score, train
from wattledger.operators.daily import get_quotes_as_of
from wattledger.operators.enrich import SBP
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD

# Clip price spikes: they are unpredictable and would skew the least-squares fit for normal periods.
_MAX_PRICE_DEVIATION = 150.0
# Knots for piecewise-linear wind cover terms: prices fall slowly at first, then sharply as wind nears demand.
_COVER_KNOTS = (0.6, 0.7, 0.8, 0.9)


def _build_features() -> dict[str, Column]:
    baseline = col(f"mean_{SBP}")
    wind_cover = coalesce("wind_cover", "mean_wind_cover")
    return {
        "cover_excess": wind_cover - col("mean_wind_cover"),
        **{
            f"cover_over_{knot}": greatest(wind_cover - knot, lit(0.0))
            for knot in _COVER_KNOTS
        },
        "usual_cover": col("mean_wind_cover"),
        "demand_excess": demand_excess(),
        "cost_excess": col("plant_cost") - col("mean_plant_cost"),
        "yesterday_excess": clamp(
            col("yesterday_sbp") - baseline, -_MAX_PRICE_DEVIATION, _MAX_PRICE_DEVIATION
        ),
        "yesterday_cover_excess": col("yesterday_cover") - col("mean_wind_cover"),
        **calendar_features(),
    }


def build_price_examples(
    conditions: DataFrame,
    commodities: DataFrame,
    cutoff: dt.date,
    params: MarketParams = DEFAULTS,
) -> DataFrame:
    """Build the features and label for each priced period, excluding markets with no prices before the cutoff."""
    priced_df = conditions.filter(all_not_null(SBP))
    previous_day_window = (
        Window.partitionBy(*MARKET_KEY).orderBy(unix_date("date")).rangeBetween(-1, -1)
    )
    lag_features = priced_df.groupBy(*DAY_KEY).agg(
        F.max(avg(SBP)).over(previous_day_window).alias("yesterday_sbp"),
        F.max(avg("wind_cover")).over(previous_day_window).alias("yesterday_cover"),
    )
    costs = get_quotes_as_of(priced_df, commodities).select(
        *DAY_KEY, running_cost(struct("*"), params).alias("plant_cost")
    )
    enriched_df = priced_df.join(lag_features.join(costs, list(DAY_KEY)), list(DAY_KEY))
    baseline = col(f"mean_{SBP}")
    return (
        with_market_means(
            enriched_df, cutoff, SBP, "wind_cover", "demand_mw", "plant_cost"
        )
        .filter(baseline.isNotNull())
        .select(
            *PERIOD,
            col(SBP).alias("actual_sbp"),
            baseline.alias("baseline_sbp"),
            clamp(
                col(SBP) - baseline, -_MAX_PRICE_DEVIATION, _MAX_PRICE_DEVIATION
            ).alias("label"),
            build_feature_vector(_build_features()),
        )
    )


def train_price_model(examples: DataFrame, cutoff: dt.date, path: str) -> None:
    """Fit a ridge regression in one pass over the examples before the cutoff, and save it."""
    train(
        examples,
        cutoff,
        LinearRegression(solver="normal", regParam=1e-2),
        path,
        (0.0,),
        len(_build_features()),
    )


def forecast_prices(examples: DataFrame, cutoff: dt.date, path: str) -> DataFrame:
    """Return the actual, baseline and predicted price for each period on or after the cutoff."""
    predicted = (col("baseline_sbp") + col("prediction")).alias("predicted_sbp")
    return score(examples, cutoff, path).select(
        *PERIOD, "actual_sbp", "baseline_sbp", predicted
    )
