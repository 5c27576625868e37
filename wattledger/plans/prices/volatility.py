"""Moving averages, volatility, spikes and negative price episodes, using the latest price for each period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, median, sqrt, try_divide

from wattledger.functions.clock import (
    STANDARD_PERIODS_PER_DAY,
    truncate_to_month,
    slot_start,
)
from wattledger.operators.enrich import SBP
from wattledger.operators.periods import map_periods_to_slots, get_priced_periods
from wattledger.operators.rolling import with_trailing_stats
from wattledger.operators.runs import find_half_hour_runs, slots_to_spans
from wattledger.operators.smoothing import with_exponential_moments
from wattledger.schemas import MARKET_KEY, PERIOD

WEEK_SLOTS = 7 * STANDARD_PERIODS_PER_DAY

# Scale factor from median absolute deviation (MAD) to standard deviation, assuming normally distributed prices.
_MAD_TO_STDDEV = 1.4826


def compute_rolling_volatility(prices: DataFrame) -> DataFrame:
    """Compute each priced period's half-hourly change and trailing seven-day mean and standard deviation."""
    price_series = map_periods_to_slots(get_priced_periods(prices)).select(
        *MARKET_KEY, "slot", col(SBP).alias("sbp")
    )
    return with_trailing_stats(price_series, MARKET_KEY, "sbp", WEEK_SLOTS).select(
        *MARKET_KEY,
        slot_start("slot").alias("start_at"),
        "sbp",
        (col("sbp") - col("previous")).alias("sbp_change"),
        col("span_count").alias("week_periods"),
        col("span_mean").alias("week_avg"),
        col("span_stddev").alias("week_stddev"),
    )


def compute_ewma_baseline(prices: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute the exponentially weighted mean price and volatility over each market's full history."""
    return with_exponential_moments(get_priced_periods(prices), SBP, alpha).select(
        *PERIOD,
        col(SBP).alias("sbp"),
        col("ew_mean").alias("baseline"),
        sqrt("ew_variance").alias("volatility"),
    )


def detect_price_spikes(prices: DataFrame, min_score: float = 4.0) -> DataFrame:
    """Return periods whose price has a robust z-score above ``min_score`` within their market and month.

    With one row per period, each partition has about 1,500 rows, small enough for exact medians over a window.
    """
    month_window = Window.partitionBy(*MARKET_KEY, "month")
    deviation = col("sbp") - col("month_median")
    return (
        get_priced_periods(prices)
        .select(
            *PERIOD, col(SBP).alias("sbp"), truncate_to_month("date").alias("month")
        )
        .withColumn("month_median", median("sbp").over(month_window))
        .withColumn("month_mad", median(F.abs(deviation)).over(month_window))
        .withColumn("score", try_divide(deviation, _MAD_TO_STDDEV * col("month_mad")))
        .filter(col("score") > min_score)
        .drop("month")
    )


def find_negative_price_episodes(prices: DataFrame) -> DataFrame:
    """Find maximal runs of consecutive half-hours with negative prices, with their minimum and mean price."""
    negative_periods = map_periods_to_slots(
        get_priced_periods(prices).filter(col(SBP) < 0)
    )
    spans = slots_to_spans(negative_periods).withColumns(
        {"min_sbp": col(SBP), "sum_sbp": col(SBP)}
    )
    episodes = find_half_hour_runs(
        spans, MARKET_KEY, {"min_sbp": F.min, "sum_sbp": F.sum}
    )
    return episodes.withColumn("avg_sbp", col("sum_sbp") / col("periods")).drop(
        "sum_sbp"
    )
