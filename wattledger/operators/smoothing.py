"""Exponentially weighted mean and variance, computed in parallel by month.

With ``d = value - mean``, the recurrence is ``mean += alpha * d`` and
``variance = (1 - alpha) * (variance + alpha * d * d)``. This equals the geometrically weighted mean
and variance of all values so far, so a block of updates can be applied to any initial state as one
weighted mixture. Blocks are aggregated independently, their summaries determine each block's exact
initial state, and cumulative sums then unroll the recurrence within all blocks in parallel.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    first,
    floor,
    lit,
    map_from_entries,
    min_by,
    row_number,
    struct,
)

from wattledger.functions.clock import truncate_to_month
from wattledger.schemas import MARKET_KEY

_MONTH_KEY = (*MARKET_KEY, "_month")
_BLOCK_KEY = (*_MONTH_KEY, "_part")

# Weights grow geometrically within a block. To avoid overflow, split a month before they exceed this power of 10.
_MAX_WEIGHT_DIGITS = 200


def with_exponential_moments(
    periods: DataFrame, value_col: str, alpha: float
) -> DataFrame:
    """Add ``ew_mean`` and ``ew_variance`` over each market's periods, initialised from the first value.

    The input must have one row per period. Missing periods do not reset or decay the state.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    max_block_size = int(_MAX_WEIGHT_DIGITS / -math.log10(decay))
    row_index = (
        row_number().over(
            Window.partitionBy(*_MONTH_KEY).orderBy("date", "settlement_period")
        )
        - 1
    )
    weighted_df = (
        periods.withColumn("_month", truncate_to_month("date"))
        .withColumn("_place", row_index)
        .withColumn("_part", floor(col("_place") / max_block_size))
        .withColumn("_weight", F.pow(decay, -(col("_place") % max_block_size + 1)))
    )

    running_window = (
        Window.partitionBy(*_BLOCK_KEY)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    initial = col("_starts")[col("_part")]
    weight = col("_weight")
    observed = col(value_col)
    mean = (
        initial["mean"]
        + F.sum(alpha * (observed - initial["mean"]) * weight).over(running_window)
        / weight
    )
    # The deviation from the updated mean equals the deviation from the previous mean times the decay.
    variance_increment = alpha * F.pow(observed - col("ew_mean"), 2) / decay
    variance = (
        initial["variance"] + F.sum(variance_increment * weight).over(running_window)
    ) / weight
    return (
        weighted_df.join(
            _compute_initial_states(weighted_df, value_col, decay),
            list(_MONTH_KEY),
            "left",
        )
        .withColumn("ew_mean", mean)
        .withColumn("ew_variance", variance)
        .select(*periods.columns, "ew_mean", "ew_variance")
    )


def _compute_initial_states(df: DataFrame, value_col: str, decay: float) -> DataFrame:
    weight = col("_weight")
    window = Window.partitionBy(*_BLOCK_KEY)
    with_mean = df.withColumn(
        "_centre",
        F.sum(weight * col(value_col)).over(window) / F.sum(weight).over(window),
    )
    block_stats = with_mean.groupBy(*_BLOCK_KEY).agg(
        min_by(value_col, "_place").alias("opening"),
        F.pow(decay, count("*")).alias("survives"),
        F.max("_centre").alias("mean"),
        (
            F.sum(weight * F.pow(col(value_col) - col("_centre"), 2)) / F.sum(weight)
        ).alias("variance"),
    )
    market_window = Window.partitionBy(*MARKET_KEY).orderBy("_month", "_part")
    stats_list = collect_list(struct("survives", "mean", "variance"))
    history = block_stats.select(
        *_BLOCK_KEY,
        first("opening").over(market_window).alias("origin"),
        stats_list.over(market_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "earlier"
        ),
    )
    initial = aggregate(
        "earlier", _state_struct(col("origin"), lit(0.0)), _update_state
    )
    return history.groupBy(*_MONTH_KEY).agg(
        map_from_entries(collect_list(struct("_part", initial))).alias("_starts")
    )


def _state_struct(mean: Column, variance: Column) -> Column:
    return struct(mean.alias("mean"), variance.alias("variance"))


def _update_state(state: Column, block: Column) -> Column:
    old_weight = block["survives"]
    new_weight = 1 - block["survives"]
    delta = block["mean"] - state["mean"]
    variance = (
        old_weight * state["variance"]
        + new_weight * block["variance"]
        + old_weight * new_weight * delta * delta
    )
    return _state_struct(state["mean"] + new_weight * delta, variance)
