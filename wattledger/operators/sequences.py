"""Order-dependent aggregations over each market's full sequence of settlement periods.

Each month is pre-aggregated in parallel into a small summary with the state that later months need.
Only these summaries are then combined in order per market. Inputs must have one row per period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from wattledger.functions.clock import truncate_to_month
from wattledger.schemas import MARKET_KEY

_MONTH_KEY = (*MARKET_KEY, "_month")


def max_drawdown(periods: DataFrame, gain: Column) -> DataFrame:
    """Compute each market's maximum drawdown of cumulative ``gain``, with an initial peak of 0."""
    month_window = Window.partitionBy(*_MONTH_KEY).orderBy("date", "settlement_period")
    monthly_stats = (
        periods.withColumn("_month", truncate_to_month("date"))
        .withColumn("level", F.sum(gain).over(month_window))
        .withColumn("fall", F.max("level").over(month_window) - col("level"))
        .groupBy(*_MONTH_KEY)
        .agg(
            F.sum(gain).alias("net"),
            F.max("level").alias("high"),
            F.min("level").alias("low"),
            F.max("fall").alias("inner_fall"),
        )
    )
    prior_months = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy("_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_opening = monthly_stats.withColumn(
        "opening", coalesce(F.sum("net").over(prior_months), lit(0.0))
    )
    prior_peak = greatest(
        F.max(col("opening") + col("high")).over(prior_months), lit(0.0)
    )
    drawdowns = with_opening.withColumn(
        "fall", greatest("inner_fall", prior_peak - col("opening") - col("low"))
    )
    return drawdowns.groupBy(*MARKET_KEY).agg(F.max("fall").alias("max_drawdown"))


def compute_optimal_schedule(
    periods: DataFrame, gain: Column, start_cost: float
) -> DataFrame:
    """Compute each market's maximum on/off schedule profit: ``gain`` per running period minus start costs.

    The unit is initially off. Returns ``periods``, ``best_profit`` and ``free_start_profit`` (the
    profit with no start cost). Each month is summarised by its maximum profit for every pair of
    initial and final states.
    """

    def state_struct(off: Column, on: Column) -> Column:
        return struct(off.alias("off"), on.alias("on"))

    def merge_period(acc: Column, period: Column) -> Column:
        on = greatest(acc["on"], acc["off"] - start_cost) + period["gain"]
        return state_struct(greatest(acc["off"], acc["on"]), on)

    def merge_month(acc: Column, month: Column) -> Column:
        off = greatest(
            acc["off"] + month["if_off"]["off"], acc["on"] + month["if_on"]["off"]
        )
        on = greatest(
            acc["off"] + month["if_off"]["on"], acc["on"] + month["if_on"]["on"]
        )
        return state_struct(off, on)

    neg_inf, zero = lit(float("-inf")), lit(0.0)
    initial_off = state_struct(zero, neg_inf)
    initial_on = state_struct(neg_inf, zero)
    sorted_periods = sort_array(
        collect_list(struct("date", "settlement_period", gain.alias("gain")))
    )
    monthly_stats = periods.groupBy(
        *MARKET_KEY, truncate_to_month("date").alias("_month")
    ).agg(
        count("*").alias("periods"),
        F.sum(greatest(gain, zero)).alias("free_start_profit"),
        aggregate(sorted_periods, initial_off, merge_period).alias("if_off"),
        aggregate(sorted_periods, initial_on, merge_period).alias("if_on"),
    )
    sorted_months = sort_array(collect_list(struct("_month", "if_off", "if_on")))
    best_profit = aggregate(
        sorted_months,
        initial_off,
        merge_month,
        lambda acc: greatest(acc["off"], acc["on"]),
    )
    return monthly_stats.groupBy(*MARKET_KEY).agg(
        F.sum("periods").alias("periods"),
        # The sums add gains in different orders, so cap best_profit to guard against floating-point error.
        least(best_profit, F.sum("free_start_profit")).alias("best_profit"),
        F.sum("free_start_profit").alias("free_start_profit"),
    )
