"""Peak demand periods and price statistics by residual demand (demand net of wind)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    datediff,
    expr,
    forall,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wattledger.operators.enrich import SBP
from wattledger.operators.generation import compute_wind_output
from wattledger.operators.periods import get_latest_demand, get_priced_periods
from wattledger.operators.ranking import top_n_per_group, with_ranks
from wattledger.schemas import DAY_KEY, MARKET_KEY, PERIOD


def compute_net_demand_deciles(
    prices: DataFrame, readings: DataFrame, demand: DataFrame
) -> DataFrame:
    """Aggregate prices per market and decile of demand net of wind, with decile 1 the lowest."""
    periods = (
        get_priced_periods(prices)
        .join(get_latest_demand(demand), list(PERIOD))
        .join(compute_wind_output(readings), list(PERIOD))
        .select(*PERIOD, SBP, (col("demand_mw") - col("wind_mw")).alias("residual"))
    )
    ranked = with_ranks(
        periods, "residual", MARKET_KEY, ties=["date", "settlement_period"]
    )
    return ranked.groupBy(
        *MARKET_KEY, expr("int(10 * below div total + 1)").alias("decile")
    ).agg(
        count("*").alias("periods"),
        avg("residual").alias("avg_residual_mw"),
        avg(SBP).alias("avg_sbp"),
        F.max(SBP).alias("max_sbp"),
    )


def find_peak_periods(
    demand: DataFrame, prices: DataFrame, num_peaks: int = 3, min_gap_days: int = 10
) -> DataFrame:
    """Return each market's top ``num_peaks`` demand periods and their prices, with at least ``min_gap_days`` full days between them.

    Peaks are selected greedily by descending demand, with ties going to the earliest period. Only a
    daily maximum can be selected, and each selection excludes at most ``2 * min_gap_days + 1`` days,
    so only a small number of top days need to be considered.
    """
    sort_key = struct(
        (-col("demand_mw")).alias("shortfall"), "date", "settlement_period", "demand_mw"
    )
    daily_peaks = (
        get_latest_demand(demand).groupBy(*DAY_KEY).agg(F.min(sort_key).alias("peak"))
    )
    candidates = top_n_per_group(
        daily_peaks, MARKET_KEY, ["peak"], (num_peaks - 1) * (2 * min_gap_days + 1) + 1
    )

    def append_if_eligible(acc: Column, candidate: Column) -> Column:
        is_separated = forall(
            acc,
            lambda peak: F.abs(datediff(candidate["date"], peak["date"]))
            > min_gap_days,
        )
        return when(
            (size(acc) < num_peaks) & is_separated, concat(acc, array(candidate))
        ).otherwise(acc)

    candidate_lists = candidates.groupBy(*MARKET_KEY).agg(
        sort_array(collect_list("peak")).alias("days")
    )
    selected_peaks = aggregate("days", F.slice("days", 1, 1), append_if_eligible)
    exploded = candidate_lists.select(
        *MARKET_KEY, posexplode(selected_peaks).alias("place", "peak")
    )
    peaks = exploded.select(*MARKET_KEY, (col("place") + 1).alias("peak_no"), "peak.*")
    return peaks.join(get_priced_periods(prices), list(PERIOD), "left").select(
        *MARKET_KEY, "peak_no", "date", "settlement_period", "demand_mw", SBP
    )
