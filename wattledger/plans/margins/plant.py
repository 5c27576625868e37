"""Tail risk and dispatch value per MW of gas plant capacity, using the latest price for each period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, least

from wattledger.functions.clock import PERIOD_HOURS
from wattledger.functions.columns import all_not_null
from wattledger.operators.enrich import CSS, with_spreads
from wattledger.operators.periods import get_priced_periods
from wattledger.operators.ranking import rank_distinct_values, value_at_rank
from wattledger.operators.sequences import compute_optimal_schedule, max_drawdown
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import MARKET_KEY, PERIOD


def compute_period_spreads(
    prices: DataFrame, commodities: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Compute the clean spark spread for each period that has both a current price and a commodity quote."""
    return (
        with_spreads(get_priced_periods(prices), commodities, params)
        .select(*PERIOD, CSS)
        .filter(all_not_null(CSS))
    )


def compute_tail_risk(spreads: DataFrame, num_quantiles: int = 20) -> DataFrame:
    """Compute tail risk and maximum drawdown per market for a plant that runs continuously.

    The tail is the worst ``1 / num_quantiles`` of periods. ``css_at_risk`` is the highest spread in
    the tail and ``expected_shortfall`` is the tail's mean.
    """
    tail_size = ceil(col("total") / num_quantiles)
    tail_weight = least("tied", tail_size - col("below"))
    tail_stats = (
        rank_distinct_values(spreads, CSS, MARKET_KEY)
        .filter(col("below") < tail_size)
        .groupBy(*MARKET_KEY)
        .agg(
            F.max("total").alias("periods"),
            value_at_rank(CSS, tail_size).alias("css_at_risk"),
            (F.sum(col(CSS) * tail_weight) / F.sum(tail_weight)).alias(
                "expected_shortfall"
            ),
        )
    )
    return tail_stats.join(
        max_drawdown(spreads, col(CSS) * PERIOD_HOURS), list(MARKET_KEY)
    )


def compute_dispatch_value(spreads: DataFrame, start_cost: float = 40.0) -> DataFrame:
    """Compute the optimal dispatch schedule's profit in GBP per MW, with and without start-up costs."""
    return compute_optimal_schedule(spreads, col(CSS) * PERIOD_HOURS, start_cost)
