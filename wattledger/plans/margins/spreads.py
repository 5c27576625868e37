"""Load block, attribution and scenario analysis of clean spark spreads. Inputs are fact table rows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    explode,
    expr,
    inline,
    lag,
    lit,
    try_divide,
    when,
)

from wattledger.functions.clock import (
    PERIOD_HOURS,
    is_weekend,
    month_label,
    truncate_to_month,
)
from wattledger.functions.columns import all_not_null
from wattledger.operators.enrich import CSS, SBP
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import MARKET_KEY

GAS = "gas_gbp_mwh"
CARBON = "carbon_gbp_mwh"

# The peak block of the wholesale market: 07:00 to 19:00 on weekdays.
PEAK_PERIODS = (15, 38)


def compute_load_block_spreads(fact: DataFrame) -> DataFrame:
    """Compute monthly price, spread and break-even heat rate for peak, off-peak and baseload (all periods)."""
    is_peak = ~is_weekend("date") & col("settlement_period").between(*PEAK_PERIODS)
    sum_exprs = [F.sum(name).alias(name) for name in (SBP, CSS, GAS, CARBON)]
    block_totals = (
        fact.filter(all_not_null(CSS))
        .groupBy(
            *MARKET_KEY,
            truncate_to_month("date").alias("month"),
            when(is_peak, "peak").otherwise("offpeak").alias("block"),
        )
        .agg(count("*").alias("row_count"), *sum_exprs)
        .withColumn("load_block", explode(array("block", lit("baseload"))))
    )
    row_count = F.sum("row_count")
    return block_totals.groupBy(
        *MARKET_KEY, month_label("month").alias("month"), "load_block"
    ).agg(
        row_count.alias("row_count"),
        (F.sum(SBP) / row_count).alias("avg_sbp"),
        (F.sum(CSS) / row_count).alias("avg_css"),
        try_divide(F.sum(SBP) - F.sum(CARBON), F.sum(GAS)).alias("implied_heat_rate"),
    )


def attribute_spread_changes(
    fact: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Decompose the change in mean spread from the previous calendar month into power, gas and carbon effects."""
    terms = {
        "css_change": col(CSS),
        "power_effect": col(SBP),
        "gas_effect": -params.heat_rate * col(GAS),
        "carbon_effect": -col(CARBON),
    }
    monthly_means = (
        fact.filter(all_not_null(CSS))
        .groupBy(*MARKET_KEY, truncate_to_month("date").alias("month"))
        .agg(*(avg(term).alias(name) for name, term in terms.items()))
    )
    window = Window.partitionBy(*MARKET_KEY).orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    change_exprs = [
        when(is_consecutive, col(name) - lag(name).over(window)).alias(name)
        for name in terms
    ]
    monthly_changes = monthly_means.select(
        *MARKET_KEY, "month", col("css_change").alias("avg_css"), *change_exprs
    )
    return monthly_changes.withColumn("month", month_label("month"))


def spread_scenarios(
    fact: DataFrame,
    heat_rates: Sequence[float] = (1.7, 1.9, 2.1, 2.6),
    gas_pcts: Sequence[int] = (50, 100, 150),
    carbon_pcts: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Evaluate each market's historical spreads for every combination of heat rate and gas and carbon price level.

    ``margin_gbp_per_mw`` is the margin per MW from running whenever the spread is positive. All
    scenarios are computed as columns in a single aggregation to avoid duplicating fact rows.
    """
    outcomes = array(
        *(
            _scenario_outcome(*scenario)
            for scenario in product(heat_rates, gas_pcts, carbon_pcts)
        )
    )
    market_outcomes = (
        fact.filter(all_not_null(CSS))
        .groupBy(*MARKET_KEY)
        .agg(outcomes.alias("outcomes"))
    )
    return market_outcomes.select(*MARKET_KEY, inline("outcomes"))


def _scenario_outcome(heat_rate: float, gas_pct: int, carbon_pct: int) -> Column:
    spread_template = (
        f"{{}} - {heat_rate}D * {{}} * {gas_pct:d} / 100 - {{}} * {carbon_pct:d} / 100"
    )
    row_spread = spread_template.format(SBP, GAS, CARBON)
    avg_spread = spread_template.format(f"avg({SBP})", f"avg({GAS})", f"avg({CARBON})")
    return expr(
        f"""struct({heat_rate}D AS heat_rate, {gas_pct} AS gas_pct, {carbon_pct} AS carbon_pct,
                   count(*) AS row_count, {avg_spread} AS avg_css, count_if({row_spread} > 0) AS profitable_rows,
                   sum(greatest({row_spread}, 0)) * {PERIOD_HOURS}D AS margin_gbp_per_mw)"""
    )
