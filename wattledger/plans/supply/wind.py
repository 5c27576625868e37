"""Wind ramps, capture prices, and the effect of wind on prices and gas-plant margins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from wattledger.functions.clock import (
    PERIOD_HOURS,
    month_label,
    truncate_to_month,
    settlement_date_at,
    slot_start,
)
from wattledger.functions.columns import all_not_null, clamp
from wattledger.operators.enrich import CSS, SBP
from wattledger.operators.generation import compute_wind_output
from wattledger.operators.periods import map_periods_to_slots, get_priced_periods
from wattledger.operators.ranking import with_centred_rank
from wattledger.schemas import MARKET_KEY, PERIOD
from wattledger.sources.scratch import materialise

_MONTH_KEY = [*MARKET_KEY, "month"]
_RAMP_TIE_TOLERANCE_MW = 1e-9


def wind_band_spreads(fact: DataFrame) -> DataFrame:
    """Aggregate price, negative-price counts and margin per market and 10-point wind share band (0 to 90)."""
    band = (10 * floor(clamp(col("wind_pct"), 0, 90) / 10)).cast("int")
    return (
        fact.filter(all_not_null("wind_pct"))
        .groupBy(*MARKET_KEY, band.alias("wind_band"))
        .agg(
            count("*").alias("row_count"),
            avg(SBP).alias("avg_sbp"),
            avg(CSS).alias("avg_css"),
            count_if(col(SBP) < 0).alias("negative_rows"),
            count_if(col(CSS) > 0).alias("profitable_rows"),
        )
    )


def compute_capture_prices(prices: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the wind-output-weighted price and its ratio to the unweighted mean price, per market and month."""
    monthly_stats = (
        get_priced_periods(prices)
        .join(compute_wind_output(readings), list(PERIOD))
        .groupBy(*MARKET_KEY, truncate_to_month("date").alias("month"))
        .agg(
            count("*").alias("periods"),
            (F.sum("wind_mw") * PERIOD_HOURS).alias("wind_mwh"),
            avg(SBP).alias("avg_sbp"),
            try_divide(F.sum(col(SBP) * col("wind_mw")), F.sum("wind_mw")).alias(
                "capture_price"
            ),
        )
    )
    return monthly_stats.withColumns(
        {
            "month": month_label("month"),
            "capture_rate": try_divide("capture_price", "avg_sbp"),
        }
    )


def find_steepest_ramps(readings: DataFrame, lag_slots: int = 8) -> DataFrame:
    """Find each market-month's largest wind rise and fall over exactly ``lag_slots`` half-hours; ties go to the earliest.

    The last periods of a month are copied into the next, so each month can be windowed independently.
    """
    period_month = truncate_to_month("date")
    ramp_end_month = truncate_to_month(
        settlement_date_at(slot_start(col("slot") + lag_slots))
    )
    months = explode(array_distinct(array(period_month, ramp_end_month)))
    lag_window = (
        Window.partitionBy(*_MONTH_KEY)
        .orderBy("slot")
        .rangeBetween(-lag_slots, -lag_slots)
    )
    change = col("change_mw")
    magnitude = F.abs("change_mw")
    ramps = (
        map_periods_to_slots(compute_wind_output(readings))
        .withColumn("month", months)
        .withColumn("change_mw", col("wind_mw") - F.max("wind_mw").over(lag_window))
        .filter((col("month") == period_month) & (change != 0))
        .withColumn("direction", when(change > 0, "up").otherwise("down"))
        .withColumn(
            "greatest",
            F.max(magnitude).over(Window.partitionBy(*_MONTH_KEY, "direction")),
        )
    )
    steepest = (
        ramps.filter(col("greatest") - magnitude <= _RAMP_TIE_TOLERANCE_MW)
        .groupBy(*_MONTH_KEY, "direction")
        .agg(
            F.min(
                struct(slot_start("slot").alias("start_at"), "wind_mw", "change_mw")
            ).alias("ramp")
        )
    )
    return steepest.select(
        *MARKET_KEY, month_label("month").alias("month"), "direction", "ramp.*"
    )


def signal_correlations(fact: DataFrame) -> DataFrame:
    """Correlate wind share with price (Pearson and Spearman) and spread (Pearson), per market and month.

    A correlation is null if either variable is constant.
    """
    observations = materialise(
        fact.filter(all_not_null("wind_pct", CSS)).select(
            *MARKET_KEY, truncate_to_month("date").alias("month"), "wind_pct", SBP, CSS
        )
    ).filter(all_not_null(*_MONTH_KEY))
    pearson_corrs = observations.groupBy(*_MONTH_KEY).agg(
        count("*").alias("row_count"),
        _pearson("wind_pct", SBP).alias("wind_price_corr"),
        _pearson("wind_pct", CSS).alias("wind_css_corr"),
    )

    ranked = observations.groupBy(*_MONTH_KEY, "wind_pct", SBP).agg(
        count("*").alias("copies")
    )
    ranked = with_centred_rank(ranked, "wind_pct", _MONTH_KEY, "copies", "wind_rank")
    ranked = with_centred_rank(ranked, SBP, _MONTH_KEY, "copies", "price_rank")
    weight = col("copies")
    wind_rank = col("wind_rank")
    price_rank = col("price_rank")
    denominator = sqrt(
        F.sum(weight * wind_rank * wind_rank) * F.sum(weight * price_rank * price_rank)
    )
    spearman_corrs = ranked.groupBy(*_MONTH_KEY).agg(
        try_divide(F.sum(weight * wind_rank * price_rank), denominator).alias(
            "wind_price_rank_corr"
        )
    )
    return pearson_corrs.join(spearman_corrs, _MONTH_KEY).withColumn(
        "month", month_label("month")
    )


def _pearson(left: str, right: str) -> Column:
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_vary,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )
