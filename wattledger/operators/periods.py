"""Deduplicate raw records and their revisions to one value per settlement period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    max_by,
    size,
    sort_array,
    stddev_pop,
    struct,
)

from wattledger.functions.clock import (
    STANDARD_PERIODS_PER_DAY,
    first_slot,
    is_valid_period,
)
from wattledger.functions.columns import all_not_null
from wattledger.functions.period_sets import period_bit, period_word_index
from wattledger.schemas import DAY_KEY, PERIOD

PUBLICATION_ORDER = ("published_at", "record_id")


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null market, date or period."""
    return df.filter(all_not_null(*PERIOD))


def latest(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value_cols`` of the latest row for each key, according to the ``order`` columns.

    Uses an aggregate instead of a window, so each task shuffles only one row per key.
    """
    latest_values = max_by(struct(*value_cols), struct(*order))
    return (
        df.groupBy(*keys).agg(latest_values.alias("_newest")).select(*keys, "_newest.*")
    )


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest published buy and sell prices for each period, even if they are null."""
    return latest(
        drop_null_keys(prices),
        PERIOD,
        PUBLICATION_ORDER,
        ["sbp_gbp_mwh", "ssp_gbp_mwh"],
    )


def get_priced_periods(prices: DataFrame) -> DataFrame:
    """Return each period's latest published buy price (``sbp_gbp_mwh``), dropping periods where it is null."""
    return latest(
        drop_null_keys(prices), PERIOD, PUBLICATION_ORDER, ["sbp_gbp_mwh"]
    ).filter(all_not_null("sbp_gbp_mwh"))


def get_latest_demand(demand: DataFrame) -> DataFrame:
    """Return each period's latest published ``demand_mw``, dropping periods where it is null."""
    return latest(
        drop_null_keys(demand), PERIOD, PUBLICATION_ORDER, ["demand_mw"]
    ).filter(all_not_null("demand_mw"))


def map_periods_to_slots(periods: DataFrame) -> DataFrame:
    """Keep rows whose settlement period is valid for their date, and add the corresponding ``slot``."""
    valid_periods = periods.filter(is_valid_period("date", "settlement_period"))
    return valid_periods.withColumn(
        "slot", first_slot("date") + col("settlement_period") - 1
    )


def aggregate_with_period_counts(
    df: DataFrame, group_cols: Sequence[str], **additive_aggs: Column
) -> DataFrame:
    """Compute ``row_count``, the number of distinct non-null ``periods`` and any extra counts or sums per group."""
    period_count = coalesce(bit_count(bit_or(period_bit("settlement_period"))), lit(0))
    measures = {"row_count": count("*"), "periods": period_count, **additive_aggs}
    partial_aggs = df.groupBy(*group_cols, period_word_index("settlement_period")).agg(
        *(measures[name].alias(name) for name in measures)
    )
    return partial_aggs.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def build_daily_price_curves(prices: DataFrame) -> DataFrame:
    """Build a price curve for each market-day with prices for all of periods 1..48.

    Returns the prices in period order as ``curve``, with their ``mean`` and population standard ``deviation``.
    """
    standard_periods = get_priced_periods(prices).filter(
        col("settlement_period").between(1, STANDARD_PERIODS_PER_DAY)
    )
    points = sort_array(collect_list(struct("settlement_period", "sbp_gbp_mwh")))
    curves = standard_periods.groupBy(*DAY_KEY).agg(
        points["sbp_gbp_mwh"].alias("curve"),
        avg("sbp_gbp_mwh").alias("mean"),
        stddev_pop("sbp_gbp_mwh").alias("deviation"),
    )
    return curves.filter(size("curve") == STANDARD_PERIODS_PER_DAY)
