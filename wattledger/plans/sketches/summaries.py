"""Bounded-size summaries that are built map-side and then merged."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from wattledger.functions.clock import month_label, truncate_to_month
from wattledger.functions.columns import all_not_null
from wattledger.operators.enrich import CSS, SBP
from wattledger.operators.generation import (
    filter_valid_readings,
    normalized_fuel_name,
    wind_share,
)
from wattledger.operators.periods import get_priced_periods
from wattledger.schemas import BINARY, DATE, LONG, MARKET_KEY, PERIOD, schema
from wattledger.sources.tables import TableSpec

SPREAD_SKETCHES = TableSpec(
    "spread_sketches", schema(market_id=LONG, month=DATE, row_count=LONG, sketch=BINARY)
)

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# A KLL sketch of this size takes about 20 KB and has a worst-case rank error of about 0.4%.
_KLL_SIZE = 800
# A theta sketch retains the 2 ** _THETA_BITS smallest hashes, giving a standard error of 0.8%. Unlike
# HyperLogLog, its estimate depends only on the set of values and not on their order.
_THETA_BITS = 14


def _explode_month_and_all() -> Column:
    return explode(array(month_label("month"), lit("all")))


def estimate_price_duration(fact: DataFrame) -> DataFrame:
    """Return, per market, an observed price exceeded about p% of the time for each p from 1 to 99."""
    probabilities = [(100 - exceed_pct) / 100 for exceed_pct in range(1, 100)]
    market_percentiles = (
        fact.filter(all_not_null(SBP))
        .groupBy(*MARKET_KEY)
        .agg(
            count("*").alias("row_count"),
            percentile_approx(SBP, probabilities, _PERCENTILE_ACCURACY).alias("prices"),
        )
    )
    points = market_percentiles.select(
        *MARKET_KEY, "row_count", posexplode("prices").alias("place", "price")
    )
    return points.select(
        *MARKET_KEY, (col("place") + 1).alias("exceed_pct"), "row_count", "price"
    )


def build_spread_sketches(fact: DataFrame) -> DataFrame:
    """Build a mergeable KLL quantile sketch of the clean spark spread for each market and month."""
    return (
        fact.filter(all_not_null(CSS))
        .groupBy(*MARKET_KEY, truncate_to_month("date").alias("month"))
        .agg(
            count("*").alias("row_count"),
            kll_sketch_agg_double(CSS, _KLL_SIZE).alias("sketch"),
        )
    )


def estimate_spread_quantiles(
    sketches: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Merge the sketches across markets and estimate quantiles per month and overall (month ``all``)."""
    merged = (
        sketches.withColumn("month", _explode_month_and_all())
        .groupBy("month")
        .agg(
            F.sum("row_count").alias("row_count"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    points = arrays_zip(
        lit(list(percentiles)).alias("pct"), quantiles.alias("css_quantile")
    )
    return merged.select("month", "row_count", inline(points)).select(
        "month", "pct", "row_count", "css_quantile"
    )


def estimate_fuel_coverage(readings: DataFrame) -> DataFrame:
    """Estimate each fuel's distinct market and market-period counts, per month and overall (month ``all``)."""
    monthly_sketches = (
        filter_valid_readings(readings)
        .groupBy(
            normalized_fuel_name().alias("fuel"),
            truncate_to_month("date").alias("month"),
        )
        .agg(
            count("*").alias("readings"),
            theta_sketch_agg("market_id", _THETA_BITS).alias("markets"),
            theta_sketch_agg(xxhash64(*PERIOD), _THETA_BITS).alias("market_periods"),
        )
    )
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _THETA_BITS)).alias(name)
        for name in ("markets", "market_periods")
    ]
    return (
        monthly_sketches.withColumn("month", _explode_month_and_all())
        .groupBy("fuel", "month")
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def sample_scatter_points(
    prices: DataFrame, readings: DataFrame, sample_size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` periods per market and month; ``weight`` is how many periods each row represents.

    Periods are ordered by a hash of their key, so the sample is uniform and deterministic.
    """
    wind_shares = wind_share(readings).filter(all_not_null("wind_pct"))
    points = (
        get_priced_periods(prices)
        .join(wind_shares, list(PERIOD))
        .withColumn("month", truncate_to_month("date"))
    )
    sample_window = Window.partitionBy(*MARKET_KEY, "month").orderBy(
        xxhash64(*PERIOD, lit(seed)), "date", "settlement_period"
    )
    stratum_size = count("*").over(
        sample_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = points.withColumns(
        {
            "place": row_number().over(sample_window),
            "weight": stratum_size / least(stratum_size, lit(sample_size)),
        }
    )
    return ranked.filter(col("place") <= sample_size).select(
        *PERIOD, SBP, "wind_pct", "weight"
    )
