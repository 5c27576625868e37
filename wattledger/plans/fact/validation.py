"""Data quality checks that each market must pass before publishing, and profiles for manual review."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from wattledger.errors import DataQualityError
from wattledger.functions.columns import all_not_null
from wattledger.operators.periods import drop_null_keys, aggregate_with_period_counts
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import BOOLEAN, DAY_KEY, LONG, MARKET_KEY, STRING, schema

log = logging.getLogger(__name__)

# Severity of each check, in evaluation order.
SEVERITIES = {
    "not_empty": "error",
    "null_keys": "error",
    "period_range": "error",
    "short_days": "warning",
}

CHECK_REPORT = schema(
    market_id=LONG,
    check_name=STRING,
    severity=STRING,
    violations=LONG,
    stops_run=BOOLEAN,
)


def build_daily_profile(fact: DataFrame, params: MarketParams = DEFAULTS) -> DataFrame:
    """Count rows and null, invalid and distinct periods per market and date, as input to the checks."""
    period = col("settlement_period")
    is_invalid = period.isNull() | ~period.between(
        params.first_period, params.last_period
    )
    return aggregate_with_period_counts(
        fact,
        DAY_KEY,
        null_periods=count_if(period.isNull()),
        bad_periods=count_if(is_invalid),
    )


def exclude_null_keys(profile: DataFrame) -> DataFrame:
    """Adjust a daily profile to exclude source rows with a null date or period."""
    null_count = col("null_periods")
    adjusted_counts = {
        name: col(name) - null_count
        for name in ("row_count", "null_periods", "bad_periods")
    }
    return profile.filter(
        all_not_null("date") & (col("row_count") > null_count)
    ).withColumns(adjusted_counts)


def check_markets(
    profile: DataFrame, markets: DataFrame, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Return one row per check for each market in a :func:`build_daily_profile` result or in ``markets``.

    ``not_empty`` fails if a market has no rows. ``null_keys`` counts null dates and periods,
    ``period_range`` counts rows with a null or out-of-range period, and ``short_days`` counts dates
    with too few distinct periods. ``stops_run`` flags a market's first failed error-level check.
    """
    daily_stats = profile.unionByName(
        markets.select(*MARKET_KEY), allowMissingColumns=True
    )
    null_dates = when(col("date").isNull(), col("row_count")).otherwise(0)
    violation_counts = daily_stats.groupBy(*MARKET_KEY).agg(
        (count("row_count") == 0).cast("long").alias("not_empty"),
        coalesce(F.sum(null_dates + col("null_periods")), lit(0)).alias("null_keys"),
        coalesce(F.sum("bad_periods"), lit(0)).alias("period_range"),
        count_if(
            all_not_null("date") & (col("periods") < params.min_day_periods)
        ).alias("short_days"),
    )
    error_checks = [
        name for name, severity in SEVERITIES.items() if severity == "error"
    ]
    first_error = coalesce(*(when(col(name) > 0, name) for name in error_checks))
    check_results = [
        struct(
            lit(name).alias("check_name"),
            lit(severity).alias("severity"),
            col(name).alias("violations"),
            first_error.eqNullSafe(name).alias("stops_run"),
        )
        for name, severity in SEVERITIES.items()
    ]
    return violation_counts.select(*MARKET_KEY, inline(array(*check_results)))


def enforce_checks(report: DataFrame, strict: bool = True) -> int:
    """Raise or log the failures in a :func:`check_markets` report, and return the number of failed markets.

    Failures raise ``DataQualityError`` if ``strict`` and are logged otherwise. Short days only log a warning.
    """
    failure = when(col("stops_run"), struct("market_id", "check_name", "violations"))
    short_day_violations = when(col("check_name") == "short_days", col("violations"))
    check_count, failed_count, first, short_day_count = report.agg(
        count("*"), count(failure), F.min(failure), F.sum(short_day_violations)
    ).first()
    if failed_count or not check_count:
        message = (
            f"{failed_count} markets fail; the first is {first.market_id}, with {first.violations} x {first.check_name}"
            if failed_count
            else "not_empty: the fact has no rows in any market"
        )
        if strict:
            raise DataQualityError(message)
        log.error(message)
    if short_day_count:
        log.warning("%d market-days are short of settlement periods", short_day_count)
    return failed_count


def short_days(profile: DataFrame, params: MarketParams = DEFAULTS) -> DataFrame:
    """Return the days in a daily profile with too few distinct periods. Days with no periods are not detected."""
    return (
        exclude_null_keys(profile)
        .filter(col("periods") < params.min_day_periods)
        .select(*DAY_KEY, "periods")
    )


def daily_row_counts(fact: DataFrame) -> DataFrame:
    """Count rows per market and day, including duplicates. A complete day normally has 48."""
    return (
        drop_null_keys(fact)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("row_count"))
        .orderBy(*DAY_KEY)
    )


def null_profile(fact: DataFrame) -> DataFrame:
    """Return one row of null counts for date, period and both prices. All four are null for empty input."""
    columns = {
        "null_date": "date",
        "null_settlement_period": "settlement_period",
        "null_sbp": "sbp_gbp_mwh",
        "null_ssp": "ssp_gbp_mwh",
    }
    return fact.agg(
        *(
            F.sum(col(source).isNull().cast("long")).alias(name)
            for name, source in columns.items()
        )
    )


def commodity_coverage(prices: DataFrame, commodities: DataFrame) -> DataFrame:
    """Count the fact rows and dates with missing gas or carbon prices per market."""
    daily_stats = (
        drop_null_keys(prices)
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("rows"))
        .join(commodities, list(DAY_KEY), "left")
    )
    is_missing_quote = ~all_not_null("gas_p_per_therm", "carbon_eur_per_tco2")
    price_cols = {
        "missing_gas": "gas_p_per_therm",
        "missing_carbon": "carbon_eur_per_tco2",
    }
    return daily_stats.groupBy(*MARKET_KEY).agg(
        F.sum("rows").alias("total_rows"),
        *(
            F.sum(nvl2(price_col, lit(0), "rows")).alias(name)
            for name, price_col in price_cols.items()
        ),
        count_if(is_missing_quote).alias("missing_dates"),
        bool_or(is_missing_quote).alias("any_missing"),
        bool_and(is_missing_quote).alias("all_missing"),
    )
