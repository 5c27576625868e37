"""Validate the fact table per market and publish the markets that pass."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators import dealing
from wattledger.operators.joins import lookup
from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.fact import validation
from wattledger.plans.fact.build import build_fact
from wattledger.schemas import DATE, DAY_KEY, LONG, MARKET_KEY, schema
from wattledger.sources.scratch import Scratch
from wattledger.sources.tables import Partition, TableSpec
from wattledger.sources.warehouse import FACT_POWER_MARKET, Warehouse

FACT_CHECKS = TableSpec("fact_checks", validation.CHECK_REPORT, order=MARKET_KEY)
FACT_SHORT_DAYS = TableSpec(
    "fact_short_days", schema(market_id=LONG, date=DATE, periods=LONG), order=DAY_KEY
)


@dataclass(frozen=True)
class PublishReport:
    """Counts of published rows and of markets that failed validation."""

    rows: int
    failed_markets: int


def publish_fact(
    prices: DataFrame,
    readings: DataFrame,
    commodities: DataFrame,
    warehouse: Warehouse,
    params: MarketParams = DEFAULTS,
    strict: bool = False,
) -> PublishReport:
    """Overwrite the published rows of each market that passes validation, leaving other markets unchanged.

    ``fact_checks`` records why a market failed, and ``fact_short_days`` lists the days that triggered a
    warning. With ``strict``, any failed market aborts the entire publish. The checks only use key
    columns, which come from the prices, so they run first and the fact table is built only once.

    Row counts from validation also allow the joins and the write to run in the same tasks. If a market-day
    is too large for one task, the build falls back to skew-tolerant joins and an extra shuffle by date.
    """
    checks_table = warehouse.table(FACT_CHECKS)
    with Scratch(warehouse.spark) as scratch:
        raw_profile = scratch.keep(validation.build_daily_profile(prices, params))
        profile = validation.exclude_null_keys(raw_profile)
        markets = raw_profile.select(*MARKET_KEY).unionByName(
            commodities.select(*MARKET_KEY)
        )
        checks_table.write(validation.check_markets(profile, markets, params))
        warehouse.table(FACT_SHORT_DAYS).write(validation.short_days(profile, params))
        failed_count = validation.enforce_checks(checks_table.read(), strict)

        # Materialise the market list so that Spark has accurate size statistics and can broadcast it if small.
        failed_markets = scratch.keep(
            checks_table.read().filter("stops_run").select(*MARKET_KEY)
        )
        valid_days = lookup(profile, failed_markets, MARKET_KEY, "left_anti")
        date_stats = (
            valid_days.groupBy("date")
            .agg(F.sum("row_count"), F.max("row_count"))
            .collect()
        )
        rows_by_date = {date: row_count for date, row_count, _ in date_stats}
        is_skewed = any(max_rows > dealing.TASK_ROWS for _, _, max_rows in date_stats)
        join = (
            lookup
            if is_skewed
            else dealing.DatePartitioner(
                warehouse.spark, rows_by_date, MARKET_KEY
            ).lookup
        )
        fact = build_fact(
            lookup(prices, failed_markets, MARKET_KEY, "left_anti"),
            readings,
            commodities,
            params,
            join,
        )
        months = {Partition(date.replace(day=1)) for date in rows_by_date}
        valid_markets = scratch.keep(valid_days.select(*MARKET_KEY).distinct())
        warehouse.table(FACT_POWER_MARKET).replace_matching(
            fact, MARKET_KEY, valid_markets, landing_in=months, regroup=is_skewed
        )
    return PublishReport(sum(rows_by_date.values()), failed_count)
