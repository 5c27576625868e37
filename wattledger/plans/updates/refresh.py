"""Incrementally refresh the fact table with new, late-arriving and revised rows.

A row can arrive long after its ``published_at``, so progress is tracked by recording which input files
and quotes have been applied to the fact table.
"""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, now, timestamp_micros, unix_micros

from wattledger.operators.generation import filter_valid_readings
from wattledger.operators.joins import lookup
from wattledger.operators.periods import drop_null_keys
from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.fact.build import build_fact
from wattledger.schemas import COMMODITIES, DATE, DAY_KEY, FACT, LONG, TIMESTAMP, schema
from wattledger.sources.feeds import FEED_FILES_SCHEMA, FeedFiles, Feeds
from wattledger.sources.scratch import Scratch
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import FACT_POWER_MARKET, Warehouse

# A file is fully applied unless `held_from` is set, in which case rows published at or after it were deferred.
APPLIED_FILES = TableSpec(
    "fact_applied_files", schema(FEED_FILES_SCHEMA, held_from=TIMESTAMP)
)
APPLIED_QUOTES = TableSpec("fact_applied_quotes", COMMODITIES)
REFRESHED_DAYS = TableSpec(
    "fact_refreshed_days", schema(market_id=LONG, date=DATE, refreshed_at=TIMESTAMP)
)


@dataclass(frozen=True)
class RefreshReport:
    """Refresh summary: the number of new input files, whether a full rebuild ran, and the number of rows written."""

    new_files: int
    built_whole: bool
    rows: int


def refresh_fact(
    feeds: Feeds,
    warehouse: Warehouse,
    before: dt.datetime | None = None,
    params: MarketParams = DEFAULTS,
) -> RefreshReport:
    """Refresh the fact table to match a full build of the rows published ``before`` an optional timezone-aware cutoff.

    Only market-days with rows in new files, previously deferred rows or a changed quote are rebuilt,
    and only their months are rewritten. A full rebuild runs on the first call, and when an applied file
    has been modified or deleted, since its previous contents are unknown. Progress is recorded
    last, so an interrupted refresh is safe to rerun.
    """
    cutoff_filter = col("published_at") < before if before else lit(True)
    fact_table = warehouse.table(FACT_POWER_MARKET)
    applied_files_table = warehouse.table(APPLIED_FILES)
    with Scratch(warehouse.spark) as scratch:
        files_df = scratch.keep(feeds.files("price_records", "fuel_readings"))
        quotes_df = feeds.commodities()
        applied_files_df = applied_files_table.read().select(*FEED_FILES_SCHEMA.names)
        if (
            applied_files_df.isEmpty()
            or not applied_files_df.subtract(files_df).isEmpty()
        ):
            fact_df = build_fact(
                feeds.prices().filter(cutoff_filter),
                feeds.readings().filter(cutoff_filter),
                quotes_df,
                params,
            )
            report = RefreshReport(files_df.count(), True, fact_table.write(fact_df))
        else:
            new_files = tuple(
                files_df.subtract(applied_files_df).select("feed", "path").collect()
            )
            new_data_days_df = scratch.keep(
                _find_days_with_new_data(
                    feeds, new_files, applied_files_table.read(), cutoff_filter
                )
            )
            affected_days_df = scratch.keep(
                new_data_days_df.unionByName(
                    _find_changed_quote_days(quotes_df, warehouse)
                ).distinct()
            )
            # Distinct dates are few enough to collect, and literals let predicate pushdown skip old files.
            date_filter = col("date").isin(
                [
                    row.date
                    for row in affected_days_df.select("date").distinct().collect()
                ]
            )
            rebuilt_df = build_fact(
                lookup(
                    feeds.prices().filter(cutoff_filter & date_filter),
                    affected_days_df,
                    DAY_KEY,
                    "left_semi",
                ),
                feeds.readings().filter(cutoff_filter & date_filter),
                quotes_df.filter(date_filter),
                params,
            )
            report = RefreshReport(
                len(new_files),
                False,
                fact_table.replace_matching(rebuilt_df, DAY_KEY, affected_days_df),
            )
            warehouse.table(REFRESHED_DAYS).write(
                new_data_days_df.withColumn("refreshed_at", now()), "append"
            )
        warehouse.table(APPLIED_QUOTES).write(quotes_df)
        applied_files_table.write(files_df.withColumn("held_from", lit(before)))
    return report


def fact_with_refresh_flags(warehouse: Warehouse) -> DataFrame:
    """Return the fact table with a ``refreshed`` flag for days where a refresh found new prices or readings."""
    refreshed_days_df = (
        warehouse.table(REFRESHED_DAYS)
        .read()
        .groupBy(*DAY_KEY)
        .agg(F.max("refreshed_at").alias("last_refresh"))
    )
    joined_df = lookup(
        warehouse.table(FACT_POWER_MARKET).read(), refreshed_days_df, DAY_KEY
    )
    return joined_df.select(
        *FACT.names, col("last_refresh").isNotNull().alias("refreshed")
    )


def _find_days_with_new_data(
    feeds: Feeds,
    new_files: tuple[tuple[str, str], ...],
    applied_files_df: DataFrame,
    cutoff_filter: Column,
) -> DataFrame:
    pending_df = _union_prices_and_readings(
        FeedFiles(feeds.spark, feeds.folder, new_files)
    )
    previous_cutoff_micros = applied_files_df.agg(
        unix_micros(F.min("held_from"))
    ).first()[0]
    if previous_cutoff_micros is not None:
        pending_df = pending_df.unionByName(
            _union_prices_and_readings(feeds).filter(
                col("published_at") >= timestamp_micros(lit(previous_cutoff_micros))
            )
        )
    return pending_df.filter(cutoff_filter).select(*DAY_KEY).distinct()


def _union_prices_and_readings(feeds: Feeds) -> DataFrame:
    columns = (*DAY_KEY, "published_at")
    return (
        drop_null_keys(feeds.prices())
        .select(*columns)
        .unionByName(filter_valid_readings(feeds.readings()).select(*columns))
    )


def _find_changed_quote_days(quotes_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return days with an inserted, updated or deleted quote, detected as a row present in only one of the two tables."""
    version_counts_df = (
        quotes_df.unionByName(warehouse.table(APPLIED_QUOTES).read())
        .groupBy(*COMMODITIES.names)
        .count()
    )
    return version_counts_df.filter(col("count") == 1).select(*DAY_KEY)
