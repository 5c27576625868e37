"""Entry points that run the fact table builds, checks, views and reports on a directory of stored feeds."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattledger.operators import generation
from wattledger.operators.enrich import with_spreads
from wattledger.operators.joins import sort_rows
from wattledger.operators.periods import drop_null_keys
from wattledger.plans.fact import build, flow, publish, reports, validation, views
from wattledger.plans.ingest.landing import land_quotes, land_responses
from wattledger.plans.ingest.queries import FIRST_DAY, LAST_DAY
from wattledger.schemas import INT, PERIOD, schema
from wattledger.sources.feeds import Feeds
from wattledger.sources.quotes import CARBON, GAS
from wattledger.sources.responses import DATASETS
from wattledger.sources.warehouse import FACT_POWER_MARKET, Warehouse

EVENING_PEAK = (33, 38)
FIRST_BUILD_BEFORE = dt.datetime(2026, 4, 1, tzinfo=dt.UTC)


def market_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table of prices, wind share, costs and spreads, and return it in time order."""
    table = Warehouse.scratch(spark).table(FACT_POWER_MARKET)
    table.write(build.build_fact_from_feeds(Feeds(spark, data_dir)))
    return sort_rows(table.read(), PERIOD)


def market_fact_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the SQL script, which keeps rows with null keys."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    inputs = feeds.prices(), feeds.readings(), feeds.commodities()
    build.rebuild_with_sql(
        *inputs, warehouse, catalog_name=f"scratch_{FACT_POWER_MARKET.name}"
    )
    return warehouse.table(FACT_POWER_MARKET).read()


def publish_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table, validate it per market, and publish only the markets that pass."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    publish.publish_fact(
        feeds.prices(), feeds.readings(), feeds.commodities(), warehouse
    )
    return warehouse.table(FACT_POWER_MARKET).read()


def raw_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from archived responses and quote files to the published fact table and its views."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    archive = land_responses(feeds, warehouse, *DATASETS)
    gas_path = land_quotes(feeds, warehouse, GAS)
    carbon_path = land_quotes(feeds, warehouse, CARBON)
    flow.run_flow(
        archive,
        gas_path,
        carbon_path,
        warehouse,
        run_id="first-load",
        database="scratch_first_load",
    )
    return warehouse.table(FACT_POWER_MARKET).read()


def fact_range_lookup(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = FIRST_DAY,
    end_date: dt.date = LAST_DAY,
    period_range: tuple[int, int] = EVENING_PEAK,
) -> DataFrame:
    """Write the full fact table ordered by date and period, then read back one date and period range."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(FACT_POWER_MARKET).write(
        build.build_fact_from_feeds(Feeds(spark, data_dir))
    )
    return build.read_range(warehouse, start_date, end_date, *period_range)


def wind_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total generation, wind generation and wind share for every settlement period."""
    return generation.wind_share(Feeds(spark, data_dir).readings())


def price_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the price-duration curve: all buy prices, ranked in descending order."""
    return views.register_view(
        drop_null_keys(Feeds(spark, data_dir).prices()), "price_duration"
    )


def negative_price_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the view of rows with negative prices, including their spread and costs."""
    feeds = Feeds(spark, data_dir)
    return views.register_view(
        with_spreads(drop_null_keys(feeds.prices_below(0)), feeds.commodities()),
        "negative_price_events",
    )


def carbon_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the five-number summary of carbon cost across the fact table."""
    return views.register_view(
        build.build_spreads_from_feeds(Feeds(spark, data_dir)), "carbon_quartiles"
    )


def serve_fact_views(
    spark: SparkSession, data_dir: str, initial_cutoff: dt.datetime = FIRST_BUILD_BEFORE
) -> DataFrame:
    """Create the views once and return the metrics another session reads before and after a fact table overwrite."""
    feeds = Feeds(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    database = "scratch_dashboard"
    table = warehouse.table(FACT_POWER_MARKET)
    before_cutoff = col("published_at") < initial_cutoff
    table.write(
        build.build_fact(
            feeds.prices().filter(before_cutoff),
            feeds.readings().filter(before_cutoff),
            feeds.commodities(),
        )
    )
    views.serve_views(warehouse, database)
    dashboard_session = spark.newSession()
    dashboard_session.catalog.setCurrentDatabase(database)
    initial_metrics = views.read_headline_metrics(dashboard_session)

    table.write(build.build_fact_from_feeds(feeds))
    metric_rows = [
        (*initial_metrics, 1),
        (*views.read_headline_metrics(dashboard_session), 2),
    ]
    metrics_df = spark.createDataFrame(
        metric_rows, schema(views.HEADLINE_METRICS_SCHEMA, publication=INT)
    )
    return metrics_df.select("publication", *views.HEADLINE_METRICS_SCHEMA.names)


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average buy price, wind share and clean spark spread per market and month."""
    return reports.monthly_summary(build.build_fact_from_feeds(Feeds(spark, data_dir)))


def css_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, maximum and average clean spark spread across the fact table."""
    return reports.css_range(build.build_spreads_from_feeds(Feeds(spark, data_dir)))


def latest_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ten fact rows per market, with spark spread and clean spark spread."""
    feeds = Feeds(spark, data_dir)
    return reports.latest_spreads(feeds.prices(), feeds.commodities())


def dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard's serving table, with measures aggregated at every grain."""
    table = Warehouse.scratch(spark).table(reports.DASHBOARD_ROLLUP)
    table.write(
        reports.dashboard_rollup(build.build_fact_from_feeds(Feeds(spark, data_dir)))
    )
    return table.read()


def validate_fact(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the results of the four data quality checks per market. With ``strict``, raise on any error."""
    feeds = Feeds(spark, data_dir)
    report = validation.check_markets(
        validation.build_daily_profile(feeds.prices()), feeds.commodities()
    )
    if strict:
        validation.enforce_checks(report)
    return report


def short_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market-days with fewer than 46 distinct settlement periods."""
    return validation.short_days(
        validation.build_daily_profile(Feeds(spark, data_dir).prices())
    )


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per market and day. A complete day normally has 48."""
    return validation.daily_row_counts(Feeds(spark, data_dir).prices())


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys and prices that the SQL build retains in the fact table."""
    return validation.null_profile(Feeds(spark, data_dir).prices())


def commodity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fact rows and dates with missing gas or carbon prices per market."""
    feeds = Feeds(spark, data_dir)
    return validation.commodity_coverage(feeds.prices(), feeds.commodities())
