"""The three analysis views that dashboards query by name."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor

from wattledger.operators.enrich import CSS, SBP
from wattledger.operators.joins import sort_rows
from wattledger.operators.ranges import expand_range
from wattledger.operators.ranking import rank_distinct_values, value_at_rank
from wattledger.schemas import DOUBLE, FACT, LONG, PERIOD, schema
from wattledger.sources.warehouse import FACT_POWER_MARKET, Warehouse

HEADLINE_METRICS_SCHEMA = schema(
    ranked_rows=LONG,
    top_price=DOUBLE,
    middle_price=DOUBLE,
    negative_rows=LONG,
    lowest_css=DOUBLE,
    carbon_min=DOUBLE,
    carbon_q1=DOUBLE,
    carbon_median=DOUBLE,
    carbon_q3=DOUBLE,
    carbon_max=DOUBLE,
)


def price_duration(fact: DataFrame) -> DataFrame:
    """Return every non-null buy ``price`` with its descending rank (1..n) in ``rank_desc``.

    Only distinct prices are ranked; each is then expanded to one consecutive rank per occurrence.
    """
    last_rank = col("total") - col("below")
    first_rank = last_rank - col("tied") + 1
    ranks = expand_range(
        rank_distinct_values(fact, SBP), first_rank, last_rank, "rank_desc", spread=True
    )
    return ranks.select(col(SBP).alias("price"), "rank_desc")


def negative_price_events(fact: DataFrame) -> DataFrame:
    """Return rows with a negative price, lowest first, with price, spread and costs rounded to two decimals."""
    output_columns = {
        "sbp": SBP,
        "css": CSS,
        "gas": "gas_gbp_mwh",
        "carbon": "carbon_gbp_mwh",
    }
    events = sort_rows(
        fact.filter(col(SBP) < 0).select(*PERIOD, *output_columns.values()),
        [SBP, *PERIOD],
    )
    return events.select(
        *PERIOD,
        *(F.round(source, 2).alias(name) for name, source in output_columns.items()),
    )


def carbon_quartiles(fact: DataFrame) -> DataFrame:
    """Return one row of carbon cost min, max and quartiles, taken at rank ``floor(n * q)`` without interpolation."""
    cost_column = "carbon_gbp_mwh"
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    return rank_distinct_values(fact, cost_column).agg(
        F.min(cost_column).alias("min_value"),
        F.max(cost_column).alias("max_value"),
        *(
            value_at_rank(cost_column, floor(col("total") * q)).alias(name)
            for name, q in quartiles.items()
        ),
    )


VIEWS = {
    "price_duration": price_duration,
    "negative_price_events": negative_price_events,
    "carbon_quartiles": carbon_quartiles,
}


def register_view(fact: DataFrame, name: str) -> DataFrame:
    """Create or replace the named temporary view and return it."""
    VIEWS[name](fact).createOrReplaceTempView(name)
    return fact.sparkSession.table(name)


def register_views(fact: DataFrame) -> None:
    """Create or replace all three session-scoped views over ``fact``. The views are evaluated lazily."""
    for name in VIEWS:
        register_view(fact, name)


def serve_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Create or replace the three views and ``published_fact`` as persistent views in the shared catalog.

    ``database`` defaults to the current database. The views are not materialized, so they reflect later
    writes to the fact table. ``published_fact`` is a view over the fact directory because each session
    caches a catalog table's file listing, and would fail after a publish until it refreshed the table.
    """
    table = warehouse.table(FACT_POWER_MARKET)
    table.declare_columns()
    sql_args = {"name": database or warehouse.spark.catalog.currentDatabase()}
    session = warehouse.spark.newSession()
    session.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args=sql_args)
    session.sql("USE IDENTIFIER(:name)", args=sql_args)
    fact_uri = table.location.uri().replace("`", "``")
    session.sql(
        f"CREATE OR REPLACE VIEW published_fact AS SELECT {', '.join(FACT.names)} FROM parquet.`{fact_uri}`"
    )
    script = files(__package__).joinpath("served_views.sql").read_text(encoding="utf-8")
    shuffle_partitions = int(warehouse.spark.conf.get("spark.sql.shuffle.partitions"))
    for statement in filter(
        str.strip, script.format(tasks=shuffle_partitions).split(";")
    ):
        session.sql(statement)
    if database is None:
        for view in VIEWS:
            warehouse.spark.catalog.dropTempView(view)


def read_headline_metrics(session: SparkSession) -> tuple:
    """Query the three views by name and return their current metrics in ``HEADLINE_METRICS_SCHEMA`` order."""
    duration_curve = session.table("price_duration")
    row_count, max_price = duration_curve.agg(count("*"), F.max("price")).first()
    median_row = (
        duration_curve.filter(col("rank_desc") == (row_count + 1) // 2)
        .agg(F.max("price"))
        .first()
    )
    event_stats = (
        session.table("negative_price_events").agg(count("*"), F.min("css")).first()
    )
    carbon_stats = (
        session.table("carbon_quartiles")
        .select("min_value", "q1", "median", "q3", "max_value")
        .first()
    )
    return row_count, max_price, *median_row, *event_stats, *carbon_stats
