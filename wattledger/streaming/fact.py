"""Streaming fact table with one row per settlement period, built from the price and generation streams."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.columns import all_not_null
from wattledger.operators.enrich import with_spreads
from wattledger.operators.generation import generation_sums, wind_pct
from wattledger.operators.periods import drop_null_keys
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import (
    DOUBLE,
    FACT,
    LONG,
    PERIOD,
    PERIOD_KEY_SCHEMA,
    TIMESTAMP,
    schema,
)
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    append_partial_aggregates,
    live_table,
    start_job,
    state_table,
)

# The first two fields define publication order, so the maximum struct is the latest version.
_PRICE_VERSION_SCHEMA = schema(
    published_at=TIMESTAMP, record_id=LONG, sbp_gbp_mwh=DOUBLE, ssp_gbp_mwh=DOUBLE
)
_SUM_COLUMNS = ("total_generation_mw", "wind_generation_mw")

LIVE_FACT = live_table("live_fact", FACT, "date", PERIOD, derived=True)
PERIOD_STATE = state_table(
    "live_fact_state",
    schema(
        PERIOD_KEY_SCHEMA,
        price=_PRICE_VERSION_SCHEMA,
        total_generation_mw=DOUBLE,
        wind_generation_mw=DOUBLE,
        batch_id=LONG,
    ),
    "date",
    PERIOD,
)


def _aggregate_batch_by_period(batch_df: DataFrame) -> DataFrame:
    """Compute the latest price and the generation totals per period in a single scan of the batch.

    Finding the latest price requires a sort, so readings are pre-aggregated in a separate step.
    """
    is_price = all_not_null("record_id")
    price_version = when(is_price, struct(*_PRICE_VERSION_SCHEMA.names)).alias("price")
    grouped = (
        drop_null_keys(batch_df)
        .filter(is_price | all_not_null("fuel_type"))
        .groupBy(*PERIOD, price_version)
    )
    return _merge_partial_aggregates(grouped.agg(*generation_sums()))


def _merge_partial_aggregates(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy(*PERIOD).agg(
        F.max("price").alias("price"),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )


def apply_fact_batch(
    warehouse: Warehouse,
    batch_df: DataFrame,
    batch_id: int,
    commodities_df: DataFrame,
    params: MarketParams = DEFAULTS,
) -> None:
    """Add a batch of prices and readings to the per-period state and rewrite the affected fact partitions.

    The state also holds periods that have readings but no price yet, so either can arrive first.
    """
    state = warehouse.table(PERIOD_STATE)
    affected_partitions = append_partial_aggregates(
        state, _aggregate_batch_by_period(batch_df), batch_id, PERIOD
    )

    priced_df = _merge_partial_aggregates(
        state.read_partitions(affected_partitions)
    ).filter(all_not_null("price"))
    fact_df = priced_df.select(*PERIOD, "price.*", wind_pct().alias("wind_pct"))
    quotes_df = commodities_df.filter(
        col("date").isin(*{partition.start for partition in affected_partitions})
    )
    warehouse.table(LIVE_FACT).rewrite_partitions(
        with_spreads(fact_df, quotes_df, params), affected_partitions
    )


def start_live_fact(
    prices: DataFrame,
    readings: DataFrame,
    read_commodities: Callable[[], DataFrame],
    warehouse: Warehouse,
    interval: str | None = None,
    params: MarketParams = DEFAULTS,
) -> StreamingQuery:
    """Maintain ``live_fact`` from both streams, reloading the commodity dimension for each micro-batch."""
    return start_job(
        prices.unionByName(readings, allowMissingColumns=True),
        LIVE_FACT.name,
        warehouse,
        lambda batch_df, batch_id: apply_fact_batch(
            warehouse, batch_df, batch_id, read_commodities(), params
        ),
        interval,
    )
