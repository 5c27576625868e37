"""Merge newly loaded data into stored tables.

Each merge first writes its pending changes to a separate table, then rewrites only the affected
month partitions. Merges are idempotent: rerunning with the same source, even after an interruption,
produces the same target table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from wattledger.functions.spreads import running_cost
from wattledger.operators.periods import latest, aggregate_with_period_counts
from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.ingest.commodities import validate_dimension
from wattledger.schemas import (
    COMMODITIES,
    DATE,
    DAY_KEY,
    DOUBLE,
    LONG,
    PERIOD,
    STAGED_PRICES,
    STRING,
    schema,
)
from wattledger.session import small_splits
from wattledger.sources.responses import usable
from wattledger.sources.scratch import cached
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import (
    DIM_COMMODITY_PRICES,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
    Warehouse,
)

PRICE_CHANGES = TableSpec(
    "stg_system_prices_changes", schema(STAGED_PRICES, outcome=STRING)
)
FUEL_CHANGES = TableSpec(
    "stg_fuel_mix_changes", schema(market_id=LONG, date=DATE, outcome=STRING)
)
COMMODITY_CHANGES = TableSpec(
    "dim_commodity_prices_changes", schema(COMMODITIES, outcome=STRING, old_cost=DOUBLE)
)

_PRICE_COLUMNS = ("sbp_gbp_mwh", "ssp_gbp_mwh")
_QUOTE_COLUMNS = ("gas_p_per_therm", "carbon_eur_per_tco2", "eur_gbp")


def _with_stored_values(
    source: DataFrame, target: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Left join the target's values per key as ``stored``, with ``agree`` true if all rows for that key have the same values."""
    value_struct = struct(*value_cols)
    grouped = target.groupBy(*keys)
    stored = grouped.agg(
        F.max(value_struct).alias("stored"),
        (F.min(value_struct) == F.max(value_struct)).alias("agree"),
    )
    return source.join(stored, list(keys), "left")


def _with_outcomes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.join(changes, list(keys), "left").fillna({"outcome": "kept"})


def deduplicate_fetched_prices(entries: DataFrame) -> DataFrame:
    """Keep one price response entry per period, choosing the latest request date, then the last position in the response."""
    return latest(usable(entries), PERIOD, ["request_date", "position"], _PRICE_COLUMNS)


def upsert_prices(source: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert one row per period into the price staging table, which feeds the published fact table.

    A source row replaces all stored rows for its period and overwrites both prices, even with nulls.
    Returns the final table, with each row's ``outcome``: inserted, updated, unchanged or kept.
    """
    table = warehouse.table(STG_SYSTEM_PRICES)
    changes_table = warehouse.table(PRICE_CHANGES)
    stored = col("stored")
    is_unchanged = col("agree") & (stored == struct(*_PRICE_COLUMNS))
    outcome = (
        when(stored.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    with cached(source):
        partitions = table.partitions_of(source)
        joined = _with_stored_values(
            source, table.read_partitions(partitions), PERIOD, _PRICE_COLUMNS
        )
        changes_table.write(joined.withColumn("outcome", outcome))
    incoming = changes_table.read()
    table.replace_matching(incoming, PERIOD, scope=incoming, landing_in=partitions)
    return _with_outcomes(table.read(), incoming.select(*PERIOD, "outcome"), PERIOD)


def replace_fuel_days(source: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace all staged readings for each market-day present in ``source``.

    Returns a summary of the final table per market and day, with its ``outcome``: added, replaced or kept.
    """
    table = warehouse.table(STG_FUEL_MIX)
    changes_table = warehouse.table(FUEL_CHANGES)
    with small_splits(warehouse.spark), cached(source):
        partitions = table.partitions_of(source)
        stored_days = table.read_partitions(partitions).select(*DAY_KEY).distinct()
        replaced = stored_days.withColumn("outcome", lit("replaced"))
        changes_table.write(
            source.select(*DAY_KEY)
            .distinct()
            .join(replaced, list(DAY_KEY), "left")
            .fillna({"outcome": "added"})
        )
        table.replace_matching(
            source, DAY_KEY, changes_table.read(), landing_in=partitions, regroup=False
        )

    summary = aggregate_with_period_counts(
        table.read(), DAY_KEY, generation_sum=F.sum("generation_mw")
    )
    result = _with_outcomes(summary, changes_table.read(), DAY_KEY)
    return result.select(*DAY_KEY, "outcome", "row_count", "periods", "generation_sum")


def upsert_commodities(
    source: DataFrame, warehouse: Warehouse, params: MarketParams = DEFAULTS
) -> DataFrame:
    """Upsert daily quotes into the commodity dimension. A matched day keeps its stored exchange rate.

    The merge fails validation if it would leave a duplicate day or a null price in an affected month.
    Returns the final table with each row's ``outcome`` (inserted, matched or kept) and a gas plant's
    running cost per MWh before and after, as ``old_cost`` and ``new_cost``.
    """
    table = warehouse.table(DIM_COMMODITY_PRICES)
    changes_table = warehouse.table(COMMODITY_CHANGES)
    stored = col("stored")
    merge_exprs = {
        "eur_gbp": coalesce(stored["eur_gbp"], "eur_gbp"),
        "outcome": when(stored.isNull(), "inserted").otherwise("matched"),
        "old_cost": running_cost(stored, params),
    }
    with cached(source):
        partitions = table.partitions_of(source)
        target = table.read_partitions(partitions)
        changes_table.write(
            _with_stored_values(source, target, DAY_KEY, _QUOTE_COLUMNS).withColumns(
                merge_exprs
            )
        )
    incoming = changes_table.read().select(*COMMODITIES.names)
    merged = target.join(incoming, list(DAY_KEY), "left_anti").unionByName(incoming)
    validate_dimension(merged)
    table.rewrite_partitions(merged, partitions)

    result = _with_outcomes(
        table.read(),
        changes_table.read().select(*DAY_KEY, "outcome", "old_cost"),
        DAY_KEY,
    )
    new_cost = running_cost(struct(*_QUOTE_COLUMNS), params)
    old_cost = when(col("outcome") == "kept", new_cost).otherwise(col("old_cost"))
    return result.withColumns({"old_cost": old_cost, "new_cost": new_cost})


def summarise_append(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the demand table's row count, appended row count and total demand per market and day."""
    totals_after = after.groupBy(*DAY_KEY).agg(
        count("*").alias("row_count"), F.sum("demand_mw").alias("demand_sum")
    )
    counts_before = before.groupBy(*DAY_KEY).agg(count("*").alias("earlier_rows"))
    appended_rows = (col("row_count") - coalesce("earlier_rows", lit(0))).alias(
        "appended_rows"
    )
    return totals_after.join(counts_before, list(DAY_KEY), "left").select(
        *DAY_KEY, "row_count", appended_rows, "demand_sum"
    )
