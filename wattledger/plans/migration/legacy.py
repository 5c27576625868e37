"""Migrate legacy tables, enforcing the constraints of the typed target tables.

Parquet enforces neither not-null nor unique constraints, so both are validated before writing.
Each table's migration is all-or-nothing per market, with no row-level filtering, averaging or
imputation. The legacy tables are never modified.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from wattledger.functions.columns import all_not_null
from wattledger.functions.parsing import parse_iso_day, parse_number, parse_period
from wattledger.operators.joins import lookup
from wattledger.params import DEFAULTS, MarketParams
from wattledger.schemas import DAY_KEY, LONG, MARKET_KEY, STRING, schema
from wattledger.session import run_concurrently
from wattledger.sources.feeds import Feeds
from wattledger.sources.fields import Field, first_validation_error
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import (
    DIM_COMMODITY_PRICES,
    STG_DEMAND_INDO,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
    Warehouse,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Migration:
    """Field mapping from the legacy ``source`` table to ``target``, with an optional ``unique`` key."""

    source: str
    target: TableSpec
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def violations(self) -> TableSpec:
        """The table that stores each invalid row as JSON, with the constraint it violates."""
        return TableSpec(
            f"{self.source}_violations",
            schema(market_id=LONG, reason=STRING, legacy_row=STRING),
        )


# Mappings from legacy column names to typed target columns.
_KEY_FIELDS = (
    Field("date", ("settlementdate",), parse_iso_day, required=True),
    Field("settlement_period", ("settlementperiod",), parse_period, required=True),
)
PRICES = Migration(
    "legacy_system_prices",
    STG_SYSTEM_PRICES,
    (
        *_KEY_FIELDS,
        Field("sbp_gbp_mwh", ("systembuyprice",), parse_number),
        Field("ssp_gbp_mwh", ("systemsellprice",), parse_number),
    ),
)
FUEL = Migration(
    "legacy_fuel_mix",
    STG_FUEL_MIX,
    (
        *_KEY_FIELDS,
        Field("fuel_type", ("fueltype",), required=True),
        Field("generation_mw", ("generation",), parse_number),
    ),
)
DEMAND = Migration(
    "legacy_demand_indo",
    STG_DEMAND_INDO,
    (*_KEY_FIELDS, Field("demand_mw", ("demand",), parse_number)),
)
COMMODITIES = Migration(
    "legacy_commodity_prices",
    DIM_COMMODITY_PRICES,
    (
        Field("date", ("price_date",), parse_iso_day, required=True),
        Field("gas_p_per_therm", ("gas_p_therm",), parse_number, required=True),
        # Despite its name, the legacy column holds EUR per tonne.
        Field("carbon_eur_per_tco2", ("carbon_eur_mwh",), parse_number, required=True),
    ),
    unique=DAY_KEY,
)
MIGRATIONS = (PRICES, FUEL, DEMAND, COMMODITIES)


@dataclass(frozen=True)
class MigrationReport:
    """Counts of rows written to a target table and rows that violated a constraint."""

    table: str
    rows: int
    offending_rows: int


def find_constraint_violations(legacy_df: DataFrame, migration: Migration) -> DataFrame:
    """Return each legacy row with a missing required value or duplicate key once, with its first ``reason``."""
    original = struct(
        *(name for name in legacy_df.columns if name not in MARKET_KEY)
    ).alias("original")
    typed_df = legacy_df.select(
        *MARKET_KEY, original, *(field.column() for field in migration.fields)
    )
    reason = first_validation_error(migration.fields)
    if migration.unique:
        key_counts = typed_df.groupBy(*migration.unique).agg(count("*").alias("copies"))
        typed_df = lookup(
            typed_df, key_counts.filter(col("copies") > 1), migration.unique
        )
        reason = coalesce(reason, when(all_not_null("copies"), "repeated_key"))
    row_json = to_json("original", {"ignoreNullFields": "false"})
    return typed_df.select(
        *MARKET_KEY, reason.alias("reason"), row_json.alias("legacy_row")
    ).filter(all_not_null("reason"))


def migrate_table(
    feeds: Feeds,
    warehouse: Warehouse,
    migration: Migration,
    params: MarketParams = DEFAULTS,
) -> MigrationReport:
    """Write the constraint violations, then overwrite the target with the markets that have no violations."""
    legacy_df = feeds.as_stored(migration.source)
    violations = warehouse.table(migration.violations)
    violation_count = violations.write(find_constraint_violations(legacy_df, migration))

    typed_df = legacy_df.select(
        *MARKET_KEY, *(field.column() for field in migration.fields)
    )
    if "eur_gbp" in migration.target.schema.names:
        typed_df = typed_df.withColumn("eur_gbp", lit(params.eur_gbp))
    if violation_count:
        log.warning(
            "%d rows keep their markets from migrating; see %s",
            violation_count,
            violations.spec.name,
        )
        typed_df = lookup(
            typed_df,
            violations.read().select(*MARKET_KEY).distinct(),
            MARKET_KEY,
            "left_anti",
        )
    return MigrationReport(
        migration.target.name,
        warehouse.table(migration.target).write(typed_df),
        violation_count,
    )


def migrate_store(
    feeds: Feeds, warehouse: Warehouse, params: MarketParams = DEFAULTS
) -> list[MigrationReport]:
    """Migrate all four tables idempotently. A market that fails in one table still migrates in the others."""
    tasks = (
        partial(migrate_table, feeds, warehouse, migration, params)
        for migration in MIGRATIONS
    )
    return run_concurrently(warehouse.spark, tasks)


def reconcile_row_counts(
    feeds: Feeds, warehouse: Warehouse, migrations: Sequence[Migration] = MIGRATIONS
) -> DataFrame:
    """Count source, invalid and migrated rows per target table and market."""
    counters = ("source_rows", "bad_rows", "migrated_rows")
    tagged_dfs = []
    for migration in migrations:
        table_dfs = (
            feeds.as_stored(migration.source),
            warehouse.table(migration.violations).read(),
            warehouse.table(migration.target).read(),
        )
        tagged_dfs += [
            df.select(
                lit(migration.target.name).alias("table_name"),
                *MARKET_KEY,
                lit(counter).alias("counter"),
            )
            for counter, df in zip(counters, table_dfs, strict=True)
        ]
    count_exprs = [
        count_if(col("counter") == counter).alias(counter) for counter in counters
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", *MARKET_KEY)
        .agg(*count_exprs)
    )


def find_migration_blockers(
    feeds: Feeds, migrations: Sequence[Migration] = MIGRATIONS
) -> DataFrame:
    """Dry-run the migration and count invalid rows by target table, market and violated constraint."""
    violation_dfs = [
        find_constraint_violations(feeds.as_stored(migration.source), migration).select(
            lit(migration.target.name).alias("table_name"), *MARKET_KEY, "reason"
        )
        for migration in migrations
    ]
    violations = reduce(DataFrame.unionByName, violation_dfs)
    return violations.groupBy("table_name", *MARKET_KEY, "reason").agg(
        count("*").alias("bad_rows")
    )
