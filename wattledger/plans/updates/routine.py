"""Routine update of a populated warehouse: merge newly fetched data, then validate and republish the fact table."""

import datetime as dt

from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.fact.flow import publish_staged
from wattledger.plans.fact.publish import PublishReport
from wattledger.plans.ingest.commodities import (
    build_commodity_dimension,
    report_findings,
)
from wattledger.plans.ingest.staging import write_rejects
from wattledger.plans.updates import merges
from wattledger.schemas import STAGED_FUEL
from wattledger.session import run_concurrently, small_splits
from wattledger.sources.quotes import read_quote_lines
from wattledger.sources.responses import (
    FUEL_DATASET,
    PRICE_DATASET,
    ResponseArchive,
    get_current_entries,
    usable,
)
from wattledger.sources.scratch import Scratch
from wattledger.sources.warehouse import Warehouse


def merge_responses(
    archive: ResponseArchive,
    warehouse: Warehouse,
    first: dt.date | None = None,
    last: dt.date | None = None,
) -> None:
    """Merge prices and readings for a range of request dates into their staging tables.

    Invalid responses and records are written to the corresponding reject tables, tagged with their source response.
    """
    with Scratch(warehouse.spark) as scratch:
        entries_by_dataset = {}
        for dataset in (PRICE_DATASET, FUEL_DATASET):
            entries_df = get_current_entries(
                archive.read(dataset, first, last), dataset
            )
            entries_by_dataset[dataset] = scratch.keep_apart(entries_df, "reason")
            write_rejects(entries_by_dataset[dataset], dataset, warehouse)
        merges.upsert_prices(
            merges.deduplicate_fetched_prices(entries_by_dataset[PRICE_DATASET]),
            warehouse,
        )
        merges.replace_fuel_days(
            usable(entries_by_dataset[FUEL_DATASET]).select(*STAGED_FUEL.names),
            warehouse,
        )


def merge_quotes(
    gas_path: str,
    carbon_path: str,
    warehouse: Warehouse,
    market_id: int | None = None,
    params: MarketParams = DEFAULTS,
) -> None:
    """Upsert quote files into the commodity dimension and record skipped files and lines in ``quote_findings``."""
    with Scratch(warehouse.spark) as scratch:
        lines_df = scratch.keep(
            read_quote_lines(warehouse.spark, gas_path, carbon_path, market_id)
        )
        report_findings(lines_df, warehouse)
        merges.upsert_commodities(
            build_commodity_dimension(lines_df, params), warehouse, params
        )


def update_warehouse(
    archive: ResponseArchive,
    gas_path: str,
    carbon_path: str,
    warehouse: Warehouse,
    *,
    first: dt.date | None = None,
    last: dt.date | None = None,
    market_id: int | None = None,
    params: MarketParams = DEFAULTS,
    strict: bool = False,
) -> PublishReport:
    """Merge responses and quotes into the warehouse, then publish the fact table from the updated tables.

    A changed reading or quote therefore propagates to every dependent row, however old. Each step is
    idempotent, so an interrupted update is safe to rerun.
    """
    with small_splits(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [
                lambda: merge_responses(archive, warehouse, first, last),
                lambda: merge_quotes(
                    gas_path, carbon_path, warehouse, market_id, params
                ),
            ],
        )
        return publish_staged(warehouse, params, strict)
