"""End-to-end pipeline from archived responses and quote files to the published fact table and its views."""

import logging
import re
from dataclasses import replace
from functools import partial

from wattledger.params import DEFAULTS, MarketParams
from wattledger.plans.fact.publish import PublishReport, publish_fact
from wattledger.plans.fact.views import serve_views
from wattledger.plans.ingest.commodities import load_commodities
from wattledger.plans.ingest.staging import (
    LOAD_ALL,
    LoadOptions,
    load_dataset,
    get_staging_table,
)
from wattledger.session import run_concurrently
from wattledger.sources.responses import ResponseArchive
from wattledger.sources.warehouse import (
    DIM_COMMODITY_PRICES,
    FACT_INPUTS,
    FACT_POWER_MARKET,
    Warehouse,
)

log = logging.getLogger(__name__)


def publish_staged(
    warehouse: Warehouse, params: MarketParams = DEFAULTS, strict: bool = False
) -> PublishReport:
    """Build, validate and publish the fact table from the warehouse's staging and dimension tables."""
    return publish_fact(
        *(warehouse.table(spec).read() for spec in FACT_INPUTS),
        warehouse,
        params,
        strict,
    )


def run_flow(
    archive: ResponseArchive,
    gas_path: str,
    carbon_path: str,
    warehouse: Warehouse,
    run_id: str,
    *,
    options: LoadOptions = LOAD_ALL,
    market_id: int | None = None,
    params: MarketParams = DEFAULTS,
    database: str | None = None,
) -> list[str]:
    """Stage the three feeds, load the dimension, publish the fact table and create its views in ``database``.

    Each completed stage writes a success marker under ``run_id``. Rerunning with the same id
    resumes an interrupted run, executing only incomplete stages; a new id runs every stage. Staging
    tables are always overwritten, so a partially completed stage is safe to retry.

    Returns:
        The names of the tables whose stages ran in this call.
    """
    if not re.fullmatch(r"\w[\w.-]*", run_id):
        raise ValueError(
            f"a run id holds only letters, digits, dots, dashes and underscores, not {run_id!r}"
        )
    options = replace(options, mode="replace")
    stages = {
        get_staging_table(dataset).name: partial(
            load_dataset, archive, warehouse, dataset, options
        )
        for dataset in options.datasets
    }
    stages[DIM_COMMODITY_PRICES.name] = partial(
        load_commodities,
        warehouse,
        gas_path,
        carbon_path,
        market_id=market_id,
        params=params,
        strict=options.strict,
    )
    stages[FACT_POWER_MARKET.name] = partial(
        publish_staged, warehouse, params, options.strict
    )

    marker_dir = warehouse.root / "_runs" / run_id
    pending = [name for name in stages if not (marker_dir / name).exists()]

    def run_stage(name: str) -> None:
        log.info("run %s: %s", run_id, stages[name]())
        (marker_dir / name).touch()

    run_concurrently(
        warehouse.spark,
        (
            partial(run_stage, name)
            for name in pending
            if name != FACT_POWER_MARKET.name
        ),
    )
    if pending:
        run_stage(FACT_POWER_MARKET.name)
    serve_views(warehouse, database)
    return pending
