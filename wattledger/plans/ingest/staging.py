"""Load archived API responses into the three typed staging tables."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from wattledger.errors import DataQualityError
from wattledger.functions.columns import all_not_null, percentage, in_date_range
from wattledger.operators.periods import latest, aggregate_with_period_counts
from wattledger.schemas import DATE, DAY_KEY, INT, LONG, STRING, schema
from wattledger.session import run_concurrently
from wattledger.sources.responses import (
    DEMAND_DATASET,
    FETCH_ORDER,
    FUEL_DATASET,
    PRICE_DATASET,
    REQUEST_KEY,
    ResponseArchive,
    classify_responses,
    get_current_entries,
    is_valid_response,
    get_rejected_entries,
    usable,
)
from wattledger.sources.scratch import cached
from wattledger.sources.tables import TableSpec, WriteMode
from wattledger.sources.warehouse import (
    STG_DEMAND_INDO,
    STG_FUEL_MIX,
    STG_SYSTEM_PRICES,
    Warehouse,
)

log = logging.getLogger(__name__)

REJECTS_SCHEMA = schema(
    response_id=LONG,
    market_id=LONG,
    dataset=STRING,
    request_date=DATE,
    position=INT,
    reason=STRING,
    record=STRING,
)

_MEASURES = (
    (STG_SYSTEM_PRICES, "sbp_gbp_mwh"),
    (STG_FUEL_MIX, "generation_mw"),
    (STG_DEMAND_INDO, "demand_mw"),
)


@dataclass(frozen=True)
class LoadOptions:
    """Filters and write settings for a staging load.

    Attributes:
        first: The earliest request date, or None for no lower bound.
        last: The latest request date (inclusive).
        fuels: Exact names of the fuels to stage; empty means all.
        demand_dataset: The source dataset for the demand table.
        mode: Whether to replace each table, append to it, or fail if it exists.
        strict: Fail on an invalid response before writing its table, instead of routing it to the rejects table.
            Does not fail if another attempt at the same request, earlier or later, was valid.
    """

    first: dt.date | None = None
    last: dt.date | None = None
    fuels: Sequence[str] = ()
    demand_dataset: str = DEMAND_DATASET
    mode: WriteMode = "replace"
    strict: bool = False

    @property
    def datasets(self) -> tuple[str, str, str]:
        """The source datasets for the three staging tables."""
        return PRICE_DATASET, FUEL_DATASET, self.demand_dataset


LOAD_ALL = LoadOptions()


@dataclass(frozen=True)
class LoadReport:
    """Counts of rows written and of responses and records rejected in one staging table load."""

    table: str
    rows: int
    set_aside: int


def get_staging_table(dataset: str) -> TableSpec:
    """Return the staging table spec for a dataset."""
    return {PRICE_DATASET: STG_SYSTEM_PRICES, FUEL_DATASET: STG_FUEL_MIX}.get(
        dataset, STG_DEMAND_INDO
    )


def get_rejects_table(staging_table: TableSpec) -> TableSpec:
    """Return the table spec for a staging table's rejected responses and records, with rejection reasons."""
    return TableSpec(f"{staging_table.name}_rejects", REJECTS_SCHEMA)


def load_dataset(
    archive: ResponseArchive,
    warehouse: Warehouse,
    dataset: str,
    options: LoadOptions = LOAD_ALL,
) -> LoadReport:
    """Stage all records from the latest valid response to each request for one dataset.

    Duplicate records and null measures are kept. Invalid responses and records without a valid key
    go to the rejects table. The archive is read and parsed once for both tables.
    """
    target = get_staging_table(dataset)
    responses = archive.read(dataset, options.first, options.last, options.fuels)
    if options.strict:
        _require_valid_responses(responses)
    with cached(get_current_entries(responses, dataset, options.fuels)) as entries:
        row_count = warehouse.table(target).write(usable(entries), options.mode)
        reject_count = write_rejects(
            entries,
            dataset,
            warehouse,
            "append" if options.mode == "append" else "replace",
        )
    return LoadReport(target.name, row_count, reject_count)


def write_rejects(
    entries: DataFrame, dataset: str, warehouse: Warehouse, mode: WriteMode = "replace"
) -> int:
    """Write entries that cannot be staged to the dataset's rejects table and return their count."""
    table = warehouse.table(get_rejects_table(get_staging_table(dataset)))
    reject_count = table.write(get_rejected_entries(entries), mode)
    if reject_count:
        log.warning(
            "%s: set aside %d responses and records in %s",
            dataset,
            reject_count,
            table.spec.name,
        )
    return reject_count


def _require_valid_responses(responses: DataFrame) -> None:
    classified = classify_responses(responses).withColumn("good", is_valid_response())
    best_attempts = latest(
        classified, REQUEST_KEY, ["good", *FETCH_ORDER], ["response_id", "verdict"]
    )
    failure = (
        best_attempts.filter(~is_valid_response())
        .orderBy("request_date", "response_id")
        .first()
    )
    if failure:
        raise DataQualityError(
            f"response {failure.response_id} ({failure.dataset}, market {failure.market_id}, {failure.request_date}): {failure.verdict}"
        )


def load_staging(
    archive: ResponseArchive, warehouse: Warehouse, options: LoadOptions = LOAD_ALL
) -> list[LoadReport]:
    """Load the price, generation and demand staging tables. Idempotent in replace mode."""
    tasks = (
        partial(load_dataset, archive, warehouse, dataset, options)
        for dataset in options.datasets
    )
    return run_concurrently(warehouse.spark, tasks)


def describe_staging(warehouse: Warehouse) -> DataFrame:
    """Return row and distinct period counts, and the measure's null count and sum, per table, market and date."""
    staging_dfs = [
        warehouse.table(spec)
        .read()
        .select(
            lit(spec.name).alias("table_name"),
            *DAY_KEY,
            "settlement_period",
            col(measure).alias("value"),
        )
        for spec, measure in _MEASURES
    ]
    return aggregate_with_period_counts(
        reduce(DataFrame.unionByName, staging_dfs),
        ["table_name", *DAY_KEY],
        null_values=count_if(col("value").isNull()),
        value_sum=F.sum("value"),
    )


def record_losses(responses: DataFrame, options: LoadOptions = LOAD_ALL) -> DataFrame:
    """Dry-run a load and count ``records`` by market, dataset and ``outcome``.

    The outcome is ``staged`` or the reason for dropping the record. ``share_pct`` is the outcome's
    percentage of all records for that market and dataset.
    """
    responses = responses.filter(
        in_date_range("request_date", options.first, options.last)
    )
    outcome = coalesce("reason", lit("staged")).alias("outcome")
    outcome_dfs = [
        get_current_entries(responses, dataset, options.fuels)
        .filter(all_not_null("position"))
        .select("market_id", "dataset", outcome)
        for dataset in options.datasets
    ]
    grouped = reduce(DataFrame.unionByName, outcome_dfs).groupBy(
        "market_id", "dataset", "outcome"
    )
    total_records = F.sum(count("*")).over(Window.partitionBy("market_id", "dataset"))
    return grouped.agg(
        count("*").alias("records"),
        percentage(count("*"), total_records).alias("share_pct"),
    )
