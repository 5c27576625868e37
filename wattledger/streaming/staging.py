"""Incrementally update the price staging table as responses arrive, with refetches replacing earlier responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattledger.operators.periods import latest
from wattledger.plans.ingest.staging import REJECTS_SCHEMA
from wattledger.schemas import (
    DATE,
    DAY_KEY,
    LONG,
    PERIOD,
    STAGED_PRICES,
    TIMESTAMP,
    schema,
)
from wattledger.sources.responses import (
    FETCH_ORDER,
    PRICE_DATASET,
    PRICE_FIELDS,
    classify_responses,
    drop_superseded,
    is_valid_response,
    get_rejected_entries,
    explode_responses,
    usable,
)
from wattledger.sources.scratch import Scratch
from wattledger.sources.warehouse import STG_SYSTEM_PRICES, Warehouse
from wattledger.streaming.batches import live_table, start_job

_REQUEST_KEY = ("market_id", "request_date")

LIVE_PRICES = live_table(
    "live_system_prices",
    schema(STAGED_PRICES, request_date=DATE),
    "request_date",
    PERIOD,
)
LIVE_PRICE_REJECTS = live_table(
    "live_system_prices_rejects", REJECTS_SCHEMA, "request_date"
)
ACCEPTED_RESPONSES = live_table(
    "live_system_prices_accepted",
    schema(market_id=LONG, request_date=DATE, fetched_at=TIMESTAMP, response_id=LONG),
    "request_date",
)


def apply_price_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    """Stage the rows of each incoming response that is the latest valid one for its request.

    Even an empty response replaces the previous response's rows, so accepted responses are
    tracked in a separate table. Older and failed responses leave the staged rows unchanged.
    """
    accepted_table = warehouse.table(ACCEPTED_RESPONSES)
    with Scratch(warehouse.spark) as scratch:
        batch_responses = scratch.keep(
            drop_superseded(
                classify_responses(responses.filter(col("dataset") == PRICE_DATASET))
            )
        )
        valid_responses = batch_responses.filter(is_valid_response())
        affected_partitions = accepted_table.partitions_of(valid_responses)
        candidate_responses = accepted_table.read_partitions(
            affected_partitions
        ).unionByName(valid_responses.select(*_REQUEST_KEY, *FETCH_ORDER))
        accepted_table.rewrite_partitions(
            latest(candidate_responses, _REQUEST_KEY, FETCH_ORDER, FETCH_ORDER),
            affected_partitions,
        )

        latest_responses = valid_responses.join(
            accepted_table.read_partitions(affected_partitions),
            [*_REQUEST_KEY, "response_id"],
            "left_semi",
        )
        entries = scratch.keep(
            explode_responses(
                latest_responses.unionByName(
                    batch_responses.filter(~is_valid_response())
                ),
                PRICE_FIELDS,
            )
        )
        _restage_affected_days(
            warehouse, usable(entries), latest_responses.select(*_REQUEST_KEY), scratch
        )
        warehouse.table(LIVE_PRICES).replace_matching(
            usable(entries), _REQUEST_KEY, latest_responses
        )
        warehouse.table(LIVE_PRICE_REJECTS).replace_matching(
            get_rejected_entries(entries), [*_REQUEST_KEY, "response_id"]
        )


def _restage_affected_days(
    warehouse: Warehouse,
    new_rows: DataFrame,
    updated_requests: DataFrame,
    scratch: Scratch,
) -> None:
    """Replace the staged market-days requested by ``updated_requests`` or covered by their previous or new rows.

    A response may contain records for dates other than its request date, so each day is rebuilt from all
    requests. This must run before the requests' previous rows are overwritten, to find the days they covered.
    """
    live_prices_table = warehouse.table(LIVE_PRICES)
    previous_rows = live_prices_table.read_partitions(
        live_prices_table.partitions_of(updated_requests)
    ).join(updated_requests, list(_REQUEST_KEY), "left_semi")
    affected_days = scratch.keep(
        updated_requests.toDF(*DAY_KEY)
        .union(previous_rows.select(*DAY_KEY))
        .union(new_rows.select(*DAY_KEY))
        .distinct()
    )
    # Distinct dates are few enough to collect, and filtering on literals lets the scan skip unrelated files.
    date_filter = col("date").isin(
        [row.date for row in affected_days.select("date").distinct().collect()]
    )
    other_request_rows = (
        live_prices_table.read()
        .filter(date_filter)
        .join(updated_requests, list(_REQUEST_KEY), "left_anti")
    )
    replacement_rows = other_request_rows.join(
        affected_days, list(DAY_KEY), "left_semi"
    ).unionByName(new_rows.select(*LIVE_PRICES.schema.names))
    warehouse.table(STG_SYSTEM_PRICES).replace_matching(
        replacement_rows, DAY_KEY, affected_days
    )


def start_price_staging(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``stg_system_prices`` and the per-request rows in ``live_system_prices``."""
    return start_job(
        responses,
        LIVE_PRICES.name,
        warehouse,
        lambda batch, _: apply_price_responses(warehouse, batch),
        interval,
    )
