"""Track API request status and fetch missing responses."""

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    size,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from wattledger.errors import DataQualityError
from wattledger.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    date_sequence,
    utc_date,
)
from wattledger.operators.periods import drop_null_keys
from wattledger.sources.responses import (
    DATASETS,
    FETCH_ORDER,
    REQUEST_KEY,
    ResponseArchive,
    classify_responses,
    is_valid_response,
)
from wattledger.sources.scratch import Scratch
from wattledger.sources.service import Service

REQUESTS_PER_BATCH = 500


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's ``verdict`` and ``record_count``. The count is null for invalid responses."""
    record_count = when(col("verdict") == "ok", size("records")).when(
        col("verdict") == "empty", 0
    )
    return classify_responses(responses).select(
        "response_id",
        *REQUEST_KEY,
        "verdict",
        record_count.cast("long").alias("record_count"),
    )


def build_requests_between(
    markets: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Build one request per market, dataset and day in an inclusive date range. A reversed range yields none."""
    ranges = markets.select(
        "market_id", lit(start_date).alias("first"), lit(end_date).alias("last")
    ).distinct()
    return _expand_request_ranges(ranges, datasets)


def infer_expected_requests(
    responses: DataFrame, datasets: Sequence[str] = DATASETS
) -> DataFrame:
    """Build one request per dataset and day between each market's earliest and latest request dates."""
    ranges = responses.groupBy("market_id").agg(
        F.min("request_date").alias("first"), F.max("request_date").alias("last")
    )
    return _expand_request_ranges(ranges, datasets)


def _expand_request_ranges(ranges: DataFrame, datasets: Sequence[str]) -> DataFrame:
    return (
        ranges.withColumn("request_date", explode(date_sequence("first", "last")))
        .withColumn("dataset", explode(lit(list(datasets))))
        .select(*REQUEST_KEY)
    )


def get_backlog(responses: DataFrame, expected: DataFrame | None = None) -> DataFrame:
    """Return expected requests that have no valid response, with their ``attempts`` and ``last_fetched_at``.

    ``expected`` defaults to the result of :func:`infer_expected_requests`. A failure after a valid
    response does not return the request to the backlog.
    """
    pending = _aggregate_request_outcomes(responses, expected).filter(~col("answered"))
    return pending.select(
        *REQUEST_KEY, "attempts", col("last.fetched_at").alias("last_fetched_at")
    )


def get_failed_requests(
    responses: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return the requests from :func:`get_backlog` with the ``error`` and ``http_status`` of their latest attempt.

    The error is ``not_tried``, ``connection_error``, ``http_error`` (status 400 and up) or ``bad_response``.
    """
    return (
        _aggregate_request_outcomes(responses, expected)
        .filter(~col("answered"))
        .select(*REQUEST_KEY, "error", "last.http_status")
    )


def get_run_status(
    responses: DataFrame,
    expected: DataFrame | None = None,
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Count the expected days that succeeded, only failed, or were never attempted, per market and dataset.

    ``stop_date`` is the earliest day without a valid response, with error details as in :func:`get_failed_requests`.
    ``stops_run`` flags the first of a market's ``datasets`` that has a ``stop_date``. No API calls are made.
    """
    is_pending = ~col("answered")
    failure = when(
        is_pending,
        struct(col("request_date").alias("stop_date"), "error", "last.http_status"),
    )
    grouped_outcomes = _aggregate_request_outcomes(responses, expected).groupBy(
        "market_id", "dataset"
    )
    summary = grouped_outcomes.agg(
        count_if("answered").alias("answered_days"),
        count_if(is_pending & (col("attempts") > 0)).alias("failed_days"),
        count_if(col("attempts") == 0).alias("untried_days"),
        F.min(failure).alias("stop"),
    )
    dataset_index = array_position(lit(list(datasets)), col("dataset"))
    first_failed_index = F.min(when(col("stop").isNotNull(), dataset_index)).over(
        Window.partitionBy("market_id")
    )
    return summary.select(
        "*", "stop.*", first_failed_index.eqNullSafe(dataset_index).alias("stops_run")
    ).drop("stop")


def require_complete(status: DataFrame) -> None:
    """Raise ``DataQualityError`` if any row from :func:`get_run_status` has ``stops_run`` set."""
    failure = status.filter("stops_run").orderBy("market_id").first()
    if failure:
        raise DataQualityError(
            f"market {failure.market_id} lacks {failure.dataset} for {failure.stop_date}: {failure.error}"
        )


def fetch_missing(
    archive: ResponseArchive,
    service: Service,
    expected: DataFrame | None = None,
    requests_per_save: int = REQUESTS_PER_BATCH,
) -> int:
    """Send each request in the archive's backlog once and return the number of requests.

    Responses are saved in batches of roughly ``requests_per_save``, so an interrupted run keeps completed batches.
    Failed responses are also saved, and their requests stay in the backlog for the next run.
    """
    archive.create()
    with Scratch(archive.spark) as scratch:
        backlog = scratch.keep(get_backlog(archive.read(fuels=service.fuels), expected))
        request_count = backlog.count()
        batch_count = math.ceil(request_count / requests_per_save)
        for batch_index in range(batch_count):
            requests = backlog.filter(
                pmod(xxhash64(*REQUEST_KEY), lit(batch_count)) == batch_index
            )
            archive.save(service.fetch(requests), service.fuels)
    return request_count


def _aggregate_request_outcomes(
    responses: DataFrame, expected: DataFrame | None
) -> DataFrame:
    """Return each expected request's ``attempts`` count, ``answered`` flag, and ``last`` attempt with its ``error``."""
    expected = infer_expected_requests(responses) if expected is None else expected
    history = (
        classify_responses(responses)
        .select(
            *REQUEST_KEY,
            struct(*FETCH_ORDER, "http_status").alias("attempt"),
            is_valid_response().alias("good"),
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            count("*").alias("attempts"),
            F.max("attempt").alias("last"),
            bool_or("good").alias("answered"),
        )
    )
    http_status = col("last.http_status")
    error = (
        when(col("attempts") == 0, "not_tried")
        .when(http_status.isNull(), "connection_error")
        .when(http_status >= 400, "http_error")
        .otherwise("bad_response")
    )
    outcomes = expected.join(history, list(REQUEST_KEY), "left").fillna(
        {"attempts": 0, "answered": False}
    )
    return outcomes.withColumn("error", error)


def filter_published_between(
    demand: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Return demand records covered by daily requests from ``start_date`` to ``end_date``, with ``publish_date``.

    Each request covers 00:00:00 to 23:59:59 UTC, so fractional timestamps after 23:59:59 are excluded.
    """
    start_ts, end_ts = (
        dt.datetime.combine(day, dt.time(), dt.UTC)
        for day in (start_date, end_date + dt.timedelta(days=1))
    )
    micros_into_day = pmod(
        unix_micros("published_at"), lit(SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    return (
        drop_null_keys(demand)
        .filter((col("published_at") >= start_ts) & (col("published_at") < end_ts))
        .filter(micros_into_day <= (SECONDS_PER_DAY - 1) * MICROS_PER_SECOND)
        .select(
            "market_id",
            utc_date("published_at").alias("publish_date"),
            "date",
            "settlement_period",
            "demand_mw",
        )
    )
