"""Streaming jobs for the generation feed: wind share, outages and publication delay."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    nvl2,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    timestamp_to_slot,
    slot_start,
    utc_date,
)
from wattledger.functions.columns import null_safe_add, all_not_null
from wattledger.operators.generation import generation_sums, wind_pct
from wattledger.operators.runs import find_runs, merge_spans
from wattledger.schemas import (
    DATE,
    DOUBLE,
    LONG,
    MARKET_KEY,
    PERIOD,
    PERIOD_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from wattledger.sources.scratch import cached
from wattledger.sources.tables import TableSpec
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    append_partial_aggregates,
    live_table,
    append_new_rows,
    start_job,
    state_table,
)

SESSION_GAP_SECONDS = 45 * 60
LATE_THRESHOLD_SECONDS = 3600

_READING_SCHEMA = schema(
    PERIOD_KEY_SCHEMA,
    fuel_type=STRING,
    generation_mw=DOUBLE,
    reading_at=TIMESTAMP,
    published_at=TIMESTAMP,
)
_WINDOW_KEY = ("market_id", "window_start")
_WIND_SUM_TYPES = {
    "readings": LONG,
    "total_generation_mw": DOUBLE,
    "wind_generation_mw": DOUBLE,
}
_WINDOW_SUMS_SCHEMA = schema(market_id=LONG, window_start=TIMESTAMP, **_WIND_SUM_TYPES)

LIVE_WIND_SHARE = live_table(
    "live_wind_share",
    schema(_WINDOW_SUMS_SCHEMA, wind_pct=DOUBLE),
    "window_start",
    _WINDOW_KEY,
    derived=True,
)
WIND_PARTIALS = state_table(
    "live_wind_share_state",
    schema(_WINDOW_SUMS_SCHEMA, batch_id=LONG),
    "window_start",
    _WINDOW_KEY,
)
FEED_SESSIONS = TableSpec(
    "feed_sessions",
    schema(
        market_id=LONG,
        first_reading_at=TIMESTAMP,
        last_reading_at=TIMESTAMP,
        readings=LONG,
        batch_id=LONG,
    ),
    "last_reading_at",
    "month",
    ("market_id", "first_reading_at"),
    bucketed=True,
)
FEED_DELAYS = live_table(
    "feed_delays",
    schema(
        market_id=LONG,
        publish_date=DATE,
        readings=LONG,
        untimed_readings=LONG,
        late_readings=LONG,
        max_delay_seconds=LONG,
    ),
    "publish_date",
    MARKET_KEY,
    derived=True,
)
LATE_READINGS = TableSpec(
    "late_readings",
    schema(_READING_SCHEMA, delay_seconds=LONG),
    "published_at",
    "month",
    PERIOD,
)
SEEN_READINGS = state_table(
    "feed_delays_state", _READING_SCHEMA, "published_at", PERIOD
)


def apply_wind_batch(warehouse: Warehouse, readings: DataFrame, batch_id: int) -> None:
    """Add a micro-batch to the generation totals per market and 30-minute UTC event-time window."""
    partial_aggregates = (
        readings.filter(all_not_null("reading_at", "fuel_type"))
        .groupBy(
            *MARKET_KEY,
            slot_start(timestamp_to_slot("reading_at")).alias("window_start"),
        )
        .agg(count("*").alias("readings"), *generation_sums())
    )
    state = warehouse.table(WIND_PARTIALS)
    affected_partitions = append_partial_aggregates(
        state, partial_aggregates, batch_id, _WINDOW_KEY
    )
    window_totals = (
        state.read_partitions(affected_partitions)
        .groupBy(*_WINDOW_KEY)
        .agg(*(F.sum(name).alias(name) for name in _WIND_SUM_TYPES))
    )
    warehouse.table(LIVE_WIND_SHARE).rewrite_partitions(
        window_totals.withColumn("wind_pct", wind_pct()), affected_partitions
    )


def start_wind_share(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``live_wind_share``, including windows that are still open."""
    return start_job(
        readings,
        LIVE_WIND_SHARE.name,
        warehouse,
        partial(apply_wind_batch, warehouse),
        interval,
    )


def apply_session_batch(
    warehouse: Warehouse, readings: DataFrame, batch_id: int
) -> None:
    """Merge a micro-batch into each market's sessions, splitting on gaps of more than 45 minutes.

    The batch is sessionized first, and its sessions extend or bridge the stored ones. The table is
    partitioned by session end time, so partitions too old to merge with the batch are pruned.
    """
    table = warehouse.table(FEED_SESSIONS)
    gap_micros = SESSION_GAP_SECONDS * MICROS_PER_SECOND
    reading_micros = unix_micros("reading_at")
    # A 30-minute slot is shorter than the session gap, so its readings always belong to the same session.
    slot_spans = (
        readings.filter(all_not_null("reading_at"))
        .groupBy(*MARKET_KEY, timestamp_to_slot("reading_at"))
        .agg(
            F.min(reading_micros).alias("start"),
            F.max(reading_micros).alias("end"),
            count("*").alias("arrived"),
        )
    )
    with cached(
        find_runs(
            slot_spans,
            MARKET_KEY,
            gap_micros,
            30 * SECONDS_PER_DAY * MICROS_PER_SECOND,
            {"arrived": F.sum},
        )
    ) as batch_sessions:
        merge_bounds = explode(
            array(timestamp_micros(col("start") - gap_micros), timestamp_micros("end"))
        )
        affected_partitions = table.partitions_of(
            batch_sessions.select(*MARKET_KEY, merge_bounds.alias("last_reading_at"))
        )
        if not affected_partitions:
            return
        earliest_month_by_bucket = {
            bucket: month for month, bucket in sorted(affected_partitions, reverse=True)
        }
        candidate_partitions = (
            p
            for p in table.partitions(since=min(affected_partitions).start)
            if p.bucket in earliest_month_by_bucket
        )
        partitions = affected_partitions.union(
            p
            for p in candidate_partitions
            if p.start >= earliest_month_by_bucket[p.bucket]
        )
        stored_sessions = table.read_partitions(partitions).withColumns(
            {
                "start": unix_micros("first_reading_at"),
                "end": unix_micros("last_reading_at"),
            }
        )
        aggregations = {"readings": F.sum, "arrived": F.sum, "batch_id": F.max}
        merged_spans = merge_spans(
            stored_sessions.unionByName(batch_sessions, allowMissingColumns=True),
            MARKET_KEY,
            gap_micros,
            aggregations,
        )
        new_reading_count = when(
            coalesce(col("batch_id") < batch_id, lit(True)), col("arrived")
        )
        sessions = merged_spans.select(
            *MARKET_KEY,
            timestamp_micros("start").alias("first_reading_at"),
            timestamp_micros("end").alias("last_reading_at"),
            null_safe_add(col("readings"), new_reading_count).alias("readings"),
            nvl2(new_reading_count, lit(batch_id), "batch_id").alias("batch_id"),
        )
        table.rewrite_partitions(sessions, partitions)


def start_sessions(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``feed_sessions``, including open sessions. Gaps between sessions are outages."""
    return start_job(
        readings,
        FEED_SESSIONS.name,
        warehouse,
        partial(apply_session_batch, warehouse),
        interval,
    )


def _delay_seconds() -> Column:
    return floor(
        (unix_micros("published_at") - unix_micros("reading_at")) / MICROS_PER_SECOND
    )


def apply_delay_batch(warehouse: Warehouse, readings: DataFrame) -> None:
    """Update the daily delay metrics and the late readings table, ignoring exact duplicates.

    Duplicates share the same ``published_at``, so deduplication only checks the publication dates in the batch.
    """
    is_late = col("delay_seconds") > LATE_THRESHOLD_SECONDS
    seen_table = warehouse.table(SEEN_READINGS)
    with cached(readings):
        append_new_rows(
            warehouse.table(LATE_READINGS),
            readings.withColumn("delay_seconds", _delay_seconds()).filter(is_late),
        )
        affected_partitions = append_new_rows(seen_table, readings)
    readings_with_delay = seen_table.read_partitions(affected_partitions).withColumn(
        "delay_seconds", _delay_seconds()
    )
    daily_delays = readings_with_delay.groupBy(
        *MARKET_KEY, utc_date("published_at").alias("publish_date")
    ).agg(
        count("*").alias("readings"),
        count_if(col("reading_at").isNull()).alias("untimed_readings"),
        count_if(is_late).alias("late_readings"),
        F.max("delay_seconds").alias("max_delay_seconds"),
    )
    warehouse.table(FEED_DELAYS).rewrite_partitions(daily_delays, affected_partitions)


def start_delay_monitor(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start the query that maintains ``feed_delays`` and ``late_readings`` (published over an hour after event time)."""
    return start_job(
        readings,
        FEED_DELAYS.name,
        warehouse,
        lambda batch, _: apply_delay_batch(warehouse, batch),
        interval,
    )
