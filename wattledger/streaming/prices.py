"""Streaming jobs on the price feed: negative-price alerts and price-demand pairing.

A record may be redelivered in any later batch, so both jobs keep each day's deduplicated records in a
state table and recompute the affected days from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from wattledger.functions.clock import MICROS_PER_SECOND
from wattledger.operators import dealing
from wattledger.operators.enrich import SBP
from wattledger.operators.joins import lookup
from wattledger.operators.periods import PUBLICATION_ORDER, drop_null_keys
from wattledger.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    INT,
    LONG,
    PERIOD,
    PERIOD_KEY_SCHEMA,
    STRING,
    TIMESTAMP,
    schema,
)
from wattledger.sources.scratch import Scratch
from wattledger.sources.warehouse import Warehouse
from wattledger.streaming.batches import (
    live_table,
    append_new_rows,
    start_job,
    state_table,
)

PAIRING_WINDOW_SECONDS = 3600
RECORDS_PER_TILE = 2048

_BUCKET_KEY = (*PERIOD, "bucket")
_SALTED_JOIN_KEY = (*_BUCKET_KEY, "price_salt", "demand_salt")
_RECORD_ID_COLUMNS = ("price_record_id", "demand_record_id")
_PAIR_COLUMNS = (
    *_RECORD_ID_COLUMNS,
    *(f"price.{name}" for name in PERIOD),
    SBP,
    "demand_mw",
)
_RECORD_SCHEMA = schema(
    PERIOD_KEY_SCHEMA, record_id=LONG, published_at=TIMESTAMP, sbp_gbp_mwh=DOUBLE
)

ALERTS = live_table(
    "negative_price_alerts",
    schema(
        PERIOD_KEY_SCHEMA,
        negative_records=LONG,
        first_alert_at=TIMESTAMP,
        lowest_sbp=DOUBLE,
        status=STRING,
    ),
    "date",
    PERIOD,
    derived=True,
)
ALERT_STATE = state_table("negative_price_alerts_state", _RECORD_SCHEMA, "date", PERIOD)

PAIRS = live_table(
    "price_demand_pairs",
    schema(
        price_record_id=LONG,
        demand_record_id=LONG,
        market_id=LONG,
        date=DATE,
        settlement_period=INT,
        sbp_gbp_mwh=DOUBLE,
        demand_mw=DOUBLE,
    ),
    "date",
    PERIOD,
    derived=True,
)
PAIR_STATE = state_table(
    "price_demand_pairs_state",
    schema(_RECORD_SCHEMA, demand_mw=DOUBLE, feed=STRING),
    "date",
    ("feed", *PERIOD),
)


def negative_price_alerts(prices: DataFrame) -> DataFrame:
    """Return one alert per period that ever had a negative price. Expects deduplicated price records.

    An alert is ``active`` while the period's latest price is negative, and ``withdrawn`` otherwise.
    """
    is_negative = coalesce(col(SBP) < 0, lit(False))
    is_latest_negative = max_by(is_negative, struct(*PUBLICATION_ORDER))
    periods_df = prices.groupBy(*PERIOD).agg(
        count_if(is_negative).alias("negative_records"),
        F.min(when(is_negative, col("published_at"))).alias("first_alert_at"),
        F.min(SBP).alias("lowest_sbp"),
        when(is_latest_negative, "active").otherwise("withdrawn").alias("status"),
    )
    return periods_df.filter(col("negative_records") > 0)


def apply_alert_batch(warehouse: Warehouse, prices: DataFrame) -> None:
    """Create, update or withdraw alerts for the days affected by a batch of prices."""
    state = warehouse.table(ALERT_STATE)
    affected_partitions = append_new_rows(state, drop_null_keys(prices))
    warehouse.table(ALERTS).rewrite_partitions(
        negative_price_alerts(state.read_partitions(affected_partitions)),
        affected_partitions,
    )


def start_alerts(
    prices: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``negative_price_alerts`` from a stream of prices."""
    return start_job(
        prices,
        ALERTS.name,
        warehouse,
        lambda batch_df, _: apply_alert_batch(warehouse, batch_df),
        interval,
    )


def pair_prices_with_demand(
    prices: DataFrame,
    demand: DataFrame,
    scratch: Scratch,
    tolerance_seconds: int = PAIRING_WINDOW_SECONDS,
    tile_records: int = RECORDS_PER_TILE,
) -> DataFrame:
    """Left-join deduplicated prices to demand for the same period, published within ``tolerance_seconds``.

    An unmatched price produces one row. Market-days with up to ``tile_records`` records are joined directly
    on the period; larger ones use a salted join with identical results. The returned DataFrame reads the
    skewed days and buckets from ``scratch``.
    """
    tolerance_us = tolerance_seconds * MICROS_PER_SECOND
    published_us = unix_micros("published_at")
    record_id = col("record_id")
    left = prices.select(
        *PERIOD, published_us.alias("price_at"), record_id.alias("price_record_id"), SBP
    )
    right = demand.select(
        *PERIOD,
        published_us.alias("demand_at"),
        record_id.alias("demand_record_id"),
        "demand_mw",
    )

    daily_counts_df = scratch.keep(
        left.select(*DAY_KEY).union(right.select(*DAY_KEY)).groupBy(*DAY_KEY).count()
    )
    is_skewed = col("count") > tile_records
    row_counts = dict(
        daily_counts_df.groupBy(when(is_skewed, "busy").otherwise("quiet"))
        .sum("count")
        .collect()
    )
    salted_pairs_df = None
    if "busy" in row_counts:
        skewed_days_df = scratch.keep(
            daily_counts_df.filter(is_skewed).select(*DAY_KEY)
        )
        skewed_inputs = (
            lookup(side, skewed_days_df, DAY_KEY, "left_semi") for side in (left, right)
        )
        salted_pairs_df = _pair_with_salted_join(
            *skewed_inputs, row_counts["busy"], scratch, tolerance_us, tile_records
        )
        left, right = (
            lookup(side, skewed_days_df, DAY_KEY, "left_anti") for side in (left, right)
        )
    pairs_df = _join_within_tolerance(
        left, right, PERIOD, row_counts.get("quiet", 0), tolerance_us
    ).select(*_PAIR_COLUMNS)
    return (
        pairs_df if salted_pairs_df is None else pairs_df.unionByName(salted_pairs_df)
    )


def _pair_with_salted_join(
    prices: DataFrame,
    demand: DataFrame,
    row_count: int,
    scratch: Scratch,
    tolerance_us: int,
    tile_records: int,
) -> DataFrame:
    """Join prices to demand (``row_count`` rows in total), using salting to handle skewed periods.

    The join key includes a publication-time bucket, so records in a heavily revised period are only
    compared with those published around the same time. Skewed buckets are salted into groups (tiles) of
    about ``tile_records`` rows per feed.
    """
    bucket = floor(col("demand_at") / tolerance_us)
    left = prices.withColumn("bucket", floor(col("price_at") / tolerance_us))
    right = demand.withColumn("bucket", explode(array(bucket - 1, bucket, bucket + 1)))
    bucketed_df = _repartition_by_row_count(
        left.unionByName(right, allowMissingColumns=True),
        _RECORD_ID_COLUMNS,
        3 * row_count,
    )
    skewed_buckets_df = scratch.keep(
        _find_skewed_buckets(bucketed_df, tolerance_us, tile_records)
    )
    (tile_count,) = skewed_buckets_df.agg(
        F.sum(col("price_salts") * col("demand_salts"))
    ).first()

    left = _salt_and_replicate(left, skewed_buckets_df, "price", "demand")
    right = _salt_and_replicate(right, skewed_buckets_df, "demand", "price")
    pairs_df = _join_within_tolerance(
        left,
        right,
        _SALTED_JOIN_KEY,
        3 * row_count + 2 * tile_records * (tile_count or 0),
        tolerance_us,
    )
    # Prices are replicated per demand salt. Emit an unmatched row only for salt 0, and only if no replica matches.
    has_match = _is_within_tolerance(
        "price.before", tolerance_us
    ) | _is_within_tolerance("price.after", tolerance_us)
    is_unmatched = (col("price.demand_salt") == 0) & ~has_match
    return pairs_df.filter(col("demand_at").isNotNull() | is_unmatched).select(
        *_PAIR_COLUMNS
    )


def _join_within_tolerance(
    prices: DataFrame,
    demand: DataFrame,
    join_keys: Sequence[str],
    row_count: int,
    tolerance_us: int,
) -> DataFrame:
    """Left-join on ``join_keys`` and publication times at most ``tolerance_us`` microseconds apart.

    The inputs are aliased as ``price`` and ``demand``. ``row_count`` is an upper bound on their combined size.
    """
    left, right = (
        _repartition_by_row_count(side, join_keys, row_count)
        for side in (prices, demand)
    )
    key_conditions = [
        col(f"price.{name}") == col(f"demand.{name}") for name in join_keys
    ]
    # Force a sort-merge join: a broadcast join would leave all tiles of a bucket in the task that read its prices.
    demand_df = right.hint("merge").alias("demand")
    return left.alias("price").join(
        demand_df,
        [*key_conditions, _is_within_tolerance("demand_at", tolerance_us)],
        "left",
    )


def _repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    # Spark sizes tasks by compressed bytes, but sorting or grouping needs many times that much memory.
    if row_count <= dealing.TASK_ROWS:
        return df
    return df.repartition(
        dealing.estimate_partition_count(df.sparkSession, row_count), *keys
    )


def _is_within_tolerance(demand_time_col: str, tolerance_us: int) -> Column:
    return coalesce(
        F.abs(col("price_at") - col(demand_time_col)) <= tolerance_us, lit(False)
    )


def _find_skewed_buckets(
    df: DataFrame, tolerance_us: int, tile_records: int
) -> DataFrame:
    """Return the buckets that need salting, with the salt count for each feed.

    ``before`` is the latest demand timestamp before the bucket's end, and ``after`` is the earliest at or
    after it. A price with any match is within tolerance of one of these two.
    """
    salt_counts = (
        greatest(ceil(count(f"{feed}_at") / tile_records), lit(1)).alias(
            f"{feed}_salts"
        )
        for feed in ("price", "demand")
    )
    demand_at = col("demand_at")
    bucket_end = (col("bucket") + 1) * tolerance_us
    before = F.max(when(demand_at < bucket_end, demand_at))
    after = F.min(when(demand_at >= bucket_end, demand_at))
    buckets_df = df.groupBy(*_BUCKET_KEY).agg(
        *salt_counts, before.alias("before"), after.alias("after")
    )
    return buckets_df.filter(greatest("price_salts", "demand_salts") > 1)


def _salt_and_replicate(
    df: DataFrame, skewed_buckets_df: DataFrame, feed: str, other_feed: str
) -> DataFrame:
    """Assign each record a salt for ``feed`` and replicate it across all salts of ``other_feed``."""
    salt_count, other_salt_count = (
        coalesce(f"{name}_salts", lit(1)) for name in (feed, other_feed)
    )
    salted_df = lookup(df, skewed_buckets_df, _BUCKET_KEY).withColumn(
        f"{feed}_salt", pmod(xxhash64(f"{feed}_record_id"), salt_count)
    )
    return salted_df.withColumn(
        f"{other_feed}_salt", explode(sequence(lit(0), other_salt_count - 1))
    )


def apply_pair_batch(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Recompute pairs for the days in a price and demand batch, so late demand joins to unmatched prices."""
    state = warehouse.table(PAIR_STATE)
    affected_partitions = append_new_rows(state, drop_null_keys(batch_df))
    state_df = state.read_partitions(affected_partitions)
    prices, demand = (
        state_df.filter(col("feed") == feed) for feed in ("prices", "demand")
    )
    with Scratch(warehouse.spark) as scratch:
        warehouse.table(PAIRS).rewrite_partitions(
            pair_prices_with_demand(prices, demand, scratch), affected_partitions
        )


def start_pairing(
    prices: DataFrame,
    demand: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``price_demand_pairs`` from the price and demand streams."""
    combined_df = prices.withColumn("feed", lit("prices")).unionByName(
        demand.withColumn("feed", lit("demand")), allowMissingColumns=True
    )
    return start_job(
        combined_df,
        PAIRS.name,
        warehouse,
        lambda batch_df, _: apply_pair_batch(warehouse, batch_df),
        interval,
    )
