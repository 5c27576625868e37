"""Shared streaming helpers for starting queries and appending micro-batches idempotently."""

from collections import Counter
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wattledger.operators import dealing
from wattledger.schemas import MARKET_KEY
from wattledger.sources.scratch import cached
from wattledger.sources.tables import Partition, Table, TableSpec
from wattledger.sources.warehouse import Warehouse


def live_table(
    name: str,
    table_schema: StructType,
    date_col: str,
    order: tuple[str, ...] = (),
    derived: bool = False,
) -> TableSpec:
    """Define a table partitioned by day and market bucket, which keeps micro-batch rewrites small."""
    return TableSpec(
        name, table_schema, date_col, "day", order, bucketed=True, derived=derived
    )


def state_table(
    name: str, table_schema: StructType, date_col: str, order: tuple[str, ...]
) -> TableSpec:
    """Define a state table partitioned by day. It is append-only, so it needs no bucketing."""
    return TableSpec(name, table_schema, date_col, "day", order)


def start_job(
    stream_df: DataFrame,
    name: str,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame, int], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval`` or, if unset, runs until caught up.

    The checkpoint is stored in the warehouse because it is only valid together with the job's tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", (warehouse.root / "_checkpoints" / name).path)
        .trigger(**trigger)
        .start()
    )


def append_partial_aggregates(
    table: Table, partials_df: DataFrame, batch_id: int, keys: Sequence[str]
) -> set[Partition]:
    """Append a batch's partial aggregates (one row per key) and return the affected days and buckets.

    Each row is tagged with its ``batch_id``, so replaying a batch after a restart only adds missing rows.
    """
    with cached(partials_df):
        partitions = table.partitions_of(partials_df, by_bucket=True)
        existing_df = table.read_partitions(partitions).filter(
            col("batch_id") == batch_id
        )
        table.write(
            partials_df.join(existing_df, list(keys), "left_anti").withColumn(
                "batch_id", lit(batch_id)
            ),
            "append",
        )
    return partitions


def append_new_rows(table: Table, df: DataFrame) -> set[Partition]:
    """Append the distinct rows not already in the table and return the batch's days and buckets.

    The input is not cached again if the caller has already cached it.
    """
    batch_df = df.select(*table.spec.schema.names)
    with nullcontext() if df.is_cached else cached(batch_df):
        partitions, row_counts = _collect_batch_stats(table, batch_df)
        # Intersect with the batch first, so a small batch never causes a shuffle of the stored rows.
        existing_df = table.read_partitions(partitions).intersect(batch_df)
        join_conditions = [
            col(f"batch.{name}").eqNullSafe(col(f"seen.{name}"))
            for name in batch_df.columns
        ]
        new_df = batch_df.alias("batch").join(
            existing_df.alias("seen"), join_conditions, "left_anti"
        )
        table.write(
            _deduplicate_in_date_partitions(
                new_df, batch_df, table.row_date(), row_counts
            ),
            "append",
            regroup=False,
        )
    return partitions


def _collect_batch_stats(
    table: Table, batch_df: DataFrame
) -> tuple[set[Partition], Counter]:
    """Collect a batch's days and buckets, and its row count per date, in a single pass."""
    # All rows in a group share a partition, so one market and one time value are enough to identify it.
    sample_values = (
        F.min(name).alias(name) for name in (*MARKET_KEY, table.spec.dated_by)
    )
    grouped = batch_df.groupBy(
        table.row_date().alias("_date"), table.row_bucket().alias("_bucket")
    )
    group_stats = grouped.agg(F.count("*").alias("_rows"), *sample_values).toArrow()
    row_counts = Counter()
    for group in group_stats.to_pylist():
        row_counts[group["_date"]] += group["_rows"]
    if not row_counts:
        return set(), row_counts
    return (
        table.partitions_of(
            batch_df.sparkSession.createDataFrame(group_stats).coalesce(1),
            by_bucket=True,
        ),
        row_counts,
    )


def _deduplicate_in_date_partitions(
    df: DataFrame, batch_df: DataFrame, date_col: Column, row_counts: Counter
) -> DataFrame:
    """Deduplicate ``df``, a subset of ``batch_df``, into size-bounded partitions that each cover few dates.

    A single shuffle both repartitions and deduplicates, sending all duplicates of a row to one task. If a
    date has too many duplicates for that, well beyond the estimation error, deduplicate before repartitioning.
    """
    distinct_counts = {}
    # Only dates that exceed the per-task row limit can have too many duplicates.
    if large_dates := [
        day for day, count in row_counts.items() if count > dealing.TASK_ROWS
    ]:
        grouped = batch_df.filter(
            date_col.isin(large_dates) | date_col.isNull()
        ).groupBy(date_col)
        distinct_counts = dict(
            grouped.agg(approx_count_distinct(xxhash64(*batch_df.columns))).collect()
        )
    dedupe_first = any(
        row_counts[day] - distinct_counts[day]
        > max(dealing.TASK_ROWS, row_counts[day] / 5)
        for day in distinct_counts
    )
    row_counts = {**row_counts, **distinct_counts} if dedupe_first else row_counts
    # Each task buffers rows for both deduplication and sorting, so halve the usual rows per task.
    partitioner = dealing.DatePartitioner(
        df.sparkSession, row_counts, df.columns, dealing.TASK_ROWS // 2
    )
    return (
        partitioner.deal(df.distinct(), date_col)
        if dedupe_first
        else partitioner.deal(df, date_col).distinct()
    )
