"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups are assigned in descending size order to the least-loaded shard, tracked with a min-heap. Groups of
equal size are interchangeable, so the scheduler only needs the group count per size. A corpus of ``b``
bytes has fewer than ``sqrt(2 b)`` distinct sizes, and the schedule still matches sequential LPT exactly.
"""

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.llm.frames import (
    left_join_as_struct,
    with_salted_row_number,
    make_temp_column_name,
    text_key,
    text_or_empty,
)
from wattledger.llm.runtime import Workspace, materialize_result, ship_library

RECORD_HEADER_BYTES = 8

# One row per group size: the shards assigned groups of that size, and the cumulative group count after each.
_SCHEDULE_SCHEMA = pa.schema(
    {"size": pa.int64(), "shards": pa.list_(pa.int32()), "ends": pa.list_(pa.int64())}
)


def record_size() -> Column:
    """Return a document's record size in bytes: its UTF-8 text plus a length header."""
    return octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (a contiguous, zero-based row number within the shard).

    Rows with the same ``group`` key (by default, identical text) share a shard. Per-shard totals of
    ``size`` (by default, :func:`record_size`) differ by at most the size of one group. Load ties go to
    the lowest shard id. Null is a valid group key, so null and empty texts stay together, and every
    group has a size of at least 1. Duplicate rows are counted separately and each get a slot. If there
    are fewer groups than shards, the trailing shards stay empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ship_library(docs.sparkSession)
    group = text_key() if group is None else group
    size = record_size() if size is None else size
    with Workspace(docs.sparkSession) as workspace:
        group_size = greatest(F.sum(size).cast("long"), lit(1))
        groups_df = workspace.keep(
            docs.groupBy(group.alias("group")).agg(group_size.alias("size"))
        )
        size_counts_df = (
            groups_df.groupBy("size")
            .count()
            .repartition(1)
            .sortWithinPartitions(desc("size"))
        )
        schedule_df = workspace.keep(
            size_counts_df.mapInArrow(
                partial(_build_schedule, shards=shards),
                from_arrow_schema(_SCHEDULE_SCHEMA),
            )
        )
        ranked_df = with_salted_row_number(groups_df, "size", ["group"], "turn").join(
            schedule_df, "size"
        )
        shard_idx = F.size(F.filter("ends", lambda end: end <= col("turn")))
        assignments_df = materialize_result(
            ranked_df.select("group", col("shards")[shard_idx].alias("shard"))
        )

    assignment_col = make_temp_column_name()
    group_key_col = make_temp_column_name()
    joined_df = left_join_as_struct(
        docs.withColumn(group_key_col, group),
        assignments_df,
        {"group": col(group_key_col)},
        assignment_col,
    )
    sharded_df = joined_df.withColumn("shard", col(assignment_col)["shard"]).drop(
        assignment_col
    )
    return with_salted_row_number(
        sharded_df, "shard", ["doc_id", group_key_col], "slot"
    ).drop(group_key_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_schedule(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    heap = [(0, shard) for shard in range(shards)]
    for batch in batches:
        rows = []
        for size, num_groups in zip(
            batch["size"].to_pylist(), batch["count"].to_pylist(), strict=True
        ):
            groups_per_shard = _assign_to_least_loaded(heap, size, num_groups)
            rows.append(
                {
                    "size": size,
                    "shards": list(groups_per_shard),
                    "ends": list(accumulate(groups_per_shard.values())),
                }
            )
        yield pa.RecordBatch.from_pylist(rows, _SCHEDULE_SCHEMA)


def _assign_to_least_loaded(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter:
    """Greedily assign equal-sized groups to the least-loaded shard and return the number assigned per shard."""
    groups_per_shard = (
        _bulk_fill_shards(heap, size, num_groups)
        if num_groups > len(heap)
        else Counter()
    )
    for _ in range(num_groups - groups_per_shard.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        groups_per_shard[shard] += 1
    return groups_per_shard


def _bulk_fill_shards(
    heap: list[tuple[int, int]], size: int, num_groups: int
) -> Counter:
    """Fill shards in bulk to the highest target load that all can reach using at most ``num_groups`` groups."""

    def count_groups_needed(target_load: int) -> Counter:
        return Counter(
            {
                shard: (target_load - load + size - 1) // size
                for load, shard in heap
                if load < target_load
            }
        )

    target_loads = range(heap[0][0], heap[0][0] + size * num_groups + 1)
    groups_per_shard = count_groups_needed(
        target_loads[
            bisect_right(
                target_loads,
                num_groups,
                key=lambda target_load: count_groups_needed(target_load).total(),
            )
            - 1
        ]
    )
    heap[:] = sorted(
        (load + size * groups_per_shard[shard], shard) for load, shard in heap
    )
    return groups_per_shard
