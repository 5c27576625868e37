"""Merge integer intervals, such as slot or microsecond ranges, into maximal runs (gaps and islands).

A span is an interval with inclusive ``start`` and ``end`` columns, which are equal for a single point.
``measures`` maps additional columns to their aggregate functions. These are applied in stages, so
they must be associative, such as ``sum``, ``min`` or ``max``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    floor,
    lit,
    when,
)

from wattledger.functions.clock import slot_start

Measures = Mapping[str, Callable[[str], Column]]

BLOCK_SLOTS = 2048


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], max_gap: int, measures: Measures
) -> DataFrame:
    """Merge spans within each group that overlap or are at most ``max_gap`` apart.

    Each group is sorted in a single task, so use this only when groups are small.
    """
    window = Window.partitionBy(*group_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_run_start = coalesce(col("start") - prev_max_end > max_gap, lit(True))
    return (
        spans.withColumn("_opening", when(is_run_start, col("start")))
        .withColumn("_run", F.max("_opening").over(window))
        .groupBy(*group_cols, col("_run").alias("start"))
        .agg(
            F.max("end").alias("end"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
    )


def find_runs(
    spans: DataFrame,
    group_cols: Sequence[str],
    max_gap: int,
    block_length: int,
    measures: Measures,
    min_length: int = 1,
) -> DataFrame:
    """Merge any number of non-overlapping spans into runs, keeping those of at least ``min_length``.

    Spans are first merged within fixed-length blocks. Only partial runs at a block boundary (at most
    two per block) can continue into another block, so only those are merged in the group-wide window.
    """
    partial_runs = merge_spans(
        _split_into_blocks(spans, block_length, measures),
        [*group_cols, "_block"],
        max_gap,
        measures,
    )
    block_start = col("_block") * block_length
    is_interior = (col("start") - block_start >= max_gap) & (
        block_start + block_length - col("end") > max_gap
    )
    meets_min_length = col("end") - col("start") + 1 >= min_length
    regrouped = partial_runs.filter(meets_min_length | ~is_interior).withColumn(
        "_block", when(is_interior, col("_block"))
    )
    return (
        merge_spans(regrouped, [*group_cols, "_block"], max_gap, measures)
        .filter(meets_min_length)
        .drop("_block")
    )


def _split_into_blocks(
    spans: DataFrame, block_length: int, measures: Measures
) -> DataFrame:
    """Assign each span a ``_block``. A span ending in a later block is split in two so it can merge with spans there."""
    first_block, last_block = (
        floor(col(endpoint) / block_length) for endpoint in ("start", "end")
    )
    is_first_block = col("_block") == first_block
    is_last_block = col("_block") == last_block
    split_point = last_block * block_length
    return spans.withColumn(
        "_block", explode(array_distinct(array(first_block, last_block)))
    ).withColumns(
        {
            "start": when(is_first_block, col("start")).otherwise(split_point),
            "end": when(is_last_block, col("end")).otherwise(split_point - 1),
            **{name: when(is_first_block, col(name)) for name in measures},
        }
    )


def find_half_hour_runs(
    spans: DataFrame,
    group_cols: Sequence[str],
    measures: Measures | None = None,
    min_periods: int = 1,
) -> DataFrame:
    """Return maximal runs of consecutive slots, with ``start_at``, ``end_at``, ``periods`` and the measures."""
    measures = measures or {}
    return find_runs(spans, group_cols, 1, BLOCK_SLOTS, measures, min_periods).select(
        *group_cols,
        slot_start("start").alias("start_at"),
        slot_start(col("end") + 1).alias("end_at"),
        (col("end") - col("start") + 1).alias("periods"),
        *measures,
    )


def slots_to_spans(df: DataFrame) -> DataFrame:
    """Convert each row to a single-slot span by setting ``start`` and ``end`` to its ``slot``."""
    return df.withColumns({"start": col("slot"), "end": col("slot")})
