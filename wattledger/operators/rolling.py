"""Rolling statistics over a trailing time window, at constant cost per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    floor,
    lag,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)


def with_trailing_stats(
    points: DataFrame, group_cols: Sequence[str], value_col: str, window_slots: int
) -> DataFrame:
    """Add rolling statistics of ``value_col`` over the current slot and the preceding ``window_slots - 1``.

    Expects one row per group and ``slot``. Adds ``span_count``, ``span_mean``, the sample
    ``span_stddev`` (null for a single point), and the ``previous`` slot's value (null if missing).

    A sliding frame would re-aggregate the whole window for every row, with a group's history in one
    task. Instead, time is split into window-sized blocks, so every window is a prefix of one block
    plus a suffix of the previous block. Both are running aggregates, and their moments can be
    merged without subtracting large sums.
    """
    source_block = floor(col("slot") / window_slots)
    replicated = points.withColumn(
        "_block", explode(array(source_block, source_block + 1))
    )
    is_original = col("_block") == source_block
    block_window = Window.partitionBy(*group_cols, "_block")
    asc_window = block_window.orderBy("slot")
    # At equal offsets, sort the original row first to exclude the point exactly one window length earlier.
    desc_window = block_window.orderBy(
        pmod("slot", lit(window_slots)).desc(), is_original.desc()
    )
    partial_moments = replicated.withColumns(
        {
            "_head": _running_moments(when(is_original, col(value_col)), asc_window),
            "_tail": _running_moments(when(~is_original, col(value_col)), desc_window),
            "previous": when(
                lag("slot").over(asc_window) == col("slot") - 1,
                lag(value_col).over(asc_window),
            ),
        }
    ).filter(is_original)

    prefix, suffix = col("_head"), col("_tail")
    count = prefix["count"] + suffix["count"]
    delta = coalesce(suffix["mean"] - prefix["mean"], lit(0.0))
    sum_sq_dev = (
        prefix["squares"]
        + suffix["squares"]
        + delta * delta * prefix["count"] * suffix["count"] / count
    )
    return partial_moments.withColumns(
        {
            "span_count": count,
            "span_mean": prefix["mean"] + delta * suffix["count"] / count,
            "span_stddev": sqrt(try_divide(sum_sq_dev, count - 1)),
        }
    ).drop("_block", "_head", "_tail")


def _running_moments(value: Column, order: WindowSpec) -> Column:
    running_window = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    count = F.count(value).over(running_window)
    sum_sq_dev = coalesce(var_pop(value).over(running_window) * count, lit(0.0))
    return struct(
        count.alias("count"),
        avg(value).over(running_window).alias("mean"),
        sum_sq_dev.alias("squares"),
    )
