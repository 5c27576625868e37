"""Exact ranks and order statistics without sorting a whole group in one task.

Values are assigned to narrow log-scale buckets (bands). Rows are ranked within their bucket, then
shifted by an offset computed from the bucket counts. The number of buckets depends on the value
range, not the row count: all prices within a million pounds of zero fit in 57,000 buckets. Bucket
boundaries need no scan of the data, so the plans stay lazy and can back a view.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    when,
)

from wattledger.functions.columns import all_not_null

# Buckets per factor of e. A global ranking needs enough buckets to use the whole cluster;
# grouped rankings already get parallelism from their group keys.
_BANDS_OVERALL = 2048
_BANDS_PER_GROUP = 16


def with_ranks(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    ties: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank rows in each group in ascending order of the non-null ``value_col``, using ``ties`` as tie-breakers.

    Adds the counts ``below`` (rows ranked strictly lower), ``tied`` (rows of equal rank, including this
    one) and ``total`` (rows in the group). Counts are weighted by the ``weight`` column if given.
    """
    scale = _BANDS_PER_GROUP if group_cols else _BANDS_OVERALL
    row_weight = col(weight) if weight else lit(1)
    bucketed = df.withColumn(
        "_band", floor(signum(value_col) * log1p(F.abs(value_col)) * scale)
    )

    bucket_counts = bucketed.groupBy(*group_cols, "_band").agg(
        F.sum(row_weight).alias("_size")
    )
    offset_window = Window.partitionBy(*group_cols).orderBy("_band")
    full_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = bucket_counts.select(
        *group_cols,
        "_band",
        (F.sum("_size").over(offset_window) - col("_size")).alias("_offset"),
        F.sum("_size").over(full_window).alias("total"),
    )

    rank_window = Window.partitionBy(*group_cols, "_band").orderBy(value_col, *ties)
    tie_count = F.sum(row_weight).over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return (
        bucketed.join(offsets, [*group_cols, "_band"], "left")
        .withColumns(
            {
                "below": col("_offset")
                + F.sum(row_weight).over(rank_window)
                - tie_count,
                "tied": tie_count,
            }
        )
        .select(*df.columns, "below", "tied", "total")
    )


def rank_distinct_values(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and distinct non-null value, covering ranks ``below + 1`` to ``below + tied``.

    Values are counted first to avoid skew: even a very frequent value is ranked as a single row.
    """
    counts = (
        df.filter(all_not_null(*group_cols, value_col))
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_copies"))
    )
    return with_ranks(counts, value_col, group_cols, weight="_copies").drop("_copies")


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate ranked rows to the value at a 1-based ascending rank, or null for rank 0."""
    covers_rank = (col("below") < rank) & (rank <= col("below") + col("tied"))
    return F.min(when(covers_rank, col(value_col)))


def median_value(value_col: str) -> Column:
    """Aggregate ranked rows to their median, averaging the two middle values if the count is even."""
    median_rank = (col("total") + 1) / 2
    return (
        value_at_rank(value_col, floor(median_rank))
        + value_at_rank(value_col, ceil(median_rank))
    ) / 2


def with_centred_rank(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    weight: str,
    output_col: str,
) -> DataFrame:
    """Add the rank of ``value_col`` minus the group's mean rank. Tied rows get the average of their ranks."""
    centred_rank = col("below") + (col("tied") - col("total")) / 2
    return (
        with_ranks(df, value_col, group_cols, weight=weight)
        .withColumn(output_col, centred_rank)
        .drop("below", "tied", "total")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``row_no``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        "row_no", row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return ranked.filter(col("row_no") <= n)
